"""Packing token sequences of documents into training sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so it is made from a
histogram that has one entry per possible length, whatever the size of the corpus:

1. Large pieces are sorted and dealt into groups of equal cardinality, and each group's
   lengths are rounded up to its largest one (linear grouping).
2. No more sizes than groups are left, for which fillings of a sequence are optimised by dynamic programming.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go into the tightest remaining gap (best fit).

The plan says for each length which ranks go to which sequences and where. Spark numbers
the pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.llm.scratch import Scratch
from offerrank.llm.words import chunks

#: Pieces up to this share of a sequence are small.
SMALL = 1 / 16
#: Groups of equal cardinality; more of them waste less by rounding up, and cost driver time only.
GROUPS = 1024
#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Sequences filled alike: how many, and the lengths in each.
Run = tuple[int, list[int]]


def grouped(counts: np.ndarray, groups: int) -> list[tuple[int, list[list[int]]]]:
    """Deal lengths in falling order into groups of equal cardinality.

    Returns each group's largest length with its ``[length, count]`` entries; a length that
    falls on a border is in both groups.
    """
    total = int(counts.sum())
    quota = -(-total // groups) if total else 0
    out: list[tuple[int, list[list[int]]]] = []
    free = 0
    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        while left:
            if not free:
                out.append((length, []))
                free = quota
            taken = min(free, left)
            out[-1][1].append([length, taken])
            free -= taken
            left -= taken
    return out


def fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest sequence that holds the largest group with pieces left: group -> pieces."""
    first = next(g for g, n in enumerate(left) if n)
    use = {first: 1}
    room = capacity - sizes[first]
    came_from: list[tuple[int, int] | None] = [None] * (room + 1)
    reached = [0]
    seen = bytearray(room + 1)
    seen[0] = 1
    for g in range(first, len(sizes)):
        size, most = sizes[g], left[g] - (g == first)
        if size > room or most <= 0:
            continue
        for base in list(reached):
            for k in range(1, min(most, (room - base) // size) + 1):
                total = base + k * size
                if not seen[total]:
                    seen[total] = 1
                    came_from[total] = (g, k)
                    reached.append(total)
        if seen[room]:
            break
    at = max(reached)
    while at:
        g, k = came_from[at]
        use[g] = use.get(g, 0) + k
        at -= k * sizes[g]
    return use


def plan_runs(counts: np.ndarray, capacity: int, groups: int = GROUPS) -> list[Run]:
    """Fill sequences with ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    small = int(capacity * SMALL)
    large = counts.copy()
    large[: small + 1] = 0
    members = grouped(large, groups)
    sizes = [size for size, _ in members]
    left = [sum(n for _, n in entries) for _, entries in members]
    runs: list[Run] = []
    while any(left):
        use = fullest(sizes, left, capacity)
        times = min(left[g] // n for g, n in use.items())
        for g, n in use.items():
            left[g] -= n * times
        # Actual pieces for the rounded ones: each place of the filling takes a stretch of its group.
        places: list[list[list[int]]] = []
        for g, n in use.items():
            entries = members[g][1]
            for _ in range(n):
                need, stretch = times, []
                while need:
                    taken = min(need, entries[-1][1])
                    stretch.append([entries[-1][0], taken])
                    entries[-1][1] -= taken
                    need -= taken
                    if not entries[-1][1]:
                        entries.pop()
                places.append(stretch)
        while times:
            n = min(p[-1][1] for p in places)
            runs.append((n, [p[-1][0] for p in places]))
            times -= n
            for p in places:
                p[-1][1] -= n
                if not p[-1][1]:
                    p.pop()
    return best_fit(runs, counts[: small + 1], capacity)


def best_fit(runs: list[Run], small: np.ndarray, capacity: int) -> list[Run]:
    """Put small pieces, longest first, into the tightest gaps; open new sequences when none is left."""
    gaps: dict[int, list[Run]] = {}
    for run in runs:
        gaps.setdefault(capacity - sum(run[1]), []).append(run)
    order = sorted(gaps)

    def put(n: int, lengths: list[int], gap: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(order, gap)
        gaps[gap].append((n, lengths))

    for length in range(len(small) - 1, 0, -1):
        left = int(small[length])
        while left:
            at = bisect_left(order, length)
            if at == len(order):
                put(-(-left // (capacity // length)), [], capacity)
                at = bisect_left(order, length)
            gap = order[at]
            n, lengths = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                order.pop(at)
            each = min(gap // length, max(1, left // n))
            taken = min(n, left // each)
            put(taken, lengths + [length] * each, gap - length * each)
            if taken < n:
                put(n - taken, lengths, gap)
            left -= taken * each
    return [run for group in gaps.values() for run in group if run[1]]


def placements(runs: list[Run], capacity: int) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted by length and rank."""
    used = [0] * (capacity + 1)
    rows, sequence = [], 0
    for n, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=known, special_tokens=dict(special))


def _pieces(ranks: bytes, capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, ((END_OF_TEXT, len(ranks.splitlines())),))
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch):
                rows, seen = [], {}
                batch_id += 1
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                        rank = seen[end - start] = seen.get(end - start, -1) + 1
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), batch_id, rank))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECES.types, strict=True)], schema=_PIECES
                )

    return run


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("batch", pa.int64()), ("rank", pa.int64())]
)


def _placed(plan: np.ndarray) -> Callable:
    """Look up sequence and offset of each piece by its length and its rank among equal lengths."""
    keys = (plan[:, 0] << 50) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, (length << 50) + rank, side="right") - 1]
            out = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*out, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the tokens of all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; null and empty texts are the end
    alone. Only documents above ``capacity`` are cut, into full pieces after a first piece
    that may be shorter. Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens
    of its document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Each row is a document of its own, also if it repeats an id or has none. ``ranks_file``
    is a byte-level vocabulary in rank format, read once by the driver (default:
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names).
    """
    scratch = Scratch(docs.sparkSession)
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, batch long, rank long"
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = scratch.save(texts.mapInArrow(_pieces(ranks, capacity, end_id), schema), "pieces")

    per_batch = pieces.groupBy("length", "batch").count()
    before = Window.partitionBy("length").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = scratch.save(per_batch.select("length", "batch", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_batch.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    plan = placements(plan_runs(counts, capacity), capacity)
    ranked = pieces.join(per_batch.drop("count"), ["length", "batch"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.mapInArrow(_placed(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
