"""Spelling variants: words that differ by one letter from a far more frequent one.

Words become rows of matrices, one code point per column and padded to the same width. Two
blocks of words are compared at once: the length of the common start plus the length of the
common end tells for each pair whether one inserted, deleted or replaced letter parts them.

A single edit leaves the first or the last half of the longer word as it is. So only words
that share such a half are brought together, and a half that very many words share is cut
into blocks, with a task-sized tile for each pair of blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.scratch import Scratch

#: Words, and letters, in a block at most (one word at least).
BLOCK, BLOCK_LETTERS = 2048, 1 << 22
_KEYS = ["width", "by_end", "half"]


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word``, ``n``: runs of Latin letters with A-Z lower-cased, and how often they occur.

    Only runs of ``min_length`` letters or more that occur ``min_count`` times or more are
    returned. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    words = words.select(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letters(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each row of ``a`` and each row of ``b`` have in common at the start."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.min_scalar_type(2 * a.shape[1]))
    for left, right in zip(a.T, b.T, strict=True):
        same &= left[:, None] == right
        if not same.any():
            break
        total += same
    return total


def near_pairs(left: list[str], right: list[str], width: int, by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that a single edit parts, of left words of ``width`` letters and right ones of as many or one less.

    With ``by_end``, only pairs that don't share the first half of the longer word.
    """
    first = common_start(letters(left, width), letters(right, width))
    last = common_start(letters([w[::-1] for w in left], width), letters([w[::-1] for w in right], width))
    return np.nonzero((first + last >= width - 1) & (first < width) & ((first < width // 2) == by_end))


def _best_neighbours(words: list[str], counts: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
    """For each word in ``a``: its number of near words ``b``, and the most frequent one."""
    order = np.lexsort((np.array(words)[b], -counts[b], a))
    a, b = a[order], b[order]
    own, first, n_near = np.unique(a, return_index=True, return_counts=True)
    for i, j, n in zip(own.tolist(), b[first].tolist(), n_near.tolist(), strict=True):
        yield words[i], n, -int(counts[j]), words[j]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole tiles from batches that are sorted by tile, however the batches cut them."""
    open_tile: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("tile", "width", "by_end")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            key = keys[:, start].tolist()
            if open_tile and key != open_key:
                yield pa.Table.from_batches(open_tile)
                open_tile = []
            open_key = key
            open_tile.append(batch.slice(start, end - start))
    if open_tile:
        yield pa.Table.from_batches(open_tile)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in _tiles(batches):
        words, counts = tile.column("word").to_pylist(), tile.column("n").to_numpy()
        width, by_end = tile.column("width")[0].as_py(), tile.column("by_end")[0].as_py()
        size = np.array([len(w) for w in words])
        left = np.flatnonzero(tile.column("is_left").to_numpy() & (size == width))
        right = np.flatnonzero(tile.column("is_right").to_numpy())
        if not len(left) or not len(right):
            continue
        a, b = near_pairs([words[i] for i in left], [words[i] for i in right], width, by_end)
        if len(a):
            a, b = left[a], right[b]
            shorter = size[b] < width  # these stand on the right only; equally long words meet both ways
            found = _best_neighbours(words, counts, np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]]))
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("near", pa.string())])


def _placed(known: DataFrame) -> DataFrame:
    """Each word in the tiles of the four halves that a near word can share with it."""
    length = F.char_length("word")
    members = known.select("word", "n", length.alias("length"), F.explode(F.array(length, length + 1)).alias("width"))
    members = members.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    members = members.withColumn("half", F.expr("if(by_end, right(word, width div 2), left(word, width div 2))"))
    rows = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.expr(f"{BLOCK_LETTERS} div greatest(width, 1)")))
    groups = members.groupBy(_KEYS).agg(F.count("*").alias("size"), F.max(F.col("length") == F.col("width")).alias("has_left"))
    groups = groups.where("has_left and size > 1").select(*_KEYS, F.ceil(F.col("size") / rows).alias("blocks"))
    members = members.join(groups, _KEYS).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    tile = lambda l, r: F.struct(F.xxhash64(*_KEYS, l, r).alias("tile"), (l == F.col("own")).alias("is_left"), (r == F.col("own")).alias("is_right"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_left = F.transform(every, lambda other: tile(F.col("own"), other))
    as_right = F.transform(F.filter(every, lambda other: other != F.col("own")), lambda other: tile(other, F.col("own")))
    as_left = F.when((F.col("length") == F.col("width")) | (F.col("blocks") == 1), as_left).otherwise(F.filter(as_left, lambda t: t.is_right))
    return members.select("word", "n", "width", "by_end", F.explode(F.concat(as_left, as_right)).alias("t")).select("t.*", "width", "by_end", "word", "n")


def _last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word``, ``root``: where the way from form to form ends. Each turn doubles the steps taken."""
    paths, turn = scratch.save(forms.toDF("word", "root"), "paths-0"), 0
    while True:
        further = paths.toDF("root", "further")
        paths = paths.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        turn += 1
        paths = scratch.save(paths, f"paths-{turn}")
        scratch.drop(f"paths-{turn - 1}")
        moved, paths = paths.where("moved"), paths.select("word", "root")
        if moved.isEmpty():
            return paths


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``counts`` has ``word`` and ``n``; counts of a repeated word are added up, null words are
    left out. Two words are near if one inserted, deleted or replaced code point parts them.
    ``form`` is the near word that occurs most often (of equals, the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``ratio`` is above 1.
    ``root`` is the last word on the way from form to form, or the word itself.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two words could be forms of each other")
    scratch = Scratch(counts.sparkSession)
    known = counts.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    known = scratch.save(known, "words")
    tiles = _placed(known).repartition("tile").sortWithinPartitions("tile", "width", "by_end")
    found = tiles.mapInArrow(_compare, "word string, n_near long, less long, near string")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words = known.join(found, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    words = scratch.save(words, "forms")
    roots = _last_forms(words.where("form is not null").select("word", "form"), scratch)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
