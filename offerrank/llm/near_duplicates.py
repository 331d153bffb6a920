"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents with equal shingle sets are one class, and only one member of each class takes
part in the search. Signatures are cut into bands; classes that agree on a whole band are
candidates. A candidate pair's signatures are compared batch by batch, and the pair is
given up as soon as a similarity at or above the threshold has become improbable. What
survives is verified on the full shingle sets.

Large groups of near copies don't produce all their pairs, because only links between
different components matter. Each document is first verified with the smallest ids of its
buckets, which joins most copies. Where a bucket still holds several components, its members
are compared in tiles of bounded size. A tile looks for candidates, verifies them in place,
and returns only links that join components; a pair that shares several buckets is looked at
in the first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from offerrank.llm.components import connected_components
from offerrank.llm.marks import Marks
from offerrank.llm.scratch import Scratch
from offerrank.llm.words import LOWER_BLANK_SEPARATED, chunks, grams, mixed, words_of

BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS
BATCH = 16
MISS_PROBABILITY = 1e-5
#: Documents, and shingles, on each side of a tile, give or take one document.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 20
#: Candidates that a document is verified with at a time; those it joined meanwhile drop out.
STEP = 32


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a shorter text is one shingle."""
    words = words_of(texts, LOWER_BLANK_SEPARATED)
    shingles = grams(words.hashes, size)
    for first, count in zip(words.first.tolist(), words.counts.tolist(), strict=True):
        if count >= size:
            yield np.unique(shingles[first : first + count - size + 1])
        else:
            yield grams(words.hashes[first : first + count], count) if count else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set, as 32-bit numbers."""
    seeds = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
    factors, offsets = seeds[:HASHES] | np.uint32(1), seeds[HASHES:]
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        values = short[start : start + 2048] * factors
        values += offsets
        np.minimum(best, values.min(axis=0), out=best)
    return best


def least_agreement(threshold: float, miss: float) -> np.ndarray:
    """After each batch, the fewest equal hashes that leave a pair in the race.

    With a uniform prior, the similarity after ``m`` of ``n`` equal hashes follows a Beta
    distribution. A pair is given up once the probability that its similarity reaches the
    threshold is below ``miss``.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        above = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(above >= miss)))
    return np.array(least)


def agreement(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Equal hashes of each pair of signature rows; -1 for pairs given up on the way."""
    total = np.zeros(len(a), np.int32)
    left = np.arange(len(a))
    for i, enough in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        total[left] += (a[left, part] == b[left, part]).sum(axis=1, dtype=np.int32)
        total[left[total[left] < enough]] = -1
        left = left[total[left] >= 0]
    return total


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _sketches(size: int, id_col: str, text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                counts, keys, signatures = [], [], []
                for s in shingle_sets(part.column(text_col), size):
                    counts.append(len(s))
                    keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                    signatures.append(signature(s).tobytes() if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                    names=["doc", "n_shingles", "set_key", "signature"],
                )

    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bands = _rows(batch.column("signature")).reshape(-1, ROWS).astype(np.uint64)
            keys = grams(bands.ravel(), ROWS)[::ROWS].reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
            own = [pa.array(np.repeat(batch.column(c).to_numpy(), BANDS)) for c in ("doc", "n_shingles")]
            band = pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows))
            yield pa.RecordBatch.from_arrays([*own, band, pa.array(mixed(keys.ravel()).view(np.int64))], names=["doc", "n_shingles", "band", "bucket"])


def _full_sets(size: int, wanted: Marks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(pa.array(wanted.may_have(batch.column("doc").to_numpy())))):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
                found = pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.binary())], names=["doc", "shingles"])
                yield found.filter(pa.array([len(s) > 0 for s in sets], pa.bool_()))

    return run


def _agreement_column(least: np.ndarray) -> Callable:
    @arrow_udf(T.IntegerType())
    def equal_hashes(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(agreement(_rows(a), _rows(b), least))

    return equal_hashes


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from batches that are sorted by tile, however they cut it."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        edges = [0, *(np.flatnonzero(np.diff(table.column("tile").to_numpy())) + 1).tolist()]
        for start, end in zip(edges, edges[1:], strict=False):
            yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest:
        yield rest


class Tile:
    """The two sides of a tile, and which pairs across it are to be looked at here."""

    def __init__(self, table: pa.Table, signatures: np.ndarray | None, least: np.ndarray):
        column = lambda name: table.column(name).to_numpy(zero_copy_only=False)
        self.docs, self.components, self.outer = column("doc"), column("component"), column("outer")
        self.band, self.signatures, self.least = table.column("band")[0].as_py(), signatures, least
        self.left, self.right = np.flatnonzero(column("is_left")), np.flatnonzero(~column("is_left"))

    def candidates(self, x: int, components: np.ndarray) -> np.ndarray:
        """Right members in other components that may be similar to a left one, the likeliest first.

        Two members outside the largest component meet twice, once on each side; the smaller one looks.
        """
        others = self.right[(components[self.right] != components[x]) & ~(self.outer[self.right] & (self.docs[self.right] < self.docs[x]))]
        if self.signatures is None or not len(others):
            return others
        own = np.broadcast_to(self.signatures[x], (len(others), HASHES))
        equal = agreement(own, self.signatures[others], self.least)
        others, equal = others[equal >= 0], equal[equal >= 0]
        shared = (self.signatures[others] == self.signatures[x]).reshape(-1, BANDS, ROWS).all(axis=2)
        here = np.argmax(shared, axis=1) == self.band
        return others[here][np.argsort(-equal[here], kind="stable")]


def _open_members(least: np.ndarray) -> Callable:
    """Keep the members of each tile that have a candidate across it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            tile = Tile(table, _rows(table.column("signature")), least)
            has = np.zeros(len(tile.docs), bool)
            for x in tile.left:
                found = tile.candidates(x, tile.components)
                has[found] = True
                has[x] = len(found) > 0
            yield from table.filter(pa.array(has)).drop_columns("signature").combine_chunks().to_batches()

    return run


def _joining_links(similarity: float, least: np.ndarray) -> Callable:
    """Links of each tile that join components, verified on full sets."""

    def similar(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(o) for o in others])
        theirs = np.concatenate(others)
        equal = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(equal, np.cumsum(sizes) - sizes, dtype=np.int64)
        return common * 100 >= round(similarity * 100, 6) * (len(own) + sizes - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
            signatures = np.stack([signature(s) for s in sets]) if table.column("band")[0].as_py() >= 0 else None
            tile, links = Tile(table, signatures, least), []
            joined = tile.components.copy()
            for x in tile.left:
                waiting = tile.candidates(x, joined)
                while len(waiting):
                    now = waiting[:STEP]
                    for y in now[similar(sets[x], [sets[i] for i in now])]:
                        if joined[y] != joined[x]:
                            links.append((tile.docs[x], tile.docs[y]))
                            joined[joined == joined[y]] = joined[x]
                    waiting = waiting[STEP:]
                    waiting = waiting[joined[waiting] != joined[x]]
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def _tiles(buckets: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of buckets with several components, dealt into tiles of bounded size.

    The left side of a tile are members outside the bucket's largest component, the right
    side are any members. Large sides are cut into blocks, each with a tile for every block
    of the other side.
    """
    placed = buckets.join(joined.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    blocks = lambda n, shingles: F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES))
    n, shingles, main = F.sum("n"), F.sum("shingles"), F.max(F.struct("n", "shingles", "component"))
    groups = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).groupBy("bucket")
    groups = groups.agg(main["component"].alias("main"), blocks(n, shingles).alias("right_blocks"), blocks(n - main["n"], shingles - main["shingles"]).alias("left_blocks"))
    members = placed.join(groups.where("left_blocks > 0"), "bucket").withColumn("outer", F.col("component") != F.col("main"))
    return _sides(members.where("outer"), members, "bucket")


def _sides(left: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """A tile for each left block and right block of a group, with the members of both."""
    block = lambda count: F.pmod(F.xxhash64("doc"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = left.select("*", F.lit(True).alias("is_left"), block("left_blocks").alias("l"), every("right_blocks").alias("r"))
    right = right.select("*", F.lit(False).alias("is_left"), every("left_blocks").alias("l"), block("right_blocks").alias("r"))
    return left.unionByName(right).select(F.xxhash64(group, "l", "r").alias("tile"), "band", "doc", "component", "outer", "is_left")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Documents are linked if their sets of ``shingle_words``-word shingles have at least the
    given Jaccard similarity; ``component_id`` is the smallest id reachable over links.
    A text with fewer words is one shingle. Null, empty and blank texts link with nothing.
    A row with a null id links with nothing either, has a null component and is kept.
    Rows that repeat an id count as one document with several texts.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    least = least_agreement(similarity, MISS_PROBABILITY)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketches = scratch.save(
        texts.mapInArrow(_sketches(shingle_words, "doc", "text"), "doc long, n_shingles long, set_key binary, signature binary"), "sketches"
    )
    known = sketches.where("doc is not null and set_key is not null")
    classes = scratch.save(
        known.groupBy("set_key").agg(F.min(F.struct("doc", "signature", "n_shingles")).alias("least")).select("set_key", "least.*"), "classes"
    )
    keyed = classes.select("doc", "n_shingles", "signature").mapInArrow(_buckets, "doc long, n_shingles long, band int, bucket long")
    buckets = scratch.save(keyed, "buckets")

    def verified(sides: DataFrame, name: str) -> DataFrame:
        """Links between members of different components in the same tile, as few as join them."""
        wanted = Marks(sides.select("doc"))
        sets = texts.where("doc is not null").mapInArrow(_full_sets(shingle_words, wanted), "doc long, shingles binary")
        links = scratch.save(_by_tile(sides.join(sets, "doc")).mapInArrow(_joining_links(similarity, least), "a long, b long"), name)
        wanted.release()
        return links

    # First every document against the smallest ones of its buckets: those with the most equal hashes.
    pivots = buckets.groupBy("bucket").agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = buckets.join(pivots, "bucket").where("doc <> b").select(F.col("doc").alias("a"), "b").distinct()
    left = classes.select(F.col("doc").alias("a"), F.col("signature").alias("of_a"))
    right = classes.select(F.col("doc").alias("b"), F.col("signature").alias("of_b"))
    scored = pairs.join(left, "a").join(right, "b").select("a", "b", _agreement_column(least)("of_a", "of_b").alias("equal")).where("equal >= 0")
    best = scored.groupBy("a").agg(F.max(F.struct("equal", "b")).alias("first"), F.max_by("b", F.struct("equal", -F.col("b"))).alias("second"))
    best = best.select("a", F.explode(F.array_distinct(F.array("first.b", "second"))).alias("b"))
    pairs = scratch.save(best, "pairs")
    blocks = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("left_blocks"), F.lit(1).cast("long").alias("right_blocks"))
    whole = [F.lit(-1).alias("band"), F.col("doc").alias("component"), F.lit(False).alias("outer")]
    contacts = pairs.join(blocks, "b").select(F.col("a").alias("doc"), *blocks.columns)
    pivots = blocks.select(F.col("b").alias("doc"), *blocks.columns)
    sides = _sides(contacts.select("*", *whole), pivots.select("*", *whole), "b")
    links = verified(scratch.save(sides, "pair-tiles"), "links")
    joined = connected_components(links, scratch)

    # Then what is left in buckets that still hold several components.
    tiles = _by_tile(_tiles(buckets, joined).join(classes.select("doc", "signature"), "doc"))
    columns = "tile long, band int, doc long, component long, outer boolean, is_left boolean"
    tiles = tiles.select("tile", "band", "doc", "component", "outer", "is_left", "signature").mapInArrow(_open_members(least), columns)
    joined = connected_components(links.union(verified(scratch.save(tiles, "open-tiles"), "more-links")), scratch, "final")

    members = classes.select("set_key", F.col("doc").alias("least_doc")).join(joined.withColumnRenamed("node", "least_doc"), "least_doc", "left")
    members = members.select("set_key", F.coalesce("component", "least_doc").alias("component"))
    found = sketches.drop("signature").join(members, "set_key", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"),
    )
