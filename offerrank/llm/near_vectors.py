"""Near-duplicate embeddings by random hyperplanes, verified by exact cosine.

The signs of a vector's products with random hyperplanes are its bucket in a table. Similar
vectors share a bucket in some table: there are as many tables as it takes to miss a link at
the threshold with the chosen probability only. All vectors of a
bucket are compared exactly. Large buckets are cut into blocks, and pairs of blocks are
compared in separate tasks, which return counts and few links, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.components import connected_components, roots
from offerrank.llm.scratch import Scratch

MISS_PROBABILITY = 1e-5
BUCKET = 200
BLOCK = 1000
PACK = 20_000


def tables_for(vectors: int, similarity: float) -> tuple[int, int]:
    """Bits of a bucket, so that buckets keep their size as data grow, and the number of tables."""
    bits = max(6, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    same = (1 - math.acos(min(1.0, similarity)) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-min(same, 1 - 1e-12)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _codes(bits: int, tables: int, seed: int) -> Callable:
    """The bucket of each vector in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([seed, size]).standard_normal((size, bits * tables))
                signs = (_matrix(part.column("vector")) @ planes > 0).reshape(-1, tables, bits)
                codes = (signs << np.arange(bits)).sum(axis=2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int32()))], names=[*part.schema.names, "codes"])

    return run


def _linked(similarity: float) -> Callable:
    """Per tile, the links not found in an earlier table: their number for each vector, and
    the smallest vector it is connected with."""

    def run(data: pa.Table) -> pa.Table:
        data = data.sort_by([("tile", "ascending"), ("block", "ascending")])
        tile, table, block, node, copies = (data.column(c).to_numpy() for c in ("tile", "table", "block", "node", "copies"))
        within = data.column("within").to_numpy(zero_copy_only=False)
        rows, codes = _matrix(data.column("vector")), _matrix(data.column("codes"))
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        found = [(np.empty(0, np.int64),) * 3]
        edges = np.flatnonzero(np.diff(tile)) + 1
        for start, end in zip([0, *edges], [*edges, len(tile)], strict=True):
            border = end if within[start] else start + int(np.searchsorted(block[start:end], block[start], side="right"))
            other = start if within[start] else border
            a, b = np.nonzero(rows[start:border] @ rows[other:end].T >= similarity)
            a, b = a + start, b + other
            new = (a < b) & ~(codes[a, : table[start]] == codes[b, : table[start]]).any(axis=1)
            a, b = a[new], b[new]
            n = np.bincount(np.concatenate([a, b]) - start, copies[np.concatenate([b, a])], end - start).astype(np.int64)
            linked = np.flatnonzero(n)
            linked = linked[np.argsort(node[linked + start])]
            members, least = roots(node[a], node[b])
            found.append((members, least, n[linked]))
        return pa.table(dict(zip(("node", "root", "n"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def near_vector_groups(vectors: DataFrame, similarity: float = 0.95, seed: int = 7, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked if their cosine, in double precision, is at least ``similarity``.
    ``n_links`` counts the other vectors linked directly, copies included; ``component_id`` is
    the smallest id reachable over links. Vectors that are null, empty or zero, or hold a
    null or a value that is not finite, link with nothing, nor do rows with a null id or
    vectors of different length with each other.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors are one node that stands for all its copies.
    rows = rows.withColumn("key", F.when(usable, F.sha2(F.to_json(F.struct("vector")), 256)))
    nodes = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = scratch.save(nodes.withColumn("size", F.size("vector")), "nodes")
    bits, tables = tables_for(nodes.count(), similarity)
    kind = nodes.schema["vector"].dataType.simpleString()
    coded = nodes.select("node", "copies", "size", "vector").mapInArrow(_codes(bits, tables, seed), f"node long, copies long, size int, vector {kind}, codes array<int>")
    coded = scratch.save(coded, "codes")

    placed = coded.select("node", "size", F.posexplode("codes").alias("table", "code"))
    bucket = ["size", "table", "code"]
    crowded = placed.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tiles = placed.join(crowded, bucket).select("node", *bucket, block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    tile = F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other"))
    tiles = scratch.save(tiles.select("node", "table", "block", (F.col("block") == F.col("other")).alias("within"), tile.alias("tile")), "tiles")
    packs = max(1, tiles.count() // PACK)
    linked = tiles.join(coded, "node").groupBy("size", F.pmod("tile", F.lit(packs)).alias("pack")).applyInArrow(_linked(similarity), "node long, root long, n long")
    linked = scratch.save(linked, "links")

    components = connected_components(linked.select("node", "root"), scratch)
    counts = linked.groupBy("node").agg(F.sum("n").alias("others"))
    found = nodes.select("key", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return rows.join(found, "key", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
