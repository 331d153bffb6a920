"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Each group of rows (a source, say) is a tree whose leaves are the rows in order of their
ids; every three neighbours are hashed into their parent. The roots of the groups are the
leaves of one more tree, whose root stands for the whole dataset.

Trees are stored in blocks, aligned subtrees of ``3 ** HEIGHT`` leaves. A task builds a
block, the roots of a tier's blocks are the leaves of the next tier, and a tier has
``3 ** HEIGHT`` times fewer of them. Inside a block the nodes are in van Emde Boas order: the
upper half of the levels first, then each subtree below it, all laid out alike. Any path
from a leaf to the root so stays within few neighbourhoods, whatever the size of a cache
line, and a node's address follows from its level and index alone.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from offerrank.llm.scratch import Scratch

FANOUT = 3
HEIGHT = 6
#: Leaves of a block.
WIDTH = FANOUT**HEIGHT
_DIGEST = 32
_STEPS = T.ArrayType(T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])))


def slots(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of a level's nodes in the van Emde Boas order of a tree with ``levels`` levels."""
    if levels == 1:
        return index
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    each = FANOUT ** (depth - top)
    return slots(top) + index // each * slots(levels - top) + address(levels - top, depth - top, index % each)


def shape(total: int, block: int) -> tuple[int, int]:
    """Levels and leaves of a block in a tier of ``total`` leaves. Only a lone block can have fewer levels."""
    levels = HEIGHT + 1
    if total <= WIDTH:
        levels = 1 + next(h for h in range(levels) if FANOUT**h >= total)
    return levels, min(WIDTH, total - block * WIDTH)


def build_block(leaves: list[bytes], levels: int) -> bytes:
    """All nodes above and with these leaves; missing ones are zero bytes."""
    nodes = np.zeros((slots(levels), _DIGEST), np.uint8)
    for depth in range(levels - 1, -1, -1):
        nodes[address(levels, depth, np.arange(len(leaves)))] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, _DIGEST)
        names = [leaf.hex().encode() for leaf in leaves]
        leaves = [hashlib.sha256(b"".join(names[i : i + FANOUT])).digest() for i in range(0, len(names), FANOUT)]
    return nodes.tobytes()


def steps_up(stored: bytes, levels: int, count: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, its siblings before and after it on every level up to the block's root."""
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, _DIGEST)
    paths: list[list[tuple[str, str]]] = [[] for _ in range(count)]
    for depth in range(levels - 1, 0, -1):
        below = FANOUT ** (levels - 1 - depth)
        row = nodes[address(levels, depth, np.arange(-(-count // below)))].tobytes().hex()
        size = 2 * _DIGEST
        steps = []
        for at in range(0, len(row), size):
            start = at - at % (FANOUT * size)
            steps.append((row[start:at], row[at + size : start + FANOUT * size]))
        for leaf, path in enumerate(paths):
            path.append(steps[leaf // below])
    return paths


@arrow_udf(T.BinaryType())
def _built(leaves: pa.Array, total: pa.Array, block: pa.Array) -> pa.Array:
    rows = zip(leaves.to_pylist(), total.to_pylist(), block.to_pylist(), strict=True)
    return pa.array([build_block(own, shape(n, b)[0]) for own, n, b in rows], pa.binary())


@arrow_udf(_STEPS)
def _steps(stored: pa.Array, total: pa.Array, block: pa.Array) -> pa.Array:
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    rows = zip(stored.to_pylist(), total.to_pylist(), block.to_pylist(), strict=True)
    return pa.array(
        [[[{"before": x, "after": y} for x, y in path] for path in steps_up(s, *shape(n, b))] for s, n, b in rows], pa.list_(pa.list_(step))
    )


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    value = lambda c: F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string"))
    return F.sha2(F.concat(*(F.coalesce(value(c), F.lit("-")) for c in columns)).cast("binary"), 256)


def _name(column: str) -> Column:
    """A key without nulls that sorts as the value does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _ranked(nodes: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0, and add how many it has.

    One distributed sort, whatever the size of a tree: each partition numbers its own rows,
    and the few counts per tree and partition are summed up.
    """
    rows = nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id())
    rows = scratch.save(rows, name).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("n").over(of_tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(of_tree).alias("total"))
    return rows.join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tiers(nodes: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """Blocks ``tree, total, block, stored`` of all trees, from the leaves up."""
    tiers = []
    while True:
        block = F.floor(F.col("rank") / WIDTH).alias("block")
        grouped = nodes.groupBy("tree", "total", block).agg(F.array_sort(F.collect_list(F.struct("rank", "node"))).alias("own"))
        tiers.append(scratch.save(grouped.select("tree", "total", "block", _built("own.node", "total", "block").alias("stored")), f"{name}-{len(tiers)}"))
        nodes = tiers[-1].where(F.col("total") > WIDTH).select("tree", F.ceil(F.col("total") / WIDTH).alias("total"), F.col("block").alias("rank"), _root())
        if nodes.isEmpty():
            return tiers


def _root() -> Column:
    return F.substring("stored", 1, _DIGEST).alias("node")


def _with_steps(tiers: list[DataFrame]) -> DataFrame:
    """Blocks of the lowest tier with ``steps`` (one list per leaf) and ``above`` (from the block's root on)."""
    blocks = tiers[0].select("tree", "block", _steps("stored", "total", "block").alias("steps"))
    if not tiers[1:]:
        return blocks.withColumn("above", F.array().cast(_STEPS.elementType))
    upper = _with_steps(tiers[1:]).select("tree", F.col("block").alias("b"), "above", F.posexplode("steps").alias("place", "own"))
    upper = upper.select("tree", (F.col("b") * WIDTH + F.col("place")).alias("block"), F.concat("own", "above").alias("above"))
    return blocks.join(upper, ["tree", "block"], "left").withColumn("above", F.coalesce("above", F.array().cast(_STEPS.elementType)))


@dataclass(frozen=True)
class Manifest:
    """``places``: where each row is; ``tiers``: the groups' blocks; ``top``: those of the tree over the groups."""

    columns: list[str]
    id_col: str
    places: DataFrame
    tiers: list[DataFrame]
    top: list[DataFrame]
    subroots: DataFrame
    root: str | None
    scratch: Scratch

    def check(self, docs: DataFrame) -> DataFrame:
        """Recompute the root from each row as it is now and the stored siblings.

        Returns for each row of ``docs``: the id, ``leaf`` and ``subroot`` as stored,
        ``proof`` (the siblings before and after the row's node, level by level) and
        ``folded_root``, which equals ``root`` if the row is as it was. Rows whose id the
        manifest doesn't know have nulls there. An id that repeats is looked up at its first place.
        """
        now = docs.select(F.col(self.id_col).alias("id"), _name(self.id_col).alias("key"), row_digest(self.columns).alias("now"))
        first = self.places.groupBy("key").agg(F.min(F.struct("tree", "rank", "node")).alias("p")).select("key", "p.*")
        rows = self.scratch.save(now.join(first, "key", "left").drop("key"), f"asked-{uuid.uuid4().hex}")
        asked = rows.where("tree is not null").groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("block"))
        asked = asked.agg(F.collect_list(F.struct("id", "rank", "node", "now")).alias("asked"))
        found = asked.join(_with_steps(self.tiers), ["tree", "block"]).join(self.subroots, "tree")
        picked = F.transform("asked", lambda a: F.struct(a.id.alias("id"), a.node.alias("node"), a.now.alias("now"), F.get("steps", (a.rank % WIDTH).cast("int")).alias("own")))
        found = found.select("subroot", "over", "above", F.explode(picked).alias("a"))
        found = found.select("a.id", F.lower(F.hex("a.node")).alias("leaf"), "subroot", F.concat("a.own", "above", "over").alias("proof"), "a.now")
        folded = F.aggregate("proof", F.col("now"), lambda node, s: F.sha2(F.concat(s.before, node, s.after).cast("binary"), 256))
        found = found.select("id", "leaf", "subroot", "proof", folded.alias("folded_root"))
        unknown = rows.where("tree is null").select("id")
        return found.unionByName(unknown, allowMissingColumns=True).withColumnRenamed("id", self.id_col)


def merkle_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """Build the manifest of a table over the given columns, which are hashed in this order.

    Groups are in the byte order of their names, rows in the order of their ids, null first;
    rows with the same id are in the order of their digests. An empty table has no root.
    """
    scratch = Scratch(docs.sparkSession)
    leaves = docs.select(_name(group_col).alias("tree"), F.col(id_col).alias("id"), _name(id_col).alias("key"), F.unhex(row_digest(columns)).alias("node"))
    places = _ranked(scratch.save(leaves, "leaves"), ["id", "node"], scratch, "sorted").select("tree", "total", "rank", "key", "node")
    tiers = _tiers(places, scratch, "blocks")
    whole = [t.where(F.col("total") <= WIDTH).select(F.col("tree").alias("id"), _root()) for t in tiers]
    subroots = whole[0]
    for more in whole[1:]:
        subroots = subroots.unionByName(more)
    ranked = scratch.save(_ranked(subroots.withColumn("tree", F.lit("")), ["id"], scratch, "groups"), "ranked-groups")
    top = _tiers(ranked, scratch, "top")
    over = _with_steps(top).select("above", "block", F.posexplode("steps").alias("place", "own"))
    over = over.select((F.col("block") * WIDTH + F.col("place")).alias("rank"), F.concat("own", "above").alias("over"))
    subroots = ranked.join(over, "rank").select(F.col("id").alias("tree"), F.lower(F.hex("node")).alias("subroot"), "over")
    root = top[-1].select(F.lower(F.hex(_root())).alias("root")).first()
    return Manifest(columns, id_col, places, tiers, top, scratch.save(subroots, "subroots"), root and root.root, scratch)
