"""Sharding over fixed virtual slots, with a versioned map from slots to shards.

Rows are hashed by key into a few thousand slots that never change. Which shard holds a
slot is written in a small map. Rebalancing edits the map: it moves or swaps as few slots
as even sizes need, and all other rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerrank.llm.scratch import Scratch

SLOTS = 4096
ROW_BYTES = 8


def virtual_slot(key: str | Column, fallback: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a row by its key; rows without a key are spread by ``fallback``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(fallback)), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot. Every edit makes a new version."""

    shard_of: tuple[int, ...]
    shards: int
    version: int = 1

    @staticmethod
    def even(shards: int, slots: int = SLOTS) -> SlotMap:
        return SlotMap(tuple(slot % shards for slot in range(slots)), shards)

    def rebalanced(self, sizes: dict[int, int], shards: int | None = None) -> SlotMap:
        """The next version, with shard sizes as even as moving and swapping slots makes them.

        Each step evens out the fullest and the emptiest shard by the move or swap that
        comes closest to half their difference. ``sizes`` has at most one entry a slot.
        """
        shards = shards or self.shards
        shard_of = [s if s < shards else s % shards for s in self.shard_of]
        held: list[dict[int, int]] = [{} for _ in range(shards)]
        for slot, size in sizes.items():
            held[shard_of[slot]][slot] = size
        total = [sum(h.values()) for h in held]
        while True:
            full, low = total.index(max(total)), total.index(min(total))
            gap = total[full] - total[low]
            best, change = gap, None
            back = sorted([(0, None), *((size, slot) for slot, size in held[low].items())], key=lambda x: x[0])
            at = 0
            for size, slot in sorted((size, slot) for slot, size in held[full].items()):
                while at + 1 < len(back) and size - back[at + 1][0] >= gap / 2:
                    at += 1
                for other, other_slot in back[at : at + 2]:
                    if 0 < size - other and abs(gap - 2 * (size - other)) < best:
                        best, change = abs(gap - 2 * (size - other)), (slot, other_slot)
            if change is None:
                return SlotMap(tuple(shard_of), shards, self.version + 1)
            for slot, source, target in ((change[0], full, low), (change[1], low, full)):
                if slot is not None:
                    size = held[source].pop(slot)
                    held[target][slot] = size
                    shard_of[slot] = target
                    total[source] -= size
                    total[target] += size

    def column(self, slot: str) -> Column:
        return _looked_up(self.shard_of, slot).cast("int")

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write this version beside earlier ones; a version that exists is never changed."""
        path = f"{folder.rstrip('/')}/version={self.version}"
        rows = spark.range(len(self.shard_of)).select(F.col("id").cast("int").alias("slot"), self.column("id").alias("shard"))
        rows.withColumn("shards", F.lit(self.shards)).coalesce(1).write.parquet(path)
        return path

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder.rstrip('/')}/version={version}").orderBy("slot").collect()
        return SlotMap(tuple(r.shard for r in rows), rows[0].shards, version)


def _looked_up(values: Iterable[int], index: str) -> Column:
    """The value at a position of a list with one entry a slot."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ","), F.col(index).cast("int") + 1).cast("long")


def shard_rows(
    docs: DataFrame, shards: int, map_folder: str | None = None, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal size in bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and eight for the row),
    ``text_crc32``, ``virtual_slot``, ``shard``, ``place`` (the row's number in its shard,
    gapless from 0) and ``map_version``. A null text counts as empty. Rows that repeat an
    id share its slot; rows with a null id are spread by their text. Both versions of the
    map, before and after rebalancing, are stored in ``map_folder`` (by default in the
    shared checkpoint folder).
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = scratch.save(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(F.col(id_col), text, slots).alias("virtual_slot"),
        ),
        "rows",
    )
    per_slot = {r.virtual_slot: r for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    start = SlotMap.even(shards, slots)
    placed = start.rebalanced({slot: r["size"] for slot, r in per_slot.items()})
    folder = map_folder or f"{scratch.root}/slot-map"
    for version in (start, placed):
        version.save(spark, folder)
    before, filled = [], [0] * shards
    for slot, shard in enumerate(placed.shard_of):
        before.append(filled[shard])
        filled[shard] += per_slot[slot].n if slot in per_slot else 0
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.select(
        "*",
        placed.column("virtual_slot").alias("shard"),
        (_looked_up(before, "virtual_slot") + in_slot).alias("place"),
        F.lit(placed.version).alias("map_version"),
    )
