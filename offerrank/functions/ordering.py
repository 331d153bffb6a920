"""Where rows lie and in which order: dealing them out by client, and numbering them 1..n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def dealt_by_client(df: DataFrame) -> DataFrame:
    """The rows of each client in one partition, for steps that turn few totals into many candidates.

    There are twice as many partitions as after other shuffles, and AQE neither merges them by the
    size of the totals nor takes those of a join by client instead. So a task's memory stays
    bounded as candidates fan out. Rows that were dealt out before stay where they are.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "client_id")


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted (a distributed sort), each row
    gets its partition index and offset inside the partition, and the sorted
    result is checkpointed so both uses below see identical partitions. The
    per-partition row counts (one row per partition) are prefix-summed and
    broadcast back. ``order`` must be a total order for the positions to be
    deterministic.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT)).withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition of the sort, so its size is bounded.
    position = (F.col("_offset") + F.col("_idx") + 1).cast("long")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, position)
    return out.drop("_mid", "_part", "_idx", "_offset")
