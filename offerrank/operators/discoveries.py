"""Promoted items a client has never bought, learned from clients with similar purchases.

The purchases of all clients are factorised (alternating least squares on implicit
feedback), so a large reseller costs no more than the items it bought, and no pairs of
items or clients are ever formed. Promoted items are few: their factors go to every task
in slices of bounded size, and each task scores its own clients against them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.functions.ordering import global_positions

#: Promoted items whose factors are sent to the tasks at a time.
SLICE = 200_000
#: Scores that a task holds at once.
SCORES = 1 << 22


def purchase_counts(lines: DataFrame) -> DataFrame:
    """``client_id, item_id, n`` over the invoiced lines of an item; ids as stored."""
    invoiced = lines.where("invoice_id is not null and item_id is not null")
    return invoiced.groupBy(F.col("invoice_account").alias("client_id"), "item_id").agg(F.count("*").alias("n"))


def _best(factors: np.ndarray, items: list[str], ids: np.ndarray, k: int):
    """For each client, the ``k`` best items that it has not bought; equal scores at the end all stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(items, pa.string())
        step = max(1, SCORES // max(1, len(items)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                clients = np.array(part.column("features").to_pylist(), np.float64)
                scores = clients @ factors.T
                for row, bought in enumerate(part.column("bought").to_pylist()):
                    scores[row, np.searchsorted(ids, bought)] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if k < len(items) else np.full(len(scores), -np.inf)
                row, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [part.column("client_id").take(pa.array(row)), names.take(pa.array(item)), pa.array(scores[row, item])],
                    names=["client_id", "item_id", "affinity"],
                )

    return run


def discoveries(
    purchases: DataFrame, promoted: DataFrame, audience: DataFrame, k: int = 96, rank: int = 24, iterations: int = 8, seed: int = 7
) -> DataFrame:
    """``client_id, rank, item_id, affinity``: each client's best ``k`` promoted items that it never bought.

    ``purchases`` comes from :func:`purchase_counts` and covers all clients. Only audience
    clients and promoted items that occur in it are considered. ``rank`` orders by affinity,
    equal ones by item id. A client with fewer candidates than ``k`` gets all of them.
    """
    purchases = purchases.checkpoint()
    clients = global_positions(purchases.select("client_id").distinct(), [F.col("client_id")], "client").checkpoint()
    items = global_positions(purchases.select("item_id").distinct(), [F.col("item_id")], "item").checkpoint()
    numbered = purchases.join(clients, "client_id").join(items, "item_id")
    ratings = numbered.select(F.col("client").cast("int"), F.col("item").cast("int"), F.log1p("n").cast("float").alias("n")).checkpoint()
    wanted = items.join(promoted.select("item_id").distinct(), "item_id").withColumn("item", F.col("item").cast("int")).checkpoint()
    found = purchases.sparkSession.createDataFrame([], "client_id string, item_id string, affinity double")
    if not wanted.isEmpty():
        als = ALS(rank=rank, maxIter=iterations, regParam=0.1, implicitPrefs=True, alpha=5.0, userCol="client", itemCol="item", ratingCol="n", seed=seed)
        model = als.fit(ratings)
        own = ratings.join(wanted.select("item"), "item").groupBy("client").agg(F.sort_array(F.collect_list("item")).alias("bought"))
        asked = clients.join(audience.select("client_id").distinct(), "client_id").withColumn("client", F.col("client").cast("int"))
        asked = asked.join(model.userFactors.withColumnRenamed("id", "client"), "client").join(own, "client", "left")
        asked = asked.select("client_id", "features", F.coalesce("bought", F.array().cast("array<int>")).alias("bought")).checkpoint()
        known = wanted.join(model.itemFactors.withColumnRenamed("id", "item"), "item")
        slices = -(-wanted.count() // SLICE)
        for i in range(slices):
            part = known.where(F.pmod("item", F.lit(slices)) == i).orderBy("item").collect()
            ids = np.array([r.item for r in part])
            here = asked.withColumn("bought", F.filter("bought", lambda item: F.pmod(item, F.lit(slices)) == i))
            best = here.mapInArrow(_best(np.array([r.features for r in part], np.float64), [r.item_id for r in part], ids, k), found.schema)
            found = found.unionByName(best)
    order = Window.partitionBy("client_id").orderBy(F.col("affinity").desc(), "item_id")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select("client_id", "rank", "item_id", "affinity")
