"""How well lists of different weightings would have met later purchases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.functions.columns import in_window, weighted_blend


def split_totals(lines: DataFrame, audience: DataFrame, start: dt.date, cut: dt.date, end: dt.date) -> DataFrame:
    """Client-item totals of the window up to ``cut``, and whether the client bought the item after it.

    One pass over the lines gives both the history to learn from and the purchases to test with.
    """
    lines = lines.where(in_window("invoice_date", start, end))
    known = F.col("invoice_date") <= F.lit(cut)
    totals = lines.groupBy(F.col("invoice_account").alias("client_id"), "item_id").agg(
        F.sum(F.when(known, F.col("line_amount"))).alias("revenue"),
        F.count(F.when(known, F.col("invoice_id"))).alias("line_count"),
        F.sum(F.when(known, F.col("qty"))).alias("qty"),
        (F.count(F.when(~known, F.col("invoice_id"))) > 0).alias("bought_later"),
    )
    return totals.join(audience.select("client_id"), "client_id", "left_semi")


def weighting_backtest(candidates: DataFrame, bought: DataFrame, weights: Sequence[tuple[float, float]], k: int) -> DataFrame:
    """One row per weighting: its place in ``weights``, ``listed``, ``hits``, ``bought`` and the measures of them.

    ``candidates`` have both affinities and hold every pair that can reach a client's best
    ``k`` under any of the weightings (item and category); ``bought`` is a set of pairs. Each
    client's candidates are gathered once and ordered within its row for every weighting, so
    a task's memory doesn't grow with the number of weightings.
    """
    marks = bought.select("client_id", "item_id", F.lit(True).alias("hit")).repartition("client_id")
    pairs = (
        candidates.select("client_id", "item_id", "affinity_item", "affinity_category", F.lit(True).alias("candidate"))
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("client_id", "item_id")
        .agg(*[F.max(c).alias(c) for c in ("affinity_item", "affinity_category", "candidate", "hit")])
        .where("candidate")
    )
    row = F.struct("item_id", "affinity_item", "affinity_category", F.col("hit").isNotNull().alias("hit"))
    clients = pairs.groupBy("client_id").agg(F.collect_list(row).alias("rows"), F.count("hit").alias("hits"))

    def hit_ranks(weighting: tuple[float, float]) -> Column:
        """Places of the client's hits on its list: best score first, equal scores by item id."""
        score = lambda r: weighted_blend(r.affinity_item, r.affinity_category, *weighting)
        ordered = F.array_sort(F.transform("rows", lambda r: F.struct((-score(r)).alias("lowest"), r.item_id, r.hit.alias("hit"))))
        places = F.transform(F.slice(ordered, 1, k), lambda r, i: F.when(r.hit, i + 1))
        return F.array_compact(places)

    # Clients without a hit need no order.
    ranks = F.when(F.col("hits") > 0, F.array(*[hit_ranks(w) for w in weights]))
    lists = clients.select(F.least(F.size("rows"), F.lit(k)).alias("listed"), ranks.alias("ranks"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    figures = []
    for i in range(len(weights)):
        places = F.col("ranks")[i]
        hits = count(F.array_size(places))
        mean_rank = F.try_divide(F.sum(F.aggregate(places, F.lit(0).cast("long"), lambda total, rank: total + rank)), hits)
        figures.append(F.struct(count("listed").alias("listed"), hits.alias("hits"), mean_rank.alias("mean_rank")))
    total = bought.select(F.count("*")).scalar()
    found = lists.agg(F.array(*figures).alias("figures")).select(F.posexplode("figures").alias("weighting", "f")).select("weighting", "f.*")
    share = lambda whole: F.when(F.col(whole) > 0, F.col("hits") / F.col(whole))
    return found.withColumn("bought", total).select(
        "weighting", "listed", "hits", "bought", share("listed").alias("precision"), share("bought").alias("recall"), "mean_rank"
    )
