"""Comparisons and enrichments around the campaign lists and the sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators.affinity import scale_by_group_max_abs
from offerrank.schemas import INVOICE_LINES, column_names


def campaign_diff(published: DataFrame, previous_campaign_id: str, new: DataFrame) -> DataFrame:
    """Pairs added, removed or kept between a previous campaign and the new lists.

    A previous pair stored more than once takes its smallest score.
    """
    old = (
        published.where(F.col("campaign_id") == F.lit(previous_campaign_id))
        .groupBy("client_id", "product_id")
        .agg(F.min("score").alias("old_score"))
    )
    cur = new.select("client_id", "product_id", F.col("score").alias("new_score"))
    both = old.withColumn("_old", F.lit(True)).join(
        cur.withColumn("_new", F.lit(True)), ["client_id", "product_id"], "full"
    )
    status = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return both.select("client_id", "product_id", status.alias("status"), "old_score", "new_score")


def revenue_scaling(totals: DataFrame) -> DataFrame:
    """Client-item revenues divided by the client's largest absolute revenue (returns are negative)."""
    revenues = totals.select("invoice_account", "item_id", "revenue")
    scaled = scale_by_group_max_abs(revenues, "revenue", "invoice_account", "scaled")
    return scaled.select("invoice_account", "item_id", "revenue", "scaled")


def invoice_lines_categorised(lines: DataFrame, inventory_items: DataFrame, promoted: DataFrame) -> DataFrame:
    """Every line, unchanged, with its catalogue ``category`` and a ``promoted`` flag.

    Both lookups are joins on the exact item id against key-unique sides, so
    repeated promotion memberships never multiply lines.
    """
    cats = inventory_items.select("item_id", "category")
    promo = promoted.select("item_id").distinct().withColumn("_promoted", F.lit(True))
    return (
        lines.join(cats, "item_id", "left")
        .join(promo, "item_id", "left")
        .select(
            *column_names(INVOICE_LINES),
            "category",
            F.coalesce(F.col("_promoted"), F.lit(False)).alias("promoted"),
        )
    )


def campaign_rank_stability(published: DataFrame, previous_campaign_id: str, current_campaign_id: str) -> DataFrame:
    """Per client, how much its list changed between two published campaigns.

    ``kept`` pairs are in both lists, ``added`` only in the current one,
    ``removed`` only in the previous one; ``rank_shift`` sums ``|old - new|``
    over kept pairs (0 when none). A pair stored more than once in a campaign
    takes its smallest score, as in :func:`campaign_diff`.
    """

    def pairs(campaign_id: str, name: str) -> DataFrame:
        return (
            published.where(F.col("campaign_id") == F.lit(campaign_id))
            .groupBy("client_id", "product_id")
            .agg(F.min("score").alias(name))
        )

    both = pairs(previous_campaign_id, "old").join(
        pairs(current_campaign_id, "new"), ["client_id", "product_id"], "full"
    )
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.groupBy("client_id").agg(
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(F.col("old").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("new").isNull(), 1)).alias("removed"),
        F.coalesce(F.sum(F.when(kept, F.abs(F.col("old") - F.col("new")))), F.lit(0.0)).alias("rank_shift"),
    )
