"""Campaign lists that weigh each item's margin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators.ranking import campaign_layout, rank_within_client


def prices_on(item_prices: DataFrame, day: dt.date) -> DataFrame:
    """``item_id, price, margin`` by the latest price row of each item up to ``day``.

    The margin is the share of the price that is left after the unit cost; it is 0 where
    either is unknown or the price is 0.
    """
    latest = F.max_by(F.struct("price", "unit_cost"), "valid_from").alias("row")
    current = item_prices.where(F.col("valid_from") <= F.lit(day)).groupBy("item_id").agg(latest).select("item_id", "row.*")
    profit = (F.col("price") - F.col("unit_cost")).cast("double")
    margin = F.when(F.col("price") != 0, profit / F.col("price").cast("double"))
    return current.select("item_id", "price", F.coalesce(margin, F.lit(0.0)).alias("margin"))


def margin_lists(candidates: DataFrame, prices: DataFrame, k: int, campaign_id: str) -> DataFrame:
    """Each client's best ``k`` candidates by blended score times margin, with their price.

    Any candidate can lead by its margin, so all of them are ranked.
    """
    weighed = candidates.select("client_id", "item_id", "blended_score").join(prices, "item_id", "left")
    weighed = weighed.withColumn("blended_score", F.col("blended_score") * F.coalesce("margin", F.lit(0.0)))
    ranked = rank_within_client(weighed, k)
    columns = campaign_layout(ranked, campaign_id).columns
    priced = campaign_layout(ranked, campaign_id).drop("price").join(prices.select(F.col("item_id").alias("product_id"), "price"), "product_id", "left")
    return priced.select(columns)
