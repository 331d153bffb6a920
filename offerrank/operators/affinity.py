"""Per-client affinities: counts scaled by the client's largest count.

Scaling is a per-client max-abs scale. On the campaign path a client's group
is bounded by the number of promoted items (or categories), so it runs as a
window partitioned by client. :func:`scale_by_group_max_abs` is the general
form for unbounded groups: a partial aggregate for the maxima joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.functions.columns import share_of_max
from offerrank.functions.ordering import dealt_by_client


def scale_by_group_max_abs(df: DataFrame, value: str, by: str, out: str) -> DataFrame:
    """``out = value / max(|value|)`` within each ``by`` group, as a double.

    A group whose largest absolute value is 0 keeps its values (divisor 1);
    null values stay null. The maxima are computed with a map-side partial
    aggregate, so one very large group costs no more than many small ones.
    """
    maxima = df.groupBy(by).agg(F.max(F.abs(F.col(value))).alias("_max_abs"))
    divisor = F.when(F.col("_max_abs") == 0, F.lit(1)).otherwise(F.col("_max_abs"))
    return df.join(maxima, by, "left").withColumn(out, share_of_max(value, divisor)).drop("_max_abs")


def _share_of_client_max(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    per_client = Window.partitionBy(*keys, "client_id")
    return dealt_by_client(df).withColumn("affinity", share_of_max("line_count", F.max("line_count").over(per_client)))


def item_affinity(item_hist: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the item history with ``line_count >= 1``, scaled by the client's largest count.

    ``line_count >= 1`` drops unsold items and zero counts, so every divisor
    is at least 1 and each client keeps a row with affinity exactly 1.0.
    ``keys`` (e.g. company and promotion group) scale each promotion apart.
    """
    cols = [*keys, "client_id", "item_id", "revenue", "line_count"]
    kept = item_hist.where(F.col("line_count") >= 1).select(*cols)
    return _share_of_client_max(kept, keys).select(*cols, "affinity")


def client_category_affinity(
    category_totals: DataFrame, promoted_categories: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Affinity of each client to each category that holds a promoted item.

    Categories without a promoted item are removed *before* the maximum is
    taken, so they never set it. With ``keys``, ``promoted_categories`` carries
    them and each promotion gets its own rows and maxima.
    """
    cats = promoted_categories.where(F.col("category").isNotNull()).select(*keys, "category").distinct()
    kept = category_totals.where(F.col("line_count") >= 1)
    kept = kept.join(cats, "category", "left_semi") if not keys else kept.join(cats, "category")
    cols = [*keys, "client_id", "category", "revenue", "line_count"]
    return _share_of_client_max(kept.select(*cols), keys).select(*cols, "affinity")


def category_affinity(
    client_category_aff: DataFrame, promoted_categories: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """The client-category affinity spread over every promoted item of the category."""
    promo = promoted_categories.where(F.col("category").isNotNull()).select(*keys, "item_id", "category")
    return client_category_aff.join(promo, [*keys, "category"]).select(
        *keys, "client_id", "item_id", "category", "revenue", "line_count", "affinity"
    )
