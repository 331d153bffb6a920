"""Campaign lists for every promotion group of every company, in one plan.

Rather than looping over promotions on the driver (one job per promotion,
growing with the data), the promotion becomes part of every key: affinities
are scaled per ``(company, group_id, client_id)``, candidates are pruned per
``(company, group_id, category)`` and ranks are taken per
``(company, group_id, client_id)``. The client-item totals of the audience do
not depend on the promotion, so they are computed once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.ordering import dealt_by_client
from offerrank.operators import affinity, history, ranking
from offerrank.operators.promotion import catalogue_categories
from offerrank.settings import DEFAULT_PARAMS, CampaignParams

PROMOTION_KEYS = ("company", "group_id")


def all_promotions_recommendations(
    lines: DataFrame,
    inventory_items: DataFrame,
    item_group_members: DataFrame,
    audience: DataFrame,
    params: CampaignParams = DEFAULT_PARAMS,
) -> DataFrame:
    """``(company, group_id, client_id, product_id, score)`` for every promotion; score is the rank."""
    p, keys = params, PROMOTION_KEYS
    base = history.audience_item_totals(lines, audience, p.start, p.end).where(F.col("item_id").isNotNull())
    catalogue = catalogue_categories(inventory_items)
    members = item_group_members.select(*keys, "item_id").distinct()
    promo_categories = members.join(catalogue, "item_id", "left")

    # Totals are dealt out by client before each promotion gets its own copy of them.
    item_rows = dealt_by_client(base.select("client_id", "item_id", "revenue", "line_count")).join(F.broadcast(members), "item_id")
    item_aff = affinity.item_affinity(item_rows, keys)
    category_totals = dealt_by_client(history.client_category_totals(base, catalogue))
    cca = affinity.client_category_affinity(category_totals, promo_categories, keys)

    ranked = ranking.top_k_ranking(item_aff, cca, promo_categories, p.k, p.item_weight, p.category_weight, keys)
    return ranked.select(
        *keys,
        "client_id",
        F.col("item_id").alias("product_id"),
        F.col("rank").cast("double").alias("score"),
    )


def all_promotions_summary(lists: DataFrame, item_group_members: DataFrame) -> DataFrame:
    """Per ``(company, group_id)``: promoted items, clients reached, rows and items used.

    ``lists`` is the output of :func:`all_promotions_recommendations`, where each listed client
    has one best item. So clients are counted by their first places, and one row per promoted
    item is all that is shuffled. A promotion whose items reach no client still appears, with
    zero counts.
    """
    keys = list(PROMOTION_KEYS)
    promoted = item_group_members.groupBy(*keys).agg(F.count_distinct("item_id").alias("promoted_items"))
    per_item = lists.groupBy(*keys, "product_id").agg(
        F.count(F.when(F.col("score") == 1, 1)).alias("first_places"), F.count("*").alias("rows")
    )
    reach = per_item.groupBy(*keys).agg(
        F.sum("first_places").alias("listed_clients"), F.sum("rows").alias("rows"), F.count("*").alias("products")
    )
    return promoted.join(reach, keys, "left").select(
        *keys,
        "promoted_items",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("listed_clients", "rows", "products")],
    )
