"""Blending the two affinities, ranking per client and cutting the lists.

Ranks are ``row_number`` over ``(blended_score desc, item_id asc)`` within a
client: equal scores fall back to item id in byte order, never to revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.functions.columns import weighted_blend
from offerrank.functions.ordering import dealt_by_client

#: Blocks of a promotion's items, from the first ``k`` on, at whose ends equally liked categories can be cut.
BLOCKS = 8


def rank_order():
    """Best score first; equal doubles by item id ascending (byte order)."""
    return (F.col("blended_score").desc(), F.col("item_id").asc())


def rank_within_client(df: DataFrame, limit: int | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` (1..n per client); keep ``rank <= limit`` when given.

    With a limit the planner inserts a per-partition group limit before the
    shuffle, so a client with many candidates sends at most ``limit`` rows per
    map task.
    """
    w = Window.partitionBy(*keys, "client_id").orderBy(*rank_order())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= limit) if limit is not None else ranked


def blend(df: DataFrame, item_weight: float, category_weight: float) -> DataFrame:
    return df.withColumn(
        "blended_score", weighted_blend("affinity_item", "affinity_category", item_weight, category_weight)
    )


def merge_signals(item_aff: DataFrame, category_aff: DataFrame) -> DataFrame:
    """Both affinities of each ``(client_id, item_id)`` that has one.

    Output: ``client_id, item_id, affinity_item, affinity_category,
    revenue_item, revenue_category``; a side absent for a pair is null. Each side holds a pair
    once. Rows meet by client rather than by pair, so that ranking them needs no second shuffle.
    """
    i = item_aff.select(
        "client_id", "item_id", F.col("affinity").alias("affinity_item"), F.col("revenue").alias("revenue_item")
    )
    c = category_aff.select(
        "client_id",
        "item_id",
        F.col("affinity").alias("affinity_category"),
        F.col("revenue").alias("revenue_category"),
    )
    signals = ["affinity_item", "affinity_category", "revenue_item", "revenue_category"]
    both = dealt_by_client(i.unionByName(c, allowMissingColumns=True))
    return both.groupBy("client_id", "item_id").agg(*[F.max(s).alias(s) for s in signals])


def blended_ranking(
    item_aff: DataFrame, category_aff: DataFrame, item_weight: float, category_weight: float
) -> DataFrame:
    """Every candidate pair with both affinities, the blended score and its rank."""
    merged = blend(merge_signals(item_aff, category_aff), item_weight, category_weight)
    return rank_within_client(merged)


def _leading_items(
    client_category_aff: DataFrame, promoted_categories: DataFrame, k: int, category_weights: Sequence[float], keys: tuple[str, ...]
) -> DataFrame:
    """Each client's best ``k`` items by category affinity alone, and few others.

    Whole categories drop out once better ones hold ``k`` items. Categories that a client likes
    equally are ranked by item id, so all of them are read up to one common id. These ids end
    blocks of the promotion, each twice as long as the one before, and the first block that
    gives ``k`` items is taken. A client thus gets some ``3 * k`` items at most, whatever the
    number and size of its categories.
    """
    first_k = (
        promoted_categories.where(F.col("category").isNotNull())
        .select(*keys, "item_id", "category")
        .withColumn("_pos", F.row_number().over(Window.partitionBy(*keys, "category").orderBy("item_id")))
        .where(F.col("_pos") <= k)
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("item_id"))
    upto = [F.count(F.when(F.col("_place") <= k * 2**block, 1)).alias(f"_upto_{block}") for block in range(BLOCKS)]
    sizes = first_k.withColumn("_place", place).groupBy(*keys, "category").agg(*upto, F.count("*").alias("_size"))
    # One row per category of a promotion, and its first ``k`` items in order: neither grows with the clients.
    leading = first_k.groupBy(*keys, "category").agg(F.sort_array(F.collect_list("item_id")).alias("_items"))
    held = client_category_aff.join(F.broadcast(sizes), [*keys, "category"])
    taken = []
    for sign in sorted({(w > 0) - (w < 0) for w in category_weights}):
        # Counts order a client's categories as their affinities do; without a weight all are equal.
        standing, take = f"_standing_{len(taken)}", f"_take_{len(taken)}"
        held = held.withColumn(standing, F.col("line_count") * F.lit(-sign))
        better = Window.partitionBy(*keys, "client_id").orderBy(standing).rangeBetween(Window.unboundedPreceding, -1)
        equal = Window.partitionBy(*keys, "client_id", standing)
        ahead = F.coalesce(F.sum("_size").over(better), F.lit(0))
        enough = [F.when(ahead + F.sum(f"_upto_{block}").over(equal) >= k, F.col(f"_upto_{block}")) for block in range(BLOCKS)]
        held = held.withColumn(take, F.when(ahead < k, F.coalesce(*enough, "_size")).otherwise(0))
        taken.append(F.col(take))
    wanted = held.select(*keys, "client_id", "category", "affinity", F.array_max(F.array(*taken)).alias("_take")).where("_take > 0")
    items = F.explode(F.slice("_items", F.lit(1), F.col("_take").cast("int"))).alias("item_id")
    return wanted.join(F.broadcast(leading), [*keys, "category"]).select(*keys, "client_id", items, "affinity")


def top_candidates(
    item_aff: DataFrame,
    client_category_aff: DataFrame,
    promoted_categories: DataFrame,
    k: int,
    keys: tuple[str, ...] = (),
    category_weights: Sequence[float] = (1.0,),
) -> DataFrame:
    """The candidate pairs that can reach a client's top ``k``, with both affinities.

    Exact shortcut for the category fan-out. An item that the client did not buy scores
    ``w_c * affinity`` of its category; one that it bought scores that or more. So an unbought
    item outside the best ``k`` by category affinity and item id has ``k`` items ahead of it and
    cannot make the list. Candidates are therefore the bought items plus those best ``k``, which
    bounds the rows of a client by ``k`` and its purchases instead of by the size of the
    promotion. This holds for any weighting whose category weight has the sign of one of
    ``category_weights``. ``keys`` (e.g. company and promotion group) keep several promotions
    apart in one pass.
    """
    keys = tuple(keys)
    promo = promoted_categories.select(*keys, "item_id", "category")
    liked = client_category_aff.select(*keys, "client_id", "category", F.col("affinity").alias("affinity_category"))
    bought = item_aff.select(*keys, "client_id", "item_id", F.col("affinity").alias("affinity_item"))
    # Both affinities lie dealt out by client. Everything below keeps them so: the promotion comes to
    # them, and a client's rows meet in windows, so no candidate is ever shuffled.
    bought = bought.join(F.broadcast(promo), [*keys, "item_id"], "left").unionByName(liked, allowMissingColumns=True)
    of_category = F.max("affinity_category").over(Window.partitionBy(*keys, "client_id", "category"))
    bought = bought.withColumn("affinity_category", of_category).where(F.col("affinity_item").isNotNull()).drop("category")
    leading = _leading_items(client_category_aff, promoted_categories, k, category_weights, keys)
    candidates = bought.unionByName(leading.withColumnRenamed("affinity", "affinity_category"), allowMissingColumns=True)
    return candidates.groupBy(*keys, "client_id", "item_id").agg(
        F.max("affinity_item").alias("affinity_item"), F.max("affinity_category").alias("affinity_category")
    )


def top_k_ranking(
    item_aff: DataFrame,
    client_category_aff: DataFrame,
    promoted_categories: DataFrame,
    k: int,
    item_weight: float,
    category_weight: float,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of the blended ranking with ``rank <= k``, without the full fan-out."""
    cands = top_candidates(item_aff, client_category_aff, promoted_categories, k, keys, (category_weight,))
    return rank_within_client(blend(cands, item_weight, category_weight), k, keys)


def campaign_layout(ranked: DataFrame, campaign_id: str) -> DataFrame:
    """The seven campaign-table columns; ``score`` is the rank as a double (1.0 best)."""
    return ranked.select(
        F.col("client_id"),
        F.col("item_id").alias("product_id"),
        F.lit(campaign_id).cast("string").alias("campaign_id"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
        F.col("rank").cast("double").alias("score"),
        F.lit(0).cast("int").alias("sent"),
        F.lit(None).cast("string").alias("unit"),
    )


def presentation_keys() -> list:
    """Score, item revenue, category revenue descending, then item and client; nulls last.

    ``(client_id, item_id)`` is unique, so this is a total order. Revenue only
    orders the presentation; it never changes a rank.
    """
    return [
        F.col("blended_score").desc_nulls_last(),
        F.col("revenue_item").desc_nulls_last(),
        F.col("revenue_category").desc_nulls_last(),
        F.col("item_id").asc_nulls_last(),
        F.col("client_id").asc_nulls_last(),
    ]
