"""The candidates of a client's list: few rows, and none missing that the full ranking would list."""

import random

import pytest
from pyspark.sql import functions as F

from offerrank.operators import affinity, ranking

K = 5
AFFINITY = "client_id string, category string, revenue decimal(28,2), line_count long"


@pytest.fixture(scope="module")
def signals(spark):
    """Made-up counts with many ties: 12 clients, 20 categories of 1 to 30 promoted items."""
    rng = random.Random(7)
    items = [(f"it{n:04d}", f"s{rng.randrange(20):02d}") for n in range(300)]
    rng.shuffle(items)
    liked = [(f"c{c}", f"s{s:02d}", None, rng.choice([1, 1, 1, 2, 3])) for c in range(12) for s in range(20) if rng.random() < 0.8]
    counts = {(c, s): n for c, s, _, n in liked}
    bought = [(f"c{c}", i, None, rng.randint(1, 3)) for c in range(12) for i, s in items if (f"c{c}", s) in counts and rng.random() < 0.03]
    promoted = spark.createDataFrame(items, "item_id string, category string")
    item_aff = affinity.item_affinity(spark.createDataFrame(bought, AFFINITY.replace("category", "item_id")))
    return item_aff, affinity.client_category_affinity(spark.createDataFrame(liked, AFFINITY), promoted), promoted


@pytest.mark.parametrize("weights", [(0.7, 0.3), (1.0, 0.0), (0.0, 1.0), (0.5, -0.5)])
def test_lists_equal_the_full_ranking(signals, weights):
    item_aff, category_aff, promoted = signals
    full = ranking.blended_ranking(item_aff, affinity.category_affinity(category_aff, promoted), *weights).where(F.col("rank") <= K)
    columns = ["client_id", "item_id", "affinity_item", "affinity_category", "blended_score", "rank"]
    found = ranking.top_k_ranking(item_aff, category_aff, promoted, K, *weights)
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, full.select(columns).collect()))


@pytest.mark.parametrize("category_weights", [(0.3,), (0.0,)])
def test_candidates_do_not_grow_with_the_categories(signals, category_weights):
    item_aff, category_aff, promoted = signals
    found = ranking.top_candidates(item_aff, category_aff, promoted, K, category_weights=category_weights)
    unbought = found.where("affinity_item is null").groupBy("client_id").count()
    assert unbought.agg(F.max("count")).first()[0] <= 4 * K


def test_full_ranking_moves_candidates_by_client_only(signals):
    """Their number is clients times promoted items, so a second shuffle by pair would cost as much again."""
    item_aff, category_aff, promoted = signals
    ranked = ranking.blended_ranking(item_aff, affinity.category_affinity(category_aff, promoted), 0.7, 0.3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(client_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(client_id" in line and "item_id" in line]
