"""Properties over random small warehouses (rows made up by Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from . import fixture

ITEM_IDS = [i for i, _ in fixture.ITEMS] + ["it99", "IT11 "]
CLIENTS = ["c1", "c2", "c3", "c5", "c9"]

sale = st.tuples(
    st.sampled_from(CLIENTS),
    st.sampled_from(ITEM_IDS),
    st.one_of(st.none(), st.sampled_from(["i1", "i2", "i3"])),
    st.dates(dt.date(2023, 12, 30), dt.date(2025, 1, 2)).map(lambda d: d.isoformat()),
    st.integers(-5, 50),
    st.integers(-2, 5),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(sales=st.lists(sale, min_size=1, max_size=40), k=st.integers(1, 4))
def test_pruned_top_k_equals_cut_of_full_ranking(spark, sales, k):
    p = fixture.plan(spark, sales=sales)
    full = p.blended_ranking.where(F.col("rank") <= k).select("client_id", "item_id", "blended_score", "rank")
    pruned = p.top_ranking(k).select("client_id", "item_id", "blended_score", "rank")
    assert sorted(full.collect()) == sorted(pruned.collect())


@SETTINGS
@given(sales=st.lists(sale, min_size=1, max_size=40))
def test_ranks_are_gapless_and_each_signal_peaks_at_one(spark, sales):
    p = fixture.plan(spark, sales=sales)
    by_client = {}
    for r in p.blended_ranking.collect():
        by_client.setdefault(r.client_id, []).append(r.rank)
    for ranks in by_client.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    for df in (p.item_affinity, p.category_affinity):
        for r in df.groupBy("client_id").agg(F.max("affinity").alias("m")).collect():
            assert r.m == 1.0


@SETTINGS
@given(sales=st.lists(sale, min_size=1, max_size=30))
def test_result_ignores_input_order_and_partitioning(spark, sales):
    a = fixture.plan(spark, sales=sales).recommendations.collect()
    b = fixture.plan(spark, sales=list(reversed(sales))).recommendations
    lines, items, grp, mailing = fixture.tables(spark, sales=sales)
    from offerrank.operators.audience import distinct_audience
    from offerrank.plans.campaign import CampaignPlan

    c = CampaignPlan(lines.repartition(7), items, grp, distinct_audience(mailing), fixture.PARAMS).recommendations
    assert sorted(a) == sorted(b.collect()) == sorted(c.collect())
