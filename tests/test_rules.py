"""Campaign rules on the hand-made warehouse: ties, nulls, bounds, scaling, cuts."""

import pytest

from offerrank.operators import affinity, audience
from offerrank.schemas import CAMPAIGN
from offerrank.settings import CampaignParams

from . import fixture

EXPECTED_RANKING = {
    ("c1", "it11"): (1.0, 1.0, 1.0, 1),
    ("c1", "it21"): (0.5, 0.25, 0.425, 2),
    ("c1", "it31"): (0.5, None, 0.35, 3),
    ("c1", "it12"): (None, 1.0, 0.3, 4),
    ("c2", "it11"): (None, 1.0, 0.3, 1),
    ("c2", "it12"): (None, 1.0, 0.3, 2),
    ("c2", "it21"): (None, 1.0, 0.3, 3),
}


def _ranking(df):
    return {
        (r.client_id, r.item_id): (r.affinity_item, r.affinity_category, round(r.blended_score, 12), r.rank)
        for r in df.collect()
    }


def test_history_row_counts(spark):
    p = fixture.plan(spark)
    assert p.item_history.count() == 7
    assert p.item_history.where("line_count >= 1").count() == 3
    assert p.category_history.count() == 11
    assert p.category_history.where("line_count >= 1").count() == 6


def test_blended_ranking(spark):
    assert _ranking(fixture.plan(spark).blended_ranking) == EXPECTED_RANKING


def test_top_k_is_the_cut_ranking(spark):
    got = {(r.client_id, r.item_id): r.rank for r in fixture.plan(spark).top_ranking(2).collect()}
    assert got == {("c1", "it11"): 1, ("c1", "it21"): 2, ("c2", "it11"): 1, ("c2", "it12"): 2}


def test_recommendations_layout(spark):
    df = fixture.plan(spark).recommendations
    assert df.schema == CAMPAIGN or [f.dataType for f in df.schema.fields] == [f.dataType for f in CAMPAIGN.fields]
    rows = df.collect()
    assert {r.client_id for r in rows} == {"c1", "c2"}
    assert all(r.price is None and r.unit is None and r.sent == 0 and r.campaign_id == "TESTLIST" for r in rows)


def test_repeated_membership_changes_nothing(spark):
    groups = fixture.GROUPS + [("co1", "PROMO", "it11"), ("co1", "PROMO", "it11")]
    assert _ranking(fixture.plan(spark, groups=groups).blended_ranking) == EXPECTED_RANKING


def test_empty_promotion_gives_empty_lists_with_schema(spark):
    p = fixture.plan(spark, params=fixture.PARAMS.with_(group_id="NOSUCH"))
    df = p.recommendations
    assert df.count() == 0
    assert df.columns == [f.name for f in CAMPAIGN.fields]
    assert p.blended_ranking.count() == 0


@pytest.mark.parametrize(
    "values, expected",
    [([2, -4, None], [0.5, -1.0, None]), ([0, 0], [0.0, 0.0]), ([7], [1.0])],
)
def test_max_abs_scaling(spark, values, expected):
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, i int, v int")
    out = affinity.scale_by_group_max_abs(df, "v", "g", "s").orderBy("i").collect()
    assert [r.s for r in out] == expected


def test_audience_rule(spark):
    from offerrank import schemas

    # Made-up accounts: one qualifying row per rule check that should fail.
    rows = [
        ("A1", "nor", "ok", "a1@x.test", "DST", "WHOLESALE"),   # qualifies, has a region
        ("A2", "nor", "ok", "a2@x.test", "KEY", "WHOLESALE"),   # qualifies, no region row
        ("A3", "nor", "bad", "no-at-sign", "A", "WHOLESALE"),
        ("A4", "nor", "bad", None, "B", "WHOLESALE"),
        ("A5", "vst", "bad", "a5@x.test", "DST", "WHOLESALE"),
        ("A6", "nor", "bad", "a6@x.test", "RTL", "WHOLESALE"),
        ("A7", "nor", "bad", "a7@x.test", "DST", "Wholesale"),
        ("A8", "nor", "bad", "a8@x.test", "DST", "WHOLESALE "),
        ("A1", "vst", "other company", "bad", "EMP", "STAFF"),  # other company row is ignored
    ]
    import datetime as dt

    accounts = spark.createDataFrame(
        [(a, c, n, e, k, pg, dt.date(2020, 1, 1)) for a, c, n, e, k, pg in rows], schemas.CUSTOMER_ACCOUNTS
    )
    regions = spark.createDataFrame([("A1", "North", "RG01", "Retail")], schemas.ACCOUNT_REGIONS)
    assert {r.client_id for r in audience.audience_rule(accounts).collect()} == {"A1", "A2"}
    got = {r.client_code: (r.sales_centre, r.point_of_sale) for r in audience.audience_regions(accounts, regions).collect()}
    assert got == {"A1": ("North", "RG01"), "A2": (None, None)}


def test_a_negative_item_weight_is_refused():
    with pytest.raises(ValueError, match="item_weight"):
        CampaignParams(item_weight=-0.7)
