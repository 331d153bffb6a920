"""Win-back lists on the hand-made warehouse: period bounds, uninvoiced lines, categories."""

import datetime as dt

import pytest

from offerrank.functions.columns import quarters_back_start
from offerrank.operators import history
from offerrank.operators.audience import distinct_audience
from offerrank.operators.promotion import catalogue_categories, promotion_items

from . import fixture

# client, item, invoice, date, amount, qty (made up for the test)
EXTRA_SALES = [
    ("c2", "it11", None, "2024-09-01", 1, 1),    # uninvoiced recent line: c2 still lapsed in tools
    ("c3", "it21", "j1", "2024-06-30", 2, 1),    # last day before the recent quarters...
    ("c3", "it22", "j2", "2024-07-01", 2, 1),    # ...and the first day inside them: paint is current
    ("c3", "it41", "j3", "2024-06-30", 2, 1),    # garden lapsed on the last earlier day
    ("c3", "it41", "j3", "2024-06-30", 2, 1),    # a repeated line counts twice
    ("c5", "it41", "j4", "2024-02-01", 2, 1),    # bought before...
    ("c5", "it41", "j5", "2024-08-01", 2, 1),    # ...and again recently: not lapsed
    ("c5", "it31", "j6", "2024-02-01", 2, 1),    # uncategorised item: no list row
    ("c5", "it51", "j7", "2024-02-01", 2, 1),    # category without promoted items
]

EXPECTED = {
    ("c1", "tools"): (4, dt.date(2024, 4, 1)),
    ("c2", "tools"): (1, dt.date(2024, 5, 1)),
    ("c2", "paint"): (1, dt.date(2024, 5, 1)),
    ("c3", "garden"): (2, dt.date(2024, 6, 30)),
}


def _lapsed(spark, sales):
    lines, items, grp, mailing = fixture.tables(spark, sales=sales)
    p = fixture.PARAMS
    promoted = promotion_items(grp, items, p.company, p.group_id)
    return history.lapsed_category_buyers(
        lines,
        distinct_audience(mailing),
        catalogue_categories(items),
        promoted,
        p.start,
        p.end,
        quarters_back_start(p.end, 2),
    )


def test_lapsed_buyers_rules(spark):
    rows = _lapsed(spark, fixture.SALES + EXTRA_SALES).collect()
    assert len(rows) == len(EXPECTED)
    assert {(r.client_id, r.category): (r.line_count, r.last_invoice_date) for r in rows} == EXPECTED


def test_lapsed_buyers_matches_brute_force(spark):
    sales = fixture.SALES + EXTRA_SALES
    lines, items, grp, _ = fixture.tables(spark, sales=sales)
    category = dict(fixture.ITEMS)
    promoted = {category.get(i) for c, g, i in fixture.GROUPS if (c, g) == ("co1", "PROMO")} - {None}
    recent = dt.date(2024, 7, 1)
    seen = {}
    for client, item, invoice, day, _, _ in sales:
        d = dt.date.fromisoformat(day)
        cat = category.get(item)
        if client not in fixture.AUDIENCE or invoice is None or cat not in promoted:
            continue
        if not fixture.PARAMS.start <= d <= fixture.PARAMS.end:
            continue
        seen.setdefault((client, cat), []).append(d)
    expected = {k: (len(v), max(v)) for k, v in seen.items() if max(v) < recent}
    got = {(r.client_id, r.category): (r.line_count, r.last_invoice_date) for r in _lapsed(spark, sales).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "day, quarters, expected",
    [
        (dt.date(2025, 12, 31), 2, dt.date(2025, 7, 1)),
        (dt.date(2025, 12, 31), 1, dt.date(2025, 10, 1)),
        (dt.date(2025, 2, 14), 2, dt.date(2024, 10, 1)),
        (dt.date(2025, 3, 31), 5, dt.date(2024, 1, 1)),
    ],
)
def test_quarters_back_start(day, quarters, expected):
    assert quarters_back_start(day, quarters) == expected


@pytest.mark.parametrize("k", [1, 2, 96])
def test_win_back_is_the_restricted_full_ranking(spark, k):
    p = fixture.PARAMS.with_(k=k)
    plan = fixture.plan(spark, params=p, sales=fixture.SALES + EXTRA_SALES)
    recent = quarters_back_start(p.end, 2)
    got = {(r.client_id, r.product_id): r.score for r in plan.win_back(recent).collect()}

    lapsed = {(r.client_id, r.category) for r in _lapsed(spark, fixture.SALES + EXTRA_SALES).collect()}
    category = {r.item_id: r.category for r in plan.promoted_categories.collect()}
    per_client = {}
    for r in plan.blended_ranking.collect():
        if (r.client_id, category.get(r.item_id)) in lapsed:
            per_client.setdefault(r.client_id, []).append((-r.blended_score, r.item_id))
    expected = {
        (c, item): float(n)
        for c, rows in per_client.items()
        for n, (_, item) in enumerate(sorted(rows), start=1)
        if n <= k
    }
    assert got == expected
    assert got
