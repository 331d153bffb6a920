"""Campaign response, margin lists and item pairs on a few rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from offerrank import schemas
from offerrank.operators.baskets import items_bought_together
from offerrank.operators.margin import margin_lists, prices_on
from offerrank.operators.response import campaign_response

DAY = dt.date(2025, 3, 1)


def _lines(spark, rows):
    """Invoice lines from ``(invoice, client, item, days after DAY, amount)``."""
    full = [
        (n, inv, c, i, DAY + dt.timedelta(days), amount and Decimal(amount), Decimal(1), "pcs", dt.datetime(2025, 6, 1))
        for n, (inv, c, i, days, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.INVOICE_LINES)


def test_response_counts_thirty_days_from_the_first_message(spark):
    offers = [("c1", "a", "X"), ("c1", "a", "X"), ("c1", "b", "X"), ("c2", "a", "X"), ("c3", "a", "X"), ("c1", "a", "Y")]
    offers = spark.createDataFrame([(c, p, k, None, 1.0, 1, None) for c, p, k in offers], schemas.CAMPAIGN)
    utc = dt.timezone.utc
    sends = [("c1", "X", dt.datetime(2025, 3, 1, 23, 30, tzinfo=utc)), ("c1", "X", dt.datetime(2025, 3, 20, tzinfo=utc)),
             ("c2", "X", dt.datetime(2025, 3, 1, tzinfo=utc))]
    lines = _lines(spark, [
        ("i1", "c1", "a", 0, 10), ("i2", "c1", "a", 30, -4), ("i3", "c1", "a", 31, 99), ("i4", "c1", "a", -1, 99),
        (None, "c1", "b", 5, 99), ("i5", "c3", "a", 5, 99), ("i6", "c1", "a", 3, None),
    ])
    found = campaign_response(offers, spark.createDataFrame(sends, schemas.CAMPAIGN_SENDS), lines)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("X", 2, 3, 1, 1, 3, Decimal("6.00"), 0.5),
        ("Y", 0, 0, 0, 0, 0, None, None),
    ]


def test_margin_reorders_the_candidates(spark):
    day = lambda n: dt.date(2025, 1, n)
    prices = [("a", day(1), 10, 9), ("b", day(1), 10, 2), ("c", day(1), 10, 1), ("c", day(2), 8, None), ("d", day(1), 5, 6), ("b", day(9), 1, 1)]
    prices = spark.createDataFrame([(i, d, Decimal(p), u and Decimal(u)) for i, d, p, u in prices], schemas.ITEM_PRICES)
    scores = spark.createDataFrame([("c1", i, s) for i, s in [("a", 1.0), ("b", 0.5), ("c", 0.9), ("d", 0.2), ("e", 0.1)]], "client_id string, item_id string, blended_score double")
    found = margin_lists(scores, prices_on(prices, day(5)), 4, "L").orderBy("score").collect()
    assert [(r.product_id, r.price) for r in found] == [("b", 10), ("a", 10), ("c", 8), ("e", None)]


def test_item_pairs_count_invoices_once(spark):
    rows = [("i1", "c", "b"), ("i1", "c", "a"), ("i1", "c", "a"), ("i2", "c", "a"), ("i3", "c", "b"), ("i4", "c", None), (None, "c", "a")]
    found = items_bought_together(_lines(spark, [(*r, 0, 1) for r in rows])).collect()
    assert [tuple(r) for r in found] == [("a", "b", 1, 2, 2, 0.75)]
