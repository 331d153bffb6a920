"""Sales reports on rows made up for their edges, and the backtest of weightings."""

import datetime as dt
from decimal import Decimal

from offerrank import schemas
from offerrank.operators.sales import line_margins, reorder_reminders, sales_subtotals
from offerrank.operators.tuning import weighting_backtest


def _lines(spark, rows):
    """``client, item, invoice, day, amount, qty`` as invoice lines."""
    return spark.createDataFrame(
        [(n, inv, c, i, dt.date.fromisoformat(d), a and Decimal(a), Decimal(q), "pcs", None) for n, (c, i, inv, d, a, q) in enumerate(rows)],
        schemas.INVOICE_LINES,
    )


def test_each_line_takes_the_price_of_its_day(spark):
    day = dt.date(2024, 5, 1)
    prices = [("p", day, Decimal(10), Decimal(6)), ("p", day, Decimal(10), Decimal(6)), ("p", dt.date(2024, 7, 1), None, Decimal(7))]
    rows = [("c", "p", "i", "2024-04-30", "9", "1"), ("c", "p", "i", "2024-05-01", "9", "1"), ("c", "p", "i", "2024-06-30", "-18", "-2"),
            ("c", "p", "i", "2024-07-01", "9", "1"), ("c", None, "i", "2024-07-01", "9", "1"), ("c", "p", "i", "2024-05-02", "9", "0"), ("c", "p", "i", "2024-05-02", None, "1")]
    found = sorted(line_margins(_lines(spark, rows), spark.createDataFrame(prices, schemas.ITEM_PRICES)).collect(), key=lambda r: r.rec_id)
    assert [r.margin for r in found] == [None, 3, -6, 2, None, 9, None]
    assert [r.paid_share for r in found] == [None, 0.9, 0.9, None, None, None, None]
    assert [r.list_price for r in found] == [None, 10, 10, None, None, 10, 10]


def test_reminders_follow_the_usual_gap(spark):
    days = {"even": ["01", "02", "05"], "half": ["01", "02", "04"], "once": ["04", "04"], "soon": ["01", "02"]}
    rows = [("c", item, "i", f"2024-01-{d}", "1", "1") for item, ds in days.items() for d in ds]
    rows += [("c", "even", "i", "2024-01-20", "-1", "-1"), ("c", "even", None, "2024-01-21", "1", "1"), ("x", "even", "i", "2024-01-02", "1", "1")]
    audience = spark.createDataFrame([("c",)], "client_id string")
    found = reorder_reminders(_lines(spark, rows), audience, dt.date(2024, 1, 6), dt.date(2024, 1, 31))
    assert sorted((r.item_id, r.purchase_days, r.usual_gap, r.due_date.day) for r in found.collect()) == [("even", 3, 2.0, 7), ("half", 3, 1.5, 6)]


def test_unknown_groups_stay_apart_from_subtotals(spark):
    rows = [("c1", "p1", "i", "2024-01-02", "5", "1"), ("c2", "p1", None, "2024-02-02", "7", "1"), ("c1", None, "i", "2024-04-02", None, "1")]
    regions = spark.createDataFrame([("c1", None, "R1", None)], schemas.ACCOUNT_REGIONS)
    items = spark.createDataFrame([("p1", None, "S1", None, None, None)], schemas.INVENTORY_ITEMS)
    found = {(r.region_code, r.category, r.by_region, r.by_category, r.by_quarter, r.quarter and r.quarter.month): (r.revenue, r.line_count, r.clients)
             for r in sales_subtotals(_lines(spark, rows), regions, items).collect()}
    assert found[None, None, False, False, False, None] == (12, 2, 2)
    assert found[None, None, True, False, False, None] == (7, 0, 1)
    assert found["R1", None, True, True, False, None] == (None, 1, 1)
    assert found["R1", None, True, False, False, None] == (5, 2, 1)
    assert found[None, "S1", False, True, True, 1] == (12, 1, 2)


def test_backtest_counts_hits_per_weighting(spark):
    pairs = [("c", "a", 1.0, None), ("c", "b", None, 1.0), ("d", "a", 1.0, 1.0)]
    candidates = spark.createDataFrame(pairs, "client_id string, item_id string, affinity_item double, affinity_category double")
    bought = spark.createDataFrame([("c", "b"), ("e", "a")], "client_id string, item_id string")
    rows = sorted(weighting_backtest(candidates, bought, [(1.0, 0.0), (0.0, 1.0), (0.5, 0.5)], 1).collect())
    assert [(r.listed, r.hits, r.bought, r.precision, r.recall, r.mean_rank) for r in rows] == [
        (2, 0, 2, 0.0, 0.0, None), (2, 1, 2, 0.5, 0.5, 1.0), (2, 0, 2, 0.0, 0.0, None),
    ]
    none = weighting_backtest(candidates.limit(0), bought.limit(0), [(1.0, 0.0)], 1).collect()
    assert [tuple(r) for r in none] == [(0, 0, 0, 0, None, None, None)]


def test_backtest_sorts_no_more_for_more_weightings(spark):
    """A sort per weighting would hold a task's rows in memory once for each."""
    pairs = "client_id string, item_id string"
    candidates = spark.createDataFrame([("c", "a", 1.0, None)], f"{pairs}, affinity_item double, affinity_category double")
    bought = spark.createDataFrame([("c", "a")], pairs)

    def sorts(weights):
        plan = weighting_backtest(candidates, bought, weights, 1)._jdf.queryExecution().executedPlan().toString()
        return plan.count("Sort [")

    assert sorts([(w / 10, 1 - w / 10) for w in range(11)]) == sorts([(1.0, 0.0)])
