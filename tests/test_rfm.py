"""Recency, frequency and revenue per audience client on the hand-made warehouse."""

import datetime as dt
from decimal import Decimal

from offerrank.operators import history
from offerrank.operators.audience import distinct_audience

from . import fixture

# client, item, invoice, date, amount, qty (made up for the test)
EXTRA_SALES = [
    ("c1", "it11", "i0", "2023-12-31", 50, 1),   # day before the window
    ("c2", "it11", None, "2024-11-30", 70, 1),   # uninvoiced: neither recency nor revenue
    ("c5", "it41", "k1", "2024-03-01", 4, 1),    # two lines of one invoice...
    ("c5", "it51", "k1", "2024-03-01", -1, -1),  # ...one a return
]

EXPECTED = {
    "c1": (dt.date(2024, 12, 31), 0, 4, 6, Decimal("67.00")),
    "c2": (dt.date(2024, 6, 2), 212, 3, 4, Decimal("507.00")),
    "c5": (dt.date(2024, 3, 1), 305, 1, 2, Decimal("3.00")),
}


def _rfm(spark, sales):
    lines, _, _, mailing = fixture.tables(spark, sales=sales)
    p = fixture.PARAMS
    rows = history.client_rfm(lines, distinct_audience(mailing), p.start, p.end).collect()
    return {r.client_id: (r.last_invoice_date, r.recency_days, r.invoices, r.lines, r.revenue) for r in rows}


def test_client_rfm_rules(spark):
    assert _rfm(spark, fixture.SALES + EXTRA_SALES) == EXPECTED


def test_client_rfm_matches_brute_force(spark):
    sales = fixture.SALES + EXTRA_SALES
    p = fixture.PARAMS
    per_client = {}
    for client, _, invoice, day, amount, _ in sales:
        d = dt.date.fromisoformat(day)
        if client in fixture.AUDIENCE and invoice is not None and p.start <= d <= p.end:
            per_client.setdefault(client, []).append((d, invoice, Decimal(amount)))
    expected = {
        c: (max(d for d, _, _ in v), (p.end - max(d for d, _, _ in v)).days, len({i for _, i, _ in v}), len(v),
            sum(a for _, _, a in v))
        for c, v in per_client.items()
    }
    assert _rfm(spark, sales) == expected
