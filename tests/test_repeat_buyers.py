"""Buyers and repeat buyers per promoted item on the hand-made warehouse."""

from offerrank.operators import history
from offerrank.operators.audience import distinct_audience
from offerrank.operators.promotion import promoted_item_ids

from . import fixture

# client, item, invoice, date, amount, qty (made up for the test)
EXTRA_SALES = [
    ("c2", "it11", "j1", "2024-02-01", 1, 1),    # two invoices of one item: a repeat buyer
    ("c2", "it11", "j2", "2024-03-01", 1, 1),
    ("c5", "it41", "k1", "2024-04-01", 1, 1),    # the same invoice twice is one purchase
    ("c5", "it41", "k1", "2024-04-01", 1, 1),
    ("c5", "it21", "k2", "2024-05-01", 1, 1),
    ("c5", "it21", None, "2024-06-01", 1, 1),    # uninvoiced: no second purchase
    ("c4", "it12", "k3", "2024-05-01", 1, 1),    # not in the audience
    ("c4", "it12", "k4", "2024-06-01", 1, 1),
    ("c1", "it31", "k5", "2025-01-01", 1, 1),    # outside the window
]

# it99 is promoted but missing from the catalogue; it still gets a row.
EXPECTED = {
    "it11": (2, 1, 0.5),
    "it12": (0, 0, None),
    "it21": (2, 0, 0.0),
    "it31": (1, 0, 0.0),
    "it41": (1, 0, 0.0),
    "it99": (0, 0, None),
}


def test_item_repeat_buyers_rules(spark):
    lines, _, grp, mailing = fixture.tables(spark, sales=fixture.SALES + EXTRA_SALES)
    p = fixture.PARAMS
    df = history.item_repeat_buyers(
        lines, distinct_audience(mailing), promoted_item_ids(grp, p.company, p.group_id), p.start, p.end
    )
    rows = df.collect()
    assert len(rows) == len(EXPECTED)
    assert {r.item_id: (r.buyers, r.repeat_buyers, r.repeat_rate) for r in rows} == EXPECTED
