"""A hand-made warehouse for rule tests. Every row is made up for the tests.

Promotion (co1, PROMO) holds it11, it12, it21, it31, it41 and it99 (it99 is
missing from the catalogue); it13 is promoted only in co2 and it22 only in
group OTHER. Dates run through 2024 plus one line outside the window.
"""

import datetime as dt
from decimal import Decimal

from offerrank import schemas
from offerrank.settings import CampaignParams

PARAMS = CampaignParams(
    company="co1", group_id="PROMO", start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31), campaign_id="TESTLIST"
)

ITEMS = [
    ("it11", "tools"), ("it12", "tools"), ("it13", "tools"), ("it21", "paint"), ("it22", "paint"),
    ("it31", None), ("it41", "garden"), ("it51", "pipes"),
]

GROUPS = [
    ("co1", "PROMO", "it11"), ("co1", "PROMO", "it12"), ("co1", "PROMO", "it21"), ("co1", "PROMO", "it31"),
    ("co1", "PROMO", "it41"), ("co1", "PROMO", "it99"), ("co2", "PROMO", "it13"), ("co1", "OTHER", "it22"),
]

AUDIENCE = ["c1", "c1", "c2", "c3", "c5"]

# client, item, invoice, date, amount, qty
SALES = [
    ("c1", "it11", "i1", "2024-01-01", 10, 1),   # lower bound included
    ("c1", "it11", "i1", "2024-01-01", 10, 1),   # one invoice counts twice
    ("c1", "it13", "i2", "2024-03-01", 5, 1),    # unpromoted item feeds its category
    ("c1", "it13", "i3", "2024-04-01", -5, -1),  # a return still counts
    ("c1", "it21", "i4", "2024-12-31", 40, 2),   # upper bound included
    ("c1", "it31", "i4", "2024-12-31", 7, 1),    # null category: direct signal only
    ("c1", "it21", "i5", "2025-01-01", 99, 1),   # outside the window
    ("c2", "it13", "i6", "2024-05-01", 1, 1),    # category signal only
    ("c2", "it22", "i6", "2024-05-01", 500, 1),  # revenue must not break ties
    ("c2", "it51", "i7", "2024-06-01", 3, 1),    # category without promoted items...
    ("c2", "it51", "i8", "2024-06-02", 3, 1),    # ...is the client's largest
    ("c3", "it11", None, "2024-07-01", 8, 1),    # zero invoiced lines: filtered out
    ("c4", "it11", "i9", "2024-07-01", 8, 1),    # not in the audience
]


def tables(spark, groups=GROUPS, sales=SALES, audience=AUDIENCE):
    items = spark.createDataFrame(
        [(i, f"name {i}", c, "pcs", dt.date(2020, 1, 1), False) for i, c in ITEMS], schemas.INVENTORY_ITEMS
    )
    grp = spark.createDataFrame(groups, schemas.ITEM_GROUP_MEMBERS)
    mailing = spark.createDataFrame(
        [(c, f"{c}@example.test", f"client {c}", None, None) for c in audience], schemas.MAILING_LIST
    )
    lines = spark.createDataFrame(
        [
            (n, inv, c, it, dt.date.fromisoformat(d), Decimal(a), Decimal(q), "pcs",
             dt.datetime.fromisoformat(d + "T12:00:00"))
            for n, (c, it, inv, d, a, q) in enumerate(sales)
        ],
        schemas.INVOICE_LINES,
    )
    return lines, items, grp, mailing


def plan(spark, params=PARAMS, **kw):
    from offerrank.operators.audience import distinct_audience
    from offerrank.plans.campaign import CampaignPlan

    lines, items, grp, mailing = tables(spark, **kw)
    return CampaignPlan(lines, items, grp, distinct_audience(mailing), params)
