"""Suggestions of items never bought, on made-up clients of two tastes."""

import pytest

from offerrank.operators import discoveries
from offerrank.operators.discoveries import discoveries as discover

#: Painters buy paint, plumbers buy pipes; each lacks one item of its own kind. One reseller buys nearly all.
TASTES = {"paint": [f"paint{i}" for i in range(8)], "pipe": [f"pipe{i}" for i in range(8)]}
PURCHASES = [(f"{taste}-client{c}", item, 3) for taste, items in TASTES.items() for c in range(8) for i, item in enumerate(items) if i != c]
PURCHASES += [("reseller", item, 50) for items in TASTES.values() for item in items if item != "pipe0"]
PROMOTED = [*TASTES["paint"], *TASTES["pipe"], "never-sold"]


@pytest.fixture
def inputs(spark):
    audience = sorted({p[0] for p in PURCHASES}) + ["newcomer"]
    return (
        spark.createDataFrame(PURCHASES, "client_id string, item_id string, n long"),
        spark.createDataFrame([(i,) for i in PROMOTED], "item_id string"),
        spark.createDataFrame([(c,) for c in audience], "client_id string"),
    )


def _lists(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.client_id, r.rank)):
        found.setdefault(r.client_id, []).append((r.rank, r.item_id, r.affinity))
    return found


def test_own_kind_comes_first_and_nothing_bought_is_listed(inputs):
    found = _lists(discover(*inputs, rank=4))
    bought = {(c, i) for c, i, _ in PURCHASES}
    assert set(found) == {p[0] for p in PURCHASES}  # a client without purchases gets no list
    for client, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert {r[1] for r in rows} == {i for i in PROMOTED[:-1] if (client, i) not in bought}
        assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
        if client != "reseller":
            assert rows[0][1].startswith(client.split("-")[0])


def test_slices_of_the_promotion_give_the_same_lists(inputs, monkeypatch):
    whole = _lists(discover(*inputs, k=5, rank=4))
    monkeypatch.setattr(discoveries, "SLICE", 4)
    monkeypatch.setattr(discoveries, "SCORES", 9)
    parts = _lists(discover(*inputs, k=5, rank=4))
    assert {c: [r[1] for r in rows] for c, rows in parts.items()} == {c: [r[1] for r in rows] for c, rows in whole.items()}
    assert max(len(rows) for rows in whole.values()) == 5


def test_nothing_promoted_was_sold(spark, inputs):
    purchases, _, audience = inputs
    assert discover(purchases, spark.createDataFrame([("never-sold",)], "item_id string"), audience).count() == 0
