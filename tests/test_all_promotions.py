"""Lists of all promotions at once: nothing grows with clients times promotions but the lists themselves."""

from collections import defaultdict

from offerrank.operators.audience import distinct_audience
from offerrank.plans.all_promotions import all_promotions_recommendations, all_promotions_summary

from . import fixture


def _lists(spark):
    lines, items, groups, mailing = fixture.tables(spark)
    return all_promotions_recommendations(lines, items, groups, distinct_audience(mailing), fixture.PARAMS), groups


def test_candidates_stay_with_their_client(spark):
    """A shuffle by promotion and client would move every candidate of every promotion."""
    lists, _ = _lists(spark)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(client_id" in line for line in shuffles)
    assert not [line for line in shuffles if "company" in line and "client_id" in line]


def test_summary_counts_the_lists(spark):
    lists, groups = _lists(spark)
    found = defaultdict(list)
    for row in lists.collect():
        found[row.company, row.group_id].append(row)
    promoted = defaultdict(set)
    for row in groups.collect():
        promoted[row.company, row.group_id].add(row.item_id)
    wanted = {
        (*key, len(items), len({r.client_id for r in found[key]}), len(found[key]), len({r.product_id for r in found[key]}))
        for key, items in promoted.items()
    }
    assert any(found.values())
    assert {tuple(row) for row in all_promotions_summary(lists, groups).collect()} == wanted
