"""Households over chains of shared addresses, with accounts and addresses made up here."""

import random

from offerrank import schemas
from offerrank.operators.households import client_households, smallest_reachable


def _homes(spark, accounts, mailing=()):
    customers = spark.createDataFrame([(a, "nor", "name", e, None, None, None) for a, e in accounts], schemas.CUSTOMER_ACCOUNTS)
    listed = spark.createDataFrame([(a, e, None, None, None) for a, e in mailing], schemas.MAILING_LIST)
    return {r.client_id: (r.household_id, r.accounts) for r in client_households(customers, listed).collect()}


def test_shared_addresses_join_accounts(spark):
    accounts = [("a", "x@t"), ("b", " X@T\n"), ("b", "y@t"), ("d", "n/a"), ("e", "n/a"), ("f", None), ("g", "own@t")]
    found = _homes(spark, accounts, [("c", "Y@t"), ("c", "Y@t"), ("g", "own@t")])
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1), "g": ("g", 1)}


def test_a_long_chain_and_a_common_address(spark):
    chain = [(f"k{i:03}", f"link{j}@t") for i in range(200) for j in (i, i + 1)]
    common = [(f"m{i:04}", "office@t") for i in range(3000)]
    found = _homes(spark, chain + common)
    assert {found[a] for a, _ in chain} == {("k000", 200)}
    assert {found[a] for a, _ in common} == {("m0000", 3000)}


def test_random_links_equal_plain_search(spark):
    pick = random.Random(11)
    links = [(f"n{pick.randrange(300)}", f"n{pick.randrange(300)}") for _ in range(170)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {n: r for n, r in root.items() if any(n in link and link[0] != link[1] for link in links)}
