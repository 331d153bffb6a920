"""The manifest against a tree that is hashed level by level, on invented rows."""

import hashlib

import numpy as np
import pytest

from offerrank.llm.manifest import WIDTH, address, merkle_manifest, slots

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree string, node int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def dataset_root(rows) -> str:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    return tree([tree([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=order)]) for s in sources])


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([address(levels, depth, np.arange(3**depth)) for depth in range(levels)])
    assert places[0] == 0 and sorted(places) == list(range(slots(levels)))


def test_subtrees_stay_together():
    """The three levels below a node in the middle of six are next to each other."""
    below = np.concatenate([address(6, 3 + d, np.arange(3**d) + 5 * 3**d) for d in range(3)])
    assert sorted(below) == list(range(below.min(), below.min() + slots(3)))


ODD = [(5, "b", "x"), (1, "b", None), (3, None, ""), (2, "é", "long " * 50_000), (4, "é", "a:b"), (9, "a", "lone"), (None, "b", "no id")]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [(i, "hot" if i % 5 else f"s{i % 7}", f"text {i}") for i in range(2 * WIDTH + 100)]])
def test_root_and_proofs_equal_plain_hashing(spark, rows):
    manifest = merkle_manifest(table(spark, rows), COLUMNS)
    assert manifest.root == dataset_root(rows)
    found = {r.doc_id: r for r in manifest.check(table(spark, rows)).collect()}
    assert {i: r.leaf for i, r in found.items()} == {r[0]: leaf(r) for r in rows}
    assert all(r.folded_root == manifest.root for r in found.values())


def test_changed_and_unknown_rows_are_found(spark):
    manifest = merkle_manifest(table(spark, ODD), COLUMNS)
    now = [(5, "b", "changed"), (1, "b", None), (77, "b", "new")]
    found = {r.doc_id: r for r in manifest.check(table(spark, now)).collect()}
    assert found[1].folded_root == manifest.root
    assert found[5].leaf == leaf(ODD[0]) and found[5].folded_root not in (None, manifest.root)
    assert found[77].folded_root is None and found[77].leaf is None


def test_repeated_rows_and_empty_tables(spark):
    twice = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y")]
    manifest = merkle_manifest(table(spark, twice), COLUMNS)
    assert manifest.root == dataset_root(twice)
    assert [r.folded_root for r in manifest.check(table(spark, twice)).collect()] == [manifest.root] * 3
    nothing = merkle_manifest(table(spark, []), COLUMNS)
    assert nothing.root is None
    assert [r.folded_root for r in nothing.check(table(spark, twice[:1])).collect()] == [None]
