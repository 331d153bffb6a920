"""Groups of near copies against a comparison of all pairs, on invented texts."""

import random

import pytest

from offerrank.llm import near_duplicates
from offerrank.llm.near_duplicates import near_duplicate_groups


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets, root = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize(("block", "step"), [(1000, 32), (7, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, block, step):
    """Copies drift away from one text, so that most of a group is linked only through others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "STEP", step)
    pick = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n", 903: "one two", 904: "One  TWO", 905: "x " * 40_000}
    drifting = pick.choices(words, k=120)
    for i in range(150):
        drifting = list(drifting)
        for _ in range(pick.choice([0, 1, 2, 4])):
            drifting[pick.randrange(120)] = pick.choice(words)
        texts[1000 - 5 * i] = " ".join(drifting)
    base = pick.choices(words, k=200)
    for i in range(150):  # near one text, but mostly too far from each other
        texts[2000 + i] = " ".join(pick.choice(words) if pick.random() < 0.02 else w for w in base)
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in found} == expected(texts, 4)
