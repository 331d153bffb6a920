"""Spelling variants against a comparison of all pairs, on invented words."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from offerrank.llm import spelling
from offerrank.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            form[word] = best
    out = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return out


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("block", [3, 2048])
def test_equals_all_pairs(spark, monkeypatch, block):
    """Also where blocks are so small that most halves are cut into many tiles."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(400)} | {"", "日本語", "日本誤", "😀x", "😀y", "aaaaaaa", "aaaaaaaa"}
    counts = {w: pick.choice([1, 2, 3, 10, 25, 25, 400, 5000]) for w in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("width", F.lit("clash"))
    assert found(spelling_variants(df, 3)) == expected(counts, 3)


def test_roots_follow_forms_to_the_last(spark):
    chain = {"abcdefg"[: i + 1]: 10**i for i in range(7)}
    result = found(spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")))
    assert {r[1] for r in result.values()} == {"abcdefg"}


def test_odd_rows(spark):
    rows = [("same", 1), ("same", 2), (None, 5), ("sane", 30), ("z" * 200_000, 2), ("z" * 199_999, 20)]
    result = found(spelling_variants(spark.createDataFrame(rows, "word string, n long")))
    assert result["same"] == ("sane", "sane", 3, 1, 30)
    assert result["z" * 200_000][1] == "z" * 199_999
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame(rows, "word string, n long"), 1)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Äpfelmus ÄPFELMUS äpfelmus", "Letters1letters lettersletters,", None, "", "short", "LETTERS " * 3]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("word", F.lit(1))
    assert {r.word: r.n for r in word_counts(df).collect()} == {"letters": 5, "Äpfelmus": 2}
    rare = {"lettersletters": 1, "äpfelmus": 1}
    assert {r.word: r.n for r in word_counts(df, min_count=1).collect()} == {"letters": 5, "Äpfelmus": 2} | rare
