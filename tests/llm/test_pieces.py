"""Ids from the table of distinct chunks against those of the library for the whole text."""

import os
import random
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerrank.llm import pieces
from offerrank.llm.pieces import ChunkTable, PieceCodec

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Invented texts with odd white space, markers, control characters and long runs.
TEXTS = ["", " ", "  ", "a", "a ", " a", "a  b", "▁", "a▁ b▁▁", "\n\t x y　z", "日本語 テキスト", "😀 👩‍👩‍👧", "<s> </s> <unk>", "\x00 �", "word " * 5000, " " * 100_000, "x" * 50_000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as file:
        return ChunkTable(file.read())


def ids(table, text):
    (found,) = table.encode([text])
    return array("i", found).tolist()


def test_ids_and_texts_equal_the_library(spark, library):
    codec = PieceCodec(MODEL)
    rows = spark.createDataFrame([*enumerate(TEXTS), (-1, None)], "id int, text string").withColumn("ids", codec.encode(F.col("text")))
    found = {r.id: (r.ids, r.back) for r in rows.withColumn("back", codec.decode(F.col("ids"))).collect()}
    for i, text in [*enumerate(TEXTS), (-1, "")]:
        ids = library.encode(text, add_eos=True)
        assert found[i] == (ids, library.decode(ids)), repr(text[:20])
    assert rows.where("id < -1").count() == 0
    some = spark.createDataFrame([(1, [28705, 2]), (2, None), (3, []), (4, None)], "id int, ids array<int>")
    back = some.select("id", codec.decode(F.col("ids")).alias("text"))
    assert {r.id: r.text for r in back.collect()} == {1: library.decode([28705, 2]), 2: None, 3: "", 4: None}
    assert some.where("id = 2").select(codec.decode(F.col("ids")).alias("text")).first().text is None


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁\nab"), st.characters(exclude_categories=["Cs"]))))
def test_any_text(table, library, text):
    assert ids(table, text) == library.encode(text, add_eos=True)


def test_small_spans_and_tables_change_nothing(monkeypatch, library, table):
    monkeypatch.setattr(pieces, "SPAN", 7)
    monkeypatch.setattr(pieces, "TABLE_SIZE", 5)
    pick = random.Random(3)
    text = "".join(pick.choices("  abc", k=3000))
    assert ids(table, text) == library.encode(text, add_eos=True)
