"""Passages of a benchmark in training documents, found by winnowing.

Of every ten consecutive words, the five-word run with the smallest hash is a fingerprint,
in documents and benchmark alike. A shared passage of ten words or more therefore always
shares a fingerprint. Fingerprints are joined, and each match is extended word by word to
both sides: it counts if ten words in a row agree.

Most fingerprints of the documents match nothing. They are dropped before the shuffle by a
bitmap of fixed size that marks the benchmark's fingerprints. A very large benchmark
fills the bitmap, which lets more candidates through and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.marks import Marks
from offerrank.llm.scratch import Scratch
from offerrank.llm.words import LETTERS_AND_DIGITS, Words, chunks, grams, mixed, sliding, words_of

GRAM = 5


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs with the smallest hash of some window (all, if several tie)."""
    hashes = grams(words.hashes, GRAM)
    width = window - GRAM + 1
    least = sliding(hashes, width, np.minimum)
    least[words.room()[: len(least)] < window] = 0
    border = np.zeros(width - 1, np.uint64)
    best = sliding(np.concatenate([border, least, border]), width, np.maximum)
    at = np.flatnonzero((best == hashes) & (best > 0)) if len(least) else np.empty(0, np.int64)
    return at, hashes[at]


def short_fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all runs of ``length`` words, for benchmark texts below a window."""
    at = np.flatnonzero(words.room() >= length)
    return at, mixed(grams(words.hashes, length)[at] + np.uint64(length))


def _context(words: Words, first: int, end: int, at: int, size: int, window: int) -> tuple[list[bytes], ...]:
    """The run itself, and the words before (nearest first) and after it that a window can reach."""
    reach = window - size if size == GRAM else 0
    return (
        [words.word(i).lower() for i in range(at, at + size)],
        [words.word(i).lower() for i in range(at - 1, max(first, at - reach) - 1, -1)],
        [words.word(i).lower() for i in range(at + size, min(end, at + size + reach))],
    )


_FOUND = pa.schema(
    [("row", pa.int64()), ("id", pa.int64()), ("n_words", pa.int64()), ("fingerprint", pa.int64()), ("is_short", pa.bool_()), ("at", pa.int64())]
    + [(name, pa.list_(pa.binary())) for name in ("run", "before", "after")]
)
_FOUND_SQL = "row long, id long, n_words long, fingerprint long, is_short boolean, at long, run array<binary>, before array<binary>, after array<binary>"


def _found(window: int, lengths: list[int] | None, marks: Marks | None) -> Callable:
    """One row for each text, and one for each of its fingerprints that may match.

    Without ``marks``, the texts are the benchmark: every fingerprint is returned, and a text
    below a window is one fingerprint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch):
                words = words_of(part.column("text"), LETTERS_AND_DIGITS)
                ids, first, text_index = part.column("id").to_pylist(), words.first, words.text_index
                rows = [(row + i, doc, n, None, None, None, None, None, None) for i, (doc, n) in enumerate(zip(ids, words.counts.tolist(), strict=True))]
                searches = [(GRAM, False, *fingerprints(words, window))]
                for length in lengths if lengths is not None else range(1, window):
                    at, hashes = short_fingerprints(words, length)
                    if marks is None:
                        whole = (words.counts[text_index[at]] == length) & (first[text_index[at]] == at)
                        at, hashes = at[whole], hashes[whole]
                    searches.append((length, True, at, hashes))
                for size, is_short, at, hashes in searches:
                    keep = marks.may_have(hashes.view(np.int64)) if marks else np.ones(len(hashes), bool)
                    for place, value in zip(at[keep].tolist(), hashes[keep].view(np.int64).tolist(), strict=True):
                        i = int(text_index[place])
                        start = int(first[i])
                        context = _context(words, start, start + int(words.counts[i]), place, size, size if is_short else window)
                        rows.append((row + i, ids[i], None, value, is_short, place - start, *context))
                row += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FOUND, strict=True)], schema=_FOUND)

    return run


def _equal_words(a: str, b: str, most: int) -> F.Column:
    """How many words two lists have in common from their start."""
    return F.expr(f"size(filter(sequence(1, {most}), i -> i <= size({a}) AND i <= size({b}) AND slice({a}, 1, i) = slice({b}, 1, i)))")


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Mark the words of each document that are part of a benchmark passage.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A
    passage is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage), ``items`` (ids of the
    items with a passage in it, sorted as strings) and ``spans`` (start and end of each match
    in words). Null and blank texts have no words. Each row is a document of its own. An item
    without an id still marks words, but isn't listed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    texts = items.select("text").distinct().withColumn("id", F.xxhash64("text"))
    wanted = scratch.save(texts.select("id", "text").mapInArrow(_found(window, None, None), _FOUND_SQL), "benchmark").where("fingerprint is not null")

    marks = Marks(wanted.select("fingerprint"))
    lengths = sorted(r.n for r in wanted.where("is_short").select(F.size("run").alias("n")).distinct().collect())

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = scratch.save(source.mapInArrow(_found(window, lengths, marks), _FOUND_SQL), "documents")
    marks.release()
    theirs = wanted.select("fingerprint", "is_short", "run", F.col("id").alias("text_id"), F.col("before").alias("their_before"), F.col("after").alias("their_after"))
    matches = (
        found.where("fingerprint is not null")
        .join(theirs, ["fingerprint", "is_short", "run"])
        .withColumn("b", _equal_words("before", "their_before", window - GRAM))
        .withColumn("a", _equal_words("after", "their_after", window - GRAM))
        .where(F.col("is_short") | (F.col("a") + F.col("b") + GRAM >= window))
        .select("row", "text_id", F.struct((F.col("at") - F.col("b")).alias("start"), (F.col("at") + F.size("run") + F.col("a")).alias("end")).alias("span"))
    )
    matches = scratch.save(matches.distinct(), "matches")
    spans = matches.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    named = items.where("item is not null").select(F.xxhash64("text").alias("text_id"), "item")
    listed = matches.select("row", "text_id").distinct().join(named, "text_id").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    documents = found.where("fingerprint is null").select("row", F.col("id").alias("doc_id"), "n_words")
    return documents.join(spans.join(listed, "row", "left"), "row", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("spans").isNull(), 0).otherwise(hit).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
    )
