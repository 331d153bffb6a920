"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated, modified Kneser-Ney trigram model of UTF-8 bytes. Counts are
added up over all trusted texts by Spark, sharded by trigram, and joined with the counts
of their contexts. There are at most 256**3 trigrams, so the model has a fixed size bound
and every task can hold it as one table, however long the trusted texts are.

Languages differ in how predictable they are. Each has its own limit: a high quantile of
the perplexity of its trusted texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from offerrank.llm.scratch import Scratch
from offerrank.llm.words import chunks

#: Stands before each text twice and after it once; no UTF-8 text contains it.
BORDER = 0xFF
#: A text counts as if it went on for so many bytes of usual predictability, which steadies short ones.
STEADY_BYTES = 100
#: Keys that the documents of one language are spread over where they meet its limit.
SPREAD = 64


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams of the texts, each text between borders, and their number per text."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    sizes = np.diff(offsets)
    framed = np.full(len(data) + 2 * len(sizes) + 1, BORDER, np.int32)
    framed[np.arange(len(data)) + np.repeat(2 * np.arange(1, len(sizes) + 1), sizes)] = data
    codes = (framed[:-2] << 16) | (framed[1:-1] << 8) | framed[2:]
    starts = np.cumsum(sizes + 2) - sizes - 2
    inner = np.ones(len(codes), bool)
    inner[starts[1:] - 1] = False  # from the end of one text into the next
    return codes[inner], sizes + 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            codes, n = np.unique(trigrams(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(n.astype(np.int64))], names=["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of counts of one, two, and three or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first()
    y = n1 / (n1 + 2 * n2) if n1 + n2 else 0.5
    return [min(k, max(0.1, k - (k + 1) * y * b / a)) if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _interpolated(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Each run with its count, its discounted share of its context, and what the context leaves to lower orders."""
    one, two, more = _discounts(counts)
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    counts = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("discount", discount)
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("held_back"))
    share, rest = (F.col("n") - F.col("discount")) / F.col("total"), F.col("held_back") / F.col("total")
    rows = counts.join(totals, "context").select("gram", "n", share.alias("share"), rest.alias("rest")).toArrow()
    return tuple(column.to_numpy() for column in rows.columns)


class KneserNey:
    """Log10 probabilities of all byte trigrams, kept as the lists of runs that were seen."""

    def __init__(self, orders: list[tuple[np.ndarray, ...]]):
        self.orders = tuple(tuple(x.tobytes() for x in (gram.astype(np.int32), share, rest)) for gram, _, share, rest in orders)
        gram, n, *_ = orders[-1]
        #: Log10 probability of a byte of trusted text, on average.
        self.usual = float((self.table()[gram] * n).sum() / n.sum()) if len(n) else 0.0

    @staticmethod
    def train(texts: DataFrame, scratch: Scratch) -> KneserNey:
        """Learn from the column ``text`` of all rows."""
        counts = texts.mapInArrow(_counted, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        trigram = scratch.save(counts, "trigrams")
        # Lower orders count after how many different bytes a run was seen, not how often.
        bigram = trigram.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.count("*").alias("n"))
        single = bigram.groupBy(F.col("gram").bitwiseAND(0xFF).alias("gram")).agg(F.count("*").alias("n"))
        return KneserNey([_interpolated(order) for order in (single, bigram, trigram)])

    def table(self) -> np.ndarray:
        return _table(self.orders)

    def log10_probability(self, text: str | Column) -> Column:
        """``log10`` probability of a text with its end, and ``n``: its bytes and the end."""
        orders = self.orders

        @arrow_udf(T.StructType([T.StructField("log10", T.DoubleType()), T.StructField("n", T.LongType())]))
        def score(texts: pa.Array) -> pa.Array:
            table, sums, sizes = _table(orders), [np.empty(0)], [np.empty(0, np.int64)]
            for part in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
                codes, n = trigrams(part.column(0))
                sums.append(np.add.reduceat(table[codes], np.cumsum(n) - n, dtype=np.float64))
                sizes.append(n)
            return pa.StructArray.from_arrays([pa.array(np.concatenate(sums)), pa.array(np.concatenate(sizes))], names=["log10", "n"])

        return score(text)


@lru_cache(maxsize=1)
def _table(orders: tuple[tuple[bytes, ...], ...]) -> np.ndarray:
    """Log10 probability of each trigram: its own share, and what is left spread by the order below."""
    below = np.full(256, 1 / 256, np.float32)
    for order, (gram, share, rest) in enumerate(orders):
        gram = np.frombuffer(gram, np.int32)
        left = np.ones(256**order, np.float32)
        left[gram >> 8] = np.frombuffer(rest)
        shorter = below.reshape(-1, 256)
        below = (left.reshape(-1, len(shorter), 1) * shorter).ravel()
        below[gram] += np.frombuffer(share).astype(np.float32)
    return np.log10(below, out=below)


def quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Keep documents that are as predictable as trusted text of their language.

    ``trusted`` holds the ids of trusted documents. Returns ``doc_id``, ``lang``,
    ``perplexity`` (per byte), ``most`` (the language's limit) and ``kept``. A language without
    trusted documents, null included, uses the limit over all of them. Null and empty texts
    are judged by their end alone. Each row is a document of its own; rows with a null id
    are judged but not trusted.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"))
    known = trusted.select(F.col(id_col).alias("doc_id")).distinct()
    # Trusted ids grow with the documents, so they are not broadcast even where they are few.
    model = KneserNey.train(rows.join(known.hint("merge"), "doc_id", "left_semi").select("text"), scratch)
    probability = model.log10_probability("text")
    scored = rows.select("doc_id", "lang", probability.alias("p"))
    steady = F.pow(F.lit(10.0), -(F.col("p.log10") + F.lit(model.usual * STEADY_BYTES)) / (F.col("p.n") + STEADY_BYTES))
    scored = scratch.save(scored.select("doc_id", "lang", steady.alias("perplexity")), "scored")
    reference = scored.join(known, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_language = reference.groupBy("lang").agg(limit.alias("own"))
    by_language = by_language.select("lang", "own", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    overall = reference.agg(limit).first()[0]
    most = F.coalesce("own", F.lit(overall).cast("double"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    return scored.join(by_language, ["lang", "part"], "left").select(
        "doc_id", "lang", "perplexity", most.alias("most"), F.coalesce(F.col("perplexity") <= most, F.lit(True)).alias("kept")
    )
