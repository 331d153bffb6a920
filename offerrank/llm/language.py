"""Language identification by the nearest of several centroids per language.

A text is a vector of letter trigrams (hashed, sublinear counts, weighted by inverse
document frequency, length one). Each language has a few centroids, found by spherical
k-means on a bounded sample of labelled texts, because one language can hold several kinds
of text. The nearest centroid by cosine gives the language. A text is rejected if its cosine
is less than half of the lowest one among the labelled texts of that language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from offerrank.llm.scratch import Scratch
from offerrank.llm.words import chunks

DIMENSIONS = 4096
#: Texts that are turned into vectors at a time.
ROWS = 256
UNDETERMINED = "und"
_LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)
_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row per text with the counts of its hashed trigrams, case and punctuation aside."""
    lowered = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    raw = lowered.buffers()[2]
    data = _LETTERS[np.frombuffer(raw, np.uint8)] if raw is not None else np.empty(0, np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:] if len(data) > 2 else np.empty(0, np.uint32)
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
    counts = np.empty((len(offsets) - 1, DIMENSIONS), np.float32)
    for row, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        counts[row] = np.bincount(code[a : max(a, b - 2)], minlength=DIMENSIONS)
    return counts


def few_rows(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts that are small both in bytes and in vectors."""
    for part in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
        for start in range(0, part.num_rows, ROWS):
            yield part.column(0).slice(start, ROWS)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(trigram_counts(texts)) * idf)


def clustered(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids by spherical k-means, started from means of rows near to and far from the middle."""
    by_distance = np.argsort(rows @ rows.mean(axis=0), kind="stable")
    centroids = _unit(np.stack([rows[part].mean(axis=0) for part in np.array_split(by_distance, clusters)]))
    for _ in range(rounds):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        own = [rows[nearest == c].mean(axis=0) for c in range(len(centroids)) if (nearest == c).any()]
        centroids = _unit(np.stack(own))
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    farthest: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` of a text.

        A text that is null or has no letter is ``und`` with score 0, and rejected.
        """
        idf, centroids, languages, farthest = self.idf, self.centroids, np.array(self.languages, object), self.farthest

        @arrow_udf(_RESULT)
        def nearest_language(texts: pa.Array) -> pa.Array:
            best, score = [np.empty(0, np.int64)], [np.empty(0, np.float32)]
            for part in few_rows(texts):
                cosines = vectors(part, idf) @ centroids.T
                best.append(np.argmax(cosines, axis=1))
                score.append(cosines.max(axis=1))
            at, near = np.concatenate(best), np.clip(np.concatenate(score).astype(np.float64), 0, 1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            return pa.StructArray.from_arrays(
                [
                    pa.array(np.where(letters, languages[at], UNDETERMINED), pa.string()),
                    pa.array(np.where(letters, near, 0.0)),
                    pa.array(~letters | (near < farthest[at])),
                ],
                names=_RESULT.names,
            )

        return nearest_language(text)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in few_rows(batch.column("text")):
            n = (trigram_counts(part) > 0).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(n.astype(np.int64))], names=["dimension", "n"])


def _centroids(idf: np.ndarray, clusters: int) -> Callable:
    def run(sample: pa.Table) -> pa.Table:
        rows = np.vstack([vectors(part, idf) for batch in sample.to_batches() for part in few_rows(batch.column("text"))])
        found = clustered(rows, min(clusters, len(rows)))
        least = [float((rows @ found.T).max(axis=1).min()) / 2] * len(found)
        return pa.table({"lang": [sample.column("lang")[0].as_py()] * len(found), "centroid": pa.array(list(found), pa.list_(pa.float32())), "farthest": pa.array(least, pa.float64())})

    return run


def train_language_model(labelled: DataFrame, per_language: int = 500, clusters: int = 4, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from at most ``per_language`` texts of each language, drawn by hash.

    Rows without a text that has letters or without a language teach nothing; without any
    other row, every text is ``und``. The driver receives the centroids only.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    # Only hashes are shuffled to draw the sample, each text's once, however often it is repeated.
    places = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("place", places).where(F.col("place") <= per_language).drop("place")
    scratch = Scratch(labelled.sparkSession)
    few = rows.join(scratch.save(drawn, "drawn"), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    sample = scratch.save(few.select("lang", "text"), "sample")
    frequencies = np.zeros(DIMENSIONS)
    for row in sample.mapInArrow(_document_frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n").alias("n")).collect():
        frequencies[row.dimension] = row.n
    idf = (np.log((1 + frequencies.max()) / (1 + frequencies)) + 1).astype(np.float32)
    found = sample.groupBy("lang").applyInArrow(_centroids(idf, clusters), "lang string, centroid array<float>, farthest double").orderBy("lang", "farthest").collect()
    if not found:
        return LanguageModel(idf, np.zeros((1, DIMENSIONS), np.float32), [UNDETERMINED], np.zeros(1))
    return LanguageModel(idf, np.array([r.centroid for r in found], np.float32), [r.lang for r in found], np.array([r.farthest for r in found]))
