"""Long passages that several documents share, by compaction of a de Bruijn graph of words.

Runs of ``window`` words are the edges of the graph. Nearly all edges are on paths without
branches, so edges are not joined one by one: consecutive edges with the same smallest
word run inside (their anchor) are compacted into one path. Equal edges always have equal
anchors, so all that can repeat meets in a join on the anchor.

* A path that occurs in an earlier document as a whole repeats as a whole.
* Where paths with one anchor differ, the graph branches. Only those are taken apart, and
  their edges are joined singly.

Each repeat carries the place of its source text and a hash of its words, which is checked
against the text before any word is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.llm.scratch import Scratch
from offerrank.llm.words import BLANK_SEPARATED, DOWN, UP, Words, chunks, grams, mixed, sliding, words_of

ANCHOR = 6


class Paths:
    """The edges of some texts, and the compacted paths they form."""

    def __init__(self, words: Words, window: int):
        self.edges = grams(words.hashes, window)
        anchors = sliding(grams(words.hashes, min(ANCHOR, window)), window - min(ANCHOR, window) + 1, np.minimum)
        text = words.text_index[: len(self.edges)]
        whole = words.room()[: len(self.edges)] >= window
        new = whole.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        self.starts = np.flatnonzero(new)
        last = np.cumsum(words.counts) - window + 1
        self.text = text[self.starts]
        self.lengths = np.minimum(np.append(self.starts[1:], len(self.edges)), last[self.text]) - self.starts
        self.anchors = anchors[self.starts]
        self._sums = np.zeros(len(self.edges) + 1, np.uint64)
        np.cumsum(self.edges * UP.first(len(self.edges)), out=self._sums[1:])
        self._down = DOWN.first(len(self.edges))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash of the edges in each stretch, in order."""
        if not len(starts):
            return np.empty(0, np.uint64)
        return mixed((self._sums[starts + lengths] - self._sums[starts]) * self._down[starts] + lengths.astype(np.uint64))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _paths(window: int) -> Callable:
    """Paths of each text.

    A path that an earlier text of the same chunk has too is known to repeat. It gets an
    anchor of its own, so that a passage in very many texts doesn't fill one group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = words_of(part.column("text"), BLANK_SEPARATED)
                paths = Paths(words, window)
                docs = part.column("doc").to_numpy()[paths.text]
                hashes = paths.hashes(paths.starts, paths.lengths)
                _, group = np.unique(hashes, return_inverse=True)
                earliest = np.full(len(docs), np.iinfo(np.int64).max)
                np.minimum.at(earliest, group, docs)
                known = earliest[group] < docs
                alone = mixed(hashes + mixed(docs.view(np.uint64)) + paths.starts.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(np.where(known, alone, paths.anchors)),
                        _signed(hashes),
                        pa.array(docs),
                        pa.array((paths.starts - words.first[paths.text]).astype(np.int32)),
                        pa.array(paths.lengths.astype(np.int32)),
                        pa.array(known),
                    ],
                    names=["anchor", "path", "doc", "at", "n", "known"],
                )

    return run


def _edges(window: int) -> Callable:
    """Single edges of the listed stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = words_of(part.column("text"), BLANK_SEPARATED)
                edges, room = grams(words.hashes, window), words.room()
                index, starts, lengths, _ = _stretches(part, words)
                places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                text = np.repeat(index, lengths)
                inside = (places < len(edges)) & (places < words.first[text] + words.counts[text])
                places, text = places[inside], text[inside]
                inside = room[places] >= window
                places, text = places[inside], text[inside]
                yield pa.RecordBatch.from_arrays(
                    [_signed(mixed(edges[places] + np.uint64(1))), pa.array(part.column("doc").to_numpy()[text]), pa.array((places - words.first[text]).astype(np.int32))],
                    names=["edge", "doc", "at"],
                )

    return run


def _stretches(part: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first word, length and hash of all listed stretches."""
    lists = part.column("stretches")
    index = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    at, n, path = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    return index, at.astype(np.int64) + words.first[index], n.astype(np.int64), path.astype(np.int64).view(np.uint64)


def _without_repeats(window: int) -> Callable:
    """Check each stretch against the text, and take the words of its edges out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = words_of(part.column("text"), BLANK_SEPARATED)
                index, starts, lengths, hashes = _stretches(part, words)
                ends = starts + lengths + window - 1
                inside = ends <= words.first[index] + words.counts[index]
                starts, lengths, ends, hashes = (x[inside] for x in (starts, lengths, ends, hashes))
                same = Paths(words, window).hashes(starts, lengths) == hashes
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, starts[same], 1)
                np.add.at(change, ends[same], -1)
                keep = np.cumsum(change)[:-1] == 0
                texts, removed, digests = [], [], []
                for text, first, count in zip(part.column("text").to_pylist(), words.first.tolist(), words.counts.tolist(), strict=True):
                    own = keep[first : first + count]
                    kept = (text or "").encode().split()
                    removed.append(count - int(own.sum()))
                    if removed[-1]:
                        kept = list(compress(kept, own.tolist()))
                    joined = b" ".join(kept)
                    texts.append(joined.decode() if removed[-1] else text)
                    digests.append(hashlib.sha256(joined).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.string()), pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                    names=["row", "text", "n_words", "n_removed", "kept_sha256"],
                )

    return run


def repeated_stretches(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """``doc``, ``at``, ``n``, ``path``: edges of each document that an earlier one has too.

    ``n`` edges from word ``at`` on; ``path`` is their hash.
    """
    paths = texts.where("doc is not null").mapInArrow(_paths(window), "anchor long, path long, doc long, at int, n int, known boolean")
    same_anchor, same_path = Window.partitionBy("anchor"), Window.partitionBy("anchor", "path")
    placed = paths.select(
        "*",
        F.min("doc").over(same_path).alias("first_doc"),
        (F.min("path").over(same_anchor) != F.max("path").over(same_anchor)).alias("branches"),
        (F.min("doc").over(same_anchor) != F.max("doc").over(same_anchor)).alias("shared"),
    )
    repeats = F.col("known") | (F.col("first_doc") < F.col("doc"))
    placed = scratch.save(placed.where(repeats | (F.col("branches") & F.col("shared"))).select("doc", "at", "n", "path", repeats.alias("repeats")), "paths")

    branching = placed.where("not repeats").groupBy("doc").agg(F.collect_list(F.struct("at", "n", "path")).alias("stretches"))
    edges = scratch.save(texts.join(branching, "doc").mapInArrow(_edges(window), "edge long, doc long, at int"), "edges")
    first = edges.groupBy("edge").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc")
    single = edges.join(first, "edge").where("first_doc < doc").select("doc", "at", F.lit(1).alias("n"), F.col("edge").alias("path"))
    return placed.where("repeats").select("doc", "at", "n", "path").unionByName(single)


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every passage of ``window`` words or more that a document with a smaller id has too.

    Words are runs of characters other than ASCII white space. Repeats are judged on the
    input, so passages that are removed elsewhere count as well. Returns all columns of the
    input, with the remaining words joined by single blanks where any were removed (other
    texts are unchanged), and ``n_words``, ``n_removed`` and ``kept_sha256`` (digest of the
    remaining words), which replace columns of these names. Null texts stay null. Rows
    that share an id are one document, so they don't repeat each other. A row with a null
    id is neither searched nor changed.
    """
    scratch = Scratch(docs.sparkSession)
    added = {"n_words", "n_removed", "kept_sha256"}
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added | {text_col}))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"), others.alias("row"))
    found = repeated_stretches(texts.drop("row"), window, scratch)
    found = found.groupBy("doc").agg(F.collect_list(F.struct("at", "n", "path")).alias("stretches"))
    joined = texts.join(found, "doc", "left")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long, kept_sha256 string"
    out = joined.mapInArrow(_without_repeats(window), schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return out.select(*columns, "n_words", "n_removed", "kept_sha256")
