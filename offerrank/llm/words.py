"""Words of whole Arrow batches as 64-bit hashes, for work inside Spark tasks.

A batch of texts is one run of UTF-8 bytes. Words are found and hashed on that run with
NumPy, so no Python code runs per word. Batches are cut into chunks of about a quarter of a
megabyte: a task's memory depends on the longest single text (about 40 bytes per byte of it),
not on how many texts there are. Spark keeps idle Python workers for a while, and each holds
on to the memory of its largest chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and low bits are as good as random."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the value each byte adds to a word's hash."""

    inside: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(separators: bytes, lower: bool) -> WordRule:
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        codes = np.frombuffer(bytes(range(256)).lower() if lower else bytes(range(256)), np.uint8)
        return WordRule(inside, mixed(codes.astype(np.uint64) + np.uint64(1)))


_WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Runs of characters other than ASCII white space, unchanged.
BLANK_SEPARATED = WordRule.of(_WHITE_SPACE, lower=False)
#: The same, with A-Z lower-cased.
LOWER_BLANK_SEPARATED = WordRule.of(_WHITE_SPACE, lower=True)
#: Runs of ASCII letters (lower-cased), digits and non-ASCII characters.
LETTERS_AND_DIGITS = WordRule.of(bytes(b for b in range(0x80) if not chr(b).isalnum()), lower=True)


class Powers:
    """Powers of an odd base modulo 2**64, as many as the longest chunk so far needs."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.known = np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            factors = np.full(max(n, CHUNK_BYTES), self.base)
            factors[0] = 1
            self.known = np.multiply.accumulate(factors)
        return self.known[:n]


UP, DOWN = Powers(_BASE), Powers(_BASE_INVERSE)


@dataclass(frozen=True)
class Words:
    """All words of some texts, in order: hashes, byte ranges in ``data``, words per text."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on (itself included)."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.hashes))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def words_of(column: pa.Array, rule: WordRule) -> Words:
    """The words of every text of a string column; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    size = len(data)
    inside = rule.inside[data]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(size + 1, np.uint64)
    weighted = rule.values[data]
    weighted *= UP.first(size)
    np.cumsum(weighted, out=sums[1:])
    hashes = sums[ends]
    hashes -= sums[starts]
    hashes *= DOWN.first(size)[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(mixed(hashes), counts, starts, ends, data)


def chunks(batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, at the place of its first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += words[j : j + n]
    return mixed(out)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out
