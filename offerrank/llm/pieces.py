"""SentencePiece ids of whole texts from a table of distinct words.

Most vocabularies have no piece that goes on after a word into the white space behind it.
A text then falls into chunks, each a run of white-space markers and the word after it,
that are segmented independently. Each task keeps a table of the distinct chunks it has
met, segments every one of them once, and joins the ids back by position. Texts never leave
their task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, types as T
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: Characters of a text that are segmented at a time, give or take a chunk.
SPAN = 1 << 20
#: New words that are segmented in one call.
TOGETHER = 512
#: Distinct chunks in a task's table before it starts anew.
TABLE_SIZE = 1 << 18


class ChunkTable:
    """Ids of the distinct chunks met so far, for one vocabulary."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.begins = np.array([piece[0] == MARKER for piece in pieces])
        crosses = any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)
        self.chunk = re.compile("(?s:.+)" if crosses else f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")
        self.word = re.compile(f"{MARKER}[^{MARKER}]+")
        self.border = None if crosses else re.compile(f"(?<!{MARKER}){MARKER}")
        self.before = len(self.model.encode("x"))
        self.end = array("i", [self.model.eos_id()]).tobytes()
        self.ids: dict[str, bytes] = {}

    def _segment(self, chunks: list[str]) -> None:
        """Add new chunks.

        Words behind a single marker go to the library as one text: each piece that begins with
        a marker begins the next word. Other chunks go one by one, and those with markers behind a
        letter, which keeps the library from adding a marker of its own.
        """
        words = [c for c in chunks if self.word.fullmatch(c)]
        for start in range(0, len(words), TOGETHER):
            part = words[start : start + TOGETHER]
            ids = np.array(self.model.encode("".join(part)[1:]), np.int32)
            edges = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            self.ids.update(zip(part, (raw[a:b] for a, b in pairwise(edges)), strict=True))
        for chunk in set(chunks).difference(words):
            marked = chunk[0] == MARKER
            ids = self.model.encode("x" + chunk if marked else chunk)
            self.ids[chunk] = array("i", ids[self.before :] if marked else ids).tobytes()

    def _spans(self, texts: Iterable[str]) -> Iterator[tuple[str, bool]]:
        """All texts with markers, long ones in parts, and whether a part is its text's last."""
        for text in texts:
            marked, start = self.model.normalize(text) if self.border else text, 0
            while border := self.border and self.border.search(marked, start + SPAN):
                yield marked[start : border.start()], False
                start = border.start()
            yield marked[start:], True

    def _groups(self, texts: Iterable[str]) -> Iterator[list[tuple[str, bool]]]:
        group, size = [], 0
        for span in self._spans(texts):
            group.append(span)
            size += len(span[0])
            if size >= SPAN:
                yield group
                group, size = [], 0
        yield group

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids and the end id, as 32-bit numbers."""
        own: list[bytes] = []
        for group in self._groups(texts):
            chunks = [self.chunk.findall(span) for span, _ in group]
            if len(self.ids) > TABLE_SIZE:
                self.ids.clear()
            self._segment(list(set(chain.from_iterable(chunks)).difference(self.ids)))
            for found, (_, last) in zip(chunks, group, strict=True):
                own.extend(map(self.ids.__getitem__, found))
                if last:
                    yield b"".join([*own, self.end])
                    own = []


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


class PieceCodec:
    """Columns that encode and decode texts with one SentencePiece vocabulary.

    ``model_file`` is read once by the driver (default: ``piece_bpe_32k.model`` in the folder
    that ``TOKENIZER_DIR`` names). Null and empty texts have no pieces; ``encode`` adds the
    vocabulary's end id to each. Null ids decode to null.
    """

    def __init__(self, model_file: str | None = None):
        with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            self._model = file.read()

    def encode(self, text: Column) -> Column:
        model = self._model

        @arrow_udf(T.ArrayType(T.IntegerType()))
        def piece_ids(texts: pa.Array) -> pa.Array:
            rows = list(_table(model).encode(text.as_py() or "" for text in texts))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in rows)])
            if ends[-1] >= 1 << 31:
                raise OverflowError("these texts have over two thousand million ids; use smaller Arrow batches")
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

        return piece_ids(text)

    def decode(self, ids: Column) -> Column:
        model = self._model

        @arrow_udf(T.StringType())
        def decoded(rows: pa.Array) -> pa.Array:
            own, known = _table(model).model, rows.is_valid().to_pylist()
            ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            texts = (own.decode(part.tolist()) for part in np.split(ids, ends[:-1]))
            return pa.array([text if valid else None for text, valid in zip(texts, known, strict=False)], pa.string())

        return decoded(ids)
