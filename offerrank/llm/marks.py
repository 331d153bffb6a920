"""A fixed-size bitmap of keys, to drop rows that can't join before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
_PART = 32768  # bits in each bitmap that Spark's bitmap functions build


class Marks:
    """Keys of a table by their lowest bits.

    Keys that are absent may seem present, more often the more keys there are, so a join has
    to follow. The driver and each task hold 8 MB, however many keys there are.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one long column."""
        bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        bitmap = np.zeros(BITS // 8, np.uint8)
        for row in parts.collect():
            start = (row.part - 1) * _PART // 8
            bitmap[start : start + _PART // 8] = np.frombuffer(row.bits, np.uint8)
        self._shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def __reduce__(self) -> tuple:
        return _received, (self._shared,)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        bit = keys.astype(np.int64, copy=False) & (BITS - 1)
        return (self._shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0

    def release(self) -> None:
        """Free the tasks' copies once no table that needs them will be computed any more."""
        self._shared.unpersist()


def _received(shared) -> Marks:
    marks = Marks.__new__(Marks)
    marks._shared = shared
    return marks
