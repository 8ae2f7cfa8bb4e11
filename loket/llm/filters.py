"""Filters of known hashes with a fixed size.

A filter answers "surely not" or "perhaps", so it only spares a join the rows
that can't match. It takes 2**FILTER_BITS bits, 4 MB, however many hashes it
holds; a fuller filter lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25
# Bits of one bitmap of Spark's bitmap functions.
_BITMAP = 1 << 15


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """The column ``key`` as a bit array of fixed size, put together by Spark from about a thousand bitmaps."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    maps = (hashes.select((slot / _BITMAP).cast("int").alias("part"), (slot % _BITMAP).alias("place"))
            .groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps:
        bits[row["part"] * _BITMAP // 8 :][: _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def known_keys(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter may hold."""
    slot = key >> np.uint64(64 - FILTER_BITS)
    return bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
