"""A fixed-size bitmap of 64-bit keys that lets a scan skip rows before a shuffle.

The bitmap is built by Spark from any number of keys and has the same size
always, so it may be sent to every task.  It never misses a key; keys that
share a bit with another pass needlessly, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB; with 100 million keys about half of all other keys are still skipped.
FILTER_BITS = 1 << 27


def build_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> np.ndarray:
    """The bitmap of the non-null values of the bigint column ``key``, as bytes; ``bits`` is a power of two."""
    place: Column = F.col(key).bitwiseAND(F.lit(bits - 1)) + 1
    rows = (
        keys.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    )
    out = np.zeros(bits // 8, dtype=np.uint8)
    for bucket, bitmap in rows.toLocalIterator():
        at = (bucket - 1) * len(bitmap)
        part = np.frombuffer(bitmap, dtype=np.uint8)[: len(out) - at]
        out[at : at + len(part)] = part
    return out


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (int64 or uint64) may be among those the bitmap was built from."""
    place = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
