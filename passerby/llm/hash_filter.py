"""A bitmap of hashes, of one size whatever their number, for telling early which rows can matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 1 << 25
BUCKET_BITS = 1 << 15  # of Spark's bitmap functions


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A fixed number of bits, set at the places of the hashes in column ``hash``; false hits only cost time."""
    place = F.pmod("hash", F.lit(FILTER_BITS)) + 1  # Spark numbers bits from 1
    buckets = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for r in buckets:
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.reshape(-1)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of some 64-bit hashes have their bit set."""
    place = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
