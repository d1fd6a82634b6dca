"""A bounded bit table of 64-bit keys, for leaving out rows that a later join would drop.

The table has a fixed size whatever the number of keys, so it can go to every
task.  It may let through a key that is not there, never the other way round,
so the exact join that follows gives the same rows with it and without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27  # 2**27 bits are 16 MB


def key_filter(df: DataFrame, key: str, bits: int = FILTER_BITS) -> np.ndarray:
    """The bit table of a long column; a key's top ``bits`` bits are its place."""
    place = F.shiftrightunsigned(key, 64 - bits) + 1  # the bitmap functions count from 1
    rows = (df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(1 << bits - 3, dtype=np.uint8)
    for bucket, part in rows:
        if part is not None and bucket is not None:
            start = (bucket - 1) * 4096
            table[start:start + len(part)] = np.frombuffer(part, dtype=np.uint8)[:len(table) - start]
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key may be in the table."""
    place = keys >> np.uint64(64 - (len(table).bit_length() + 2))
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1
