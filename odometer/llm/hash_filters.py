"""Sets of 64-bit hashes as bitmaps of fixed size, small enough to send to every task.

A bitmap answers "maybe in the set" or "surely not". Its size is an argument and does not
grow with the set; a fuller one only lets more rows pass to the exact join behind it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """The hashes of ``column`` as a bitmap of 2 ** bits bits (15 at least); null is left out."""
    place = F.shiftrightunsigned(column, 64 - bits) + 1  # the bitmap functions count from 1
    marked = df.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map"))
    out = np.zeros(1 << bits - 3, np.uint8)
    for row in marked.collect():  # 2 ** (bits - 15) rows of 4 KiB at most
        out[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.map, np.uint8)
    return out


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether the set may hold it."""
    place = hashes >> np.uint64(64 - (len(bitmap).bit_length() + 2))
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) != 0
