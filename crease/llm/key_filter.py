"""A bitmap of keys that tasks use to leave out most rows without a partner before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS = 20
MAX_BITS = 30
BITS_A_KEY = 16
PAGE = 32_768


class KeyFilter:
    """Tells of any 64-bit key whether it may be among those of a table; it never turns away one that is."""

    def __init__(self, bits: bytes):
        self.bits = bits

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self.bits, np.uint8)
        at = keys.astype(np.int64) & (8 * len(bits) - 1)
        return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def key_filter(df: DataFrame, key: str) -> KeyFilter:
    """A filter of ``df``'s distinct keys (longs with evenly spread low bits), with 16 bits a key or more.

    It takes at most 128 MB. From 64 million keys on it turns away fewer other
    keys, so more rows reach the exact step behind it; results stay the same.
    """
    n = df.count()
    width = min(max((BITS_A_KEY * n).bit_length(), MIN_BITS), MAX_BITS)
    bit = F.col(key).bitwiseAND(F.lit((1 << width) - 1)).alias("bit")
    where = df.select(bit).select(F.shiftright("bit", 15).alias("page"), F.col("bit").bitwiseAND(F.lit(PAGE - 1)).alias("at"))
    out = bytearray(1 << (width - 3))
    for page, bits in where.groupBy("page").agg(F.bitmap_construct_agg("at").alias("bits")).toLocalIterator():
        out[page * PAGE // 8 : page * PAGE // 8 + len(bits)] = bits
    return KeyFilter(bytes(out))
