"""Large sets of hashes as bit arrays of bounded size, to pick rows where they
are read."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fewest and most bits of a sieve, as powers of two: 128 KB to 32 MB.
_FEWEST, _MOST = 20, 28


class Sieve:
    """A set of hashes as one bit each; it may hold others by chance."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, len(bits) * 8 - 1

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.mask
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def sieve_of(keys: DataFrame) -> Sieve:
    """A sieve of the long column h, put together from blocks of 4 KB."""
    n = min(_MOST, max(_FEWEST, (16 * keys.count()).bit_length()))
    place = keys.select(F.col("h").bitwiseAND(F.lit((1 << n) - 1)).alias("place"))
    blocks = place.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros(1 << (n - 3), np.uint8)
    for r in blocks.toLocalIterator():
        bits[r.block * 4096 : (r.block + 1) * 4096] = np.frombuffer(r.bits, np.uint8)
    return Sieve(bits)
