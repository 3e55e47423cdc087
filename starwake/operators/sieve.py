"""Bloom filter for selecting the rows of a few keys without shuffling a wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
WORDS = 2**21


class KeyBloomFilter:
    """A single-hash Bloom filter stored as a broadcast bitmap.

    There are no false negatives. The false positive rate is about 0.1% for 130,000 keys and 50%
    for 90 million, so use it only as a prefilter before an exact match.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        bitmap = keys.groupBy(self._word()).agg(F.bit_or(self._bit()).alias("_bits"))
        self._marks = F.broadcast(bitmap)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._marked(rows).filter(self._is_marked()).select(*rows.columns)

    def rest(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of `passed`."""
        return self._marked(rows).filter(~self._is_marked()).select(*rows.columns)

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", self._word()).join(self._marks, "_word", "left")

    def _is_marked(self) -> Column:
        return F.coalesce("_bits", F.lit(0)).bitwiseAND(self._bit()) != 0

    def _word(self) -> Column:
        return (
            F.shiftright(F.xxhash64(self._key), 6).bitwiseAND(WORDS - 1).alias("_word")
        )

    def _bit(self) -> Column:
        return F.expr(f"shiftleft(1L, CAST(xxhash64({self._key}) & 63 AS INT))")
