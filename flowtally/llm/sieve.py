"""A size-bounded Bloom filter, built with Spark and probed with arrays of keys inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flowtally.functions.columns import named

_MAX_WORDS = 2**20
# A key's low bits select a word, and these three groups of its high bits select bits in that word.
_HASH_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of at most 8 MB that drops most non-matching keys before a shuffle.

    There are no false negatives. Saturating the filter only raises the false positive rate.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build a filter from the 64-bit hashes in the `key` column of a materialized table."""
        words = np.zeros(min(2 ** (df.count() // 3).bit_length(), _MAX_WORDS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _HASH_BIT_SHIFTS
        )
        word_masks = (
            df.groupBy(*named(place=f"int(key & {len(words) - 1})"))
            .agg(*named(bits=f"bit_or({mask_sql})"))
            .toArrow()
        )
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys & (len(self.words) - 1)]
        all_bits_set = 1
        for shift in _HASH_BIT_SHIFTS:
            all_bits_set = all_bits_set & (words >> ((keys >> shift) & 63))
        return all_bits_set == 1
