"""A fixed-size Bloom filter for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter with one bit per hash, capped at `_MAX_WORDS` 64-bit words so it can always be broadcast.

    There are no false negatives, and the false positive rate is proportional to the number of bits set. Beyond about
    50 million hashes it filters out little, and the downstream join does the same work it would without the filter.
    """

    def __init__(self, wanted: DataFrame, hash_col: Column):
        self._words = wanted.groupBy(_word_index(hash_col).alias("sieve_word")).agg(
            F.bit_or(_bit_mask(hash_col)).alias("sieve_bits")
        )

    def sift(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        is_set = (F.col("sieve_word") == _word_index(hash_col)) & (
            F.col("sieve_bits").bitwiseAND(_bit_mask(hash_col)) != 0
        )
        return df.join(F.broadcast(self._words), is_set, "semi")

    def for_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a vectorized membership test for arrays of unsigned hashes."""
        nonzero_words = self._words.toArrow()
        words = np.zeros(_MAX_WORDS, np.int64)
        words[nonzero_words["sieve_word"].to_numpy()] = nonzero_words[
            "sieve_bits"
        ].to_numpy()
        broadcast_words = self._words.sparkSession.sparkContext.broadcast(
            words.view(np.uint64)
        )
        return lambda hashes: (
            broadcast_words.value[(hashes >> 6) % _MAX_WORDS] >> hashes % 64 & 1
        ).astype(bool)


def bloom_filter_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join on `join_key`, prefiltering `large_df` to reduce the shuffle. `small_df` is scanned twice."""
    return (
        BloomFilter(small_df, F.xxhash64(join_key))
        .sift(large_df, F.xxhash64(join_key))
        .join(small_df, join_key)
    )


def _word_index(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 6) % _MAX_WORDS


def _bit_mask(hash_col: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
