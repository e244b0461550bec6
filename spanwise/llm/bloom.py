"""Bloom filters built from DataFrame operations, used to prefilter rows before a shuffle.

A 64-bit hash selects one word of the filter and a few bits within it, so a probe is a single lookup
in a broadcast table. Filter size is capped at ``max_words`` words. An overfull filter has a higher
false positive rate, which affects performance but not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
)

from spanwise.llm.frames import unique_column_name
from spanwise.plans.scratch import materialize

MAX_WORDS = 1 << 22
BITS_PER_HASH = 3

_SET_BITS_PER_WORD = 10


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words.

    ``words`` holds the index (``word``) and bit mask (``bits``) of each non-zero word.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_all(
        cls, df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing the hash of every row. Scans ``df`` twice."""
        return cls._of_patterns(_patterns(df, hash_col), df.count(), max_words)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every hash that occurs in more than one row.

        Hashes are first added to a distributed counting filter that grows with the input, with one
        counter per (word, bit mask) pair. Map-side aggregation means each task shuffles at most one
        record per distinct hash, so frequent hashes do not cause skew. Patterns seen at least twice
        are then merged into the broadcast filter.
        """
        counting_filter_size = _next_power_of_two(df.count())
        patterns = _patterns(df, hash_col).withColumn(
            "word", col("word") % counting_filter_size
        )
        duplicates = materialize(
            patterns.groupBy("word", "bits").count().filter("count > 1").drop("count")
        )
        return cls._of_patterns(
            duplicates, duplicates.count(), min(max_words, counting_filter_size)
        )

    @classmethod
    def _of_patterns(
        cls, patterns: DataFrame, count: int, max_words: int
    ) -> BloomFilter:
        target_size = _next_power_of_two(count * BITS_PER_HASH // _SET_BITS_PER_WORD)
        size = min(target_size, _next_power_of_two(max_words + 1) // 2)
        by_word = patterns.groupBy((col("word") % size).alias("word"))
        return cls(by_word.agg(bit_or("bits").alias("bits")), size)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        words_df = broadcast(self.words.toDF(word_col, bits_col))
        probed_df = df.join(
            words_df, _word_index(hash_col) % self.size == col(word_col), "left"
        )
        mask = _bit_mask(hash_col)
        might_contain = (
            coalesce(col(bits_col), lit(0)).bitwiseAND(mask).eqNullSafe(mask)
        )
        return probed_df.filter(might_contain).drop(
            word_col, bits_col
        ), probed_df.filter(~might_contain).drop(word_col, bits_col)


def _patterns(df: DataFrame, hash_col: Column) -> DataFrame:
    return df.select(
        _word_index(hash_col).alias("word"), _bit_mask(hash_col).alias("bits")
    )


def _word_index(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 6 * BITS_PER_HASH)


def _bit_mask(hash_col: Column) -> Column:
    shifted = (shiftrightunsigned(hash_col, 6 * i) for i in range(BITS_PER_HASH))
    bit_positions = (value.bitwiseAND(63).cast("int") for value in shifted)
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()
