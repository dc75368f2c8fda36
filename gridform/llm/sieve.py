"""Semi and anti joins that use a bitmap prefilter to avoid shuffling the whole corpus.

The key table can be arbitrarily large, so a bitmap of its hashed keys, at most ``BITMAP_WORDS``
rows, is broadcast instead. The bitmap has no false negatives, so only rows that pass it enter the
exact join. A very large key table saturates the bitmap, which affects speed but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gridform.functions.text import backticked
from gridform.operators.joins import lookup

BITMAP_WORDS = 1 << 21


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows whose join key is in ``keys_df``, plus some false positives."""
    return _filter_by_bitmap(df, keys_df, on, "left_semi")


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose join key is in ``keys_df``. Scans ``keys_df`` twice."""
    return _exact_join(df, keys_df, on, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows with no match in ``keys_df``. Scans both inputs more than once."""
    return _filter_by_bitmap(df, keys_df, on, "left_anti").union(
        _exact_join(df, keys_df, on, "anti")
    )


def _exact_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    joined_df = lookup(
        prefilter_by_keys(df, keys_df, on), keys_df.select(*on), on, how, skewed_like=df
    )
    return joined_df.select(*map(backticked, df.columns))


def _filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    word_index = pmod(shiftright(xxhash64(*on), 6), lit(BITMAP_WORDS))
    bit_index = pmod(xxhash64(*on), lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    is_set = (word_index == bitmap_df["_sieve_word"]) & (
        getbit(bitmap_df["_sieve_bits"], bit_index) == 1
    )
    return df.join(broadcast(bitmap_df), is_set, how)
