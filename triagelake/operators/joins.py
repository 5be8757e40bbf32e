"""Joins that attach group aggregates to rows, avoiding a window that would process each group in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from triagelake.functions.measures import total
from triagelake.sources.scratch import materialise

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_CELL = 16

# The Bloom filter is a table of at most this many 64-bit words. Each key sets bits in a single word.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Each side gets its own shuffle, even if it was just aggregated by these keys. This plan shape lets
    adaptive query execution (AQE) broadcast a side that turns out to be small or split a skewed key.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in ``lookup_df``, plus some false positives, without shuffling ``df``.

    The lookup keys are broadcast as a Bloom filter of bounded size. Its theoretical false positive rate is about 2% for
    6 million keys and 50% for 30 million. Nulls compare equal. Mismatched key types hash differently, so all rows pass.
    """
    return _join_bloom_filter(df, lookup_df, keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out."""
    return _join_bloom_filter(df, lookup_df, keys, "left_anti")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a summary to a large table with `null_safe_join`, without shuffling the table if the summary is small.

    The summary is materialised first, and broadcast if its uncompressed size is within ``max_broadcast_bytes``.
    Otherwise a sort-merge join is used, with AQE splitting skewed keys. In that case an inner join shuffles only
    the rows that pass `bloom_semi_join`.
    """
    cell_bytes = (
        coalesce(octet_length(col(column).cast("string")), lit(0)).cast("bigint")
        + _BYTES_PER_CELL
        for column in summary_df.columns
    )
    size_observation = Observation()
    materialised_df = materialise(
        summary_df.observe(
            size_observation, total(reduce(add, cell_bytes)).alias("bytes")
        )
    )
    if size_observation.get["bytes"] <= max_broadcast_bytes:
        return null_safe_join(df, broadcast(materialised_df), keys, how)
    left_df = bloom_semi_join(df, materialised_df, keys) if how == "inner" else df
    return null_safe_join(left_df, materialised_df.hint("merge"), keys, how)


def _join_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return df.filter(lit(how == "left_semi"))
    key_hash = xxhash64(*keys)
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(key_mask).alias("_filter_bits")
    )
    might_contain = (word_index == col("_filter_word")) & (
        key_mask.bitwiseAND(bitwise_not("_filter_bits")) == 0
    )
    return df.join(broadcast(bloom_filter_df), might_contain, how)
