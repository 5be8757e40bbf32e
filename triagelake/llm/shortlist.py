"""Joining a corpus with a list that few of its rows are on, without shuffling the rest, in built-in functions only.

A list that is too large to broadcast is reduced to a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key
sets a few bits in one 64-bit block. The filter has a fixed number of blocks, so it can always be broadcast. Only the
rows that pass it go through the exact, shuffled join, so it changes the cost and never the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from triagelake.llm.frames import (
    column,
    materialize_measured_side,
    unused_column_names,
    materialize,
)

# 2**20 blocks are at most 16 MiB with their numbers. They stop nine in ten unlisted rows up to 12 million entries.
BLOCK_NUMBER_BITS = 20

# A fuller filter would pass about every second row, and is not worth building.
MAX_ENTRIES_PER_BLOCK = 32

_BITS_PER_KEY = 3


class BloomFilteredLookup:
    """Stored ``entries`` to look rows up in, by a column ``key`` that has the same type on both sides."""

    def __init__(self, entries: DataFrame, key: str) -> None:
        side = materialize_measured_side(entries)
        self._entries = side.rows
        self._key = key
        self._filter = None
        if (
            not side.is_broadcast
            and side.n_rows <= MAX_ENTRIES_PER_BLOCK << BLOCK_NUMBER_BITS
        ):
            block, bits = _bloom_filter_position(key)
            self._filter = materialize(
                side.rows.groupBy(block.alias("block")).agg(bit_or(bits).alias("bits"))
            )

    def join(self, rows: DataFrame) -> DataFrame:
        """Each row beside each entry of its key."""
        return self._sift(rows, passing=True).join(self._entries, self._key)

    def listed(self, rows: DataFrame) -> DataFrame:
        """The rows that have an entry."""
        return self._sift(rows, passing=True).join(
            self._entries, self._key, "left_semi"
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """The rows without an entry, as are all with a null key. With a filter, ``rows`` is read twice."""
        cleared = self._sift(rows, passing=True).join(
            self._entries, self._key, "left_anti"
        )
        return (
            cleared
            if self._filter is None
            else cleared.unionByName(self._sift(rows, passing=False))
        )

    def _sift(self, rows: DataFrame, passing: bool) -> DataFrame:
        if self._filter is None:
            return rows
        number, content = unused_column_names(rows, "block", "bits")
        block, bits = _bloom_filter_position(self._key)
        beside = rows.join(
            broadcast(self._filter.toDF(number, content)), block == col(number), "left"
        )
        passes = col(content).bitwiseAND(bits).eqNullSafe(bits)
        return beside.filter(passes if passing else ~passes).drop(number, content)


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    """A key's block, from the high end of its hash, and its bits there, from the low end."""
    hashed = xxhash64(column(key))
    one = lit(1).cast("bigint")
    places = (
        shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_KEY)
    )
    bits = reduce(
        lambda found, place: found.bitwiseOR(call_function("shiftleft", one, place)),
        places,
        lit(0),
    )
    return shiftrightunsigned(hashed, 64 - BLOCK_NUMBER_BITS), bits
