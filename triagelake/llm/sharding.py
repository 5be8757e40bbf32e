"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key's shard follows from the key and the number of shards alone, so there is no ring or table to keep. Growing from
n to n + 1 shards moves one key in n + 1, and only into the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from triagelake.llm.frames import column, materialize_join_side, unused_column_names

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757
_LIMB_BITS = 22
_LIMB_MASK = (1 << _LIMB_BITS) - 1

# A key makes about ln(shards) jumps. The odds that any of the 2**64 keys makes this many are below 1e-30.
_MAX_JUMPS = 128

_BAND_BITS = 16


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit key."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {shards}"
        )

    def jump(state: Column, _: Column) -> Column:
        stretch = lit(float(2**31)) / (shiftrightunsigned(state.random, 33) + 1)
        landed = _jump_state(
            _next_random(state.random),
            state.target,
            floor((state.target + 1) * stretch),
        )
        return when(state.target < shards, landed).otherwise(state)

    zero = lit(0).cast("bigint")
    jumps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(
        jumps, _jump_state(_next_random(key), zero, zero), jump
    ).shard.cast("int")


def shard_for_key(key: str, shards: int) -> Column:
    """The shard of a column's value. The value is hashed as text, so widening its type moves nothing."""
    return jump_hash(xxhash64(column(key).cast("string")), shards)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """All rows with their ``shard`` and a ``slot`` that numbers each shard's rows from 0 without gaps.

    Rows with the same key share a shard, and so do all rows with a null key. Slots follow a hash of ``order_by``, so
    they do not depend on how the input is partitioned; rows that agree in those columns get neighbouring slots.

    No task sorts a whole shard. The hash cuts it into bands, which are counted first and then numbered apart, so
    ``rows`` is read twice.
    """
    lot, band, before = unused_column_names(rows, "lot", "band", "before")
    band_bits = max(1, _BAND_BITS - shards.bit_length())
    order = [column(name) for name in order_by]
    placed = rows.withColumns(
        {"shard": shard_for_key(key, shards), lot: xxhash64(*order)}
    )
    placed = placed.withColumn(band, shiftright(lot, 64 - band_bits))

    running = F.sum("count").over(Window.partitionBy("shard").orderBy(band))
    starts = (
        placed.groupBy("shard", band)
        .count()
        .select("shard", band, (running - col("count")).alias(before))
    )
    place = row_number().over(Window.partitionBy("shard", band).orderBy(lot, *order))
    numbered = placed.join(materialize_join_side(starts), ["shard", band]).withColumn(
        "slot", col(before) + place - 1
    )
    return numbered.select(
        *map(column, rows.drop("shard", "slot").columns), "shard", "slot"
    )


def rows_to_move(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows whose shard changes with the number of shards, with their ``shard`` and ``new_shard``. No shuffle."""
    placed = rows.withColumns(
        {
            "shard": shard_for_key(key, shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return placed.filter(col("shard") != col("new_shard"))


def _jump_state(random: Column, shard: Column, target: Column) -> Column:
    return struct(random.alias("random"), shard.alias("shard"), target.alias("target"))


def _next_random(value: Column) -> Column:
    """``value * _MULTIPLIER + 1`` modulo 2**64, by long multiplication, since overflow is an error in ANSI mode."""
    shifts = range(0, 64, _LIMB_BITS)
    limbs = [
        shiftrightunsigned(value, shift).bitwiseAND(_LIMB_MASK) for shift in shifts
    ]
    factors = [(_MULTIPLIER >> shift) & _LIMB_MASK for shift in shifts]
    result, carry = lit(0), lit(1)
    for place, shift in enumerate(shifts):
        digit = sum(
            (limbs[index] * factors[place - index] for index in range(place + 1)), carry
        )
        result = result.bitwiseOR(shiftleft(digit.bitwiseAND(_LIMB_MASK), shift))
        carry = shiftright(digit, _LIMB_BITS)
    return result
