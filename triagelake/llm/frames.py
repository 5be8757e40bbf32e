"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from triagelake.functions.measures import total
from triagelake.session import session_settings
from triagelake.sources.scratch import materialise

MAX_BROADCAST_BYTES = 8 * 1024 * 1024

# The Parquet reader decodes thousands of rows per batch. With long arrays, only the row group size bounds memory use.
_STORING_DEFAULTS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_BYTES_PER_ROW = 16
_BYTES_PER_CELL = 8


class MeasuredSide(NamedTuple):
    """Materialized ``rows`` with a join hint applied, along with their row count and whether they are broadcast."""

    rows: DataFrame
    n_rows: int
    is_broadcast: bool


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    prefix_length = (
        max((len(name) - len(name.lstrip("_")) for name in df.columns), default=0) + 1
    )
    return ["_" * prefix_length + name for name in base_names]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, letting Spark clean up the upstream shuffle files."""
    with session_settings(df.sparkSession, {}, _STORING_DEFAULTS):
        return materialise(df)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and choose a join hint from the size estimated during the write.

    Data up to `MAX_BROADCAST_BYTES` is broadcast. Anything larger uses a sort-merge join with a shuffle on both
    sides, the plan shape that lets adaptive query execution split skewed partitions.
    """
    return materialize_measured_side(df).rows


def materialize_measured_side(df: DataFrame) -> MeasuredSide:
    """Like `materialize_join_side`, but also return the row count and whether the data is broadcast."""
    metrics = Observation()
    row_bytes = sum(
        map(_estimate_cell_bytes, df.schema), lit(_BYTES_PER_ROW).cast("bigint")
    )
    materialized = materialize(
        df.observe(metrics, total(row_bytes).alias("bytes"), count("*").alias("rows"))
    )
    can_broadcast = metrics.get["bytes"] <= MAX_BROADCAST_BYTES
    return MeasuredSide(
        broadcast(materialized) if can_broadcast else materialized.hint("merge"),
        metrics.get["rows"],
        can_broadcast,
    )


def materialize_merge_side(df: DataFrame) -> DataFrame:
    """Materialize a join side that scales with the corpus, hinting sort-merge so the plan is the same at any size."""
    return materialize(df).hint("merge")


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], value: str, sample_size: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct values per group, regardless of partitioning.

    Values are hashed into ``sample_size`` buckets, each keeping its minimum-hash value. Partial aggregation shrinks
    skewed groups or values before the shuffle. Returns ``group_cols``, the bucket (``draw``), its value and ``n_rows``.
    """
    value_hash = xxhash64(value)
    return df.groupBy(
        *group_cols, pmod(value_hash, lit(sample_size)).alias("draw")
    ).agg(min_by(value, value_hash).alias(value), count("*").alias("n_rows"))


def _estimate_cell_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return lit(_BYTES_PER_CELL)
    return (
        coalesce(octet_length(column(field.name).cast("string")), lit(0))
        + _BYTES_PER_CELL
    )
