"""Validation and deduplication of captured arrival events."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from triagelake.functions.dates import SECONDS_PER_HOUR, readable_time
from triagelake.functions.evaluation import prevent_inlining
from triagelake.operators.grouping import split_duplicate_candidates
from triagelake.sources.datasets import CAPTURED_EVENT_COLUMNS, EVENT_FIELDS

ALLOWED_LATENESS_SECONDS = 600
LEFT_BEFORE_TREATMENT = "Left before treatment"
SHIFT_HOURS = 8

_CAPTURE_ORDER = (
    "ingested_at",
    *(column for column in EVENT_FIELDS if column != "event_id"),
)


def event_rejection_reason() -> Column:
    """Return the rejection reason for a captured row, or null if it is valid."""
    has_invalid_time = readable_time(col("arrival_time")).isNull()
    return when(isnull("event_id"), "no_event_id").when(
        has_invalid_time, "bad_arrival_time"
    )


def filter_valid_events(captured_df: DataFrame) -> DataFrame:
    """Parse ``arrival_time`` as a timestamp and keep rows with an id and a valid time. Duplicates are retained."""
    return (
        captured_df.select(*CAPTURED_EVENT_COLUMNS)
        .withColumn(
            "arrival_time", prevent_inlining(readable_time(col("arrival_time")))
        )
        .filter(isnotnull("event_id") & isnotnull("arrival_time"))
    )


def keep_first_captures(
    events_df: DataFrame, columns: Collection[str] = tuple(CAPTURED_EVENT_COLUMNS)
) -> DataFrame:
    """Return ``columns`` of the earliest capture per event id, using the other fields in order as tie-breakers.

    This is an aggregation, so duplicates are reduced map-side. Fields that come after the last requested
    column in the sort order cannot affect the result, so they are not read.
    """
    last_requested_index = max(
        (index for index, column in enumerate(_CAPTURE_ORDER) if column in columns),
        default=0,
    )
    first_capture = F.min(struct(*_CAPTURE_ORDER[: last_requested_index + 1]))
    return (
        events_df.groupBy("event_id")
        .agg(first_capture.alias("first"))
        .select("event_id", "first.*")
        .select(*columns)
    )


def deduplicate_events(
    captured_df: DataFrame, columns: Collection[str] = tuple(CAPTURED_EVENT_COLUMNS)
) -> DataFrame:
    """Return each event's first valid capture in a stored table, sorting and shuffling only duplicate candidates."""
    candidates_df, unique_df = split_duplicate_candidates(
        captured_df, ["event_id"], captured_df.count()
    )
    return keep_first_captures(filter_valid_events(candidates_df), columns).union(
        filter_valid_events(unique_df).select(*columns)
    )


def left_before_treatment() -> Column:
    """Return whether the patient left before treatment; never null."""
    return col("disposition").eqNullSafe(LEFT_BEFORE_TREATMENT)


def shift_start() -> Column:
    """Return the start of the shift containing ``arrival_time``. The first shift of a day starts at midnight UTC."""
    epoch_seconds = unix_seconds("arrival_time")
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(SHIFT_HOURS * SECONDS_PER_HOUR))
    )
