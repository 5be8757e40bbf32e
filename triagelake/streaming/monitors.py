"""Gold tables updated incrementally, directly from the Bronze events.

No watermark is used: late rows are still counted and update their hour or shift. Hourly and per-shift counts are
recomputed by day partition from a single table of observed events. Only the trust board, which counts across days,
keeps event IDs in Spark's state store. Each micro-batch writes only what it changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lag,
    struct,
    unix_micros,
    unix_seconds,
    window,
)

from triagelake.functions.dates import SECONDS_PER_HOUR, utc_date
from triagelake.functions.sketches import estimate_distinct_count
from triagelake.operators.events import (
    SHIFT_HOURS,
    left_before_treatment,
    shift_start,
    filter_valid_events,
)
from triagelake.operators.reshape import rebalance_by_partition, union_by_name
from triagelake.session import create_literal_df, run_concurrently
from triagelake.sources.lakehouse import Layer
from triagelake.sources.scratch import materialise
from triagelake.streaming.repeats import deduplicate_stream
from triagelake.streaming.runner import process_available_batches
from triagelake.streaming.upsert import (
    overwrite_day_partitions,
    make_upsert_merge,
    filter_affected_partitions,
    upsert,
)

OBSERVED_EVENTS_TABLE = "live_sightings"
EVENTS_OVER_TIME_TABLE = "live_events_over_time"
LEFT_BEFORE_RATES_TABLE = "live_left_before_rates"
RATE_SPIKES_TABLE = "live_left_before_rises"
TRUST_ACTIVITY_TABLE = "live_trust_activity"
TRUST_BOARD_TABLE = "live_trust_board"
DAILY_ESTIMATES_TABLE = "live_daily_estimates"


def refresh_counts(captured: DataFrame, gold: Layer) -> dict[str, DataFrame]:
    """Append new rows to the observed events table and recompute hourly and per-shift counts for the affected days.

    The stream is stateless. Only distinct event IDs are counted, so replaying a batch does not change the counts.
    """
    aggregators = {
        EVENTS_OVER_TIME_TABLE: _compute_hourly_counts,
        LEFT_BEFORE_RATES_TABLE: _compute_left_before_rates,
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Use the layer's session, where, unlike in the stream's, adaptive execution splits skewed day partitions.
        new_df = create_literal_df(gold.spark, [], dict(batch_df.dtypes)).union(
            materialise(batch_df)
        )
        gold.append(OBSERVED_EVENTS_TABLE, rebalance_by_partition(new_df, "day"), "day")
        affected_df = filter_affected_partitions(
            gold.read(OBSERVED_EVENTS_TABLE, batch_df.schema), new_df, "day"
        )
        run_concurrently(
            gold.spark,
            lambda table: overwrite_day_partitions(
                aggregators[table](affected_df), gold, table, "day"
            ),
            aggregators,
        )

    observed_df = filter_valid_events(captured).select(
        "event_id",
        "org_code",
        "arrival_time",
        left_before_treatment().alias("left_before"),
        utc_date("arrival_time").alias("day"),
    )
    process_available_batches(observed_df, gold, OBSERVED_EVENTS_TABLE, process_batch)
    return {
        name: gold.register(name, aggregate(observed_df).schema, "day").drop("day")
        for name, aggregate in aggregators.items()
    }


def refresh_events_over_time(captured: DataFrame, gold: Layer) -> DataFrame:
    """Refresh and return the distinct event count per UTC hour of arrival."""
    return refresh_counts(captured, gold)[EVENTS_OVER_TIME_TABLE]


def refresh_left_before_rates(captured: DataFrame, gold: Layer) -> DataFrame:
    """Refresh and return the share of distinct events where the patient left before treatment, per trust and shift."""
    return refresh_counts(captured, gold)[LEFT_BEFORE_RATES_TABLE]


def _compute_hourly_counts(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("day", window("arrival_time", "1 hour"))
        .agg(count_distinct("event_id").alias("events"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "events",
            "day",
        )
    )


def _compute_left_before_rates(sightings: DataFrame) -> DataFrame:
    """Compute left-before-treatment rates per trust and shift. An event is flagged if any of its records is."""
    return (
        sightings.groupBy(
            "day", "org_code", shift_start().alias("shift_start"), "event_id"
        )
        .agg(bool_or("left_before").alias("left_before"))
        .groupBy("day", "org_code", "shift_start")
        .agg(count("*").alias("events"), count_if("left_before").alias("left_before"))
        .withColumn("left_rate", col("left_before") / col("events"))
        .select("org_code", "shift_start", "events", "left_before", "left_rate", "day")
    )


def detect_rate_spikes(
    rates_df: DataFrame, min_left_before: int = 2, factor: int = 2
) -> DataFrame:
    """Return the shifts whose rate is at least ``factor`` times that of the trust's immediately preceding shift.

    Rates are compared by cross-multiplying the counts, so rounding cannot hide an exact doubling. The window
    holds one row per shift, regardless of a trust's event volume.
    """
    trust_window = Window.partitionBy("org_code").orderBy("shift_start")
    previous = col("before")
    is_adjacent = (
        unix_seconds("shift_start") - unix_seconds(previous["shift_start"])
        == SHIFT_HOURS * SECONDS_PER_HOUR
    )
    decimal_type = "decimal(19, 0)"
    is_spike = col("left_before").cast(decimal_type) * previous["events"] >= (
        previous["left_before"] * factor
    ).cast(decimal_type) * col("events")
    return (
        rates_df.filter(isnotnull("org_code"))
        .withColumn(
            "before",
            lag(struct("shift_start", "events", "left_before", "left_rate")).over(
                trust_window
            ),
        )
        .filter((col("left_before") >= min_left_before) & is_adjacent & is_spike)
        .select(*rates_df.columns, previous["left_rate"].alias("previous_rate"))
    )


def refresh_sharp_rises(captured: DataFrame, gold: Layer) -> DataFrame:
    """Rebuild the rate spikes table from the current rates, so spikes invalidated by late rows are removed."""
    return gold.replace(
        RATE_SPIKES_TABLE, detect_rate_spikes(refresh_left_before_rates(captured, gold))
    )


def refresh_trust_board(
    captured: DataFrame, statuses: DataFrame, gold: Layer
) -> DataFrame:
    """Publish one row per trust with its event count, inactivity duration and matching row from ``statuses``.

    Inactivity is measured up to the latest event across all trusts, so it changes even for trusts with no new
    events. It is therefore computed from the stored activity when the board is published.
    """
    events_df = filter_valid_events(captured).filter(isnotnull("org_code"))
    # A redelivery is not a new event but may have a later arrival time, so timestamps bypass deduplication.
    observed_df = union_by_name(
        [
            deduplicate_stream(events_df.select("event_id", "org_code")),
            events_df.select("org_code", "arrival_time"),
        ]
    )
    totals_df = observed_df.groupBy("org_code").agg(
        count("event_id").alias("events"),
        F.max("arrival_time").alias("latest_arrival_time"),
    )
    activity_df = _upsert_aggregate(totals_df, gold, TRUST_ACTIVITY_TABLE, ["org_code"])

    max_arrival_time = activity_df.agg(F.max("latest_arrival_time")).scalar()
    inactive_minutes = floor(
        (unix_micros(max_arrival_time) - unix_micros("latest_arrival_time"))
        / 60_000_000
    )
    board_df = activity_df.withColumn("silent_minutes", inactive_minutes).join(
        statuses, "org_code", "left"
    )
    return gold.replace(TRUST_BOARD_TABLE, board_df)


def refresh_daily_estimates(captured: DataFrame, gold: Layer) -> DataFrame:
    """Refresh delivery and estimated distinct event counts per UTC day and outcome. State is one sketch per group."""
    estimates_df = (
        filter_valid_events(captured)
        .groupBy(utc_date("arrival_time").alias("arrival_date"), "disposition")
        .agg(
            count("*").alias("deliveries"),
            estimate_distinct_count("event_id").alias("events"),
        )
    )
    keys = ["arrival_date", "disposition"]
    return _upsert_aggregate(
        estimates_df, gold, DAILY_ESTIMATES_TABLE, keys, col("arrival_date")
    )


def _upsert_aggregate(
    aggregate_df: DataFrame,
    gold: Layer,
    table: str,
    keys: Sequence[str],
    day: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, partitioned by ``day`` if given, and read it back."""
    partition_column = None if day is None else "day"
    output_df = (
        aggregate_df if day is None else aggregate_df.withColumn(partition_column, day)
    )
    process_available_batches(
        output_df,
        gold,
        table,
        lambda changes_df, batch_id: upsert(
            changes_df, batch_id, gold, table, make_upsert_merge(keys), partition_column
        ),
    )
    return gold.register(table, output_df.schema, partition_column).select(
        *aggregate_df.columns
    )
