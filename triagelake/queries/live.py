"""Live feed queries: ingestion, cleaning, dashboard tiles and streaming table refreshes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from triagelake.operators.events import LEFT_BEFORE_TREATMENT
from triagelake.plans import live_refresh
from triagelake.reports import live, trusts
from triagelake.sources.datasets import (
    CLEANED_EVENT_COLUMNS,
    EVENTS_TABLE,
    MESSAGES_TABLE,
    PROVIDERS,
)
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.tables import Source, SourceTables
from triagelake.streaming import capture, monitors
from triagelake.streaming.silver_events import refresh_silver_events


def refresh(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Process historical events and new messages through Bronze and Silver into the Gold snapshot."""
    tables = SourceTables(spark, source)
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    return live_refresh.refresh_live(
        tables.stream(MESSAGES_TABLE), lakehouse, history=tables.stream(EVENTS_TABLE)
    )


def bronze_events(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Ingest well-formed broker messages into the Bronze event table."""
    messages_df = SourceTables(spark, source).stream(MESSAGES_TABLE)
    return capture.capture_messages(
        messages_df, lakehouse or Lakehouse.scratch(spark)
    ).drop("ingested_at")


def quarantined_messages(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Quarantine broker messages that fail validation for Silver, recording the rejection reason."""
    messages_df = SourceTables(spark, source).stream(MESSAGES_TABLE)
    return capture.quarantine_messages(
        messages_df, lakehouse or Lakehouse.scratch(spark)
    )


def silver_events(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Stream ingested events into Silver, parsing timestamps and removing duplicates."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    refresh_silver_events(SourceTables(spark, source).stream(EVENTS_TABLE), lakehouse)
    return lakehouse.silver.table(EVENTS_TABLE).select(*CLEANED_EVENT_COLUMNS)


def snapshot(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the earliest ingested record of each event, including late data, as the Gold snapshot."""
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    return live_refresh.publish_snapshot(SourceTables(spark, source).events(), gold)


def freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live table's latest arrival time, latest ingestion time and event count."""
    return live.freshness(
        _read_snapshot(spark, source, ["arrival_time", "ingested_at"])
    )


def recent_events(spark: SparkSession, source: Source, count: int = 100) -> DataFrame:
    """Return the most recent arrivals, newest first."""
    return live.get_latest_events(_read_snapshot(spark, source), count)


def disposition_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events by disposition to highlight patients leaving before treatment."""
    return live.count_events_by(
        _read_snapshot(spark, source, ["disposition"]), "disposition"
    )


def attendance_type_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events by department type."""
    return live.count_events_by(
        _read_snapshot(spark, source, ["attendance_type"]), "attendance_type"
    )


def incident_slice(
    spark: SparkSession,
    source: Source,
    org_names: Collection[str] = ("Orrenvale Urgent Care Group",),
    dispositions: Collection[str] = ("Admitted", LEFT_BEFORE_TREATMENT),
) -> DataFrame:
    """Filter events by hospital and disposition for drill-down during an incident."""
    return live.filter_events(_read_snapshot(spark, source), org_names, dispositions)


def demand_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count arrivals by age band, weekday and hour to identify demand outside office hours."""
    return live.compute_demand_by_hour(
        _read_snapshot(spark, source, ["arrival_time", "age_band"])
    )


def events_over_time(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh the table of hourly arrival counts."""
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    return monitors.refresh_events_over_time(
        SourceTables(spark, source).stream(EVENTS_TABLE), gold
    )


def left_before_rates(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh the left-before-treatment rate per trust and shift."""
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    return monitors.refresh_left_before_rates(
        SourceTables(spark, source).stream(EVENTS_TABLE), gold
    )


def left_before_rises(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh the table of shifts in which a trust's left-before-treatment rate at least doubled."""
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    return monitors.refresh_sharp_rises(
        SourceTables(spark, source).stream(EVENTS_TABLE), gold
    )


def trust_board(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh each trust's event count, time since last arrival and latest published four-hour status."""
    tables = SourceTables(spark, source)
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    status_df = trusts.get_latest_status(tables.dated(PROVIDERS))
    return monitors.refresh_trust_board(tables.stream(EVENTS_TABLE), status_df, gold)


def daily_estimates(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh approximate distinct arrival counts per day and disposition, without storing event IDs in state."""
    gold = (lakehouse or Lakehouse.scratch(spark)).gold
    return monitors.refresh_daily_estimates(
        SourceTables(spark, source).stream(EVENTS_TABLE), gold
    )


def _read_snapshot(
    spark: SparkSession,
    source: Source,
    columns: Collection[str] = tuple(CLEANED_EVENT_COLUMNS),
) -> DataFrame:
    """Read ``columns`` from a lakehouse's Gold snapshot, or derive the equivalent from a source folder's events."""
    if isinstance(source, Lakehouse):
        return source.gold.table(live_refresh.SNAPSHOT_TABLE).select(*columns)
    return SourceTables(spark, source).events(columns)
