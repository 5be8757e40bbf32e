"""Load Bronze events into Silver: parse timestamps, deduplicate, and allow ten minutes of lateness.

`refresh_silver_events` is the scheduled job and audits every row. `start_silver_events` is for long-running streams
and relies on Spark's watermark to drop late rows. Use only one of them for a given Silver table.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
    uuid,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from triagelake.functions.dates import readable_time
from triagelake.functions.evaluation import prevent_inlining
from triagelake.functions.measures import total
from triagelake.operators.events import (
    ALLOWED_LATENESS_SECONDS,
    event_rejection_reason,
    filter_valid_events,
)
from triagelake.session import create_literal_df, run_concurrently
from triagelake.sources.datasets import (
    CAPTURED_EVENT_COLUMNS,
    CLEANED_EVENT_COLUMNS,
    EVENTS_TABLE,
    to_ddl_schema,
)
from triagelake.sources.lakehouse import BATCH_COLUMN, Lakehouse, Layer
from triagelake.streaming.repeats import deduplicate_within_arrow_batches
from triagelake.streaming.runner import (
    process_available_batches,
    cached,
    archive_audit_tables_on_reset,
    start_append_stream,
)

REJECTED_EVENTS_TABLE = "rejected_events"
BATCH_COUNTS_TABLE = "event_batch_counts"
FINISHED_RUNS_TABLE = "event_runs"

_ALLOWED_LATENESS = timedelta(seconds=ALLOWED_LATENESS_SECONDS)
_COUNT_COLUMNS = ("rows_read", "invalid_rows", "late_rows", "added_rows")
_RUN_COLUMNS = {"last_batch": "bigint", "newest_millis": "bigint"}
_BATCH_COLUMNS = dict.fromkeys(
    (*_COUNT_COLUMNS, "newest_millis", BATCH_COLUMN), "bigint"
)


@dataclass(frozen=True)
class RunReport:
    """Lateness cutoff and row counts by outcome for a single run."""

    cutoff: datetime | None
    rows_read: int
    invalid_rows: int
    late_rows: int
    added_rows: int

    @property
    def repeated_rows(self) -> int:
        return self.rows_read - self.invalid_rows - self.late_rows - self.added_rows


def deduplicate_events(bronze_df: DataFrame, forget_ids: bool = False) -> DataFrame:
    """Return the stream's valid events within the watermark, deduplicated by event ID.

    By default IDs stay in state indefinitely, which is exact but leaves state unbounded. With ``forget_ids``, an ID
    is evicted after the allowed lateness, so a duplicate with a much later arrival time is treated as a new event.
    """
    # Keep the duplicate with the latest arrival time: it is on time if any is, and only it can advance the watermark.
    pre_deduped_df = deduplicate_within_arrow_batches(
        filter_valid_events(bronze_df), ["event_id"], keep_greatest="arrival_time"
    )
    # The initial watermark is the Unix epoch, so an arrival time from a reset clock would immediately be late.
    # Clamp such timestamps to just after the epoch and restore them after deduplication.
    arrival = col("arrival_time")
    min_arrival = timestamp_millis(lit(1))
    clamp_exprs = {
        "_lifted": when(arrival < min_arrival, arrival),
        "arrival_time": greatest(arrival, min_arrival),
    }
    events_df = pre_deduped_df.withColumns(clamp_exprs).withWatermark(
        "arrival_time", f"{ALLOWED_LATENESS_SECONDS} seconds"
    )
    deduped_df = (
        events_df.dropDuplicatesWithinWatermark(["event_id"])
        if forget_ids
        else events_df.dropDuplicates(["event_id"])
    )
    return deduped_df.withColumn("arrival_time", coalesce("_lifted", arrival)).drop(
        "_lifted"
    )


def start_silver_events(
    bronze_df: DataFrame,
    silver: Layer,
    forget_ids: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending new events to Silver. For a long-running query, set ``every`` and ``forget_ids``."""
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return start_append_stream(
        deduplicate_events(bronze_df, forget_ids), silver, EVENTS_TABLE, every, settings
    )


def refresh_silver_events(
    bronze_df: DataFrame, lakehouse: Lakehouse, forget_ids: bool = False
) -> RunReport:
    """Append new events to Silver and quarantine invalid and late rows in a single pass.

    The cutoff is the latest arrival time across completed runs minus the allowed lateness; rows at or before it are late.
    It is fixed per run, so batch boundaries do not affect the result. After a crash, the next call resumes the same run.

    By default every event ID is kept in the state store. With ``forget_ids`` the query is stateless: IDs are checked
    against recent Silver events only, so a duplicate with a much later arrival time is treated as a new event.
    """
    spark = lakehouse.spark
    silver = lakehouse.silver
    audit = lakehouse.audit
    archive_audit_tables_on_reset(
        silver,
        EVENTS_TABLE,
        audit,
        REJECTED_EVENTS_TABLE,
        BATCH_COUNTS_TABLE,
        FINISHED_RUNS_TABLE,
    )
    finished_runs_df = _stored(audit, FINISHED_RUNS_TABLE, _RUN_COLUMNS)
    last_batch_id, max_arrival_ms = finished_runs_df.agg(
        coalesce(F.max("last_batch"), lit(-1)), F.max("newest_millis")
    ).first()
    cutoff = (
        None
        if max_arrival_ms is None
        else datetime.fromtimestamp(0, UTC)
        + timedelta(milliseconds=max_arrival_ms)
        - _ALLOWED_LATENESS
    )
    classified_df = _classify_events(bronze_df, cutoff)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _drop_recent_duplicates(batch_df, batch_id, silver, cutoff)
            if forget_ids
            else batch_df
        ) as cached_df:
            # Run the first write on its own to populate the cache, so jobs never update the state store concurrently.
            silver.append_batch(
                EVENTS_TABLE, _select_accepted_events(cached_df), batch_id
            )
            audit_dfs = {
                REJECTED_EVENTS_TABLE: _select_rejected_events(cached_df),
                BATCH_COUNTS_TABLE: _compute_batch_counts(cached_df),
            }
            run_concurrently(
                spark,
                lambda table: audit.append_batch(table, audit_dfs[table], batch_id),
                audit_dfs,
            )

    process_available_batches(
        (
            classified_df
            if forget_ids
            else classified_df.dropDuplicates(["event_id", "_pass"])
        ),
        silver,
        EVENTS_TABLE,
        write_batch,
    )
    silver.register_batches(
        EVENTS_TABLE, StructType.fromDDL(to_ddl_schema(CLEANED_EVENT_COLUMNS))
    )
    audit.register_batches(
        REJECTED_EVENTS_TABLE, _select_rejected_events(classified_df).schema
    )

    batch_counts_df = _stored(audit, BATCH_COUNTS_TABLE, _BATCH_COLUMNS).filter(
        col(BATCH_COLUMN) > last_batch_id
    )
    last_batch_id, max_arrival_ms, *counts = batch_counts_df.agg(
        F.max(BATCH_COLUMN), F.max("newest_millis"), *map(total, _COUNT_COLUMNS)
    ).first()
    if last_batch_id is not None:
        audit.append(
            FINISHED_RUNS_TABLE,
            create_literal_df(spark, [(last_batch_id, max_arrival_ms)], _RUN_COLUMNS),
        )
    return RunReport(cutoff, *counts)


def _classify_events(bronze_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Add the parsed ``_arrival`` and rejection ``reason``, deduplicate within Arrow batches, and emit count rows.

    Rejected rows and count rows get a unique ``_pass`` value so that deduplication does not drop them.
    """
    arrival = col("_arrival")
    reason = col("reason")
    valid_arrival = when(isnotnull("event_id"), readable_time(col("arrival_time")))
    classified_df = (
        bronze_df.select(
            *CAPTURED_EVENT_COLUMNS, prevent_inlining(valid_arrival).alias("_arrival")
        )
        .withColumn(
            "reason",
            when(arrival.isNull(), event_rejection_reason()).when(
                arrival <= lit(cutoff), "late"
            ),
        )
        .withColumn("_pass", when(reason.isNotNull(), uuid()))
    )
    pre_deduped_df = deduplicate_within_arrow_batches(
        classified_df,
        ["event_id", "_pass"],
        keep_greatest="_arrival",
        tally_column="_tally",
    )
    is_count_row = isnotnull("_tally")
    return pre_deduped_df.withColumns(
        {
            "reason": when(~is_count_row, reason),
            "_pass": when(is_count_row, uuid()).otherwise(col("_pass")),
        }
    )


def _drop_recent_duplicates(
    batch_df: DataFrame, batch_id: int, silver: Layer, cutoff: datetime | None
) -> DataFrame:
    """Deduplicate a batch and drop IDs already in Silver with an arrival after the cutoff minus the allowed lateness."""
    is_recent = (
        lit(True)
        if cutoff is None
        else col("arrival_time") > lit(cutoff - _ALLOWED_LATENESS)
    )
    existing_df = _stored(
        silver, EVENTS_TABLE, CLEANED_EVENT_COLUMNS | {BATCH_COLUMN: "bigint"}
    )
    existing_df = existing_df.filter((col(BATCH_COLUMN) < batch_id) & is_recent).select(
        col("event_id").alias("_known")
    )
    is_duplicate = (coalesce("_pass", "event_id") == col("_known")) & isnull("_pass")
    return batch_df.dropDuplicates(["event_id", "_pass"]).join(
        existing_df, is_duplicate, "left_anti"
    )


def _select_accepted_events(classified_df: DataFrame) -> DataFrame:
    return (
        classified_df.filter(isnull("_pass"))
        .withColumn("arrival_time", col("_arrival"))
        .select(*CLEANED_EVENT_COLUMNS)
    )


def _select_rejected_events(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(isnotnull("reason")).select(
        *CAPTURED_EVENT_COLUMNS, "reason"
    )


def _compute_batch_counts(classified_df: DataFrame) -> DataFrame:
    return classified_df.agg(
        total("_tally").alias("rows_read"),
        count_if(col("reason") != "late").alias("invalid_rows"),
        count_if(col("reason") == "late").alias("late_rows"),
        count_if(isnull("_pass")).alias("added_rows"),
        unix_millis(F.max("_arrival")).alias("newest_millis"),
    )


def _stored(layer: Layer, table: str, columns: dict[str, str]) -> DataFrame:
    return (
        layer.read(table, to_ddl_schema(columns))
        if layer.holds(table)
        else create_literal_df(layer.spark, [], columns)
    )
