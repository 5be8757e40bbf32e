"""Streaming pipeline entry point: from broker messages to the snapshot that the live dashboard reads."""

from operator import call

from pyspark.sql import DataFrame

from triagelake.plans.inventory import row_counts
from triagelake.plans.run_log import run_stages
from triagelake.reports.trusts import get_latest_status
from triagelake.session import run_concurrently
from triagelake.sources.datasets import (
    CAPTURED_EVENT_COLUMNS,
    EVENTS_TABLE,
    PROVIDERS,
    to_ddl_schema,
)
from triagelake.sources.lakehouse import Lakehouse, Layer
from triagelake.sources.tables import StoredSilver
from triagelake.streaming import monitors
from triagelake.streaming.capture import REJECTED_MESSAGES_TABLE, capture_messages
from triagelake.streaming.silver_events import (
    REJECTED_EVENTS_TABLE,
    refresh_silver_events,
)

JOB_NAME = "live_refresh"
SNAPSHOT_TABLE = "live_ae_events"


def publish_snapshot(events_df: DataFrame, gold: Layer) -> DataFrame:
    """Overwrite the Gold snapshot with the deduplicated events. It stays unchanged until the next publication."""
    return gold.replace(SNAPSHOT_TABLE, events_df)


def refresh_live(
    messages_df: DataFrame,
    lakehouse: Lakehouse,
    history: DataFrame | None = None,
    forget_ids: bool = False,
) -> DataFrame:
    """Capture new messages, deduplicate them, republish the snapshot, and return table row counts.

    See `capture_messages` for ``history`` and `deduplicate_events` for ``forget_ids``; neither can change between
    runs. Both streams checkpoint their progress, so the job is safe to rerun after a failure.
    """
    bronze = lakehouse.bronze
    silver = lakehouse.silver
    gold = lakehouse.gold
    audit = lakehouse.audit

    def capture() -> None:
        capture_messages(messages_df, lakehouse, history)

    def deduplicate() -> int:
        return refresh_silver_events(
            _read_captured_events(bronze), lakehouse, forget_ids
        ).added_rows

    def publish() -> None:
        publish_snapshot(StoredSilver(silver).events(), gold)

    run_stages(
        JOB_NAME,
        {"bronze": capture, "silver": deduplicate, "gold": publish},
        audit,
        resume=False,
    )
    return row_counts(
        {
            "bronze_events": bronze.table(EVENTS_TABLE),
            REJECTED_MESSAGES_TABLE: audit.table(REJECTED_MESSAGES_TABLE),
            REJECTED_EVENTS_TABLE: audit.table(REJECTED_EVENTS_TABLE),
            "silver_events": silver.table(EVENTS_TABLE),
            SNAPSHOT_TABLE: gold.table(SNAPSHOT_TABLE),
        }
    )


def refresh_monitors(lakehouse: Lakehouse) -> DataFrame:
    """Refresh all monitors concurrently from the Bronze events and return their row counts.

    The trust board also reads the provider statistics, so a batch refresh must have populated Silver.
    """
    events_df = _read_captured_events(lakehouse.bronze)
    gold = lakehouse.gold
    statuses_df = get_latest_status(StoredSilver(lakehouse.silver).cleaned(PROVIDERS))
    jobs = {
        monitors.RATE_SPIKES_TABLE: lambda: monitors.refresh_sharp_rises(
            events_df, gold
        ),
        monitors.TRUST_BOARD_TABLE: lambda: monitors.refresh_trust_board(
            events_df, statuses_df, gold
        ),
        monitors.DAILY_ESTIMATES_TABLE: lambda: monitors.refresh_daily_estimates(
            events_df, gold
        ),
    }
    run_concurrently(gold.spark, call, jobs.values())
    return row_counts(
        {table: gold.table(table) for table in (monitors.EVENTS_OVER_TIME_TABLE, *jobs)}
    )


def _read_captured_events(bronze: Layer) -> DataFrame:
    return bronze.read_stream(EVENTS_TABLE, to_ddl_schema(CAPTURED_EVENT_COLUMNS))
