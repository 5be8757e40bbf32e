"""Ingest broker messages into the Bronze event table. No message is dropped silently.

Every message stream has ``message_id``, ``enqueued_at`` and ``body`` columns, regardless of its source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    when,
)

from triagelake.operators.events import event_rejection_reason
from triagelake.operators.messages import decode_messages
from triagelake.operators.reshape import union_by_name
from triagelake.session import run_concurrently
from triagelake.sources.datasets import EVENT_FIELDS, EVENTS_TABLE
from triagelake.sources.lakehouse import Lakehouse, Layer
from triagelake.streaming.runner import (
    append_available,
    process_available_batches,
    cached,
    archive_audit_tables_on_reset,
)

REJECTED_MESSAGES_TABLE = "rejected_messages"
QUARANTINE_TABLE = "quarantined_messages"


def capture_messages(
    messages_df: DataFrame, lakehouse: Lakehouse, backfill_df: DataFrame | None = None
) -> DataFrame:
    """Append well-formed messages to Bronze with an ingestion timestamp, and write rejected messages to Audit.

    Bronze stores events as sent, including redeliveries and unparseable timestamps. ``backfill_df`` is an additional
    stream of events captured elsewhere; once provided, it must be provided on every run.
    """
    bronze, audit = lakehouse.bronze, lakehouse.audit
    decoded_df = decode_messages(messages_df).withColumns(
        {
            "ingested_at": current_timestamp(),
            "body": when(isnotnull("reason"), col("body")),
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            outputs = [
                (bronze, EVENTS_TABLE, _select_accepted_messages(df)),
                (audit, REJECTED_MESSAGES_TABLE, _select_rejected_messages(df)),
            ]
            run_concurrently(
                lakehouse.spark,
                lambda output: Layer.append_batch(*output, batch_id),
                outputs,
            )

    archive_audit_tables_on_reset(bronze, EVENTS_TABLE, audit, REJECTED_MESSAGES_TABLE)
    process_available_batches(
        decoded_df if backfill_df is None else union_by_name([decoded_df, backfill_df]),
        bronze,
        EVENTS_TABLE,
        write_batch,
    )
    audit.register_batches(
        REJECTED_MESSAGES_TABLE, _select_rejected_messages(decoded_df).schema
    )
    return bronze.register_batches(
        EVENTS_TABLE, _select_accepted_messages(decoded_df).schema
    )


def quarantine_messages(messages_df: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Quarantine every message that fails Bronze or Silver validation, preserving its body."""
    validated_df = decode_messages(messages_df).withColumn(
        "reason", coalesce("reason", event_rejection_reason())
    )
    return append_available(
        _select_rejected_messages(validated_df), lakehouse.audit, QUARANTINE_TABLE
    )


def _select_accepted_messages(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnull("reason")).select(
        "message_id", *EVENT_FIELDS, "ingested_at"
    )


def _select_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnotnull("reason")).select(
        "message_id", "enqueued_at", "reason", "body"
    )
