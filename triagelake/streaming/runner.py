"""Helpers for running streaming queries that write to lakehouse tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triagelake.session import session_settings, single_machine_defaults
from triagelake.sources import storage
from triagelake.sources.lakehouse import Layer

# Deduplication state quickly outgrows the executor heap, so use RocksDB unless the session overrides it.
# Row count tracking is disabled because it costs an extra lookup for every new event ID.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_stream(
    stream_df: DataFrame,
    layer: Layer,
    table: str,
    trigger_interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that appends a stream to a table with exactly-once semantics.

    The query stops after processing the available input, or keeps running if given an interval such as
    ``trigger_interval="20 seconds"``.
    """
    if layer.has_batches(table):
        raise ValueError(
            f"another job appends batches to {layer.full_name(table)}, and this one would hide them"
        )
    writer = stream_df.writeStream.format(layer.table_format).option(
        "path", layer.folder(table)
    )
    return _start_query(writer, layer, table, trigger_interval, settings or {})


def append_available(stream_df: DataFrame, layer: Layer, table: str) -> DataFrame:
    """Append the available input to a table, then register and return the table."""
    start_append_stream(stream_df, layer, table).awaitTermination()
    return layer.register(table, stream_df.schema)


def process_available_batches(
    stream_df: DataFrame,
    layer: Layer,
    table: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` with each micro-batch's new or updated rows and its batch ID.

    An interrupted batch is replayed with the same ID, so ``batch_fn`` must be idempotent.
    """
    _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(batch_fn),
        layer,
        table,
        None,
        {},
    ).awaitTermination()


def archive_audit_tables_on_reset(
    layer: Layer, table: str, audit: Layer, *audit_tables: str
) -> None:
    """Archive the previous stream's audit tables if the stream writing to ``table`` has no checkpoint.

    Batch IDs restart at 0, so new batches would otherwise be mistaken for ones already written.
    """
    if storage.exists(layer.spark, layer.checkpoint_folder(table)):
        return
    if layer.has_batches(table):
        raise ValueError(
            f"the checkpoint of {layer.full_name(table)} is gone; archive the table to fill it again"
        )
    for audit_table in audit_tables:
        audit.archive(audit_table)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within a ``with`` block so that multiple writes read its input only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _start_query(
    writer: DataStreamWriter,
    layer: Layer,
    table: str,
    trigger_interval: str | None,
    settings: Mapping[str, str],
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session settings on start, so the original values can be restored immediately.
    with session_settings(
        layer.spark,
        settings,
        _STATE_STORE_DEFAULTS | single_machine_defaults(layer.spark),
    ):
        return writer.option(
            "checkpointLocation", layer.checkpoint_folder(table)
        ).start()
