"""Incrementally merge monthly files into the Silver summary, avoiding a full reload."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from triagelake.operators.deliveries import (
    select_valid_lines,
    parse_summary_lines,
    select_rejected_lines,
)
from triagelake.operators.reshape import rebalance_by_partition
from triagelake.sources.datasets import MONTHLY_SUMMARY, to_ddl_schema
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.scratch import materialise
from triagelake.streaming.runner import (
    process_available_batches,
    archive_audit_tables_on_reset,
)
from triagelake.streaming.upsert import make_upsert_merge, upsert

REJECTED_LINES_TABLE = "rejected_summary_lines"
SUMMARY_KEY = ("org_code", "report_date")

_DELIVERY_ORDER = {
    "delivered_at": "timestamp",
    "file_id": "bigint",
    "line_no": "bigint",
}
_MERGED_COLUMNS = MONTHLY_SUMMARY.column_types | {
    "report_date": "date",
    "source_file": "string",
    "ingested_at": "timestamp",
    "delivery": f"struct<{to_ddl_schema(_DELIVERY_ORDER)}>",
}
_REJECTED_SCHEMA = (
    "file_id bigint, source_file string, line_no bigint, reason string, line string"
)


def merge_deliveries(
    deliveries_df: DataFrame,
    lakehouse: Lakehouse,
    parse: Callable[[DataFrame], DataFrame] = parse_summary_lines,
) -> DataFrame:
    """Upsert a stream of delivered files into the Silver summary and return the table.

    The stream has one row per file, or one row per line if ``parse`` is `parse_summary_blocks`.

    For each trust and date, the latest delivered line replaces all stored rows with that key. Merged rows record
    their ``delivery``, so the merge is idempotent and independent of file arrival order.
    Rows missing from a file are not deleted. If the summary is rebuilt, all files are reprocessed.
    """
    silver = lakehouse.silver
    table = MONTHLY_SUMMARY.name
    partition_column = MONTHLY_SUMMARY.partition_column
    if silver.has_unpartitioned_rows(table):
        silver.replace(
            table,
            rebalance_by_partition(silver.read(table), partition_column),
            partition_column,
        )
    extra_columns = {
        name: data_type
        for name, data_type in silver.read(table).dtypes
        if name not in _MERGED_COLUMNS
    }
    missing_key_reason = when(isnull("org_code"), "no_org_code").when(
        isnull("report_date"), "no_report_date"
    )
    validation_columns = {
        "reason": coalesce("reason", missing_key_reason),
        "line_no": col("line_no").cast("bigint"),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialise(parse(batch_df).withColumns(validation_columns))
        lakehouse.audit.append_batch(
            REJECTED_LINES_TABLE, select_rejected_lines(lines_df), batch_id
        )
        valid_df = (
            select_valid_lines(lines_df, "source_file", *_DELIVERY_ORDER)
            .withColumns(
                {
                    "ingested_at": current_timestamp(),
                    "delivery": struct(*_DELIVERY_ORDER),
                }
            )
            .withColumns(
                {
                    name: lit(None).cast(data_type)
                    for name, data_type in extra_columns.items()
                }
            )
            .select(*_MERGED_COLUMNS, *extra_columns)
        )
        upsert(
            _get_latest_records(valid_df),
            batch_id,
            silver,
            table,
            _upsert_if_newer,
            partition_column,
        )

    archive_audit_tables_on_reset(silver, table, lakehouse.audit, REJECTED_LINES_TABLE)
    process_available_batches(deliveries_df, silver, table, merge_batch)
    lakehouse.audit.register_batches(
        REJECTED_LINES_TABLE, StructType.fromDDL(_REJECTED_SCHEMA)
    )
    return silver.register(
        table,
        StructType.fromDDL(to_ddl_schema(_MERGED_COLUMNS | extra_columns)),
        partition_column,
    )


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = max_by(struct(*df.columns), "delivery")
    return df.groupBy(*SUMMARY_KEY).agg(latest_record.alias("last")).select("last.*")


def _upsert_if_newer(stored: DataFrame, changes: DataFrame) -> DataFrame:
    stored_versions_df = stored.filter(isnotnull("delivery")).select(
        *SUMMARY_KEY, col("delivery").alias("_stored")
    )
    newer_df = (
        changes.join(stored_versions_df, list(SUMMARY_KEY), "left")
        .filter(isnull("_stored") | (col("delivery") > col("_stored")))
        .drop("_stored")
    )
    return make_upsert_merge(SUMMARY_KEY)(stored, newer_df)
