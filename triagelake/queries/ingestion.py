"""Ingestion queries that combine, clean and catalogue delivered files and raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from triagelake.operators import deliveries, workbooks
from triagelake.operators.events import deduplicate_events
from triagelake.operators.reshape import union_by_name
from triagelake.plans import bronze, gold, inventory, silver, workbook_delivery
from triagelake.reports import national
from triagelake.session import run_concurrently
from triagelake.sources.csv_files import read_csv, write_csv
from triagelake.sources.datasets import (
    DATASETS,
    DELIVERIES_TABLE,
    EVENTS_TABLE,
    MONTHLY_SUMMARY,
    DATASETS_BY_REPORT,
    Dataset,
)
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.scratch import materialise, new_scratch_folder
from triagelake.sources.tables import SourceTables, StoredSilver
from triagelake.streaming.monthly_merge import merge_deliveries

COMBINED_WORKBOOKS_FILE = "workbooks_combined.csv"


def clean_datasets(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Clean the six statistics tables, write them to Silver and report dropped row counts by reason."""
    return silver.clean_datasets(
        SourceTables(spark, source).raw(DATASETS), lakehouse or Lakehouse.scratch(spark)
    )


def clean_monthly_summary(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Overwrite the Silver monthly summary and return its rows."""
    layer = (lakehouse or Lakehouse.scratch(spark)).silver
    return silver.write_silver_table(
        SourceTables(spark, source).read(MONTHLY_SUMMARY.name), MONTHLY_SUMMARY, layer
    )


def summary_long_form(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the monthly summary to one row per metric, trust and month."""
    return national.unpivot_counts(SourceTables(spark, source).cleaned(MONTHLY_SUMMARY))


def stack_monthly_files(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Ingest all delivered monthly files into one typed table, with each row's source file and line number."""
    files_df = SourceTables(spark, source).read(DELIVERIES_TABLE)
    return bronze.ingest_deliveries(files_df, lakehouse or Lakehouse.scratch(spark))


def merge_monthly_files(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Upsert unprocessed files into the Silver summary, building the table first if it does not exist."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    if not lakehouse.silver.holds(MONTHLY_SUMMARY.name):
        clean_monthly_summary(spark, source, lakehouse)
    merged_df = merge_deliveries(
        SourceTables(spark, source).stream(DELIVERIES_TABLE), lakehouse
    )
    return merged_df.select(*MONTHLY_SUMMARY.column_types, "delivery.file_id")


def delivered_header_names(spark: SparkSession, source: str) -> DataFrame:
    """Map the raw headers of each delivered file to short, unique column names."""
    return deliveries.map_header_names(
        SourceTables(spark, source).read(DELIVERIES_TABLE)
    )


def delivered_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each delivered file's column types, showing where markers turn numeric columns into strings."""
    return deliveries.infer_column_types(
        SourceTables(spark, source).read(DELIVERIES_TABLE)
    )


def workbook_header_names(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each workbook sheet's two-row header and derive a valid name for each column."""
    return workbooks.flatten_headers(
        SourceTables(spark, source).read("workbook_sheets")
    )


def combine_workbooks(
    spark: SparkSession, source: str, raw_folder: str | None = None
) -> DataFrame:
    """Combine all workbook sheets into one long-format CSV dataset in ``raw_folder`` and read it back."""
    tables = SourceTables(spark, source)
    combined_df = workbooks.unpivot_sheets(
        tables.read("workbook_sheets"), tables.read("workbook_rows")
    )
    location = (
        f"{raw_folder or new_scratch_folder(spark, 'raw')}/{COMBINED_WORKBOOKS_FILE}"
    )
    multiline = write_csv(combined_df, location)
    return read_csv(spark, location, dict(combined_df.dtypes), multiline)


def deliver_workbooks(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Ingest the workbooks, refresh the demographic summary and return each category's count before and after.

    Any detailed report missing from the lakehouse is loaded first.
    """
    lakehouse, tables = lakehouse or Lakehouse.scratch(spark), SourceTables(
        spark, source
    )
    summary_table = "ecds_demographic_summary"
    join_keys = ["breakdown_type", "category"]

    def load_dataset(dataset: Dataset) -> None:
        raw_df = bronze.with_lineage(tables.read(dataset.name), lit(dataset.file_name))
        silver.write_silver_table(
            lakehouse.bronze.replace(dataset.name, raw_df), dataset, lakehouse.silver
        )

    layers = (lakehouse.bronze, lakehouse.silver)
    missing = [
        report
        for report in DATASETS_BY_REPORT.values()
        if not all(layer.holds(report.name) for layer in layers)
    ]
    run_concurrently(spark, load_dataset, missing)
    if missing or not lakehouse.gold.holds(summary_table):
        silver_tables = StoredSilver(lakehouse.silver, tables.sheets)
        gold.build_summary_tables(
            silver_tables, lakehouse.gold, workbook_delivery.DETAILED_SUMMARIES
        )
    before_df = materialise(
        lakehouse.gold.table(summary_table).select(
            *join_keys, col("value_count").alias("count_before")
        )
    )

    sheets_df = tables.read("workbook_sheets")
    rows_df = tables.read("workbook_rows")
    workbook_delivery.deliver_workbooks(sheets_df, rows_df, lakehouse, tables.sheets)
    return before_df.join(
        lakehouse.gold.table(summary_table), join_keys, "right"
    ).fillna({"count_before": 0})


def catalog_inventory(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Register the seven Bronze and seven Silver tables, and list their columns, types and row counts.

    The raw tables are registered in place as Bronze, without copying. Silver is written unpartitioned because the
    catalog would list the partition column last; a later merge adds the partitioning.
    """
    lakehouse, tables = lakehouse or Lakehouse.scratch(spark), SourceTables(
        spark, source
    )
    datasets = {dataset.name: dataset for dataset in DATASETS}
    table_names = [*datasets, EVENTS_TABLE]

    def register_table(name: str) -> None:
        raw_df = tables.read(name)
        lakehouse.bronze.register(name, raw_df.schema, location=tables.location(name))
        if name in datasets:
            silver.write_silver_table(
                raw_df, replace(datasets[name], partition_column=None), lakehouse.silver
            )
        else:
            lakehouse.silver.replace(name, deduplicate_events(raw_df))

    run_concurrently(spark, register_table, table_names)
    return union_by_name(
        inventory.list_columns(layer, table_names)
        for layer in (lakehouse.bronze, lakehouse.silver)
    )
