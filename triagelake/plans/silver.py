"""Silver layer: the cleaned statistics, and the quality gate that runs before cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc

from triagelake.operators.cleaning import clean_and_count
from triagelake.quality.gate import build_check_report, find_failing_rows
from triagelake.session import create_literal_df, run_concurrently
from triagelake.sources.datasets import Dataset
from triagelake.sources.lakehouse import Lakehouse, Layer

CLEANING_REPORT_TABLE = "cleaning_report"
FAILING_ROWS_TABLE = "quality_failures"
CHECK_REPORT_TABLE = "quality_report"

_COUNTS = (
    "rows_in",
    "header_rows",
    "repeated_rows",
    "footer_rows",
    "rows_out",
    "null_dates",
)


class QualityGateFailed(RuntimeError):
    """Raised when too many rows fail a check, after the report and the failing rows have been written."""


def write_silver_table(
    raw_df: DataFrame,
    dataset: Dataset,
    silver: Layer,
    observation: Observation | None = None,
) -> DataFrame:
    """Clean a dataset and overwrite its Silver table, using the dataset's partitioning for merges and filters."""
    cleaned_df = clean_and_count(raw_df, dataset, observation or Observation())
    return silver.replace(dataset.name, cleaned_df, dataset.partition_column)


def clean_datasets(
    tables: Mapping[Dataset, DataFrame], lakehouse: Lakehouse
) -> DataFrame:
    """Overwrite each dataset's Silver table and write a report of dropped row counts, in one pass per table."""

    def clean_dataset(dataset: Dataset) -> tuple:
        observation = Observation()
        write_silver_table(tables[dataset], dataset, lakehouse.silver, observation)
        counts = observation.get
        return dataset.name, *(counts[name] for name in _COUNTS)

    column_types = {"dataset": "string"} | dict.fromkeys(_COUNTS, "bigint")
    report_df = create_literal_df(
        lakehouse.spark,
        run_concurrently(lakehouse.spark, clean_dataset, tables),
        column_types,
    )
    return lakehouse.audit.replace(CLEANING_REPORT_TABLE, report_df)


def run_quality_gate(
    tables: Mapping[Dataset, DataFrame], audit: Layer, max_failing_percent: float = 1
) -> DataFrame:
    """Run every check on the raw tables, and write the failing rows and the report."""
    failures_df = audit.replace(FAILING_ROWS_TABLE, find_failing_rows(tables))
    return audit.replace(
        CHECK_REPORT_TABLE, build_check_report(tables, failures_df, max_failing_percent)
    )


def require_checks_passed(report_df: DataFrame) -> None:
    """Raise `QualityGateFailed` unless every check in a `run_quality_gate` report passed."""
    worst = (
        report_df.filter(~col("passed"))
        .orderBy(desc("rows_failed"), "dataset", "check_name")
        .first()
    )
    if worst:
        raise QualityGateFailed(
            f"{worst.rows_failed} of {worst.rows_checked} rows of {worst.dataset} fail {worst.check_name}"
        )
