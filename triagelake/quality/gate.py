"""Row-level checks on the raw tables, run before Silver to stop bad data from propagating downstream."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from triagelake.functions.dates import period_start, readable_date
from triagelake.functions.measures import total
from triagelake.functions.numbers import is_withheld, number
from triagelake.functions.text import is_blank
from triagelake.operators.cleaning import flag_header_rows, standardise_columns
from triagelake.operators.reshape import union_by_name
from triagelake.sources.datasets import (
    METRIC_DATASETS,
    MONTHLY_SUMMARY,
    PROVIDERS,
    Dataset,
)

# Shares are published to three decimals, so allow for rounding when comparing them with the counts.
SHARE_TOLERANCE = 0.00101


def _has_unreadable_date() -> Column:
    return readable_date(col("report_date").cast("string")).isNull()


def build_checks(dataset: Dataset) -> dict[str, Column]:
    """Map each check name to its failure condition, evaluated on a distinct row and its ``copies`` count."""
    checks = {
        "unreadable_date": _has_unreadable_date(),
        "missing_code": is_blank(dataset.code_column),
        "repeated_row": col("copies") > 1,
    }
    if dataset in METRIC_DATASETS:
        checks["bad_value"] = number(col("value")).isNull() & ~is_withheld(col("value"))
    if dataset in (MONTHLY_SUMMARY, PROVIDERS):
        count_columns = [
            column
            for column, data_type in dataset.column_types.items()
            if data_type == "bigint"
        ]
        checks["negative_count"] = least(*count_columns) < 0
    if dataset == PROVIDERS:
        attendances = col("attendances")
        over_4h = col("over_4h")
        share = col("pct_within_4h")
        share_diff = F.abs(share - (1 - try_divide(over_4h, attendances)))
        checks["breaches_exceed_attendances"] = over_4h > attendances
        checks["share_out_of_range"] = ~share.between(0, 1)
        checks["share_mismatch"] = (attendances > 0) & (share_diff > SHARE_TOLERANCE)
    return checks


def find_failing_rows(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return one record per distinct row and failed check, with the row as JSON and its number of failing copies."""
    return union_by_name(
        _find_dataset_failures(standardise_columns(df), dataset)
        for dataset, df in tables.items()
    )


def _find_dataset_failures(df: DataFrame, dataset: Dataset) -> DataFrame:
    failed_checks = array(
        *(when(condition, name) for name, condition in build_checks(dataset).items())
    )
    passing_copies = (col("check_name") == "repeated_row").cast("int")
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("check_name", explode(failed_checks))
        .filter(isnotnull("check_name"))
        .select(
            lit(dataset.name).alias("dataset"),
            "check_name",
            (col("copies") - passing_copies).alias("rows_failed"),
            to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
    )


def build_check_report(
    tables: Mapping[Dataset, DataFrame],
    failures_df: DataFrame,
    max_failing_percent: float,
) -> DataFrame:
    """Summarise the output of `find_failing_rows` as one row per dataset and check. An empty table passes."""
    checked_df = union_by_name(
        df.agg(count("*").alias("rows_checked")).select(
            lit(dataset.name).alias("dataset"),
            explode(lit(list(build_checks(dataset)))).alias("check_name"),
            "rows_checked",
        )
        for dataset, df in tables.items()
    )
    return (
        union_by_name([checked_df, failures_df])
        .groupBy("dataset", "check_name")
        .agg(
            total("rows_checked").alias("rows_checked"),
            total("rows_failed").alias("rows_failed"),
        )
        .withColumn(
            "passed",
            col("rows_failed") * 100 <= col("rows_checked") * max_failing_percent,
        )
    )


def date_repairs(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """List each unparseable date with its row count and the fallback date derived from its period label."""
    invalid_dates_df = union_by_name(
        flag_header_rows(df, dataset)
        .filter(_has_unreadable_date() & ~col("_is_header"))
        .select(
            lit(dataset.name).alias("dataset"),
            col("report_date").alias("raw_date"),
            "period_label",
        )
        for dataset, df in tables.items()
    )
    return (
        invalid_dates_df.groupBy("dataset", "raw_date", "period_label")
        .agg(count("*").alias("row_count"))
        .withColumn("repaired_date", period_start(col("period_label")))
    )
