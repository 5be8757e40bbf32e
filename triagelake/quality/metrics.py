"""Checks on how merging the detailed reports affects sheets, metric labels and suppressed values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    xxhash64,
    zeroifnull,
)

from triagelake.functions.evaluation import prevent_inlining
from triagelake.functions.measures import total
from triagelake.functions.text import normalised_label
from triagelake.operators.eras import department_basis
from triagelake.operators.joins import join_summary, null_safe_join
from triagelake.operators.metrics import normalise_metrics, aggregate_by_raw_label
from triagelake.operators.reshape import union_by_name
from triagelake.sources.datasets import NEWER_REPORT, OLDER_REPORT, Dataset


def find_label_variants(tables: Iterable[DataFrame]) -> DataFrame:
    """List each raw metric label with its normalised name and the number of spellings that share that name."""
    labels_df = (
        union_by_name(df.select(col("metric").alias("raw_metric")) for df in tables)
        .groupBy("raw_metric")
        .agg(count("*").alias("row_count"))
        .select(
            "raw_metric", normalised_label("raw_metric").alias("metric"), "row_count"
        )
    )
    return null_safe_join(
        labels_df,
        labels_df.groupBy("metric").agg(count("*").alias("spellings")),
        ["metric"],
    )


def check_sheet_coverage(
    reports: Mapping[str, DataFrame], catalog_df: DataFrame
) -> DataFrame:
    """List every sheet in the data or the catalog, with its row count.

    A sheet without a ``breakdown_type`` never reaches Gold, and one without rows is an unused catalog entry.
    """
    count_dfs = (
        df.groupBy(lit(report).alias("source_report"), "sheet").count()
        for report, df in reports.items()
    )
    return (
        union_by_name([*count_dfs, catalog_df])
        .groupBy("source_report", "sheet")
        .agg(
            F.max("breakdown_type").alias("breakdown_type"),
            total("count").alias("row_count"),
        )
        .select(
            "source_report",
            "sheet",
            department_basis("sheet").alias("basis"),
            "breakdown_type",
            "row_count",
        )
    )


def find_era_overlaps(breakdown_df: DataFrame) -> DataFrame:
    """Find organisations and dates that both eras report on the same basis, which the merged series double-counts.

    The input may contain exact duplicates. A first pass finds the overlaps, and only those rows are deduplicated.
    """
    keys = ["breakdown_type", "basis", "org_code", "report_date"]

    def count_overlaps(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*keys).agg(
            count_if(col("source_report") == NEWER_REPORT).alias("activity_rows"),
            count_if(col("source_report") == OLDER_REPORT).alias("supplementary_rows"),
        )
        return counts_df.filter(
            (col("activity_rows") > 0) & (col("supplementary_rows") > 0)
        )

    valid_df = breakdown_df.filter(isnotnull("org_code") & isnotnull("report_date"))
    return count_overlaps(
        join_summary(
            valid_df, count_overlaps(valid_df).select(*keys), keys, "inner"
        ).distinct()
    )


def find_cell_collisions(breakdown_df: DataFrame) -> DataFrame:
    """Find cells of the wide tables that have conflicting values, along with the value that the pivot keeps.

    Nearly every cell has a single row, so a first pass shuffles only a hash of the cell key, and only rows with a
    duplicate hash are compared in full. The input may contain exact duplicates.
    """
    cell_keys = [
        column for column in breakdown_df.columns if column not in ("sheet", "value")
    ]
    cell_hash = xxhash64(
        *(
            normalised_label(column) if column == "metric" else column
            for column in cell_keys
        )
    )
    hashed_df = breakdown_df.withColumn("_cell_hash", prevent_inlining(cell_hash))
    duplicate_hashes_df = (
        hashed_df.groupBy("_cell_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        normalise_metrics(
            join_summary(
                hashed_df, duplicate_hashes_df, ["_cell_hash"], "inner"
            ).distinct()
        )
        .filter(col("metric") != "")
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
            F.max("value").alias("kept_value"),
            F.min("value").alias("least_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def summarise_suppression(cleaned_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count suppressed cells per dataset and metric, and compare ignoring them with treating them as 0.

    The sums differ only when a metric has no numeric values; the means can differ when any cell is non-numeric.
    """
    cells_df = union_by_name(
        df.select(lit(dataset.name).alias("dataset"), "metric", "value")
        for dataset, df in cleaned_tables.items()
    )
    cell_count = F.sum("cells")
    numeric_count = F.sum("value_count")
    suppressed_count = F.sum("suppressed_cells")
    total_value = F.sum("total_value")
    return (
        aggregate_by_raw_label(cells_df, "dataset")
        .groupBy("dataset", "metric")
        .agg(
            cell_count.alias("cells"),
            numeric_count.alias("numeric_cells"),
            suppressed_count.alias("suppressed_cells"),
            (cell_count - numeric_count - suppressed_count).alias("other_cells"),
            total_value.alias("sum_ignoring"),
            try_divide(total_value, numeric_count).alias("avg_ignoring"),
            zeroifnull(total_value).alias("sum_as_zero"),
            (zeroifnull(total_value) / cell_count).alias("avg_as_zero"),
        )
    )
