"""Operators that merge the detailed report's two eras, before and after its layout change, into one series."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit, lower, when

from triagelake.operators.reshape import union_by_name
from triagelake.sources.datasets import NEWER_REPORT, DATASETS_BY_REPORT
from triagelake.sources.sheet_catalog import Sheet

# The department types that a sheet can cover.
MAJOR_DEPARTMENTS = "Type 1 & 2"
URGENT_TREATMENT_CENTRES = "UTC"
ALL_DEPARTMENTS = "All Types"

# Case-insensitive substring that identifies a major-department sheet name.
_MAJOR_SHEET_MARKER = "t1"

# Composite key of a wide breakdown table.
BREAKDOWN_KEYS = (
    "source_report",
    "basis",
    "period_label",
    "report_date",
    "org_region",
    "org_name",
    "org_code",
)


def department_basis(sheet: Column | str) -> Column:
    """Derive the departments that a sheet covers from its name, or null if the name is null."""
    sheet_name = lower(sheet)
    return (
        when(sheet_name.contains(_MAJOR_SHEET_MARKER), MAJOR_DEPARTMENTS)
        .when(sheet_name.contains("utc"), URGENT_TREATMENT_CENTRES)
        .when(isnotnull(sheet), ALL_DEPARTMENTS)
    )


def counts_major_departments(sheet: Sheet) -> bool:
    """Return whether `department_basis` classifies the sheet as `MAJOR_DEPARTMENTS`."""
    return _MAJOR_SHEET_MARKER in sheet.sheet.lower()


def map_sheets_to_breakdowns(sheets: Sequence[Sheet], report: str) -> dict[str, str]:
    """Map each sheet name in the given report to its breakdown type."""
    return {
        sheet.sheet: sheet.breakdown_type
        for sheet in sheets
        if sheet.source_report == report
    }


def merge_eras(reports: Mapping[str, DataFrame], sheets: Sequence[Sheet]) -> DataFrame:
    """Union the given sheets of the cleaned reports into one long-format table, scanning each era once.

    Sheet names, metric labels and values are preserved as published, including markers.
    """
    return union_by_name(
        _harmonise_report(df, report, map_sheets_to_breakdowns(sheets, report))
        for report, df in reports.items()
    )


def _harmonise_report(
    df: DataFrame, report: str, breakdown_by_sheet: Mapping[str, str]
) -> DataFrame:
    dataset = DATASETS_BY_REPORT[report]
    breakdown_map = create_map(*map(lit, chain(*breakdown_by_sheet.items()))).cast(
        "map<string, string>"
    )
    return df.filter(col("sheet").isin(list(breakdown_by_sheet))).select(
        lit(report).alias("source_report"),
        breakdown_map[col("sheet")].alias("breakdown_type"),
        department_basis("sheet").alias("basis"),
        "sheet",
        "period_label",
        "report_date",
        col(dataset.region_column).alias("org_region"),
        col(dataset.name_column).alias("org_name"),
        col(dataset.code_column).alias("org_code"),
        "metric",
        col("value").cast("string").alias("value"),
    )


def drop_overlapping_sheets(breakdown_df: DataFrame) -> DataFrame:
    """Drop the newer era's major-department sheets, whose patients are already counted in its all-types sheets."""
    return breakdown_df.filter(
        (col("source_report") != NEWER_REPORT) | (col("basis") != MAJOR_DEPARTMENTS)
    )
