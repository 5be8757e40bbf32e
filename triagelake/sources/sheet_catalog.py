"""Configuration that maps each report's sheets to breakdown types."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from triagelake.sources.datasets import NEWER_REPORT, OLDER_REPORT

SHEET_CATALOG_TABLE = "sheet_catalog"
MAX_SHEETS = 10_000

ORGANISATION_BREAKDOWN = "org"
DEMOGRAPHIC_BREAKDOWNS = ("age", "gender", "ethnicity", "chief_complaint", "frailty")


class Sheet(NamedTuple):
    """A report worksheet and the breakdown type it maps to."""

    source_report: str
    sheet: str
    breakdown_type: str


# Sheet titles in the published workbooks, keyed by report and breakdown type.
_SHEET_TITLES = {
    OLDER_REPORT: {
        "org": ("System & Provider Summary - T1", "System & Provider Summary - UTC"),
        "age": ("Age - T1", "Age - UTC"),
        "gender": ("Gender - T1", "Gender - UTC"),
        "ethnicity": ("Ethnicity - T1", "Ethnicity - UTC"),
        "chief_complaint": ("Chief Complaint - T1", "Chief Complaint - UTC"),
        "frailty": ("Frailty - T1", "Frailty - UTC"),
    },
    NEWER_REPORT: {
        "org": ("Summary",),
        "age": ("Age", "Age T1"),
        "gender": ("Gender", "Gender T1"),
        "ethnicity": ("Ethnicity", "Ethnicity T1"),
        "chief_complaint": ("Chief Complaint", "Chief Complaint T1"),
        "frailty": ("Frailty", "Frailty T1"),
    },
}

PUBLISHED_SHEETS = tuple(
    Sheet(report, title, breakdown)
    for report, breakdowns in _SHEET_TITLES.items()
    for breakdown, titles in breakdowns.items()
    for title in titles
)


def load_sheets(catalog_df: DataFrame) -> tuple[Sheet, ...]:
    """Collect the sheet catalog table to the driver.

    Filtering on literal sheet names allows predicate pushdown to the file scan, which a join would not.
    """
    rows = catalog_df.select(*Sheet._fields).take(MAX_SHEETS + 1)
    if len(rows) > MAX_SHEETS:
        raise ValueError(
            f"a sheet catalog is a setting and may list at most {MAX_SHEETS} sheets"
        )
    return tuple(sorted({Sheet(*row) for row in rows}))
