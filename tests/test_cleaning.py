"""Tests for Bronze-to-Silver cleaning and the preceding data quality checks. The invalid rows are synthetic."""

from datetime import date

import pytest
from pyspark import TaskContext

from tests.support import assert_rows, to_records
from triagelake.plans.silver import (
    CHECK_REPORT_TABLE,
    FAILING_ROWS_TABLE,
    clean_datasets,
    run_quality_gate,
)
from triagelake.sources.datasets import MONTHLY_SUMMARY, PROVIDERS
from triagelake.sources.tables import StoredSilver

RAW_COLUMNS = {
    "Report Date": "string",
    "Org Code": "string",
    "Over 4h (all)": "bigint",
    "_source_file": "string",
}
RAW_ROWS = [
    ("2025-10-01", "A", 1),
    ("2025-10", "A", 1),
    ("2025-10-01", "A", 2),
    ("2025-10-01", "a", 1),
    ("10-01-25", "B", None),
    ("October 2025", "B", None),
    ("2025-10-01", "", 3),
    ("2025-10-01", "TOTALLY", 4),
    ("2025-10-01", " total ", 9),
    ("2025-10-01", " total ", 9),
    ("2025-10-01", None, 9),
    ("REPORT DATE", "Org Code", None),
    ("report_date", "org_code", None),
    ("report_date", None, None),
]
OCTOBER = date(2025, 10, 1)
CLEANED_ROWS = [
    (OCTOBER, "A", 1),
    (OCTOBER, "A", 2),
    (OCTOBER, "a", 1),
    (None, "B", None),
    (OCTOBER, "", 3),
    (OCTOBER, "TOTALLY", 4),
]
EXPECTED_CLEANING_AUDIT = [("monthly_ae_summary", 14, 2, 3, 3, 6, 1)]


@pytest.fixture
def raw(frame):
    return frame([(*row, "summary.csv") for row in RAW_ROWS], RAW_COLUMNS)


def test_cleaning_writes_silver_and_audits_every_row(raw, lakehouse):
    assert_rows(
        clean_datasets({MONTHLY_SUMMARY: raw}, lakehouse), EXPECTED_CLEANING_AUDIT
    )
    silver_df = lakehouse.spark.table("silver.monthly_ae_summary")
    assert_rows(
        silver_df.select("report_date", "org_code", "over_4h_all"), CLEANED_ROWS
    )


def test_audit_counts_stay_exact_when_tasks_are_retried(raw, lakehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    flaky_df = raw.repartition(2).mapInArrow(fail_first_attempt, raw.schema)
    assert_rows(
        clean_datasets({MONTHLY_SUMMARY: flaky_df}, lakehouse), EXPECTED_CLEANING_AUDIT
    )


@pytest.mark.parametrize(
    "rows", [[], [("n/a", "A", 1, "summary.csv")]], ids=["no rows", "no dates"]
)
def test_summary_without_dates_can_be_read_back(frame, lakehouse, rows):
    clean_datasets({MONTHLY_SUMMARY: frame(rows, RAW_COLUMNS)}, lakehouse)
    silver_df = StoredSilver(lakehouse.silver).cleaned(MONTHLY_SUMMARY)
    assert ("report_date", "date") in silver_df.dtypes
    assert silver_df.count() == len(rows)


def test_quality_gate_runs_all_checks_and_stores_failing_rows(frame, lakehouse):
    valid = {
        "report_date": "2025-10-01",
        "org_code": "A",
        "attendances": 100,
        "over_4h": 30,
        "pct_within_4h": 0.7,
    }
    invalid = valid | {
        "report_date": "10-01-25",
        "org_code": " ",
        "over_4h": 130,
        "pct_within_4h": 1.3,
    }
    null_metrics = {"report_date": "2025", "org_code": "B"}
    raw_df = frame([valid, valid, valid, invalid, null_metrics], PROVIDERS.column_types)

    run_quality_gate({PROVIDERS: raw_df}, lakehouse.audit, max_failing_percent=20)

    failed_once = "unreadable_date missing_code breaches_exceed_attendances share_out_of_range share_mismatch".split()
    assert_rows(
        lakehouse.audit.table(CHECK_REPORT_TABLE).drop("dataset"),
        [
            ("repeated_row", 5, 2, False),
            ("negative_count", 5, 0, True),
            *((name, 5, 1, True) for name in failed_once),
        ],
    )
    failures = dict(
        to_records(
            lakehouse.audit.table(FAILING_ROWS_TABLE).select("check_name", "row")
        )
    )
    assert set(failures) == {"repeated_row", *failed_once}
    assert '"report_date":"10-01-25"' in failures["unreadable_date"]
