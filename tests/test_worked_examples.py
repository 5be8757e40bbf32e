"""End-to-end query tests on small synthetic raw tables with hand-calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, assert_rows, utc
from triagelake.queries import dashboard, models, quality
from triagelake.sources.datasets import (
    ACTIVITY,
    CAPTURED_EVENT_COLUMNS,
    DATASETS,
    EVENTS_TABLE,
    GROWTH_RATES,
    MONTHLY_SUMMARY,
    PROVIDERS,
    SUPPLEMENTARY,
    Dataset,
)
from triagelake.sources.sheet_catalog import (
    PUBLISHED_SHEETS,
    SHEET_CATALOG_TABLE,
    Sheet,
)

EVENTS = Dataset(EVENTS_TABLE, "", CAPTURED_EVENT_COLUMNS)
SHEETS = Dataset(SHEET_CATALOG_TABLE, "", dict.fromkeys(Sheet._fields, "string"))
JANUARY = date(2025, 1, 1)


@pytest.fixture
def given(tmp_path):
    """Return a helper that writes a raw table from partial rows and returns its directory. Datasets start empty."""

    def write_table(
        dataset: Dataset, columns: str, rows: list[tuple], **constants
    ) -> str:
        records = [
            constants | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        pq.write_table(
            arrow_table(records, dataset.column_types),
            tmp_path / f"{dataset.name}.parquet",
        )
        return str(tmp_path)

    write_table(SHEETS, " ".join(Sheet._fields), list(PUBLISHED_SHEETS))
    for dataset in DATASETS:
        write_table(dataset, "", [])
    return write_table


def test_seasonal_profile_aggregates_across_years_weighted_by_attendances(spark, given):
    rows = [
        ("2024-01", "N", 60, 40, 40, 1),
        ("2025-01", "N", 300, None, 60, 3),
        ("2025-07", "N", 100, 0, 0, None),
        ("spoilt", "N", 999, 0, 999, 9),
        ("2025-01", None, 0, 0, 0, 0),
    ]
    columns = (
        "report_date region attendances_type_1 attendances_other over_4h wait_12h_plus"
    )
    assert_rows(
        dashboard.seasonal_profile(
            spark, given(MONTHLY_SUMMARY, columns, rows, org_code="A")
        ),
        [
            ("N", 1, 400, 0.75, 10.0, 0.8),
            ("N", 7, 100, 1.0, 0.0, 0.8),
            (None, 1, 0, None, None, None),
        ],
    )


def test_long_waits_are_compared_with_same_month_of_previous_year(spark, given):
    rows = [
        ("2024-01", 20, 100),
        ("2025-01", 10, 60),
        ("2025-01-15", 20, 0),
        ("2025-02", 5, None),
    ]
    tables_dir = given(
        MONTHLY_SUMMARY, "report_date wait_12h_plus over_4h", rows, org_code="A"
    )
    assert_rows(
        dashboard.long_waits_year_over_year(spark, tables_dir),
        [
            (None, date(2024, 1, 1), 20, 100, 0.2, None, None),
            (None, JANUARY, 30, 60, 0.5, 20, 0.5),
            (None, date(2025, 2, 1), 5, 0, None, None, None),
        ],
    )


def test_hotspots_must_meet_volume_and_ratio_thresholds(spark, given):
    rows = [
        ("Chief Complaint", "A", "Attendances: Falls", "150"),
        ("Chief Complaint", "A", "Attendances: Fever", "50"),
        ("Chief Complaint T1", "A", "Attendances: Fever", "5000"),
        ("Chief Complaint", "B", "Attendances: Fever", "750"),
        ("Chief Complaint", "B", "Attendances: Falls", "*"),
        ("Chief Complaint", "C", "Attendances: Falls", "50"),
    ]
    tables_dir = given(ACTIVITY, "sheet organisation_code metric value", rows)
    assert_rows(
        dashboard.complaint_hotspots(spark, tables_dir),
        [("A", "attendances_falls", 150.0, 0.75, 0.2, 3.75)],
    )


def test_demographic_mix_is_tracked_across_eras(spark, given):
    older_rows = [
        ("Gender - T1", "attendances (male)", "10"),
        ("Gender - T1", "attendances (female)", "30"),
    ]
    given(
        SUPPLEMENTARY,
        "sheet metric value",
        [*older_rows, ("Gender - UTC", *older_rows[0][1:])],
        report_date="2025-01",
    )
    newer_rows = [
        ("Attendances: Male", "8"),
        ("Attendances: Female", "-"),
        ("Admitted: Male", "2"),
    ]
    tables_dir = given(
        ACTIVITY, "metric value", newer_rows, sheet="Gender T1", report_date="2026-01"
    )
    assert_rows(
        dashboard.demographic_mix_over_time(spark, tables_dir),
        [
            ("gender", "attendances_male", JANUARY, 10.0, 0.25, None),
            ("gender", "attendances_female", JANUARY, 30.0, 0.75, None),
            ("gender", "attendances_male", date(2026, 1, 1), 8.0, 1.0, 0.25),
        ],
    )


def test_growth_correlation_excludes_earlier_months(spark, given):
    growth_rows = [
        ("A", 0.1, False),
        ("B", 0.2, None),
        ("C", 0.3, False),
        ("A", 0.9, True),
    ]
    given(
        GROWTH_RATES,
        "org_code ytd_growth is_region_row",
        growth_rows,
        report_date="2024-12",
    )
    pcts_by_month = {
        "2024-11": (0.1, 0.2, 0.3),
        "2024-12": (0.5,) * 3,
        "2025-1": (0.9, 0.8, 0.7),
        "2025-2": (0.7, 0.9, 0.8),
    }
    rows = [
        (month, code, pct)
        for month, pcts in pcts_by_month.items()
        for code, pct in zip("ABC", pcts)
    ]
    tables_dir = given(
        PROVIDERS, "report_date org_code pct_within_4h", rows, period_type="Monthly"
    )
    assert_rows(
        dashboard.growth_as_leading_indicator(spark, tables_dir),
        [
            (0, 3, None),
            (1, 3, -1.0),
            (2, 3, 0.5),
            *((lag, 0, None) for lag in range(3, 7)),
        ],
    )


def test_activity_consistency_excludes_suppressed_months(spark, given):
    volumes = [(1, "4"), (1, "6"), (2, "10"), (3, "10"), (4, "30"), (5, "*")]
    rows = [("A", f"2026-{month}", value) for month, value in volumes] + [
        ("B", "2026-1", "7")
    ]
    tables_dir = given(
        ACTIVITY,
        "organisation_code report_date value",
        rows,
        sheet="Summary",
        metric="Total attendances",
    )
    assert_rows(
        dashboard.activity_consistency(spark, tables_dir),
        [("A", 4, 15.0, 10.0, 30.0, 10.0, 1), ("B", 1, 7.0, 7.0, 7.0, None, 0)],
    )


def test_admission_rates_use_only_months_with_attendances_and_admissions(spark, given):
    rows = [
        ("Gender", "A", "Attendances: Male", "100"),
        ("Gender", "A", "Admitted: Male", "20"),
        ("Gender", "A", "Admitted: Male", "25"),
        ("Gender", "B", "Attendances: Male", "40"),
        ("Gender", "B", "Admitted: Male", "*"),
        ("Gender T1", "A", "Attendances: Male", "50"),
        ("Gender T1", "A", "Admitted: Male", "20"),
    ]
    tables_dir = given(ACTIVITY, "sheet organisation_code metric value", rows)
    assert_rows(
        dashboard.admission_rates(spark, tables_dir),
        [("gender", "male", 100.0, 25.0, 0.25)],
    )


def test_quarterly_reconciliation_classifies_each_discrepancy(spark, given):
    monthly_rows = [
        ("Monthly", f"2025-{month}", code, 10) for code in "AB" for month in (1, 2, 3)
    ]
    monthly_rows += [("Monthly", "2025-2", code, 9) for code in "ACD"]
    quarterly_rows = [
        ("Quarterly", "2025-1", code, total) for code, total in zip("ABC", (30, 28, 9))
    ]
    tables_dir = given(
        PROVIDERS,
        "period_type report_date org_code attendances",
        monthly_rows + quarterly_rows,
    )
    assert_rows(
        quality.quarters_against_months(spark, tables_dir),
        [
            ("A", JANUARY, 30, 30, 3, 0, "ok"),
            ("B", JANUARY, 28, 30, 3, -2, "mismatch"),
            ("C", JANUARY, 9, 9, 1, 0, "months_missing"),
            ("D", JANUARY, None, 9, 1, None, "no_quarter"),
        ],
    )


def test_footers_are_summed_and_reconciled_with_trust_totals(spark, given):
    footers = [("TOTAL", 5, 1, None), (" total ", 7, 2, None)]
    rows = [("A", 5, 1, 2), ("A", 5, 1, 2), ("B", 7, 3, 2), (None, 9, 9, 9), *footers]
    tables_dir = given(
        MONTHLY_SUMMARY,
        "org_code over_4h wait_12h_plus attendances_other",
        rows,
        report_date="2025-01",
    )
    assert_rows(
        quality.footer_totals(spark, tables_dir).filter("trust_total IS NOT NULL"),
        [
            (JANUARY, "over_4h", 12, 12, 0, True),
            (JANUARY, "wait_12h_plus", 3, 4, 1, False),
            (JANUARY, "attendances_other", None, 4, None, False),
        ],
    )


def test_overcounts_include_restatements_but_not_exact_duplicates(spark, given):
    rows = [("A", 10), ("A", 12), ("B", 5), ("B", 5), ("TOTAL", 17)]
    result_df = quality.restatement_overcounts(
        spark, given(MONTHLY_SUMMARY, "org_code over_4h", rows, report_date="2025")
    )
    assert_rows(
        result_df.filter("all_versions > 0"), [(JANUARY, 1, "over_4h", 27, 17, 10)]
    )


def test_deliveries_are_counted_as_invalid_unique_or_redelivered(spark, given):
    deliveries = [
        ("x", "11:50:00"),
        ("x", "11:40:00"),
        ("y", "12:05:00"),
        (None, "11:00:00"),
    ]
    rows = [
        ("A", event_id, f"2026-07-01T{event_time}")
        for event_id, event_time in deliveries
    ] + [(None, "z", "soon")]
    tables_dir = given(
        EVENTS,
        "org_code event_id arrival_time",
        rows,
        ingested_at=utc("2026-07-01 12:00"),
    )
    assert_rows(
        quality.event_deliveries(spark, tables_dir),
        [("A", 4, 1, 2, 1, 1, 500.0, 1200.0), (None, 1, 1, 0, 0, 0, None, None)],
    )


def test_trend_regression_preserves_gaps_for_missing_months(spark, given):
    rising_series = [
        ("A", 4 + month, 0.5 + month / 100) for month in (0, 1, 2, 5, 7, 8)
    ]
    flat_series = [
        ("B", 4 + month, pct)
        for month, pct in enumerate((0.8, 0.5, 0.8, 0.8, 0.5, 0.8))
    ]
    short_series = [("C", 4 + month, 0.9) for month in range(5)]
    rows = [
        (code, f"2023-{month}", pct)
        for code, month, pct in rising_series + flat_series + short_series
    ]
    tables_dir = given(
        PROVIDERS, "org_code report_date pct_within_4h", rows, period_type="Monthly"
    )
    assert_rows(
        models.trust_trends(spark, tables_dir),
        [("A", 6, 0.01, 0.5, 0.0), ("B", 6, 0.0, 0.7, 0.141421)],
    )
