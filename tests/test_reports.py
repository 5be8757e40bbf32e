"""Tests for report output against hand-calculated results, and for the file scans in report query plans."""

import math
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows, get_physical_plan, to_records, run_sql
from triagelake.plans.gold import SUMMARY_TABLES
from triagelake.queries import (
    dashboard,
    dashboard_sql,
    identity,
    live,
    quality,
    quality_sql,
)
from triagelake.reports import growth, national, performance, trusts
from triagelake.session import session_settings
from triagelake.sources.datasets import (
    GROWTH_RATES,
    MONTHLY_SUMMARY,
    PERFORMANCE,
    PROVIDERS,
)
from triagelake.sources.sheet_catalog import PUBLISHED_SHEETS
from triagelake.sources.tables import SourceTables


def month(number: int) -> date:
    return date(2025, number, 1)


@pytest.fixture
def cleaned(frame):
    """Return a factory that builds a Silver DataFrame from tuples covering a subset of its columns."""

    def make_df(dataset, columns: str, rows: list[tuple], **constants):
        records = [constants | dict(zip(columns.split(), row)) for row in rows]
        return frame(records, dataset.column_types | {"report_date": "date"})

    return make_df


def test_ranks_and_changes_are_partitioned_by_period_type(cleaned):
    rows = [
        ("Monthly", month(1), "A", 0.5),
        ("Monthly", month(1), "A", 0.75),
        ("Monthly", month(1), "B", 0.75),
        ("Monthly", month(1), "C", 0.25),
        ("Monthly", month(1), "D", None),
        ("Monthly", month(4), "A", 0.5),
        ("Monthly", month(4), "D", 1.0),
        ("Quarterly", month(4), "A", 0.125),
        ("monthly", month(4), "B", 1.0),
        ("Monthly", None, "B", 1.0),
    ]
    ranking_df = trusts.rank_by_performance(
        cleaned(PROVIDERS, "period_type report_date org_code pct_within_4h", rows)
    )
    expected = [
        (1, None),
        (1, None),
        (3, None),
        (4, None),
        (2, -0.25),
        (1, None),
        (1, None),
    ]
    assert_rows(
        ranking_df.drop("org_name", "region"),
        [row + metrics for row, metrics in zip(rows[1:], expected)],
    )


def test_missing_or_amber_month_ends_red_streak(cleaned):
    pct_by_month = {1: 0.6, 2: 0.5, 3: 0.7, 4: 0.6, 6: 0.6, 7: None, 8: 0.4}
    rows = [(month(number), pct) for number, pct in pct_by_month.items()]
    providers_df = cleaned(
        PROVIDERS,
        "report_date pct_within_4h",
        rows,
        period_type="Monthly",
        org_code="A",
    )
    assert_rows(
        trusts.red_streaks(providers_df).select(
            "streak_start", "months", "worst_pct", "ongoing"
        ),
        [
            (month(1), 2, 0.5, False),
            (month(4), 1, 0.6, False),
            (month(6), 1, 0.6, False),
            (month(8), 1, 0.4, True),
        ],
    )


def test_worst_performers_excludes_low_volume_providers_before_ranking(cleaned):
    rows = [
        ("tiny", 99, 99),
        ("B", 100, 50),
        ("A", 60, 30),
        ("A", 40, 20),
        ("C", 100, 5),
        ("D", 100, 1),
    ]
    providers_df = cleaned(
        PROVIDERS, "org_code attendances over_4h", rows, period_type="Monthly"
    )
    worst_df = trusts.find_worst_performers(providers_df, count=3, min_attendances=100)
    assert_rows(
        worst_df.select("position", "org_code", "rag"),
        [(1, "A", "Red"), (2, "B", "Red"), (3, "C", "Green")],
    )


def test_yearly_percentages_are_ratios_of_sums_by_calendar_or_financial_year(cleaned):
    rows = [(month(3), 900, 90), (month(4), 100, 50)]
    df = cleaned(MONTHLY_SUMMARY, "report_date attendances_type_1 over_4h", rows)
    columns = ("report_year", "periods", "pct_over4hrs")
    assert_rows(national.yearly_trend(df).select(*columns), [(2025, 2, 14.0)])
    assert_rows(
        national.yearly_trend(df, year_start_month=4).select(*columns),
        [(2024, 1, 10.0), (2025, 1, 50.0)],
    )


def test_monthly_trend_sums_all_numeric_columns_and_sorts_by_date(frame):
    rows = [
        (month(2), "A", 1, Decimal(10**20)),
        (month(1), "A", None, None),
        (month(2), "B", -3, Decimal(1)),
    ]
    trend_df = national.monthly_trend(
        frame(
            rows, "report_date date, org_code string, new smallint, huge decimal(25, 0)"
        )
    )
    assert to_records(trend_df) == [
        (month(1), None, None),
        (month(2), -2, Decimal(10**20 + 1)),
    ]


def test_benchmark_excludes_regional_subtotals(cleaned):
    rows = [
        ("A", "North", False, 0.25),
        ("B", "North", None, 0.75),
        ("C", "North", False, None),
    ]
    rows += [("-", "North", True, 9.0), ("D", None, False, 1.0)]
    result_df = growth.benchmark_against_region(
        cleaned(GROWTH_RATES, "org_code region is_region_row ytd_growth", rows)
    )
    assert_rows(
        result_df.select("org_code", "region_avg_growth"),
        [("A", 0.5), ("B", 0.5), ("C", 0.5), ("D", 1.0)],
    )


def test_suppressed_values_are_not_treated_as_zero(cleaned):
    rows = [
        ("Wait (min)", "A", "10"),
        ("WAIT: min", "B", "20"),
        ("wait min", "C", "*"),
        ("Rare", "A", "-"),
    ]
    spread_df = performance.compute_spread(
        cleaned(PERFORMANCE, "metric org_code value", rows)
    ).drop("report_date")
    assert_rows(
        spread_df, [("wait_min", 15.0, 10.0, 20.0, 2), ("rare", None, None, None, 0)]
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd_tables):
    values_by_metric = dict(
        to_records(run_sql(dashboard_sql.SORTED_PERFORMANCE_VALUES, odd_tables))
    )
    actual = to_records(dashboard.performance_quantiles(spark, odd_tables))
    assert {row[:2] for row in actual} == {
        (metric, len(values)) for metric, values in values_by_metric.items()
    }
    for metric, count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = math.ceil((quantile - 0.01) * count - 1)
            max_rank = math.floor((quantile + 0.01) * count + 1)
            assert estimate in values_by_metric[metric][max(min_rank, 1) - 1 : max_rank]


def test_approximate_trust_counts_are_within_tolerance(spark, odd_tables):
    exact = {
        row[:2]: row[2]
        for row in to_records(run_sql(quality_sql.EXACT_TRUST_COUNTS, odd_tables))
    }
    estimated = {
        row[:2]: row[2]
        for row in to_records(quality.estimated_trusts(spark, odd_tables))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_built_in_sheets_match_sample_catalog(spark, tiny_tables):
    assert sorted(PUBLISHED_SHEETS) == list(SourceTables(spark, tiny_tables).sheets)


def get_file_scans(spark, build_df) -> list[str]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return [
            line
            for line in get_physical_plan(build_df()).splitlines()
            if "FileScan" in line
        ]


def test_each_era_is_scanned_once_with_sheet_pushdown_and_column_pruning(
    spark, tiny_tables
):
    tables = SourceTables(spark, tiny_tables)
    newer_scan, older_scan = get_file_scans(
        spark, lambda: tables.breakdown_rows(["age"], repeats_ok=True).select("metric")
    )
    assert (
        "In(sheet, [Age,Age T1])" in newer_scan
        and "In(sheet, [Age - T1,Age - UTC])" in older_scan
    )
    assert older_scan.endswith("struct<sheet:string,report_date:string,metric:string>")


def test_patient_reports_do_not_scan_organisation_sheets(spark, tiny_tables):
    summary_scans = get_file_scans(
        spark,
        lambda: SUMMARY_TABLES["ecds_demographic_summary"](
            SourceTables(spark, tiny_tables)
        ),
    )
    trust_scans = get_file_scans(
        spark, lambda: identity.trust_patient_mix(spark, tiny_tables)
    )
    trend_scans = get_file_scans(
        spark, lambda: dashboard.demographic_mix_over_time(spark, tiny_tables)
    )
    for scan_text in map("".join, (summary_scans, trust_scans, trend_scans)):
        assert "Age T1" in scan_text and "Summary" not in scan_text
    assert "UTC" not in "".join(trend_scans)


def test_filters_and_projections_are_pushed_down(spark, tiny_tables):
    (provider_scan,) = get_file_scans(
        spark, lambda: dashboard.worst_performers(spark, tiny_tables)
    )
    assert "EqualTo(period_type,Monthly)" in provider_scan
    (gaps_scan,) = get_file_scans(
        spark, lambda: quality.reporting_gaps(spark, tiny_tables)
    )
    assert gaps_scan.endswith(
        "struct<period_type:string,report_date:string,org_code:string>"
    )
    (event_scan,) = get_file_scans(spark, lambda: live.freshness(spark, tiny_tables))
    assert re.findall(r"(\w+):", event_scan.partition("ReadSchema:")[2]) == [
        "event_id",
        "arrival_time",
        "ingested_at",
    ]
