"""DuckDB SQL equivalents of the `gold` queries."""

from triagelake.queries.common_sql import (
    ATTENDANCES,
    COUNTS,
    ERA_NUMBERS,
    ERAS,
    GROWTH,
    PERFORMANCE,
    PERFORMANCE_NUMBERS,
    PROVIDERS,
    SUMMARY,
    ratio,
    sum_or_zero,
    union_all,
)
from triagelake.queries.gold import EXPECTED_METRICS

NATIONAL_MONTHLY_TREND = f"""
SELECT report_date, {", ".join(f"sum({column})::BIGINT AS {column}" for column in COUNTS)}
FROM {SUMMARY} GROUP BY report_date"""

NATIONAL_YEARLY_TREND = f"""
SELECT *, 100 * {ratio("over_4h", "total_attendances")} AS pct_over4hrs
FROM (
    SELECT year(report_date)::INT AS report_year, count(DISTINCT report_date) AS periods,
        {ATTENDANCES} AS total_attendances, {sum_or_zero("over_4h")} AS over_4h,
        {sum_or_zero("wait_12h_plus")} AS wait_12h_plus,
        {sum_or_zero("emergency_admissions_via_ae")} AS emergency_admissions_via_ae
    FROM {SUMMARY} GROUP BY 1)"""

TRUST_PERFORMANCE_RANKING = f"""
SELECT *,
    (rank() OVER (PARTITION BY period_type, report_date ORDER BY pct_within_4h DESC NULLS LAST))::INT
        AS performance_rank,
    pct_within_4h - lag(pct_within_4h) OVER (PARTITION BY period_type, org_code ORDER BY report_date) AS pct_change
FROM (
    SELECT period_type, report_date, org_code, max(org_name) AS org_name, max(region) AS region,
        max(pct_within_4h) AS pct_within_4h
    FROM {PROVIDERS}
    WHERE period_type IN ('Monthly', 'Quarterly') AND org_code IS NOT NULL AND report_date IS NOT NULL
    GROUP BY 1, 2, 3)"""

REGIONAL_SUMMARY = f"""
SELECT region, sum(attendances)::BIGINT AS total_attendances, avg(pct_within_4h) AS avg_pct_within_4h,
    count(DISTINCT org_code) AS trust_count
FROM {PROVIDERS} WHERE period_type = 'Monthly' GROUP BY region"""

REGION_GROWTH_BENCHMARK = f"""
SELECT * EXCLUDE (is_region_row), avg(ytd_growth) OVER (PARTITION BY region) AS region_avg_growth
FROM {GROWTH} WHERE is_region_row IS NOT TRUE"""

DEMOGRAPHIC_SUMMARY = f"""
SELECT breakdown_type, metric AS category, count(value) AS value_count, sum(value) AS total_value,
    avg(value) AS avg_value
FROM {ERA_NUMBERS} WHERE breakdown_type <> 'org' AND metric <> '' GROUP BY 1, 2"""

ORG_LIFETIME = f"""
SELECT DISTINCT org_code, metric, max(org_name) OVER organisation AS org_name, sum(value) OVER cell AS total_value,
    avg(value) OVER cell AS avg_value, count(DISTINCT report_date) OVER organisation AS period_count
FROM {ERA_NUMBERS} WHERE breakdown_type = 'org' AND metric <> ''
WINDOW organisation AS (PARTITION BY org_code), cell AS (PARTITION BY org_code, metric)"""

PERFORMANCE_SPREAD = f"""
SELECT metric, report_date, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT org_code) FILTER (value IS NOT NULL) AS org_count
FROM {PERFORMANCE_NUMBERS} GROUP BY 1, 2"""

TRUST_KPIS_MONTHLY = f"SELECT * FROM {PROVIDERS} WHERE period_type = 'Monthly'"
TRUST_KPIS_QUARTERLY = f"SELECT * FROM {PROVIDERS} WHERE period_type = 'Quarterly'"
GROWTH_RATES = f"SELECT * FROM {GROWTH}"
PERFORMANCE_LONG = f"SELECT * FROM {PERFORMANCE}"


def _breakdown(breakdown: str) -> str:
    pivot_columns = ", ".join(
        f"max(value) FILTER (metric = '{metric}') AS {metric}"
        for metric in EXPECTED_METRICS[breakdown]
    )
    return f"""
SELECT source_report, basis, period_label, report_date, org_region, org_name, org_code, {pivot_columns}
FROM {ERAS} WHERE breakdown_type = '{breakdown}' GROUP BY ALL"""


ORG_BREAKDOWN = _breakdown("org")
AGE_BREAKDOWN = _breakdown("age")
GENDER_BREAKDOWN = _breakdown("gender")
ETHNICITY_BREAKDOWN = _breakdown("ethnicity")
CHIEF_COMPLAINT_BREAKDOWN = _breakdown("chief_complaint")
FRAILTY_BREAKDOWN = _breakdown("frailty")


def _row_count(table: str, query: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"


def _report_table(table: str, query: str, breakdown: str | None = None) -> str:
    metric_count_sql = f"SELECT count(DISTINCT metric) FROM {ERAS} WHERE breakdown_type = '{breakdown}' AND metric <> ''"
    return f"SELECT *, ({metric_count_sql if breakdown else 'NULL'})::INT AS metric_columns FROM ({_row_count(table, query)})"


BUILD_REPORT_TABLES = union_all(
    [
        _report_table("national_monthly_trend", NATIONAL_MONTHLY_TREND),
        _report_table("trust_kpis_monthly", TRUST_KPIS_MONTHLY),
        _report_table("trust_kpis_quarterly", TRUST_KPIS_QUARTERLY),
        _report_table("nel_ytd_growth_rates", GROWTH_RATES),
        _report_table("ecds_performance", PERFORMANCE_LONG),
        _report_table("ecds_org_summary", ORG_BREAKDOWN, "org"),
        _report_table("ecds_age_breakdown", AGE_BREAKDOWN, "age"),
        _report_table("ecds_gender_breakdown", GENDER_BREAKDOWN, "gender"),
        _report_table("ecds_ethnicity_breakdown", ETHNICITY_BREAKDOWN, "ethnicity"),
        _report_table(
            "ecds_chief_complaint_breakdown",
            CHIEF_COMPLAINT_BREAKDOWN,
            "chief_complaint",
        ),
        _report_table("ecds_frailty_breakdown", FRAILTY_BREAKDOWN, "frailty"),
    ]
)

REBUILD_SUMMARY_TABLES = union_all(
    [
        _row_count("national_monthly_trend", NATIONAL_MONTHLY_TREND),
        _row_count("national_yearly_trend", NATIONAL_YEARLY_TREND),
        _row_count("trust_performance_ranking", TRUST_PERFORMANCE_RANKING),
        _row_count("regional_summary", REGIONAL_SUMMARY),
        _row_count("nel_ytd_growth_rates", REGION_GROWTH_BENCHMARK),
        _row_count("ecds_demographic_summary", DEMOGRAPHIC_SUMMARY),
        _row_count("ecds_org_summary", ORG_LIFETIME),
        _row_count("ecds_performance", PERFORMANCE_SPREAD),
    ]
)
