"""DuckDB SQL equivalents of the `dashboard` queries."""

from triagelake.queries.common_sql import (
    ATTENDANCES,
    NON_OVERLAPPING_FILTER,
    ERA_NUMBERS,
    GROWTH,
    PERFORMANCE_NUMBERS,
    PROVIDERS,
    SUMMARY,
    rag,
    ratio,
    sum_or_zero,
    union_all,
)
from triagelake.queries.gold_sql import (
    DEMOGRAPHIC_SUMMARY,
    REGION_GROWTH_BENCHMARK,
    REGIONAL_SUMMARY,
    TRUST_PERFORMANCE_RANKING,
)

MONTHLY_RANKING = (
    f"(SELECT * FROM ({TRUST_PERFORMANCE_RANKING}) WHERE period_type = 'Monthly')"
)

_MONTH = "date_trunc('month', report_date)::DATE"
_NATIONAL_SHARE = ratio(f"{ATTENDANCES} - {sum_or_zero('over_4h')}", ATTENDANCES)

_TRUST_TOTALS = f"""(
SELECT org_code, max(org_name) AS org_name, max(region) AS region, sum(attendances)::BIGINT AS attendances,
    {ratio("sum(attendances) - sum(over_4h)", "sum(attendances)")} AS pct_within_4h
FROM {PROVIDERS}
WHERE period_type = 'Monthly' AND org_code IS NOT NULL AND attendances IS NOT NULL AND over_4h IS NOT NULL
GROUP BY org_code)"""

_TRUST_CHANGES = f"""(
SELECT org_code, max(org_name) AS org_name, count(pct_change) AS changes, round(avg(pct_change), 12) AS avg_change
FROM {MONTHLY_RANKING} GROUP BY org_code HAVING count(pct_change) > 0)"""

HEADLINE_CARDS = f"""
SELECT {ATTENDANCES} AS total_attendances,
    (SELECT count(DISTINCT org_code) FROM ({TRUST_PERFORMANCE_RANKING})) AS trusts_tracked,
    100 * {ratio(sum_or_zero("over_4h"), ATTENDANCES)} AS pct_over_4h,
    (SELECT avg(pct_change) FROM {MONTHLY_RANKING}) AS avg_improvement,
    {sum_or_zero("wait_12h_plus")} AS waits_over_12h
FROM {SUMMARY}"""

TREND_WITH_TARGET = f"""
SELECT *, 0.95 - pct_within_4h AS gap_to_target, pct_within_4h >= 0.95 AS target_met
FROM (
    SELECT report_date, {ATTENDANCES} AS attendances, {sum_or_zero("wait_12h_plus")} AS waits_over_12h,
        {_NATIONAL_SHARE} AS pct_within_4h
    FROM {SUMMARY} WHERE report_date BETWEEN DATE '2023-04-01' AND DATE '2026-03-31' GROUP BY report_date)"""

SEASONAL_PROFILE = f"""
WITH dated AS (SELECT * FROM {SUMMARY} WHERE report_date IS NOT NULL),
months AS (
    SELECT region, month(report_date)::INT AS month_of_year, {ATTENDANCES} AS attendances,
        {_NATIONAL_SHARE} AS pct_within_4h,
        1000 * {ratio(sum_or_zero("wait_12h_plus"), ATTENDANCES)} AS waits_12h_per_1000
    FROM dated GROUP BY 1, 2),
regions AS (SELECT region, {_NATIONAL_SHARE} AS region_pct_within_4h FROM dated GROUP BY 1)
SELECT months.*, region_pct_within_4h FROM months JOIN regions ON months.region IS NOT DISTINCT FROM regions.region"""

LONG_WAITS_YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT region, {_MONTH} AS report_month, {sum_or_zero("wait_12h_plus")} AS waits_12h,
        {sum_or_zero("over_4h")} AS over_4h
    FROM {SUMMARY} WHERE report_date IS NOT NULL GROUP BY 1, 2)
SELECT this.*, {ratio("this.waits_12h", "this.over_4h")} AS severity, earlier.waits_12h AS waits_year_before,
    {ratio("this.waits_12h - earlier.waits_12h", "earlier.waits_12h")} AS growth
FROM months this LEFT JOIN months earlier
    ON this.region IS NOT DISTINCT FROM earlier.region AND earlier.report_month + INTERVAL 1 YEAR = this.report_month"""

WORST_PERFORMERS = f"""
SELECT (row_number() OVER (ORDER BY pct_within_4h, org_code))::INT AS position, org_code, org_name, attendances,
    pct_within_4h, {rag("pct_within_4h")} AS rag
FROM {_TRUST_TOTALS} WHERE attendances >= 100000 ORDER BY 1 LIMIT 10"""

BIGGEST_IMPROVERS = f"""
SELECT (row_number() OVER (ORDER BY avg_change DESC, org_code))::INT AS position, *
FROM {_TRUST_CHANGES} ORDER BY 1 LIMIT 10"""

RAG_STATUS = f"""
SELECT *, lag(rag) OVER (PARTITION BY period_type, org_code ORDER BY report_date) AS previous_rag
FROM (
    SELECT period_type, report_date, org_code, pct_within_4h, {rag("pct_within_4h")} AS rag,
        0.95 - pct_within_4h AS gap_to_target
    FROM ({TRUST_PERFORMANCE_RANKING}))"""

PERFORMANCE_GAP = f"""
SELECT period_type, report_date, shares[(len(shares) + 9) // 10] AS weak_pct,
    shares[(len(shares) + 1) // 2] AS median_pct, shares[(9 * len(shares) + 9) // 10] AS strong_pct,
    strong_pct - weak_pct AS gap
FROM (
    SELECT period_type, report_date, list(pct_within_4h ORDER BY pct_within_4h) AS shares
    FROM ({TRUST_PERFORMANCE_RANKING}) WHERE pct_within_4h IS NOT NULL GROUP BY 1, 2)"""

RED_STREAKS = f"""
WITH months AS (SELECT org_code, {_MONTH} AS month, max(pct_within_4h) AS share FROM {MONTHLY_RANKING} GROUP BY 1, 2),
red AS (
    SELECT *, lag(month) OVER (PARTITION BY org_code ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
    FROM months WHERE share < 0.70)
SELECT org_code, min(month) AS streak_start, max(month) AS streak_end, count(*)::INT AS months, min(share) AS worst_pct,
    max(month) = (SELECT max(month) FROM months) AS ongoing
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY org_code ORDER BY month) AS streak FROM red)
GROUP BY org_code, streak"""

PEER_LEARNING_PAIRS = f"""
WITH trusts AS (SELECT * FROM {_TRUST_TOTALS} WHERE attendances > 0),
mentors AS (
    SELECT trusts.*, avg_change FROM trusts JOIN {_TRUST_CHANGES} USING (org_code)
    WHERE pct_within_4h >= 0.70 AND avg_change > 0)
SELECT red.org_code, red.region, red.attendances, red.pct_within_4h, mentors.org_code AS peer_code,
    mentors.attendances AS peer_attendances, mentors.avg_change AS peer_avg_change
FROM trusts red LEFT JOIN mentors ON red.region = mentors.region
WHERE red.pct_within_4h < 0.70
QUALIFY row_number() OVER (
    PARTITION BY red.org_code ORDER BY abs(red.attendances - mentors.attendances), mentors.org_code) = 1"""

GROWTH_PRESSURE = f"""
SELECT * FROM (
    SELECT org_code, report_date, region, ytd_growth, region_avg_growth, ytd_growth - region_avg_growth AS excess_growth
    FROM ({REGION_GROWTH_BENCHMARK})
    WHERE org_code IS NOT NULL AND report_date IS NOT NULL AND ytd_growth IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY org_code ORDER BY report_date DESC, ytd_growth DESC, region DESC NULLS LAST) = 1)
WHERE excess_growth > 1e-9"""

GROWTH_AS_LEADING_INDICATOR = f"""
WITH growth AS (
    SELECT org_code, {_MONTH} AS month, max(ytd_growth) AS x FROM {GROWTH}
    WHERE is_region_row IS NOT TRUE AND ytd_growth IS NOT NULL GROUP BY 1, 2),
shares AS (
    SELECT org_code, {_MONTH} AS month, max(pct_within_4h) AS y FROM {PROVIDERS}
    WHERE period_type = 'Monthly' AND pct_within_4h IS NOT NULL GROUP BY 1, 2),
paired AS (
    SELECT date_diff('month', growth.month, shares.month) AS lag_months, x, y FROM growth JOIN shares USING (org_code))
SELECT lag_months::INT AS lag_months, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN covar_pop(x, y) / sqrt(covar_pop(x, x) * covar_pop(y, y)) END AS correlation
FROM range(7) lags(lag_months) LEFT JOIN paired USING (lag_months) GROUP BY 1"""

DEMOGRAPHIC_SHARES = f"""
SELECT breakdown_type, category, total_value,
    {ratio("total_value", "sum(total_value) OVER (PARTITION BY breakdown_type)")} AS share,
    (rank() OVER (PARTITION BY breakdown_type ORDER BY total_value DESC NULLS LAST))::INT AS share_rank
FROM ({DEMOGRAPHIC_SUMMARY})
WHERE starts_with(category, 'attendances_')
    AND breakdown_type IN ('age', 'gender', 'ethnicity', 'chief_complaint', 'frailty')"""

DEMOGRAPHIC_MIX_OVER_TIME = f"""
WITH mix AS (
    SELECT breakdown_type, metric AS category, report_date, sum(value) AS total_value,
        {ratio("sum(value)", "sum(sum(value)) OVER (PARTITION BY breakdown_type, report_date)")} AS share
    FROM {ERA_NUMBERS}
    WHERE basis = 'Type 1 & 2' AND breakdown_type <> 'org' AND report_date IS NOT NULL
        AND starts_with(metric, 'attendances_') AND value IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT this.*, earlier.share AS share_year_before
FROM mix this LEFT JOIN mix earlier
    ON this.breakdown_type = earlier.breakdown_type AND this.category = earlier.category
    AND year(this.report_date) = year(earlier.report_date) + 1
    AND strftime(this.report_date, '%m-%d') = strftime(earlier.report_date, '%m-%d')"""

ADMISSION_RATES = f"""
WITH cells AS (
    SELECT breakdown_type, metric, max(value) AS value,
        to_json([basis, period_label, report_date::VARCHAR, org_region, org_name, org_code]) AS unit_month
    FROM {ERA_NUMBERS}
    WHERE source_report = 'ECDS_Activity' AND {NON_OVERLAPPING_FILTER} AND breakdown_type <> 'org' AND value IS NOT NULL
    GROUP BY ALL)
SELECT breakdown_type, came.metric[13:] AS patient_group, sum(came.value) AS attendances, sum(stayed.value) AS admitted,
    {ratio("sum(stayed.value)", "sum(came.value)")} AS admission_rate
FROM cells came JOIN cells stayed USING (breakdown_type, unit_month)
WHERE starts_with(came.metric, 'attendances_') AND stayed.metric = 'admitted_' || came.metric[13:]
GROUP BY 1, 2"""

COMPLAINT_HOTSPOTS = f"""
WITH shares AS (
    SELECT org_code, metric AS category, sum(value) AS attendances,
        {ratio("sum(value)", "sum(sum(value)) OVER (PARTITION BY org_code)")} AS org_share,
        {ratio("sum(sum(value)) OVER (PARTITION BY metric)", "sum(sum(value)) OVER ()")} AS national_share
    FROM {ERA_NUMBERS}
    WHERE breakdown_type = 'chief_complaint' AND org_code IS NOT NULL AND starts_with(metric, 'attendances_')
        AND {NON_OVERLAPPING_FILTER} AND value IS NOT NULL
    GROUP BY 1, 2)
SELECT *, round({ratio("org_share", "national_share")}, 9) AS ratio FROM shares
WHERE attendances >= 100 AND ratio >= 1.5"""

ACTIVITY_CONSISTENCY = f"""
WITH volumes AS (
    SELECT org_code, sum(value) AS volume FROM {ERA_NUMBERS}
    WHERE breakdown_type = 'org' AND metric = 'total_attendances' AND org_code IS NOT NULL
        AND report_date IS NOT NULL AND value IS NOT NULL
    GROUP BY org_code, report_date)
SELECT org_code, count(*) AS periods, avg(volume) AS avg_volume, median(volume) AS median_volume,
    max(volume) AS max_volume, stddev_samp(volume) AS stddev_volume,
    count(*) FILTER (volume > 1.5 * typical) AS spike_periods
FROM (SELECT *, median(volume) OVER (PARTITION BY org_code) AS typical FROM volumes) GROUP BY org_code"""

PERFORMANCE_OUTLIERS = f"""
WITH numbers AS (SELECT * FROM {PERFORMANCE_NUMBERS} WHERE report_date IS NOT NULL AND value IS NOT NULL),
quartiles AS (
    SELECT metric, report_date, list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
        list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
    FROM numbers GROUP BY 1, 2)
SELECT metric, report_date, org_code, org_name, value, q1, q3,
    CASE WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low' END
        AS side
FROM numbers JOIN quartiles USING (metric, report_date) WHERE side IS NOT NULL"""

SORTED_PERFORMANCE_VALUES = f"""
SELECT metric, list(value ORDER BY value) AS numbers FROM {PERFORMANCE_NUMBERS} WHERE value IS NOT NULL GROUP BY 1"""


def _tile_sql(
    name: str, query: str, item_expr: str, measures: str, rag_expr: str = "NULL"
) -> str:
    measure_names = measures.split()
    return f"""
SELECT '{name}' AS tile, ({item_expr})::VARCHAR AS item, unnest({measure_names}) AS measure,
    unnest([{", ".join(f"{measure}::DOUBLE" for measure in measure_names)}]) AS value, {rag_expr}::VARCHAR AS rag
FROM ({query})"""


_CARDS = "total_attendances trusts_tracked pct_over_4h avg_improvement waits_over_12h"

WHOLE_PAGE = union_all(
    [
        _tile_sql("kpi_headline", HEADLINE_CARDS, "NULL", _CARDS),
        _tile_sql(
            "trend_with_target",
            TREND_WITH_TARGET,
            "report_date",
            "pct_within_4h gap_to_target waits_over_12h",
        ),
        _tile_sql(
            "trust_bottom10",
            WORST_PERFORMERS,
            "org_code",
            "position pct_within_4h",
            "rag",
        ),
        _tile_sql(
            "gold_regional_summary",
            REGIONAL_SUMMARY,
            "region",
            "total_attendances avg_pct_within_4h",
        ),
        _tile_sql(
            "demographic_share",
            DEMOGRAPHIC_SHARES,
            "breakdown_type || ':' || category",
            "total_value share",
        ),
        _tile_sql(
            "trust_biggest_improvers",
            BIGGEST_IMPROVERS,
            "org_code",
            "position avg_change",
        ),
    ]
)
