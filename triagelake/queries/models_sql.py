"""DuckDB SQL equivalents of the deterministic parts of the `models` queries."""

from triagelake.queries.common_sql import (
    NON_OVERLAPPING_FILTER,
    ERA_NUMBERS,
    PROVIDERS,
    SUMMARY,
)
from triagelake.queries.dashboard_sql import MONTHLY_RANKING
from triagelake.queries.live_sql import SNAPSHOT

TRUST_TRENDS = f"""
WITH points AS (
    SELECT org_code, date_diff('month', DATE '2023-04-01', report_date) AS x, pct_within_4h AS y
    FROM {MONTHLY_RANKING} WHERE pct_within_4h IS NOT NULL),
fitted AS (
    SELECT org_code, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM points
    GROUP BY 1 HAVING count(DISTINCT x) >= 6)
SELECT org_code, count(*) AS points, round(b, 12) AS slope, round(a, 12) AS intercept,
    round(sqrt(avg((y - a - b * x) ^ 2)), 6) AS rmse
FROM points JOIN fitted USING (org_code) GROUP BY org_code, a, b"""

WINTER_BASELINES_AND_ACTUALS = f"""
WITH figures AS (
    SELECT org_code, date_trunc('month', report_date)::DATE AS forecast_month, max(wait_12h_plus) AS actual
    FROM {SUMMARY} WHERE wait_12h_plus >= 0 GROUP BY 1, 2),
wanted AS (
    SELECT org_code, unnest(generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
        AS forecast_month, avg(actual) AS baseline
    FROM figures WHERE figures.forecast_month < DATE '2025-10-01' GROUP BY org_code HAVING count(*) >= 12)
SELECT * FROM wanted LEFT JOIN figures USING (org_code, forecast_month)"""

RED_THREE_MONTHS_LATER = f"""
WITH shares AS (
    SELECT org_code, date_trunc('month', report_date)::DATE AS report_month, max(pct_within_4h) AS share
    FROM {PROVIDERS} WHERE period_type = 'Monthly' AND pct_within_4h IS NOT NULL GROUP BY 1, 2)
SELECT this.org_code, this.report_month, later.share < 0.70 AS red_later
FROM shares this JOIN shares later
    ON this.org_code = later.org_code AND this.report_month + INTERVAL 3 MONTH = later.report_month"""


def _sum_attendances_for_ages(age_band_pattern: str) -> str:
    return f"coalesce(sum(value) FILTER (regexp_full_match(metric, 'attendances_({age_band_pattern})_years')), 0)"


AGE_MIX = f"""
SELECT org_code, children / everyone AS share_children, young / everyone AS share_young,
    working / everyone AS share_working, older / everyone AS share_older
FROM (
    SELECT org_code, {_sum_attendances_for_ages("0_4|5_14")} AS children, {_sum_attendances_for_ages("15_24")} AS young,
        {_sum_attendances_for_ages("25_44|45_64")} AS working, {_sum_attendances_for_ages("65_79|80")} AS older,
        children + young + working + older AS everyone
    FROM {ERA_NUMBERS} WHERE breakdown_type = 'age' AND org_code IS NOT NULL AND {NON_OVERLAPPING_FILTER} GROUP BY 1)
WHERE everyone > 0"""

_SHIFTS = f"""(
SELECT org_code, time_bucket(INTERVAL 8 HOUR, timezone('UTC', arrival_time)) AS start, count(*) AS events,
    count(*) FILTER (disposition = 'Left before treatment') AS left_before, max(ingested_at) AS last_capture
FROM ({SNAPSHOT}) WHERE org_code IS NOT NULL GROUP BY 1, 2)"""

LEAVERS_BY_TIME_OF_DAY = f"""
SELECT org_code, hour(start) AS shift_hour, count(*) AS shifts, sum(events)::BIGINT AS events,
    sum(left_before)::BIGINT AS left_before
FROM {_SHIFTS} GROUP BY 1, 2"""

SHIFTS_OF_LAST_DAY = f"""
SELECT org_code, timezone('UTC', start) AS shift_start, events, left_before FROM {_SHIFTS}
QUALIFY start::DATE >= timezone('UTC', max(last_capture) OVER ())::DATE"""
