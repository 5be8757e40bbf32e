"""DuckDB SQL equivalents of the `quality` queries."""

from triagelake.queries.common_sql import (
    BASIS,
    COUNTS,
    ERAS,
    METRIC_TABLES,
    PROVIDERS,
    SUMMARY,
    TABLES,
    TIMED_EVENTS,
    as_date,
    as_number,
    code_column,
    deduplicated,
    is_header,
    label,
    silver,
    sum_or_zero,
    trimmed,
    union_all,
)

_IS_SUPPRESSED = f"{trimmed('value')} IN ('-', '*')"


def _check_sql(table: str, check_name: str, failed_count_expr: str) -> str:
    return f"""
SELECT '{table}' AS dataset, '{check_name}' AS check_name, count(*) AS rows_checked, {failed_count_expr} AS rows_failed,
    100 * ({failed_count_expr}) <= count(*) AS passed
FROM {table}"""


def _row_check_sql(table: str, check_name: str, failure_predicate: str) -> str:
    return _check_sql(table, check_name, f"count(*) FILTER ({failure_predicate})")


GATE_CHECKS = union_all(
    [
        *(
            _row_check_sql(
                table, "unreadable_date", f"{as_date('report_date')} IS NULL"
            )
            for table in TABLES
        ),
        *(
            _row_check_sql(
                table,
                "missing_code",
                f"coalesce({trimmed(code_column(table))}, '') = ''",
            )
            for table in TABLES
        ),
        *(
            _check_sql(
                table,
                "repeated_row",
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
            )
            for table in TABLES
        ),
        *(
            _row_check_sql(
                table,
                "bad_value",
                f"value IS NULL OR ({as_number('value')} IS NULL AND NOT {_IS_SUPPRESSED})",
            )
            for table in METRIC_TABLES
        ),
        _row_check_sql(
            "monthly_ae_summary",
            "negative_count",
            " OR ".join(f"{column} < 0" for column in COUNTS),
        ),
        _row_check_sql(
            "ae_by_provider", "negative_count", "attendances < 0 OR over_4h < 0"
        ),
        _row_check_sql(
            "ae_by_provider", "breaches_exceed_attendances", "over_4h > attendances"
        ),
        _row_check_sql(
            "ae_by_provider",
            "share_out_of_range",
            "pct_within_4h < 0 OR pct_within_4h > 1",
        ),
        _row_check_sql(
            "ae_by_provider",
            "share_mismatch",
            "attendances > 0 AND abs(pct_within_4h - (1 - over_4h / attendances)) > 0.00101",
        ),
    ]
)

_INVALID_DATES = union_all(
    f"""SELECT '{table}' AS dataset, report_date AS raw_date, period_label FROM {table}
    WHERE NOT {is_header(table)} AND {as_date("report_date")} IS NULL"""
    for table in TABLES
)

DATE_REPAIRS = rf"""
SELECT dataset, raw_date, period_label, row_count,
    CASE WHEN regexp_full_match(text, 'q[1-4] \d{{4}}-\d\d')
            THEN make_date(text[4:7]::INT, 1, 1) + to_months(3 * text[2]::INT)
        WHEN lower(strftime(try_strptime(text, '%B %Y'), '%B %Y')) = text THEN try_strptime(text, '%B %Y')
    END::DATE AS repaired_date
FROM (SELECT *, count(*) AS row_count, lower({trimmed("period_label")}) AS text FROM ({_INVALID_DATES}) GROUP BY ALL)"""

FOOTER_TOTALS = f"""
SELECT *, trust_total - footer_total AS difference, coalesce(trust_total = footer_total, false) AS matches
FROM (
    SELECT report_date, metric,
        (sum(value) FILTER (upper({trimmed("org_code")}) = 'TOTAL'))::BIGINT AS footer_total,
        (sum(value) FILTER (upper({trimmed("org_code")}) <> 'TOTAL'))::BIGINT AS trust_total
    FROM {deduplicated("monthly_ae_summary")} UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(COUNTS)}))
    WHERE report_date IS NOT NULL AND org_code IS NOT NULL GROUP BY 1, 2)"""

QUARTERS_AGAINST_MONTHS = f"""
WITH filed AS (
    SELECT *, date_trunc('quarter', report_date)::DATE AS quarter_start FROM {PROVIDERS}
    WHERE org_code IS NOT NULL AND report_date IS NOT NULL AND attendances IS NOT NULL),
quarters AS (
    SELECT org_code, quarter_start, max(attendances) AS quarterly_attendances FROM filed
    WHERE period_type = 'Quarterly' GROUP BY 1, 2),
months AS (
    SELECT org_code, quarter_start, sum(attendances)::BIGINT AS monthly_attendances, count(*) AS months
    FROM (
        SELECT org_code, quarter_start, max(attendances) AS attendances FROM filed
        WHERE period_type = 'Monthly' GROUP BY 1, 2, month(report_date))
    GROUP BY 1, 2)
SELECT org_code, quarter_start, quarterly_attendances, monthly_attendances, coalesce(months, 0)::INT AS months_reported,
    quarterly_attendances - monthly_attendances AS difference,
    CASE WHEN quarterly_attendances IS NULL THEN 'no_quarter' WHEN months_reported < 3 THEN 'months_missing'
        WHEN difference <> 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM quarters FULL JOIN months USING (org_code, quarter_start)"""

RESTATEMENT_OVERCOUNTS = f"""
SELECT report_date, count(*) FILTER (versions > 1) AS restating_trusts, metric, {sum_or_zero("summed")} AS all_versions,
    {sum_or_zero("highest")} AS one_version, all_versions - one_version AS overcount
FROM (
    SELECT report_date, org_code, metric, count(*) AS versions, sum(value) AS summed, max(value) AS highest
    FROM {SUMMARY} UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(COUNTS)}))
    WHERE report_date IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY report_date, metric"""

REPORTING_GAPS = f"""
SELECT org_code, (month + INTERVAL 1 MONTH)::DATE AS gap_start, (following - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', month, following) - 1)::INT AS months_missing
FROM (
    SELECT *, lead(month) OVER (PARTITION BY org_code ORDER BY month) AS following
    FROM (
        SELECT DISTINCT org_code, date_trunc('month', report_date) AS month FROM {PROVIDERS}
        WHERE period_type = 'Monthly' AND org_code IS NOT NULL AND report_date IS NOT NULL))
WHERE months_missing > 0"""

_DATED_CODES = union_all(
    f"""SELECT '{table}' AS dataset, year(report_date)::INT AS report_year, {code_column(table)} AS code
    FROM {silver(table)} {"WHERE is_region_row IS NOT TRUE" if table == "nel_ytd_growth_rates" else ""}"""
    for table in TABLES
)

EXACT_TRUST_COUNTS = f"""
SELECT dataset, report_year, count(DISTINCT code) AS trusts FROM ({_DATED_CODES})
WHERE report_year IS NOT NULL AND code IS NOT NULL GROUP BY dataset, ROLLUP (report_year)"""

LABEL_VARIANTS = f"""
SELECT *, count(*) OVER (PARTITION BY metric) AS spellings
FROM (
    SELECT raw_metric, {label("raw_metric")} AS metric, count(*) AS row_count
    FROM ({union_all(f"SELECT metric AS raw_metric FROM {table}" for table in METRIC_TABLES)}) GROUP BY 1)"""

SHEET_COVERAGE = f"""
SELECT source_report, sheet, {BASIS} AS basis, breakdown_type, coalesce(found, 0) AS row_count
FROM (
    SELECT 'ECDS_Activity' AS source_report, sheet, count(*) AS found FROM ecds_activity GROUP BY sheet
    UNION ALL
    SELECT 'ECDS_Supplementary', sheet, count(*) FROM ecds_supplementary GROUP BY sheet
) FULL JOIN sheet_catalog USING (source_report, sheet)"""

MERGED_ERAS = f"SELECT * FROM {ERAS}"

ERA_OVERLAPS = f"""
SELECT breakdown_type, basis, org_code, report_date,
    count(*) FILTER (source_report = 'ECDS_Activity') AS activity_rows,
    count(*) FILTER (source_report = 'ECDS_Supplementary') AS supplementary_rows
FROM {ERAS} WHERE org_code IS NOT NULL AND report_date IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT source_report) = 2"""

CELL_COLLISIONS = f"""
SELECT * EXCLUDE (value), count(*) AS row_count, count(DISTINCT value) AS distinct_values, max(value) AS kept_value,
    min(value) AS least_value
FROM {ERAS} WHERE metric <> '' GROUP BY ALL HAVING count(DISTINCT value) > 1"""

SUPPRESSION_TOTALS = union_all(f"""
SELECT '{table}' AS dataset, name AS metric, count(*) AS cells, count(figure) AS numeric_cells,
    count(*) FILTER (withheld) AS suppressed_cells,
    count(*) FILTER (figure IS NULL AND withheld IS NOT TRUE) AS other_cells,
    sum(figure) AS sum_ignoring, avg(figure) AS avg_ignoring,
    sum(coalesce(figure, 0)) AS sum_as_zero, avg(coalesce(figure, 0)) AS avg_as_zero
FROM (SELECT {label("metric")} AS name, {as_number("value")} AS figure, {_IS_SUPPRESSED} AS withheld FROM {silver(table)})
GROUP BY name""" for table in METRIC_TABLES)

EVENT_DELIVERIES = f"""
SELECT org_code, count(*) AS deliveries, count(*) FILTER (NOT usable) AS invalid_rows,
    count(DISTINCT event_id) FILTER (usable) AS events,
    count(*) FILTER (usable) - count(DISTINCT event_id) FILTER (usable) AS redeliveries,
    count(*) FILTER (usable AND delay > 600) AS delayed_rows,
    avg(delay) FILTER (usable) AS avg_delay_seconds, max(delay) FILTER (usable) AS max_delay_seconds
FROM (
    SELECT *, event_id IS NOT NULL AND arrival_time IS NOT NULL AS usable,
        (epoch_us(ingested_at) - epoch_us(arrival_time)) / 1e6 AS delay
    FROM {TIMED_EVENTS})
GROUP BY org_code"""
