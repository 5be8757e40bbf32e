"""DuckDB SQL fragments for the cleaning rules, implemented independently of the Spark code to cross-check it."""

_TRUST_TEXT = ("report_date", "period_label", "org_code", "org_name", "region")
_METRIC_TEXT = ("sheet", "period_label", "report_date", "metric", "value")

TEXT_COLUMNS = {
    "monthly_ae_summary": _TRUST_TEXT,
    "ae_by_provider": ("period_type", *_TRUST_TEXT),
    "nel_ytd_growth_rates": _TRUST_TEXT,
    "ecds_activity": (
        *_METRIC_TEXT,
        "parent_organisation",
        "organisation",
        "organisation_code",
    ),
    "ecds_performance": (*_METRIC_TEXT, "region", "org_name", "org_code"),
    "ecds_supplementary": (*_METRIC_TEXT, "region", "org_name", "org_code"),
}
TABLES = tuple(TEXT_COLUMNS)
METRIC_TABLES = ("ecds_activity", "ecds_performance", "ecds_supplementary")
COUNTS = (
    "attendances_type_1",
    "attendances_type_2",
    "attendances_other",
    "over_4h",
    "wait_4_12h_from_decision_to_admit",
    "wait_12h_plus",
    "emergency_admissions_via_ae",
)


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def code_column(table: str) -> str:
    return "organisation_code" if table == "ecds_activity" else "org_code"


def trimmed(column: str) -> str:
    return f"trim({column}, ' ')"


def label(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '[^a-z0-9]+', '_', 'g'), '_')"


def as_date(column: str) -> str:
    pattern = r"'(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$'"
    year, month, day = (
        f"TRY_CAST(regexp_extract({trimmed(column)}, {pattern}, {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return f"TRY_CAST(printf('%04d-%d-%d', nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)) AS DATE)"


def as_timestamp(column: str) -> str:
    pattern = r"'^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(?:Z|([+-])(\d\d):(\d\d))?$'"
    date_part, time_part, fraction, sign, hours, minutes = (
        f"regexp_extract({trimmed(column)}, {pattern}, {group})"
        for group in range(1, 7)
    )
    offset = f"coalesce(TRY_CAST({sign} || {hours} AS INT) * 60 + TRY_CAST({sign} || {minutes} AS INT), 0)"
    return f"timezone('UTC', TRY_CAST({date_part} || ' ' || {time_part} || {fraction} AS TIMESTAMP) - to_minutes({offset}))"


def as_number(column: str) -> str:
    value = f"TRY_CAST({trimmed(column)} AS DOUBLE)"
    is_numeric = rf"regexp_full_match({trimmed(column)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def sum_or_zero(count: str) -> str:
    return f"coalesce(sum({count}), 0)::BIGINT"


def rag(share: str) -> str:
    return f"CASE WHEN {share} >= 0.95 THEN 'Green' WHEN {share} >= 0.7 THEN 'Amber' WHEN {share} < 0.7 THEN 'Red' END"


def is_header(table: str) -> str:
    return (
        "coalesce("
        + " AND ".join(f"lower({name}) = '{name}'" for name in TEXT_COLUMNS[table])
        + ", false)"
    )


def deduplicated(table: str) -> str:
    projection = f"* REPLACE ({as_date('report_date')} AS report_date)"
    return f"(SELECT DISTINCT {projection} FROM (SELECT * FROM {table} WHERE NOT {is_header(table)}))"


def silver(table: str) -> str:
    if table == "monthly_ae_summary":
        return f"(SELECT * FROM {deduplicated(table)} WHERE upper({trimmed('org_code')}) <> 'TOTAL')"
    return deduplicated(table)


SUMMARY = silver("monthly_ae_summary")
PROVIDERS = silver("ae_by_provider")
GROWTH = silver("nel_ytd_growth_rates")
PERFORMANCE = silver("ecds_performance")

ATTENDANCES = "(" + " + ".join(map(sum_or_zero, COUNTS[:3])) + ")"

BASIS = """CASE WHEN sheet ILIKE '%t1%' THEN 'Type 1 & 2' WHEN sheet ILIKE '%utc%' THEN 'UTC'
    WHEN sheet IS NOT NULL THEN 'All Types' END"""

ERAS = f"""(
SELECT source_report, breakdown_type, {BASIS} AS basis, period_label, report_date, org_region, org_name, org_code,
    {label("metric")} AS metric, value
FROM (
    SELECT 'ECDS_Activity' AS source_report, sheet, period_label, report_date, parent_organisation AS org_region,
        organisation AS org_name, organisation_code AS org_code, metric, value
    FROM {silver("ecds_activity")}
    UNION ALL
    SELECT 'ECDS_Supplementary', sheet, period_label, report_date, region, org_name, org_code, metric, value
    FROM {silver("ecds_supplementary")}
) JOIN sheet_catalog USING (source_report, sheet))"""

ERA_NUMBERS = f"(SELECT * REPLACE ({as_number('value')} AS value) FROM {ERAS})"

NON_OVERLAPPING_FILTER = (
    "NOT (source_report = 'ECDS_Activity' AND basis = 'Type 1 & 2')"
)

PERFORMANCE_NUMBERS = f"""(
SELECT * FROM (SELECT * REPLACE ({label("metric")} AS metric, {as_number("value")} AS value) FROM {PERFORMANCE})
WHERE metric <> '')"""

TIMED_EVENTS = f"(SELECT * REPLACE ({as_timestamp('arrival_time')} AS arrival_time) FROM ae_events_stream)"

VALID_EVENTS = f"(SELECT * FROM {TIMED_EVENTS} WHERE event_id IS NOT NULL AND arrival_time IS NOT NULL)"
