"""Brute-force DuckDB SQL equivalents of the `identity` queries."""

from triagelake.queries.common_sql import (
    NON_OVERLAPPING_FILTER,
    ERA_NUMBERS,
    is_header,
    label,
    ratio,
    trimmed,
)
from triagelake.queries.dashboard_sql import MONTHLY_RANKING


def _aliases_sql(
    table: str, code_col: str = "org_code", name_col: str = "org_name"
) -> str:
    return f"""
SELECT DISTINCT upper({trimmed(code_col)}) AS code, nullif({label(name_col)}, '') AS name FROM {table}
WHERE NOT {is_header(table)} AND {trimmed(code_col)} <> ''"""


_PROVIDER_ALIASES = _aliases_sql("ae_by_provider")
_DETAIL_ALIASES = f"""
{_aliases_sql("ecds_activity", "organisation_code", "organisation")} UNION {_aliases_sql("ecds_supplementary")}"""

CODE_CROSSWALK = f"""
WITH provider AS ({_PROVIDER_ALIASES}), detail AS ({_DETAIL_ALIASES}),
found AS (
    SELECT detail.code AS detail_code, count(DISTINCT provider.code) AS namesakes, min(provider.code) AS namesake
    FROM detail LEFT JOIN provider USING (name) GROUP BY 1)
SELECT detail_code, CASE WHEN same THEN detail_code WHEN namesakes = 1 THEN namesake END AS provider_code,
    CASE WHEN same THEN 'code' WHEN namesakes = 1 THEN 'name' WHEN namesakes > 1 THEN 'ambiguous' ELSE 'none' END
        AS matched_by,
    CASE WHEN same THEN 1 ELSE namesakes END AS candidates
FROM (SELECT *, detail_code IN (SELECT code FROM provider) AS same FROM found)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE aliases AS (({_PROVIDER_ALIASES}) UNION ({_DETAIL_ALIASES})),
links AS (SELECT DISTINCT one.code, other.code AS linked FROM aliases one JOIN aliases other USING (name)),
reach AS (
    SELECT DISTINCT code AS org_code, code FROM aliases
    UNION
    SELECT org_code, linked FROM reach JOIN links USING (code))
SELECT org_code, min(code) AS group_code, count(*) AS group_size FROM reach GROUP BY org_code"""

TRUST_PATIENT_MIX = f"""
WITH mix AS (
    SELECT provider_code, breakdown_type, metric AS category, sum(value) AS total_value,
        {ratio("sum(value)", "sum(sum(value)) OVER (PARTITION BY provider_code, breakdown_type)")} AS share
    FROM {ERA_NUMBERS} JOIN ({CODE_CROSSWALK}) ON upper({trimmed("org_code")}) = detail_code
    WHERE breakdown_type <> 'org' AND starts_with(metric, 'attendances_') AND {NON_OVERLAPPING_FILTER}
        AND value IS NOT NULL AND provider_code IS NOT NULL
    GROUP BY 1, 2, 3),
performance AS (
    SELECT upper({trimmed("org_code")}) AS provider_code, avg(pct_within_4h) AS avg_pct_within_4h
    FROM {MONTHLY_RANKING} GROUP BY 1)
SELECT * FROM mix LEFT JOIN performance USING (provider_code)"""
