"""DuckDB SQL equivalents of the `ingestion` queries."""

from triagelake.queries.common_sql import (
    COUNTS,
    SUMMARY,
    TABLES,
    VALID_EVENTS,
    as_date,
    as_number,
    deduplicated,
    is_header,
    label,
    silver,
    trimmed,
    union_all,
)
from triagelake.queries.gold_sql import DEMOGRAPHIC_SUMMARY

CLEAN_DATASETS = union_all(f"""
SELECT '{table}' AS dataset, rows_in, header_rows, rows_in - header_rows - different AS repeated_rows,
    different - rows_out AS footer_rows, rows_out, null_dates
FROM (
    SELECT count(*) AS rows_out, count(*) - count(report_date) AS null_dates,
        (SELECT count(*) FROM {table}) AS rows_in,
        (SELECT count(*) FROM {table} WHERE {is_header(table)}) AS header_rows,
        (SELECT count(*) FROM {deduplicated(table)}) AS different
    FROM {silver(table)})""" for table in TABLES)

CLEAN_MONTHLY_SUMMARY = f"SELECT * FROM {SUMMARY}"

SUMMARY_LONG_FORM = f"SELECT * FROM {SUMMARY} UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(COUNTS)}))"

_CSV_CELL_PATTERN = '("([^"]|"")*"|[^",]*)'

# Split each file into non-empty lines and parse their cells. `cells` is null if a line has malformed quoting.
_LINES = rf"""
numbered AS (
    SELECT file_id, file_name, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM monthly_csv_files)),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*') THEN [
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '{_CSV_CELL_PATTERN},', 1)] END AS cells
    FROM numbered WHERE line <> ''),
headers AS (SELECT file_id, line AS header_line, cells AS headers FROM lines WHERE line_no = 1),
header_cells AS (
    SELECT file_id, generate_subscripts(headers, 1)::INT AS position, unnest(headers) AS raw_header FROM headers),
records AS (SELECT * FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(cells) = len(headers))"""


def _cell_sql(column: str) -> str:
    return f"nullif(cells[list_position(names, '{column}')], '')"


def _as_integer(expr: str, data_type: str = "BIGINT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS {data_type}) END"


STACK_MONTHLY_FILES = f"""
WITH {_LINES}
SELECT file_id, line_no, file_name AS source_file, {as_date(_cell_sql("report_date"))} AS report_date,
    {", ".join(f"{_cell_sql(column)} AS {column}" for column in ("period_label", "org_code", "org_name", "region"))},
    {", ".join(f"{_as_integer(_cell_sql(column))} AS {column}" for column in COUNTS)}
FROM (SELECT *, [{label("header")} FOR header IN headers] AS names FROM records WHERE line <> header_line)
WHERE upper({trimmed("org_code")}) IS DISTINCT FROM 'TOTAL'"""

MERGE_MONTHLY_FILES = f"""
WITH winners AS (
    SELECT stacked.* EXCLUDE (line_no, source_file)
    FROM ({STACK_MONTHLY_FILES}) stacked JOIN monthly_csv_files USING (file_id)
    WHERE org_code IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY org_code, report_date ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)
SELECT *, NULL::BIGINT AS file_id FROM {SUMMARY} ANTI JOIN winners USING (org_code, report_date)
UNION ALL BY NAME SELECT * FROM winners"""

DELIVERED_COLUMN_TYPES = rf"""
WITH {_LINES},
filled AS (
    SELECT file_id, position, {trimmed("cell")} AS cell
    FROM (SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM records)
    WHERE {trimmed("cell")} <> '')
SELECT file_id, header_cells.position, raw_header, count(cell) AS filled_cells,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({_as_integer("cell", "INT")}) THEN 'int'
        WHEN count({_as_integer("cell")}) THEN 'bigint'
        WHEN count({as_number("cell")}) THEN 'double'
        WHEN count({as_date("cell")}) FILTER (regexp_full_match(cell, '\d{{4}}-\d\d-\d\d')) THEN 'date'
        ELSE 'string' END AS inferred_type
FROM header_cells LEFT JOIN filled USING (file_id, position) GROUP BY 1, 2, 3"""


def _with_column_names(headers_sql: str, partition_key: str, header_column: str) -> str:
    """Build a recursive query that assigns unique column names to each partition's headers in position order."""
    return f"""
WITH RECURSIVE worded AS (
    SELECT *, lower(trim(regexp_replace({header_column}, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS words FROM ({headers_sql})),
shortened AS (
    SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY position) AS turn,
        CASE WHEN words = '' THEN 'col_' || position
            WHEN length(words) > 100 THEN words[:90] || '_' || md5(words)[:6] ELSE words END AS wish
    FROM worded),
named AS (
    SELECT {partition_key}, turn, [wish] AS given FROM shortened WHERE turn = 1
    UNION ALL
    SELECT next.{partition_key}, next.turn, list_append(given, [
        name FOR name IN list_prepend(wish, [wish || '_' || suffix FOR suffix IN range(1, next.turn)])
        IF NOT list_contains(given, name)][1])
    FROM named JOIN shortened next ON next.{partition_key} = named.{partition_key} AND next.turn = named.turn + 1)
SELECT {partition_key}, position, {header_column}, given[-1] AS column_name FROM shortened JOIN named USING ({partition_key}, turn)"""


DELIVERED_HEADER_NAMES = _with_column_names(
    f"WITH {_LINES} SELECT * FROM header_cells", "file_id", "raw_header"
)

_WORKBOOK_HEADERS = f"""
SELECT sheet_id, position, concat_ws(' ', group_label, child) AS header
FROM (
    SELECT sheet_id, position, {trimmed("child_labels[position]")} AS child,
        last_value(nullif({trimmed("group_labels[position]")}, '') IGNORE NULLS)
            OVER (PARTITION BY sheet_id ORDER BY position) AS group_label
    FROM (SELECT *, generate_subscripts(child_labels, 1)::INT AS position FROM workbook_sheets))
WHERE child <> ''"""

WORKBOOK_HEADER_NAMES = _with_column_names(_WORKBOOK_HEADERS, "sheet_id", "header")

COMBINE_WORKBOOKS = f"""
SELECT sheet_id, row_no, position, sheet, cells[1] AS org_region, cells[2] AS org_name, cells[3] AS org_code,
    period_label, report_date, header AS metric, cells[position] AS value
FROM workbook_rows JOIN workbook_sheets USING (sheet_id) JOIN ({_WORKBOOK_HEADERS}) USING (sheet_id)
WHERE {trimmed("cells[3]")} <> '' AND cells[3] IS DISTINCT FROM child_labels[3]
    AND position >= 4 AND cells[position] IS NOT NULL"""

DELIVER_WORKBOOKS = f"""
SELECT breakdown_type, category, coalesce(earlier.value_count, 0) AS count_before, later.value_count, later.total_value,
    later.avg_value
FROM (
    WITH ecds_activity AS (
        SELECT * FROM main.ecds_activity
        UNION ALL BY NAME
        SELECT sheet, org_region AS parent_organisation, org_name AS organisation, org_code AS organisation_code,
            period_label, report_date::VARCHAR AS report_date, metric, value
        FROM ({COMBINE_WORKBOOKS}))
    {DEMOGRAPHIC_SUMMARY}
) later LEFT JOIN ({DEMOGRAPHIC_SUMMARY}) earlier USING (breakdown_type, category)"""


def _column_listing_sql(layer: str, table: str, relation: str) -> str:
    return f"""
SELECT '{layer}' AS layer, '{table}' AS table_name, (row_number() OVER ())::INT AS position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM {relation}) AS row_count
FROM (DESCRIBE SELECT * FROM {relation})"""


CATALOG_INVENTORY = union_all(
    [
        *(
            _column_listing_sql("bronze", table, table)
            for table in (*TABLES, "ae_events_stream")
        ),
        *(_column_listing_sql("silver", table, silver(table)) for table in TABLES),
        _column_listing_sql(
            "silver",
            "ae_events_stream",
            f"(SELECT DISTINCT ON (event_id) * FROM {VALID_EVENTS})",
        ),
    ]
)
