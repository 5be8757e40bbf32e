"""Generate edge-case and empty variants of the sample tables for query tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each table.
NON_NULL_COLUMNS = {
    "monthly_ae_summary": (),
    "ae_by_provider": (),
    "nel_ytd_growth_rates": (),
    "ecds_activity": (),
    "ecds_performance": (),
    "ecds_supplementary": (),
    "ae_events_stream": ("ingested_at",),
    "ae_event_messages": ("message_id", "shard_no", "enqueued_at"),
    "monthly_csv_files": ("file_id", "file_name", "delivered_at", "content"),
    "sheet_catalog": ("sheet", "source_report", "breakdown_type"),
    "workbook_rows": ("sheet_id", "row_no", "cells"),
    "workbook_sheets": (
        "sheet_id",
        "file_name",
        "sheet",
        "group_labels",
        "child_labels",
    ),
}
KEYED_TABLES = (
    "ae_event_messages",
    "monthly_csv_files",
    "sheet_catalog",
    "workbook_rows",
    "workbook_sheets",
)

# Synthetic malformed and unusual values, by column.
EDGE_CASE_VALUES = {
    "report_date": [
        "2024",
        "2024-2",
        "2024-02-29",
        "2023-02-29",
        "2025-3-15 noon",
        "2024-13-01",
        "20x4-01-01",
        "",
    ],
    "period_label": ["q4 2024-25", " MAY 2024 ", "Q5 2024-25", "May  2024", ""],
    "org_code": ["", " ", " total", "TOTALS", "\U0001f3e5", "ｚ"],
    "org_name": ["", "?!", 'a "quoted",\nname', "\U0001f3e5", "ｚ"],
    "region": ["", "\U0001f3e5", "ｚ"],
    "metric": ["", "%", "Basis", "ATTENDANCES -- male", "attendances"],
    "value": ["", " 7 ", "-3", "1e2", "1e999", ".5", "5.", "NaN", " * ", "\t7"],
    "attendances": [0, -1],
    "over_4h": [0, 10**9],
    "pct_within_4h": [0.0, -0.0, 0.7, 0.95, 0.7000001, -2.5, 40.0],
    "event_id": ["", " ", "often sent"],
    "arrival_time": [
        " 2026-07-03 08:00:00 ",
        "2026-07-03T07:59:59.9999999Z",
        "2026-07-02T23:30:00-08:30",
        "2026-02-30T00:00:00Z",
        "2026-07-03T24:00:00Z",
        "2026-07-03",
    ],
}
EDGE_CASE_FRACTION = 0.015
FILES_PER_TABLE = 3


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write each table as shuffled part files, injecting nulls, edge-case values, and duplicate rows and keys."""
    rng = random.Random(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name not in KEYED_TABLES:
            rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
        for column in (
            column for column in table.column_names if column not in non_null_columns
        ):
            edge_values = (
                [] if name in KEYED_TABLES else EDGE_CASE_VALUES.get(column, [])
            )
            for row in rng.sample(rows, round(len(rows) * EDGE_CASE_FRACTION)):
                row[column] = rng.choice([None, None, *edge_values])
        rng.shuffle(rows)

        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for i in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[i::FILES_PER_TABLE], table.schema),
                table_dir / f"{i}.parquet",
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table. The sheet catalog keeps its rows because it is configuration."""
    for name in NON_NULL_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name == "sheet_catalog" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
