"""Tests for ingesting delivered CSV files and workbook sheets. The malformed files are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import FileStreamSource, assert_rows, to_records, utc
from triagelake.operators import deliveries, workbooks
from triagelake.plans.bronze import QUARANTINED_LINES_TABLE, ingest_deliveries
from triagelake.session import session_settings
from triagelake.sources.csv_files import stream_csv_lines
from triagelake.sources.datasets import DELIVERY_COLUMNS, MONTHLY_SUMMARY
from triagelake.sources.tables import StoredSilver
from triagelake.streaming.monthly_merge import REJECTED_LINES_TABLE, merge_deliveries
from triagelake.streaming.runner import process_available_batches

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)


def delivery(file_id: int, *lines: str, day: int = 1) -> tuple:
    return (
        file_id,
        f"return_{file_id}.csv",
        utc(f"2026-04-{day:02} 09:00"),
        "\n".join(lines),
    )


def test_unions_files_by_header_and_quarantines_malformed_lines(frame, lakehouse):
    files = [
        delivery(
            1,
            '\ufeffOver 4H,"Org, Code",ORG_CODE,Report Date,Notes\r',
            '7,"A ""1""",ignored,2026-1,x\r',
            "\r",
            'Over 4H,"Org, Code",ORG_CODE,Report Date,Notes\r',
            "*,,ignored,01/01/2026,\r",
            "9, Total ,,2026-01-01,\r",
            "1,cut off\r",
            '1,B"roken,,2026-01-01,',
        ),
        delivery(2, "org_code", " B ", ""),
        delivery(3, '"org_code', "C"),
        delivery(4, "org_code,over_4h"),
        delivery(5),
    ]
    ingested_df = ingest_deliveries(frame(files, DELIVERY_COLUMNS), lakehouse)
    assert_rows(
        ingested_df.select(
            "file_id", "line_no", "org_code", "report_date", "over_4h", "region"
        ),
        [
            (1, 2, 'A "1"', JANUARY, 7, None),
            (1, 5, None, None, None, None),
            (2, 2, " B ", None, None, None),
        ],
    )
    assert_rows(
        lakehouse.audit.table(QUARANTINED_LINES_TABLE).select(
            "file_id", "line_no", "reason"
        ),
        [(1, 7, "wrong_cell_count"), (1, 8, "broken_quoting"), (3, 2, "broken_header")],
    )


def test_preserves_line_numbers_when_large_file_is_split_into_blocks(frame):
    line_numbers = range(2, 3 * deliveries.LINES_PER_BLOCK + 2)
    file = delivery(
        1, "org_code,over_4h", *(f"A,{line_no}" for line_no in line_numbers)
    )
    lines_df = deliveries.parse_summary_lines(frame([file], DELIVERY_COLUMNS))
    assert_rows(
        lines_df.select("line_no", "over_4h"),
        [(line_no, line_no) for line_no in line_numbers],
    )


def test_infers_narrowest_type_that_fits_all_values(frame):
    columns = {
        "int": (" -1 ", "2147483647"),
        "bigint": ("1", "2147483648"),
        "double": ("9223372036854775808", "1"),
        "date": ("2026-01-01", ""),
        "string for a marker": ("1", "*"),
        "string for a loose date": ("2026-01-01", "2026-1-1"),
        "string for a date and a number": ("2026-01-01", "2026"),
        "string without cells": ("", " "),
    }
    file = delivery(1, *map(",".join, [columns, *zip(*columns.values())]))
    assert_rows(
        deliveries.infer_column_types(frame([file], DELIVERY_COLUMNS)).drop(
            "file_id", "position"
        ),
        [
            (name, sum(bool(cell.strip()) for cell in cells), name.split()[0])
            for name, cells in columns.items()
        ],
    )


def test_forward_fills_group_labels_across_columns(frame):
    group_labels = [None, "", None, " In ", " ", None, "Out"]
    sheets_df = frame(
        [
            (
                1,
                "Age",
                None,
                None,
                group_labels,
                ["R", "N", "Code", "a", "", "A", "a", "b "],
            )
        ],
        "sheet_id bigint, sheet string, period_label string, report_date date, "
        "group_labels array<string>, child_labels array<string>",
    )
    rows_df = frame(
        [
            (1, 1, ["r", "n", "X", "1", "unlabelled", None, "*", "", "beyond"]),
            (1, 2, ["R", "N", "Code", "a"]),
            (1, 3, ["a note"]),
            (1, 4, ["r", "n", " ", "1"]),
            (2, 1, ["r", "n", "unknown sheet", "1"]),
        ],
        "sheet_id bigint, row_no int, cells array<string>",
    )
    assert_rows(
        workbooks.flatten_headers(sheets_df).filter("position > 2").drop("sheet_id"),
        [
            (3, "Code", "code"),
            (4, "In a", "in_a"),
            (6, "In A", "in_a_1"),
            (7, "Out a", "out_a"),
            (8, "Out b", "out_b"),
        ],
    )
    assert_rows(
        workbooks.unpivot_sheets(sheets_df, rows_df).select(
            "org_code", "position", "metric", "value"
        ),
        [("X", 4, "In a", "1"), ("X", 7, "Out a", "*"), ("X", 8, "Out b", "")],
    )


SILVER_COLUMNS = MONTHLY_SUMMARY.column_types | {"report_date": "date"}
HEADER = "org_code,report_date,over_4h"
INITIAL_DELIVERY = delivery(
    9,
    HEADER,
    "A,2026-01-01,10",
    "C,2026-03-01,30",
    "C,2026-03,31",
    ",2026-01-01,1",
    day=1,
)
REVISED_DELIVERY = delivery(2, HEADER, "A,2026-01-01,", "D,never,1", day=2)


@pytest.mark.parametrize(
    "runs",
    [
        [[INITIAL_DELIVERY, REVISED_DELIVERY], [INITIAL_DELIVERY]],
        [[REVISED_DELIVERY], [INITIAL_DELIVERY]],
    ],
    ids=["twice", "out of order"],
)
def test_merge_keeps_latest_delivery_regardless_of_arrival_order(
    spark, frame, lakehouse, tmp_path, runs
):
    existing = [
        ("A", JANUARY, 1),
        ("A", JANUARY, 2),
        ("B", JANUARY, 3),
        ("A", FEBRUARY, 4),
        ("A", None, 5),
    ]
    summary_rows = [dict(zip(HEADER.split(","), row)) for row in existing]
    lakehouse.silver.replace(
        MONTHLY_SUMMARY.name, frame(summary_rows, SILVER_COLUMNS), "report_date"
    )
    february_partition = (
        tmp_path / "lake" / "silver" / MONTHLY_SUMMARY.name / f"report_date={FEBRUARY}"
    )
    february_files = set(february_partition.iterdir())

    source = FileStreamSource(spark, tmp_path / "inbox", DELIVERY_COLUMNS)
    for files in runs:
        source.deliver(files)
        merged_df = merge_deliveries(source.stream, lakehouse)

    upserted = [("A", JANUARY, None, 2), ("C", MARCH, 31, 9)]
    unchanged = [(*row, None) for row in existing[2:]]
    assert_rows(
        merged_df.select(*HEADER.split(","), "delivery.file_id"), upserted + unchanged
    )
    reasons = [
        ("no_org_code" if file == INITIAL_DELIVERY else "no_report_date",)
        for files in runs
        for file in files
    ]
    assert_rows(lakehouse.audit.table(REJECTED_LINES_TABLE).select("reason"), reasons)
    assert set(february_partition.iterdir()) == february_files


def test_merges_deliveries_into_empty_summary(spark, frame, lakehouse, tmp_path):
    lakehouse.silver.replace(
        MONTHLY_SUMMARY.name, frame([], SILVER_COLUMNS), "report_date"
    )
    source = FileStreamSource(spark, tmp_path / "inbox", DELIVERY_COLUMNS)
    for files in ([delivery(1, HEADER)], [INITIAL_DELIVERY]):
        source.deliver(files)
        merge_deliveries(source.stream, lakehouse)
    summary_df = StoredSilver(lakehouse.silver).cleaned(MONTHLY_SUMMARY)
    assert_rows(
        summary_df.select(*HEADER.split(",")), [("A", JANUARY, 10), ("C", MARCH, 31)]
    )


def test_merge_retry_does_not_duplicate_rejected_lines(
    spark, frame, lakehouse, tmp_path, monkeypatch
):
    lakehouse.silver.replace(
        MONTHLY_SUMMARY.name, frame([], SILVER_COLUMNS), "report_date"
    )
    source = FileStreamSource(spark, tmp_path / "inbox", DELIVERY_COLUMNS)
    assert merge_deliveries(source.stream, lakehouse).isEmpty()

    source.deliver([INITIAL_DELIVERY])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            "triagelake.streaming.monthly_merge.upsert", Mock(side_effect=OSError)
        )
        merge_deliveries(source.stream, lakehouse)

    assert_rows(
        merge_deliveries(source.stream, lakehouse).select("org_code", "over_4h"),
        [("A", 10), ("C", 31)],
    )
    assert_rows(
        lakehouse.audit.table(REJECTED_LINES_TABLE).select("line_no", "reason"),
        [(5, "no_org_code")],
    )


def test_block_parsing_matches_whole_file_parsing(spark, frame, lakehouse, tmp_path):
    edge_case_lines = [
        "",
        "cut off",
        'B"roken,2026-01,1',
        " Total ,2026-01,9",
        HEADER,
        '"A, é",never,*',
    ]
    contents = {
        "large 100% + more.csv": "\n".join(
            [HEADER, *(f"A{i},2026-01,{i}" for i in range(500))]
        ),
        "windows.csv": "\r\n".join([f"\ufeff{HEADER}", *edge_case_lines * 30, ""]),
        "other order.csv": f"Over 4H,Notes,Org Code\n1,{'long ' * 900},X\n2,,Y",
        "broken header.csv": '"org_code\nC',
        "blank first line.csv": f"\n{HEADER}",
        "header only.csv": HEADER,
        "empty.csv": "",
    }
    (tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (tmp_path / "inbox" / name).write_bytes(content.encode())
    parsed_rows, blocks = [], set()

    def parse_batch(batch_df, batch_id: int) -> None:
        blocks.update(to_records(batch_df.select("file_name", "block")))
        parsed_rows.extend(
            to_records(
                deliveries.parse_summary_blocks(batch_df).drop(
                    "file_id", "delivered_at"
                )
            )
        )

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        process_available_batches(
            stream_csv_lines(spark, str(tmp_path / "inbox")),
            lakehouse.silver,
            "lines",
            parse_batch,
        )

    files = [
        {"file_id": i, "file_name": name, "content": contents[name]}
        for i, name in enumerate(contents)
    ]
    assert len(blocks) > 2 * len(contents)
    assert_rows(
        deliveries.parse_summary_lines(frame(files, DELIVERY_COLUMNS)).drop(
            "file_id", "delivered_at"
        ),
        parsed_rows,
    )
