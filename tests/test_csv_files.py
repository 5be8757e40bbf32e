"""Tests for CSV reading and lossless round trips. The edge-case strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import assert_rows, to_records
from triagelake.session import session_settings
from triagelake.sources.csv_files import read_csv, write_csv

TEXTS = [
    "plain",
    "",
    None,
    " outer ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "#1",
    "null",
    "é🏥",
    "\t",
]
LINE_BREAKS = ["two\nlines", "cr\rhere", "crlf\r\nhere", "\n"]


@pytest.mark.parametrize("line_breaks", [[], LINE_BREAKS], ids=["flat", "multiline"])
def test_round_trip_preserves_values(spark, frame, tmp_path, line_breaks):
    doubles = [0.1 + 0.2, None, float("nan"), float("inf"), -1e-300]
    rows = [
        (text, -i or None, doubles[i % 5], text)
        for i, text in enumerate(TEXTS + line_breaks)
    ]
    rows.append((None, None, None, None))
    schema = {
        "Org Name": "string",
        "Wait: 4-12h (all)": "bigint",
        "% in 4.0h": "double",
        "Note, `last`": "string",
    }
    path = str(tmp_path / "file.csv")

    assert write_csv(frame(rows, schema).repartition(2), path) == bool(line_breaks)
    loaded_df = read_csv(spark, path, {"wait_4_12h_all": "bigint", "in_4_0h": "double"})

    assert loaded_df.dtypes == list(schema.items())
    assert_rows(loaded_df, rows)


def test_suppression_marker_is_string_when_inferred_and_null_when_declared_numeric(
    spark, tmp_path
):
    path = tmp_path / "file.csv"
    path.write_text(
        "\ufeffDay,Count,Small Count\r\n2025-10-01,7,12\r\n2025-11-01,8,*\r\n",
        encoding="utf-8",
    )
    assert read_csv(spark, str(path)).dtypes == [
        ("Day", "date"),
        ("Count", "int"),
        ("Small Count", "string"),
    ]
    typed_df = read_csv(spark, str(path), {"day": "date", "small_count": "bigint"})
    assert_rows(typed_df, [(date(2025, 10, 1), 7, 12), (date(2025, 11, 1), 8, None)])


def test_file_without_multiline_records_is_split_into_partitions(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("name\n" + '"a, ""quoted"" name"\n' * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(path), {})
        assert df.rdd.getNumPartitions() > 1
        assert_rows(df, [('a, "quoted" name',)] * 1000)


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ('a,b\r1,"x\ry"\r2,z\r', [(1, "x\ry"), (2, "z")]),
        ('a,b\r\n1,"x\r\ny\nz"\r\n', [(1, "x\r\ny\nz")]),
        ('a,b,c\n5" x,"l1\nl2",6" y\n', [('5" x', "l1\nl2", '6" y')]),
        (
            '\nid,"first\nname"\n1,"\n"\n2,without a line end',
            [(1, "\n"), (2, "without a line end")],
        ),
    ],
    ids=[
        "carriage returns only",
        "CRLF",
        "an even number of quotes per line",
        "a header of two lines",
    ],
)
def test_reads_multiline_records(spark, tmp_path, content, rows):
    (tmp_path / "file.csv").write_bytes(content.encode())
    assert_rows(read_csv(spark, str(tmp_path / "file.csv"), {}), rows)


def test_only_multiline_file_is_read_in_a_single_partition(spark, tmp_path):
    first_record_by_file = {
        "plain.csv": "x",
        "stray.csv": '5" nail',
        "two lines 100%.csv": '"a\nb"',
    }
    for name, record in first_record_by_file.items():
        (tmp_path / name).write_text(f"name\n{record}\n" + "another name\n" * 2000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(tmp_path), {}, file_column="file").withColumn(
            "task", spark_partition_id()
        )
        file_stats = sorted(
            to_records(df.groupBy("file").agg(count("*"), count_distinct("task") > 1))
        )
    assert [row[1:] for row in file_stats] == [
        (2001, True),
        (2001, True),
        (2001, False),
    ]


@pytest.mark.parametrize(
    "extra", ["", ",,Over 4H"], ids=["distinct headers", "blank and repeated headers"]
)
def test_rejects_part_file_with_different_column_order(spark, tmp_path, extra):
    column_types = {"over_4h": "bigint", "wait_12h_plus": "bigint"}
    for name in ("a.csv", "b [copy].csv"):
        (tmp_path / name).write_text(f"Over 4H,Wait 12H Plus{extra}\n100,1\n")
    assert [
        row[:2] for row in read_csv(spark, str(tmp_path), column_types).collect()
    ] == [(100, 1)] * 2

    (tmp_path / "c.csv").write_text(f"Wait 12H Plus,Over 4H{extra}\n2,200\n")
    with pytest.raises(Exception, match="does not conform"):
        read_csv(spark, str(tmp_path), column_types).collect()


def test_infers_undeclared_column_types_from_all_values(spark, tmp_path):
    lines = [
        "Code,Small,Large,Share (Est.),Day,Marked,Unused",
        "007, 1,1,1,2025-10-01,3,",
        '8,"",4000000000,2.5,,*,',
    ]
    (tmp_path / "file.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path / "file.csv"), {"code": "string"})
    assert [
        data_type for _, data_type in df.dtypes
    ] == "string int bigint double date string string".split()
    assert_rows(
        df,
        [
            ("007", 1, 1, 1.0, date(2025, 10, 1), "3", None),
            ("8", None, 4 * 10**9, 2.5, None, "*", None),
        ],
    )


def test_gzip_round_trip_preserves_values(spark, frame, tmp_path):
    rows = list(enumerate(TEXTS + LINE_BREAKS))
    path = tmp_path / "file.csv"
    assert write_csv(frame(rows, "number bigint, text string"), str(path), "gzip")
    assert {part.suffix for part in path.glob("part-*")} == {".gz"}
    assert_rows(
        read_csv(spark, str(path), {"number": "bigint", "text": "string"}), rows
    )
