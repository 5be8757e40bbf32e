"""Tests for parsing dates, timestamps and numbers and normalizing labels and names. Malformed inputs are synthetic."""

import csv
import hashlib
import io
import random
import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.support import to_records, utc
from triagelake.functions import (
    csv_text,
    dates,
    measures,
    names,
    numbers,
    sketches,
    text,
)


@pytest.fixture
def results(frame):
    """Return a helper that applies a column function to a dict's keys and maps each input to its result."""

    def evaluate(column_fn, cases, data_type="string"):
        df = frame([(case,) for case in cases], f"case {data_type}").repartition(1)
        return dict(
            to_records(df.select("case", column_fn(col("case")).alias("result")))
        )

    return evaluate


def test_parses_valid_dates(results):
    cases = {
        "2025-10-01": date(2025, 10, 1),
        "2025-1-2": date(2025, 1, 2),
        "2025-10": date(2025, 10, 1),
        "2025": date(2025, 1, 1),
        "  2025-10-01 ": date(2025, 10, 1),
        "2025-10-01T00:00:00+14:00": date(2025, 10, 1),
        "2025-10-01 any\nthing": date(2025, 10, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    assert results(dates.readable_date, cases) == cases


def test_invalid_dates_parse_to_null(results):
    invalid = [
        "10-01-25",
        "01/10/2025",
        "20251001",
        "October 2025",
        "2025-02-29",
        "2025-10 x",
        "\t2025-10-01",
        "",
        None,
    ]
    malformed_iso = [
        "2025-13-01",
        "20251-1-01",
        "2025-1 -01",
        "20x5-10-01",
        "+2025-1-01",
        "2025---1-01",
        "2025-1--01",
    ]
    cases = dict.fromkeys(invalid + malformed_iso)
    assert results(dates.readable_date, cases) == cases


def test_timestamp_parsing_is_independent_of_session_time_zone(results):
    cases = {
        "2026-07-01T10:00:00": utc("2026-07-01 10:00:00"),
        " 2026-07-01 10:00:00Z ": utc("2026-07-01 10:00:00"),
        "2026-07-01T00:30:00+05:45": utc("2026-06-30 18:45:00"),
        "2026-07-01T10:00:00-00:30": utc("2026-07-01 10:30:00"),
        "2026-07-01T10:00:00.123456789999": utc("2026-07-01 10:00:00.123456"),
        "2026-03-08T02:30:00": utc("2026-03-08 02:30:00"),
        **dict.fromkeys(
            [
                "2026-07-01",
                "2026-07-01T10:00",
                "2026-07-01T24:00:00",
                "2026-06-31T10:00:00",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2026-07-01T10:00:00 UTC",
                "2026-07-01T10:00:00+0100",
                "2026-7-1T10:00:00",
                "now",
            ]
        ),
    }
    assert results(dates.readable_time, cases) == cases


def test_parses_period_labels_to_start_dates(results):
    cases = {
        " oCtober 2025 ": date(2025, 10, 1),
        "Q1 2023-24": date(2023, 4, 1),
        "q3 2023-24": date(2023, 10, 1),
        "Q4 2023-24": date(2024, 1, 1),
        **dict.fromkeys(
            [
                "Oct 2025",
                "October  2025",
                "October 25",
                "Q5 2023-24",
                "Q1 2023",
                "",
                None,
            ]
        ),
    }
    assert results(dates.period_start, cases) == cases


def test_number_parsing_accepts_only_finite_decimals(results):
    cases = {"12": 12.0, " -12.5 ": -12.5, "1.20E+03": 1200.0, "+.5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(
        [
            "-",
            "*",
            "",
            "1,234",
            "12%",
            "5d",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "\t1",
            "١",
            None,
        ]
    )
    assert results(numbers.number, cases) == cases


def test_integer_parsing_rejects_overflow_and_non_integers(results):
    cases = {
        " +7 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "7.0", "1e3", "-", None]),
    }
    assert results(numbers.integer, cases) == cases


def test_detects_suppression_markers(results):
    cases = {"-": True, " * ": True, "--": False, "-1": False, "": False, None: False}
    assert results(numbers.is_withheld, cases) == cases


def test_label_variants_normalize_to_same_value(results):
    cases = {
        "Attendances: 25-44 Years": "attendances_25_44_years",
        "attendances (25–44 years)": "attendances_25_44_years",
        "attendances_25_44_years": "attendances_25_44_years",
        "Hôpital": "h_pital",
        " % ": "",
        None: None,
    }
    assert results(text.normalised_label, cases) == cases
    assert results(text.has_words, cases) == {
        label: label and bool(normalized) for label, normalized in cases.items()
    }


def test_rag_band_lower_bounds_are_inclusive(results):
    cases = {
        1.2: "Green",
        0.95: "Green",
        0.949: "Amber",
        0.70: "Amber",
        0.699: "Red",
        None: None,
    }
    assert results(measures.rag_band, cases, "double") == cases


def test_standardizes_column_names():
    long_name = "_".join(["word"] * 30)
    truncated_name = (
        f"{long_name[:90]}_{hashlib.md5(long_name.encode()).hexdigest()[:6]}"
    )
    headers = [
        " Org Code ",
        "ORG-CODE",
        "org code 1",
        "%",
        "Word " * 30,
        "x" * 100,
        "_source_file",
    ]
    expected = [
        "org_code",
        "org_code_1",
        "org_code_1_1",
        "col_4",
        truncated_name,
        "x" * 100,
        "source_file",
    ]
    assert names.standardize_names(headers) == expected


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(
        st.text("aA1_ é", max_size=4) | st.text("ab ", min_size=95, max_size=130),
        max_size=12,
    )
)
def test_standardized_names_are_unique_length_limited_snake_case(headers):
    standardized_names = names.standardize_names(headers)
    assert len(set(standardized_names)) == len(headers)
    assert all(re.fullmatch("[a-z0-9_]{1,103}", name) for name in standardized_names)


def test_spark_name_standardization_matches_python(frame):
    rng = random.Random(1)
    header_variants = [
        "a",
        "A",
        "a 1",
        "a_2",
        "a 1 1",
        "",
        "%",
        "col 2",
        "\u212a",
        "İ",
        "long " * 40,
        "long " * 41,
    ]
    header_rows = [
        (rng.choices(header_variants, k=rng.randrange(9)),) for _ in range(200)
    ]
    names_col = transform(
        "headers", lambda header, index: names.standardize_name(header, index + 1)
    )
    df = frame(header_rows, "headers array<string>").withColumn(
        "names", names.deduplicate_name_array(names_col)
    )
    assert all(
        actual == names.standardize_names(headers) for headers, actual in to_records(df)
    )


def test_cell_parsing_round_trips_csv_writer_output(results):
    rng, cases = random.Random(2), {}
    for _ in range(300):
        cells = [
            "".join(rng.choices('a," \\é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(cells)
        cases[buffer.getvalue()] = cells
    cases['"' + 'x""' * 100_000 + '"' + "," * 50_000] = ['x"' * 100_000, *[""] * 50_000]
    assert results(csv_text.cells, cases) == cases


def test_malformed_quoting_parses_to_null(results):
    cases = dict.fromkeys(['a,"b', 'a,b"c', '"a"b,c', ' "a",b', '"a""', ""])
    assert results(csv_text.cells, cases) == cases


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    unique_df = spark.range(300_000).select(col("id").cast("string").alias("value"))
    dup_df = unique_df.union(unique_df.filter(col("value") < "4")).repartition(5)
    estimate, dup_estimate = (
        df.agg(sketches.estimate_distinct_count("value")).first()[0]
        for df in (unique_df, dup_df)
    )
    assert estimate == dup_estimate == pytest.approx(300_000, rel=0.03)
