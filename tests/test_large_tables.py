"""Tests that large tables are deduplicated without a full shuffle. All rows are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    sha2,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.support import assert_matches_sql, assert_rows, shuffling_at_most
from triagelake.operators import grouping
from triagelake.plans import gold, silver
from triagelake.queries import ingestion, ingestion_sql
from triagelake.reports import trusts
from triagelake.sources.datasets import (
    CAPTURED_EVENT_COLUMNS,
    DATASETS,
    EVENTS_TABLE,
    OLDER_REPORT,
    SUPPLEMENTARY,
)
from triagelake.sources.sheet_catalog import SHEET_CATALOG_TABLE, Sheet
from triagelake.sources.tables import SourceTables

DISTINCT, REPEATS = 260_000, 3_000
AGE_SHEET = Sheet(OLDER_REPORT, "Age - T1", "age")

# Shuffle budget that allows one hash per row, but not the row's 64-character random payload.
HASH_ONLY_MAX_BYTES = 20 * DISTINCT


@pytest.fixture(scope="module")
def folder(spark, frame, tmp_path_factory):
    """Write large supplementary (older report) and events tables, leaving the other datasets empty."""
    folder = tmp_path_factory.mktemp("large")
    ids_df = spark.range(DISTINCT + REPEATS)
    payload = sha2((col("id") % DISTINCT).cast("string"), 256)
    cell_values = [
        AGE_SHEET.sheet,
        None,
        payload,
        "A",
        "May 2025",
        "2025-05-01",
        "Attendances",
        "2",
    ]
    event_values = [
        payload,
        "2026-07-01T10:00:00",
        "A",
        "Ashwick",
        1,
        "85+",
        "Male",
        "Admitted",
        timestamp_seconds("id"),
    ]

    def build_table(values, column_types):
        return ids_df.select(
            *(
                lit(value).cast(column_types[name]).alias(name)
                for value, name in zip(values, column_types)
            )
        )

    tables = {dataset.name: frame([], dataset.column_types) for dataset in DATASETS} | {
        SUPPLEMENTARY.name: build_table(cell_values, SUPPLEMENTARY.column_types),
        EVENTS_TABLE: build_table(event_values, CAPTURED_EVENT_COLUMNS),
        SHEET_CATALOG_TABLE: frame([AGE_SHEET], dict.fromkeys(Sheet._fields, "string")),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def raw(spark, folder):
    return SourceTables(spark, folder).read(SUPPLEMENTARY.name)


def test_reload_shuffles_only_duplicates_and_keeps_earliest_lineage(
    spark, raw, lakehouse
):
    def with_lineage(df, epoch_seconds):
        ingested_at = timestamp_seconds(lit(epoch_seconds))
        return df.withColumns(
            {"_source_file": lit(str(epoch_seconds)), "_ingested_at": ingested_at}
        )

    reloaded_df = raw.filter(col("org_name").startswith("00"))
    revised_df = reloaded_df.withColumn("value", lit("3"))
    expected = [("1", DISTINCT), ("2", revised_df.distinct().count())]
    with shuffling_at_most(spark, HASH_ONLY_MAX_BYTES):
        combined_df = with_lineage(reloaded_df.union(revised_df), 2).union(
            with_lineage(raw, 1)
        )
        silver_df = silver.write_silver_table(
            combined_df, SUPPLEMENTARY, lakehouse.silver
        )
    assert_rows(silver_df.groupBy("source_file").count(), expected)


def test_inventory_shuffles_only_redelivered_events(spark, folder, lakehouse):
    with shuffling_at_most(spark, 2 * HASH_ONLY_MAX_BYTES):
        inventory_df = ingestion.catalog_inventory(spark, folder, lakehouse)
    assert_matches_sql(inventory_df, ingestion_sql.CATALOG_INVENTORY, folder)
    event_stats_df = lakehouse.silver.table(EVENTS_TABLE).agg(
        count("*"), F.max(unix_seconds("ingested_at"))
    )
    assert_rows(event_stats_df, [(DISTINCT, DISTINCT - 1)])


def test_cleaning_counts_include_unshuffled_rows(spark, frame, raw, lakehouse):
    header = tuple(SUPPLEMENTARY.column_types)
    malformed_df = frame(
        [header, header, tuple(map(str.upper, header)), {"report_date": "n/a"}],
        SUPPLEMENTARY.column_types,
    )
    with shuffling_at_most(spark, HASH_ONLY_MAX_BYTES):
        row_counts_df = silver.clean_datasets(
            {SUPPLEMENTARY: raw.union(malformed_df)}, lakehouse
        )
    assert_rows(
        row_counts_df,
        [(SUPPLEMENTARY.name, DISTINCT + REPEATS + 4, 3, REPEATS, 0, DISTINCT + 1, 1)],
    )


def test_raw_table_breakdown_shuffles_only_duplicates(spark, folder):
    with shuffling_at_most(spark, HASH_ONLY_MAX_BYTES):
        cell_counts_df = (
            SourceTables(spark, folder).breakdown_rows(["age"]).groupBy("sheet").count()
        )
        assert_rows(cell_counts_df, [(AGE_SHEET.sheet, DISTINCT)])


def test_raw_table_summary_deduplicates_without_full_shuffle(spark, folder, lakehouse):
    with shuffling_at_most(spark, HASH_ONLY_MAX_BYTES):
        gold.build_summary_tables(
            SourceTables(spark, folder), lakehouse.gold, ["ecds_demographic_summary"]
        )
    summary_df = lakehouse.gold.table("ecds_demographic_summary").select(
        "category", "value_count", "total_value"
    )
    assert_rows(summary_df, [("attendances", DISTINCT, 2.0 * DISTINCT)])


def test_duplicate_detection_shuffles_at_most_five_bytes_per_row(spark):
    distinct_count = 1_000_000
    df = spark.range(distinct_count + REPEATS, numPartitions=4).select(
        (col("id") % distinct_count).alias("key")
    )
    with shuffling_at_most(spark, 5 * distinct_count):
        candidates_df, _ = grouping.split_duplicate_candidates(
            df, ["key"], distinct_count + REPEATS
        )
    assert candidates_df.filter(col("key") < REPEATS).count() == 2 * REPEATS


@pytest.mark.parametrize("at_once", [4_000, 2**21])
def test_detects_duplicates_regardless_of_position_or_frequency(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(grouping, "HASHES_AT_ONCE", at_once)
    null_count, row_id = 40_000, col("id")
    row_count = DISTINCT + REPEATS + null_count
    key = when(row_id < DISTINCT + REPEATS, row_id % DISTINCT)
    df = spark.range(row_count, numPartitions=2).select(key.alias("key"))
    candidates_df, unique_df = grouping.split_duplicate_candidates(
        df, ["key"], row_count
    )
    is_duplicate = isnull("key") | (col("key") < REPEATS)
    true_positives, false_positives = candidates_df.agg(
        count_if(is_duplicate), count_if(~is_duplicate)
    ).first()
    assert true_positives == 2 * REPEATS + null_count and false_positives < 10
    assert_rows(
        unique_df.agg(count_if(is_duplicate), count("*")),
        [(0, DISTINCT - REPEATS - false_positives)],
    )


def test_duplicate_detection_handles_large_table_filtered_to_empty(raw):
    candidates_df, unique_df = grouping.split_duplicate_candidates(
        raw.filter(col("sheet") == "Frailty"), raw.columns, raw.count()
    )
    assert candidates_df.isEmpty() and unique_df.isEmpty()


def test_ranking_shuffles_each_name_once_and_uses_max_restated_value(spark):
    org_id = col("id") % DISTINCT
    is_restated = col("id") >= DISTINCT
    providers_df = spark.range(DISTINCT + REPEATS).select(
        lit(trusts.MONTHLY).alias("period_type"),
        lit(date(2025, 5, 1)).alias("report_date"),
        org_id.cast("string").alias("org_code"),
        sha2(org_id.cast("string"), 512).alias("org_name"),
        when(~is_restated, "North").alias("region"),
        when(is_restated, 0.9).otherwise(0.8).alias("pct_within_4h"),
    )
    name_length = 128
    with shuffling_at_most(spark, 2 * name_length * DISTINCT):
        ranking_df = trusts.rank_by_performance(providers_df)
        actual = ranking_df.toArrow()
    expected = [
        (str(code), "North", *((0.9, 1) if code < REPEATS else (0.8, REPEATS + 1)))
        for code in range(DISTINCT)
    ]
    assert_rows(
        actual.select(["org_code", "region", "pct_within_4h", "performance_rank"]),
        expected,
    )
