"""Tests that streaming monitors produce the same tables regardless of input batching and order."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    assert_rows,
    to_records,
    run_sql,
)
from triagelake.queries import live, live_sql
from triagelake.reports.trusts import get_latest_status
from triagelake.sources.datasets import CAPTURED_EVENT_COLUMNS, EVENTS_TABLE, PROVIDERS
from triagelake.sources.tables import SourceTables
from triagelake.streaming import monitors
from triagelake.streaming.upsert import make_upsert_merge, upsert

FIRST, SECOND = date(2026, 7, 1), date(2026, 7, 2)


@pytest.fixture
def in_two_runs(spark, odd_tables, tmp_path):
    """Return a function that delivers out-of-order events in two batches and refreshes a monitor after each."""
    source = FileStreamSource(spark, tmp_path / "captured", CAPTURED_EVENT_COLUMNS)
    events = pq.read_table(f"{odd_tables}/{EVENTS_TABLE}.parquet")

    def run_monitor(refresh, *args):
        source.deliver(events.slice(0, len(events) // 2))
        refresh(source.stream, *args)
        source.deliver(events.slice(len(events) // 2))
        return refresh(source.stream, *args)

    return run_monitor


def test_backfill_writes_one_file_per_small_day_partition(
    spark, lakehouse, tiny_tables, tmp_path
):
    live.events_over_time(spark, tiny_tables, lakehouse)
    partition_dirs = (
        tmp_path / "lake" / "gold" / monitors.EVENTS_OVER_TIME_TABLE
    ).glob("day=*")
    assert {
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    } == {1}


def test_hourly_counts_match_sql(in_two_runs, lakehouse, odd_tables):
    counts_df = in_two_runs(monitors.refresh_events_over_time, lakehouse.gold)
    assert_matches_sql(counts_df, live_sql.EVENTS_OVER_TIME, odd_tables)


def test_left_before_rates_and_rises_match_sql(in_two_runs, lakehouse, odd_tables):
    rises_df = in_two_runs(monitors.refresh_sharp_rises, lakehouse.gold)
    assert_matches_sql(rises_df, live_sql.LEFT_BEFORE_RISES, odd_tables)
    rates_df = lakehouse.gold.table(monitors.LEFT_BEFORE_RATES_TABLE).drop("day")
    assert_matches_sql(rates_df, live_sql.LEFT_BEFORE_RATES, odd_tables)


def test_trust_board_matches_sql(spark, in_two_runs, lakehouse, odd_tables):
    statuses_df = get_latest_status(SourceTables(spark, odd_tables).cleaned(PROVIDERS))
    board_df = in_two_runs(monitors.refresh_trust_board, statuses_df, lakehouse.gold)
    assert_matches_sql(board_df, live_sql.TRUST_BOARD, odd_tables)


def test_daily_estimates_are_within_tolerance_and_match_single_run(
    spark, in_two_runs, lakehouse, odd_tables
):
    estimates = to_records(
        in_two_runs(monitors.refresh_daily_estimates, lakehouse.gold)
    )
    exact_counts = {
        row[:3]: row[3]
        for row in to_records(run_sql(live_sql.EXACT_DAILY_EVENTS, odd_tables))
    }
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )
    assert_rows(live.daily_estimates(spark, odd_tables), estimates)


def test_batch_replay_recovers_from_partial_overwrite(frame, lakehouse, tmp_path):
    def upsert_batch(batch_id: int, *rows: tuple) -> None:
        changes_df = frame(list(rows), "key string, value int, day date")
        upsert(
            changes_df,
            batch_id,
            lakehouse.gold,
            "totals",
            make_upsert_merge(["key", "day"]),
            "day",
        )

    upsert_batch(0, ("a", 1, FIRST), (None, 1, FIRST), ("a", 1, SECOND))
    upsert_batch(1, (None, 2, FIRST), ("b", 2, FIRST))
    # Simulate a partition lost to a crash between deleting its old files and moving in the new ones.
    shutil.rmtree(tmp_path / "lake" / "gold" / "totals" / f"day={FIRST}")
    upsert_batch(1, (None, 2, FIRST), ("b", 2, FIRST))
    upsert_batch(2)

    assert_rows(
        lakehouse.gold.read("totals"),
        [("a", 1, FIRST), (None, 2, FIRST), ("b", 2, FIRST), ("a", 1, SECOND)],
    )


def test_hourly_and_shift_monitors_use_no_state_store(
    spark, lakehouse, tiny_tables, tmp_path
):
    live.left_before_rates(spark, tiny_tables, lakehouse)
    assert_matches_sql(
        live.events_over_time(spark, tiny_tables, lakehouse),
        live_sql.EVENTS_OVER_TIME,
        tiny_tables,
    )
    (checkpoint,) = tmp_path.glob("lake/gold/_checkpoints/*")
    assert not (checkpoint / "state").exists()


def test_upsert_rejects_unpartitioned_table(frame, lakehouse):
    df = frame([("a", FIRST)], "key string, day date")
    lakehouse.gold.replace("totals", df)
    with pytest.raises(ValueError, match="without partitions"):
        upsert(df, 0, lakehouse.gold, "totals", make_upsert_merge(["key"]), "day")
