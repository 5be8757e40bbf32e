"""Tests for event deduplication across streaming runs, using synthetic events."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds, when

from tests.support import FileStreamSource, assert_rows, to_records, run_sql, utc
from triagelake.operators.events import keep_first_captures, filter_valid_events
from triagelake.queries import live
from triagelake.queries.common_sql import VALID_EVENTS
from triagelake.session import session_settings
from triagelake.sources.datasets import CAPTURED_EVENT_COLUMNS, EVENTS_TABLE
from triagelake.sources.lakehouse import Layer, stream_files
from triagelake.streaming.repeats import deduplicate_within_arrow_batches
from triagelake.streaming.silver_events import (
    REJECTED_EVENTS_TABLE,
    RunReport,
    refresh_silver_events,
    start_silver_events,
)


def make_event(
    event_id: str | None, event_time: str, ingest_time: str = "12:00", **fields
) -> dict:
    timestamps = {
        "arrival_time": f"2026-07-01T{event_time}",
        "ingested_at": utc(f"2026-07-01 {ingest_time}"),
    }
    return {"event_id": event_id, **timestamps, **fields}


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "captured", CAPTURED_EVENT_COLUMNS)


def test_runs_persist_dedup_state_and_cutoff_and_account_for_all_rows(inbox, lakehouse):
    def run_refresh(*events: dict) -> RunReport:
        if events:
            inbox.deliver(list(events))
        return refresh_silver_events(inbox.stream, lakehouse)

    pre_epoch_event = make_event("reset", "") | {"arrival_time": "1969-12-31T23:00:00Z"}
    first_report = run_refresh(
        make_event("a", "09:00:00"),
        make_event("a", "10:10:00.0009"),
        pre_epoch_event,
        make_event(None, "23:00:00"),
        make_event("x", "soon"),
    )
    assert (first_report, first_report.repeated_rows) == (
        RunReport(None, rows_read=5, invalid_rows=2, late_rows=0, added_rows=2),
        1,
    )

    cutoff = utc("2026-07-01 10:00")
    assert run_refresh() == RunReport(
        cutoff, rows_read=0, invalid_rows=0, late_rows=0, added_rows=0
    )

    second_report = run_refresh(
        make_event("a", "10:05:00"),
        make_event("a", "09:00:00"),
        make_event("b", "10:00:00"),
        make_event("c", "10:00:00.000001"),
    )
    assert second_report == RunReport(
        cutoff, rows_read=4, invalid_rows=0, late_rows=2, added_rows=1
    )

    redelivery_report = run_refresh(
        make_event("b", "09:00:00"), make_event("b", "10:01:00")
    )
    assert redelivery_report == RunReport(
        cutoff, rows_read=2, invalid_rows=0, late_rows=1, added_rows=1
    )

    silver_rows = to_records(
        lakehouse.spark.table("silver.ae_events_stream").select(
            "event_id", "arrival_time"
        )
    )
    arrival_by_id = dict(silver_rows)
    assert len(silver_rows) == 4 and set(arrival_by_id) == {"a", "b", "c", "reset"}
    assert (arrival_by_id["b"], arrival_by_id["reset"]) == (
        utc("2026-07-01 10:01"),
        utc("1969-12-31 23:00"),
    )
    assert_rows(
        lakehouse.audit.table(REJECTED_EVENTS_TABLE).select("event_id", "reason"),
        [
            (None, "no_event_id"),
            ("x", "bad_arrival_time"),
            ("a", "late"),
            ("b", "late"),
            ("b", "late"),
        ],
    )


def stream_one_file_per_trigger(spark, inbox):
    return stream_files(
        spark, str(inbox.folder), inbox.stream.schema, maxFilesPerTrigger="1"
    )


def get_valid_and_quarantined(lakehouse) -> tuple[list, list]:
    valid_df = lakehouse.silver.table(EVENTS_TABLE).select("event_id")
    quarantined_df = lakehouse.audit.table(REJECTED_EVENTS_TABLE).select(
        "event_id", "reason"
    )
    return sorted(event_id for (event_id,) in to_records(valid_df)), sorted(
        to_records(quarantined_df)
    )


@pytest.mark.parametrize(
    "forget_ids", [False, True], ids=["remembering ids", "forgetting ids"]
)
@pytest.mark.parametrize(
    "many_batches", [False, True], ids=["one batch", "a batch per file"]
)
def test_results_are_independent_of_micro_batch_boundaries(
    spark, inbox, lakehouse, many_batches, forget_ids
):
    def run_refresh(*files: list[dict]) -> RunReport:
        for events in files:
            inbox.deliver(events)
        # Spark retains a limited number of progress updates, so row counts must not depend on them.
        with session_settings(
            spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
        ):
            stream_df = (
                stream_one_file_per_trigger(spark, inbox)
                if many_batches
                else inbox.stream
            )
            return refresh_silver_events(stream_df, lakehouse, forget_ids)

    first_report = run_refresh(
        [make_event("a", "11:00:00")],
        [make_event("x", "soon")],
        [make_event("b", "09:00:00"), make_event("a", "10:55:00")],
    )
    assert first_report == RunReport(
        None, rows_read=4, invalid_rows=1, late_rows=0, added_rows=2
    )
    second_report = run_refresh(
        [make_event("c", "15:00:00"), make_event("a", "11:00:00")],
        [make_event("d", "10:51:00"), make_event("e", "10:50:00")] * 2,
    )
    assert second_report == RunReport(
        utc("2026-07-01 10:50"), rows_read=6, invalid_rows=0, late_rows=2, added_rows=2
    )
    assert get_valid_and_quarantined(lakehouse) == (
        list("abcd"),
        [("e", "late"), ("e", "late"), ("x", "bad_arrival_time")],
    )


def test_missing_checkpoint_raises_until_table_is_archived(inbox, lakehouse, tmp_path):
    inbox.deliver(
        [
            make_event("early", "09:00:00"),
            make_event("newest", "11:00:00"),
            make_event("x", "soon"),
        ]
    )
    first_report = refresh_silver_events(inbox.stream, lakehouse)
    (tmp_path / "lake" / "silver" / "_checkpoints").rename(tmp_path / "lost")
    with pytest.raises(ValueError, match="checkpoint"):
        refresh_silver_events(inbox.stream, lakehouse)

    lakehouse.silver.archive(EVENTS_TABLE)
    assert refresh_silver_events(inbox.stream, lakehouse) == first_report
    assert get_valid_and_quarantined(lakehouse) == (
        ["early", "newest"],
        [("x", "bad_arrival_time")],
    )


def test_starting_stream_rejects_table_written_by_refresh_job(inbox, lakehouse):
    inbox.deliver([make_event("first", "11:00:00")])
    refresh_silver_events(inbox.stream, lakehouse)
    with pytest.raises(ValueError, match="another job appends"):
        start_silver_events(inbox.stream, lakehouse.silver)


@pytest.mark.parametrize("crashing_table", [REJECTED_EVENTS_TABLE, EVENTS_TABLE])
def test_crash_recovery_writes_every_row_to_silver_or_quarantine(
    spark, inbox, lakehouse, monkeypatch, crashing_table
):
    def append_or_fail(layer, table, df, batch_id, original_append=Layer.append_batch):
        if (table, batch_id) == (crashing_table, 2):
            raise OSError("storage went away")
        original_append(layer, table, df, batch_id)

    stream_df = stream_one_file_per_trigger(spark, inbox)
    inbox.deliver([make_event("first", "10:00:00")])
    refresh_silver_events(stream_df, lakehouse)

    inbox.deliver([make_event("newest", "11:30:00")])
    inbox.deliver([make_event("late", "09:00:00"), make_event("on time", "10:30:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Layer, "append_batch", append_or_fail)
        refresh_silver_events(stream_df, lakehouse)

    inbox.deliver([make_event("borderline", "11:00:00")])
    report = refresh_silver_events(stream_df, lakehouse)

    assert report == RunReport(
        utc("2026-07-01 09:50"), rows_read=4, invalid_rows=0, late_rows=1, added_rows=3
    )
    assert get_valid_and_quarantined(lakehouse) == (
        ["borderline", "first", "newest", "on time"],
        [("late", "late")],
    )


def test_long_running_stream_evicts_only_expired_ids_from_state(
    spark, inbox, lakehouse
):
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = start_silver_events(
            inbox.stream, lakehouse.silver, forget_ids=True, every="100 milliseconds"
        )
    sent_events = []
    try:
        for hour in range(10, 15):
            sent_events += [
                make_event(f"{hour}-{i}", f"{hour}:00:00") for i in range(10)
            ]
            inbox.deliver(sent_events)
            # Wait twice: the first call can return after a poll that started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        state_sizes = [
            batch.stateOperators[0].numRowsTotal
            for batch in query.recentProgress
            if batch.numInputRows
        ]
    finally:
        query.stop()
    assert 10 <= max(state_sizes) <= 20
    assert_rows(
        lakehouse.silver.read(EVENTS_TABLE).select("event_id"),
        [(row["event_id"],) for row in sent_events],
    )


def test_silver_keeps_one_intact_row_per_valid_event_id(spark, odd_tables):
    valid_rows = set(to_records(run_sql(f"SELECT * FROM {VALID_EVENTS}", odd_tables)))
    silver_rows = to_records(live.silver_events(spark, odd_tables))
    assert valid_rows.issuperset(silver_rows)
    assert sorted(row[0] for row in silver_rows) == sorted(
        {row[0] for row in valid_rows}
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    start = utc("2026-07-01 00:00")
    skewed_df = spark.range(0, 9000, numPartitions=2).select(
        when(col("id") % 3 == 0, "flood")
        .otherwise(col("id").cast("string"))
        .alias("event_id"),
        timestamp_seconds(col("id") + int(start.timestamp())).alias("arrival_time"),
    )
    deduped_rows = to_records(
        deduplicate_within_arrow_batches(
            skewed_df, ["event_id"], keep_greatest="arrival_time"
        )
    )
    hot_key_arrivals = sorted(
        arrival for event_id, arrival in deduped_rows if event_id == "flood"
    )
    assert hot_key_arrivals == [
        start + timedelta(seconds=4497),
        start + timedelta(seconds=8997),
    ]
    assert len(deduped_rows) == 6000 + len(hot_key_arrivals)


def test_deduplication_keeps_first_capture_and_breaks_ties_on_other_columns(frame):
    rows = [
        make_event("by capture", "11:00:00", "11:30", disposition="kept"),
        make_event("by capture", "10:00:00", "11:40"),
        make_event("by instant", "11:00:00+02:00", disposition="kept"),
        make_event("by instant", "10:00:00"),
        make_event("by null", "10:00:00", disposition="kept"),
        make_event("by null", "10:00:00", org_code=""),
        make_event("by validity", "never", "08:00"),
        make_event("by validity", "10:00:00", disposition="kept"),
    ]
    deduped_df = keep_first_captures(
        filter_valid_events(frame(rows, CAPTURED_EVENT_COLUMNS)), ["disposition"]
    )
    assert_rows(deduped_df, [("kept",)] * 4)
