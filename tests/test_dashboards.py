"""Tests that dashboard pages read only from Gold and change only when Gold is republished."""

from datetime import date

import pytest

from tests.support import assert_matches_sql, assert_rows, to_records, utc
from triagelake import cli
from triagelake.plans import dashboards
from triagelake.plans.gold import clear_summary_tables
from triagelake.plans.live_refresh import publish_snapshot
from triagelake.queries import dashboard, live, live_sql
from triagelake.sources.datasets import CLEANED_EVENT_COLUMNS, EVENTS_TABLE
from triagelake.sources.lakehouse import TableNotFoundError


def test_statistics_page_applies_filters_and_raises_on_cleared_tables(
    spark, lakehouse, tiny_tables, tmp_path
):
    dashboard.whole_page(spark, tiny_tables, lakehouse)
    day = date(2025, 1, 1)
    page_df = dashboards.statistics_page(
        lakehouse.gold, day, day, min_attendances=10**15, breakdowns=["gender"]
    )
    items = set(to_records(page_df.select("tile", "item")))
    assert {
        item for tile, item in items if tile in ("trend_with_target", "trust_bottom10")
    } == {"2025-01-01"}
    assert {
        item.split(":")[0] for tile, item in items if tile == "demographic_share"
    } == {"gender"}
    assert (
        cli.main(
            [
                "statistics-page",
                "--lakehouse",
                f"{tmp_path}/lake",
                "--first-day",
                "2025-01-01",
            ]
        )
        == 0
    )

    clear_summary_tables(lakehouse.gold)
    with pytest.raises(TableNotFoundError, match="national_monthly_trend"):
        dashboards.statistics_page(lakehouse.gold)


def test_live_page_is_unchanged_until_next_snapshot(frame, lakehouse, tmp_path):
    # The events are synthetic.
    def append_event(event_id: str, time_of_day: str, org_name: str) -> None:
        event = {
            "event_id": event_id,
            "arrival_time": utc(f"2026-07-01 {time_of_day}"),
            "org_name": org_name,
        }
        lakehouse.silver.append(
            EVENTS_TABLE, frame([event | {"attendance_type": 2}], CLEANED_EVENT_COLUMNS)
        )

    append_event("a", "10:30", "North")
    publish_snapshot(lakehouse.silver.read(EVENTS_TABLE), lakehouse.gold)
    append_event("b", "11:00", "South")
    first_event_only = [
        ("latest", None, utc("2026-07-01 10:30"), 1),
        ("recent", "a", utc("2026-07-01 10:30"), 1),
        ("disposition", None, None, 1),
        ("attendance_type", "2", None, 1),
        ("over_time", None, utc("2026-07-01 10:00"), 1),
    ]
    assert_rows(dashboards.live_page(lakehouse.gold), first_event_only)

    publish_snapshot(lakehouse.silver.read(EVENTS_TABLE), lakehouse.gold)
    assert ("latest", None, utc("2026-07-01 11:00"), 2) in to_records(
        dashboards.live_page(lakehouse.gold)
    )
    assert_rows(
        dashboards.live_page(lakehouse.gold, org_names=["North"]), first_event_only
    )
    assert (
        cli.main(
            ["live-page", "--lakehouse", f"{tmp_path}/lake", "--hospitals", "North"]
        )
        == 0
    )


def test_individual_tiles_require_only_a_published_snapshot(
    spark, lakehouse, tiny_tables
):
    live.snapshot(spark, tiny_tables, lakehouse)
    assert_matches_sql(
        live.freshness(spark, lakehouse), live_sql.FRESHNESS, tiny_tables
    )
