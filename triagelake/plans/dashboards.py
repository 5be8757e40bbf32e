"""Dashboard pages built only from stored Gold tables, so they change only when Gold is republished.

No table is written or rebuilt here. Reading a missing or cleared table raises `TableNotFoundError`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    window,
)

from triagelake.operators.reshape import union_by_name
from triagelake.plans.live_refresh import SNAPSHOT_TABLE
from triagelake.reports import demographics, live, national, trusts
from triagelake.sources.datasets import FIRST_PUBLISHED_DAY, LAST_PUBLISHED_DAY
from triagelake.sources.lakehouse import Layer
from triagelake.sources.sheet_catalog import DEMOGRAPHIC_BREAKDOWNS


def statistics_page(
    gold: Layer,
    first_day: date = FIRST_PUBLISHED_DAY,
    last_day: date = LAST_PUBLISHED_DAY,
    min_attendances: int = trusts.LARGE_TRUST_ATTENDANCES,
    breakdowns: Collection[str] = DEMOGRAPHIC_BREAKDOWNS,
) -> DataFrame:
    """Return one ``value`` per ``tile``, ``item`` and ``measure``, with a ``rag`` band for the worst-performing trusts.

    The date range filters the trend, ``min_attendances`` the worst performers, and ``breakdowns`` the demographics.
    """
    trend_df = gold.table("national_monthly_trend")
    ranking_df = gold.table("trust_performance_ranking")
    kpis_df = national.compute_headline_kpis(trend_df, ranking_df)
    monthly_df = national.trend_against_target(trend_df, first_day, last_day)
    worst_trusts_df = trusts.find_worst_performers(
        gold.table("trust_kpis_monthly"), min_attendances=min_attendances
    )
    shares_df = demographics.compute_category_shares(
        gold.table("ecds_demographic_summary"), breakdowns
    )
    regions_df = gold.table("regional_summary")
    org_code = col("org_code")
    tiles = [
        _build_tile("kpi_headline", kpis_df, lit(None), *kpis_df.columns),
        _build_tile(
            "trend_with_target",
            monthly_df,
            col("report_date"),
            "pct_within_4h",
            "gap_to_target",
            "waits_over_12h",
        ),
        _build_tile(
            "trust_bottom10", worst_trusts_df, org_code, "position", "pct_within_4h"
        ),
        _build_tile(
            "gold_regional_summary",
            regions_df,
            col("region"),
            "total_attendances",
            "avg_pct_within_4h",
        ),
        _build_tile(
            "demographic_share",
            shares_df,
            concat_ws(":", "breakdown_type", "category"),
            "total_value",
            "share",
        ),
        _build_tile(
            "trust_biggest_improvers",
            trusts.biggest_improvers(ranking_df),
            org_code,
            "position",
            "avg_change",
        ),
    ]
    return union_by_name(tiles)


def live_page(
    gold: Layer,
    org_names: Collection[str] | None = None,
    dispositions: Collection[str] | None = None,
) -> DataFrame:
    """Return ``tile``, ``item``, ``event_time`` and ``value``, optionally filtered by hospital and disposition."""
    events_df = live.filter_events(gold.table(SNAPSHOT_TABLE), org_names, dispositions)
    event_count = count("*").alias("value")
    tiles = {
        "latest": events_df.agg(F.max("arrival_time").alias("event_time"), event_count),
        "recent": live.get_latest_events(events_df)
        .select("event_id", "arrival_time", "position")
        .toDF("item", "event_time", "value"),
        **{
            column: events_df.groupBy(col(column).cast("string").alias("item")).agg(
                event_count
            )
            for column in ("disposition", "attendance_type")
        },
        "over_time": events_df.groupBy(
            window("arrival_time", "1 hour").start.alias("event_time")
        ).agg(event_count),
    }
    page_df = union_by_name(
        df.withColumn("tile", lit(tile)) for tile, df in tiles.items()
    )
    return page_df.select("tile", "item", "event_time", "value")


def _build_tile(name: str, df: DataFrame, item: Column, *measures: str) -> DataFrame:
    values = (
        struct(lit(column).alias("measure"), col(column).cast("double").alias("value"))
        for column in measures
    )
    rag_band = col("rag") if "rag" in df.columns else lit(None).cast("string")
    return df.select(
        lit(name).alias("tile"),
        item.cast("string").alias("item"),
        inline(array(*values)),
        rag_band.alias("rag"),
    )
