"""Queries for the live dashboard tiles. Each expects deduplicated events, such as the published snapshot."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from triagelake.functions.dates import utc_date, utc_hour
from triagelake.operators.ordering import top_n_rows
from triagelake.sources.datasets import EVENT_FIELDS

# Inclusive bounds: Monday to Friday, 09:00 to 16:59.
OFFICE_WEEKDAYS = (1, 5)
OFFICE_HOURS = (9, 16)


def freshness(events_df: DataFrame) -> DataFrame:
    """Return one row with the latest event time, latest ingestion time and event count."""
    return events_df.agg(
        F.max("arrival_time").alias("latest_arrival_time"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.count("*").alias("events"),
    )


def get_latest_events(events_df: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` most recent arrivals, numbered newest first."""
    return top_n_rows(
        events_df.select(*EVENT_FIELDS), [desc("arrival_time"), asc("event_id")], count
    )


def count_events_by(events_df: DataFrame, column: str) -> DataFrame:
    """Return the count and share of events for each value of a column."""
    counts_df = events_df.groupBy(column).agg(F.count("*").alias("events"))
    return counts_df.withColumn(
        "share", col("events") / counts_df.agg(F.sum("events")).scalar()
    )


def filter_events(
    events_df: DataFrame,
    org_names: Collection[str] | None,
    dispositions: Collection[str] | None,
) -> DataFrame:
    """Filter events by exact organisation name and disposition. Pass None to skip either filter."""
    for column, allowed_values in (
        ("org_name", org_names),
        ("disposition", dispositions),
    ):
        if allowed_values is not None:
            events_df = events_df.filter(col(column).isin(list(allowed_values)))
    return events_df.select(*EVENT_FIELDS)


def compute_demand_by_hour(events_df: DataFrame) -> DataFrame:
    """Count arrivals per age band and UTC hour of the week, with each hour's share of the band's total."""
    weekday = F.weekday(utc_date("arrival_time")) + 1
    in_office_hours = col("weekday").between(*OFFICE_WEEKDAYS) & col(
        "arrival_hour"
    ).between(*OFFICE_HOURS)
    return (
        events_df.groupBy(
            "age_band",
            weekday.alias("weekday"),
            utc_hour("arrival_time").alias("arrival_hour"),
        )
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share_of_band",
            col("events") / F.sum("events").over(Window.partitionBy("age_band")),
        )
        .withColumn("office_hours", in_office_hours)
    )
