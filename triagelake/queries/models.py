"""Model queries. Forecasts and risk predictions start within the published date range to allow backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from triagelake.models import alert_thresholds, forecast, peer_groups, red_risk, trend
from triagelake.sources.datasets import (
    FIRST_PUBLISHED_DAY,
    GROWTH_RATES,
    MONTHLY_SUMMARY,
    PROVIDERS,
)
from triagelake.sources.tables import Source, cleaned_tables


def trust_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend to each trust's monthly four-hour performance."""
    return trend.fit_trends(
        cleaned_tables(spark, source).dated(PROVIDERS), FIRST_PUBLISHED_DAY
    )


def winter_wait_forecast(
    spark: SparkSession, source: Source, first_month: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each trust's twelve-hour waits for the six months starting at ``first_month``."""
    summary_df = cleaned_tables(spark, source).dated(MONTHLY_SUMMARY)
    return forecast.forecast_long_waits(summary_df, first_month)


def red_band_risks(
    spark: SparkSession, source: Source, first_month: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict each trust's risk of a red rating three months ahead, for months with a known outcome."""
    tables = cleaned_tables(spark, source)
    providers_df, growth_df = (
        tables.dated(dataset) for dataset in (PROVIDERS, GROWTH_RATES)
    )
    return red_risk.predict_red_risk(providers_df, growth_df, first_month).filter(
        isnotnull("red_later")
    )


def age_mix_peer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster organisations into four peer groups by age mix for like-for-like comparison."""
    return peer_groups.assign_peer_groups(
        peer_groups.compute_age_mix(
            cleaned_tables(spark, source).breakdown_rows(["age"])
        )
    )


def left_before_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Fit alert thresholds for the left-before-treatment rate per trust and time of day."""
    return alert_thresholds.fit_thresholds(
        alert_thresholds.count_events_by_shift(cleaned_tables(spark, source).events())
    )


def left_before_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate shifts from the latest ingestion date onwards against thresholds fitted on earlier days."""
    return alert_thresholds.flag_last_day_alerts(
        alert_thresholds.count_events_by_shift(cleaned_tables(spark, source).events())
    )
