"""National and regional metrics from the cleaned monthly summary.

Shares are computed as ratios of sums, never means of shares, so trusts are weighted by size.
Region windows run on monthly totals, so each partition has one row per month regardless of the number of trusts.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    isnotnull,
    month,
    try_divide,
    when,
    year,
)

from triagelake.functions.dates import month_number, month_start
from triagelake.functions.measures import (
    FOUR_HOUR_TARGET,
    gap_to_target,
    percentage,
    share_within_4h,
    total,
)
from triagelake.operators.reshape import numeric_columns
from triagelake.reports.trusts import is_monthly, with_period_change
from triagelake.sources.datasets import ATTENDANCE_COUNTS, TRUST_PERIOD_COLUMNS


def _total_attendances() -> Column:
    return reduce(add, map(total, ATTENDANCE_COUNTS))


def monthly_trend(summary_df: DataFrame) -> DataFrame:
    """Sum every numeric column per report date, ordered by date."""
    sum_exprs = [F.sum(column).alias(column) for column in numeric_columns(summary_df)]
    return summary_df.groupBy("report_date").agg(*sum_exprs).orderBy("report_date")


def yearly_trend(summary_df: DataFrame, year_start_month: int = 1) -> DataFrame:
    """Aggregate by year. With ``year_start_month=4``, years begin in April and are labelled by their start year."""
    report_year = year(add_months("report_date", 1 - year_start_month))
    return summary_df.groupBy(report_year.alias("report_year")).agg(
        count_distinct("report_date").alias("periods"),
        _total_attendances().alias("total_attendances"),
        *(
            total(column).alias(column)
            for column in ("over_4h", "wait_12h_plus", "emergency_admissions_via_ae")
        ),
        percentage(total("over_4h"), _total_attendances()).alias("pct_over4hrs"),
    )


def unpivot_counts(summary_df: DataFrame) -> DataFrame:
    """Unpivot the count columns into the long format used by the detailed reports."""
    return summary_df.unpivot(
        list(TRUST_PERIOD_COLUMNS), numeric_columns(summary_df), "metric", "value"
    )


def compute_headline_kpis(summary_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Return the five headline KPIs in one row. ``returns_df`` is the output of `trusts.deduplicate_returns`."""
    volumes_df = summary_df.agg(
        _total_attendances().alias("total_attendances"),
        percentage(total("over_4h"), _total_attendances()).alias("pct_over_4h"),
        total("wait_12h_plus").alias("waits_over_12h"),
    )
    trust_kpis_df = with_period_change(returns_df).agg(
        count_distinct("org_code").alias("trusts_tracked"),
        avg(when(is_monthly(), col("pct_change"))).alias("avg_improvement"),
    )
    kpis = (
        "total_attendances",
        "trusts_tracked",
        "pct_over_4h",
        "avg_improvement",
        "waits_over_12h",
    )
    return volumes_df.unionByName(trust_kpis_df, allowMissingColumns=True).agg(
        *(F.max(kpi).alias(kpi) for kpi in kpis)
    )


def trend_against_target(
    summary_df: DataFrame,
    start_date: date,
    end_date: date,
    target: float = FOUR_HOUR_TARGET,
) -> DataFrame:
    """Compute four-hour performance and twelve-hour waits per report date in an inclusive date range."""
    share = share_within_4h(_total_attendances(), total("over_4h"))
    return (
        summary_df.filter(col("report_date").between(start_date, end_date))
        .groupBy("report_date")
        .agg(
            _total_attendances().alias("attendances"),
            total("wait_12h_plus").alias("waits_over_12h"),
            share.alias("pct_within_4h"),
            gap_to_target(share, target).alias("gap_to_target"),
            (share >= target).alias("target_met"),
        )
    )


def seasonal_profile(summary_df: DataFrame) -> DataFrame:
    """Compute each region's performance by month of the year, alongside its overall performance."""
    monthly_df = (
        summary_df.filter(isnotnull("report_date"))
        .groupBy("region", month("report_date").alias("month_of_year"))
        .agg(
            _total_attendances().alias("attendances"),
            total("over_4h").alias("over_4h"),
            total("wait_12h_plus").alias("waits_12h"),
        )
    )
    region_window = Window.partitionBy("region")
    overall_share = share_within_4h(
        F.sum("attendances").over(region_window), F.sum("over_4h").over(region_window)
    )
    return monthly_df.select(
        "region",
        "month_of_year",
        "attendances",
        share_within_4h(col("attendances"), col("over_4h")).alias("pct_within_4h"),
        try_divide(col("waits_12h") * 1000.0, "attendances").alias(
            "waits_12h_per_1000"
        ),
        overall_share.alias("region_pct_within_4h"),
    )


def long_waits_year_over_year(summary_df: DataFrame) -> DataFrame:
    """Sum twelve-hour waits per region and month, with their share of four-hour breaches and year-over-year growth."""
    prior_year_window = (
        Window.partitionBy("region")
        .orderBy(month_number("report_month"))
        .rangeBetween(-12, -12)
    )
    return (
        summary_df.filter(isnotnull("report_date"))
        .groupBy("region", month_start("report_date").alias("report_month"))
        .agg(
            total("wait_12h_plus").alias("waits_12h"), total("over_4h").alias("over_4h")
        )
        .withColumn("severity", try_divide("waits_12h", "over_4h"))
        .withColumn("waits_year_before", F.max("waits_12h").over(prior_year_window))
        .withColumn(
            "growth",
            try_divide(
                col("waits_12h") - col("waits_year_before"), "waits_year_before"
            ),
        )
    )
