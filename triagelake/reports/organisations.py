"""Organisation-level metrics across all periods, from the summary sheets of the merged eras."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    percentile,
    stddev_samp,
    try_divide,
)

from triagelake.functions.numbers import number
from triagelake.functions.text import has_words, normalised_label
from triagelake.operators.joins import null_safe_join
from triagelake.operators.metrics import aggregate_by_raw_label
from triagelake.sources.sheet_catalog import ORGANISATION_BREAKDOWN


def _filter_org_breakdown(breakdown_df: DataFrame) -> DataFrame:
    return breakdown_df.filter(col("breakdown_type") == ORGANISATION_BREAKDOWN)


def compute_lifetime_totals(breakdown_df: DataFrame) -> DataFrame:
    """Compute each metric's sum and mean per organisation code, with the organisation's name and period count."""
    org_breakdown_df = _filter_org_breakdown(breakdown_df).filter(has_words("metric"))
    metrics_df = (
        aggregate_by_raw_label(org_breakdown_df, "org_code")
        .groupBy("org_code", "metric")
        .agg(
            F.sum("total_value").alias("total_value"),
            F.sum("value_count").alias("value_count"),
        )
        .withColumn("avg_value", try_divide("total_value", "value_count"))
    )
    organisations_df = org_breakdown_df.groupBy("org_code").agg(
        F.max("org_name").alias("org_name"),
        count_distinct("report_date").alias("period_count"),
    )
    return null_safe_join(metrics_df, organisations_df, ["org_code"]).select(
        "org_code", "metric", "org_name", "total_value", "avg_value", "period_count"
    )


def compute_activity_consistency(
    breakdown_df: DataFrame, spike_factor: float = 1.5
) -> DataFrame:
    """Compute attendance variability per organisation. Missing or suppressed months are not treated as zero.

    The median is computed after aggregating by date, so each window partition has at most one row per date.
    """
    volumes_df = (
        _filter_org_breakdown(breakdown_df)
        .filter(isnotnull("org_code") & isnotnull("report_date"))
        .filter(normalised_label("metric") == "total_attendances")
        .groupBy("org_code", "report_date")
        .agg(F.sum(number(col("value"))).alias("volume"))
        .filter(isnotnull("volume"))
    )
    return (
        volumes_df.withColumn(
            "median", percentile("volume", 0.5).over(Window.partitionBy("org_code"))
        )
        .groupBy("org_code")
        .agg(
            count("*").alias("periods"),
            avg("volume").alias("avg_volume"),
            F.max("median").alias("median_volume"),
            F.max("volume").alias("max_volume"),
            stddev_samp("volume").alias("stddev_volume"),
            count_if(col("volume") > col("median") * spike_factor).alias(
                "spike_periods"
            ),
        )
    )
