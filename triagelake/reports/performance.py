"""Distributions of waiting times and outcome shares across organisations, from the cleaned performance table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    percentile_approx,
    when,
)

from triagelake.functions.numbers import number
from triagelake.operators.joins import join_summary
from triagelake.operators.metrics import normalise_metrics
from triagelake.operators.ordering import exact_quantiles
from triagelake.sources.scratch import materialise

# Prevents floating-point error from flagging a value on a Tukey fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def _normalise_cells(performance_df: DataFrame) -> DataFrame:
    """Normalise metric names, drop rows with an empty one, and set suppressed or unparseable values to null."""
    return (
        normalise_metrics(performance_df)
        .filter(col("metric") != "")
        .withColumn("value", number(col("value")))
    )


def compute_spread(performance_df: DataFrame) -> DataFrame:
    """Compute the mean, minimum, maximum and count of organisations with a numeric value per metric and date."""
    return (
        _normalise_cells(performance_df)
        .groupBy("metric", "report_date")
        .agg(
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_distinct(when(isnotnull("value"), col("org_code"))).alias(
                "org_count"
            ),
        )
    )


def find_outliers(performance_df: DataFrame, fence_factor: float = 1.5) -> DataFrame:
    """Return values outside Tukey's fences, using exact quartiles per metric and month."""
    keys = ["metric", "report_date"]
    dated_df = _normalise_cells(performance_df).filter(isnotnull("report_date"))
    values_df = materialise(dated_df.select(*keys, "org_code", "org_name", "value"))
    quartiles_df = exact_quantiles(values_df, keys, "value", {"q1": 0.25, "q3": 0.75})
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * fence_factor
    side = when(value - (q3 + margin) > _FENCE_TOLERANCE, "high").when(
        (q1 - margin) - value > _FENCE_TOLERANCE, "low"
    )
    return (
        join_summary(values_df, quartiles_df, keys)
        .withColumn("side", side)
        .filter(isnotnull("side"))
    )


def estimate_quantiles(performance_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 per metric, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        _normalise_cells(performance_df)
        .groupBy("metric")
        .agg(
            count("value").alias("value_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
        .filter(col("value_count") > 0)
    )
