"""Emergency admission growth, a leading indicator of pressure on a trust's emergency department."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from triagelake.functions.dates import month_number, month_start
from triagelake.operators.joins import join_summary
from triagelake.operators.reshape import union_by_name
from triagelake.reports.trusts import is_monthly

# Smaller differences are treated as floating-point error in the average.
_GROWTH_TOLERANCE = 1e-9


def drop_region_subtotals(growth_df: DataFrame) -> DataFrame:
    """Drop the regional subtotal rows published alongside the trust rows."""
    return growth_df.filter(~col("is_region_row").eqNullSafe(True)).drop(
        "is_region_row"
    )


def _region_averages(trusts_df: DataFrame) -> DataFrame:
    return trusts_df.groupBy("region").agg(avg("ytd_growth").alias("region_avg_growth"))


def benchmark_against_region(growth_df: DataFrame) -> DataFrame:
    """Join each trust row to its region's unweighted mean growth across all periods."""
    trusts_df = drop_region_subtotals(growth_df)
    return join_summary(trusts_df, _region_averages(trusts_df), ["region"])


def find_above_average_growth(growth_df: DataFrame) -> DataFrame:
    """Return trusts whose latest growth value exceeds their region's average."""
    trusts_df = drop_region_subtotals(growth_df)
    latest_df = (
        trusts_df.filter(
            isnotnull("org_code") & isnotnull("report_date") & isnotnull("ytd_growth")
        )
        .groupBy("org_code")
        .agg(F.max(struct("report_date", "ytd_growth", "region")).alias("latest"))
        .select("org_code", "latest.report_date", "latest.region", "latest.ytd_growth")
    )
    return (
        join_summary(latest_df, _region_averages(trusts_df), ["region"])
        .withColumn("excess_growth", col("ytd_growth") - col("region_avg_growth"))
        .filter(col("excess_growth") > _GROWTH_TOLERANCE)
    )


def build_trust_months(growth_df: DataFrame, providers_df: DataFrame) -> DataFrame:
    """Return the maximum ``growth`` and ``share`` per trust and calendar month; either may be null."""
    keys = ["org_code", "report_date"]
    metrics_df = union_by_name(
        [
            drop_region_subtotals(growth_df).select(*keys, "ytd_growth"),
            providers_df.filter(is_monthly()).select(*keys, "pct_within_4h"),
        ]
    )
    return (
        metrics_df.filter(isnotnull("org_code") & isnotnull("report_date"))
        .groupBy("org_code", month_start("report_date").alias("report_month"))
        .agg(F.max("ytd_growth").alias("growth"), F.max("pct_within_4h").alias("share"))
    )


def over_month_range(agg_expr: Column, start: int, end: int) -> Column:
    """Aggregate a trust's `build_trust_months` rows from ``start`` to ``end`` months relative to the current row."""
    return agg_expr.over(
        Window.partitionBy("org_code")
        .orderBy(month_number("report_month"))
        .rangeBetween(start, end)
    )


def compute_lagged_correlations(
    growth_df: DataFrame, providers_df: DataFrame, max_lag_months: int = 6
) -> DataFrame:
    """Compute the Pearson correlation of trust growth with the four-hour share 0 to ``max_lag_months`` months later.

    Returns one row per lag, including lags with no paired values. All lags are computed in one pass without a join.
    """
    lead_shares = array(
        *(
            over_month_range(F.max("share"), lag, lag)
            for lag in range(max_lag_months + 1)
        )
    )
    pairs_df = (
        build_trust_months(growth_df, providers_df)
        .select("growth", lead_shares.alias("shares"))
        .select("growth", posexplode("shares").alias("lag_months", "share"))
        .filter(isnotnull("growth") & isnotnull("share"))
    )
    all_lags_df = growth_df.sparkSession.range(0, max_lag_months + 1, numPartitions=1)
    both_vary = (F.min("growth") < F.max("growth")) & (F.min("share") < F.max("share"))
    correlation = try_divide(
        covar_pop("growth", "share"), stddev_pop("growth") * stddev_pop("share")
    )
    return (
        union_by_name(
            [pairs_df, all_lags_df.select(col("id").cast("int").alias("lag_months"))]
        )
        .groupBy("lag_months")
        .agg(
            count("share").alias("pairs"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
