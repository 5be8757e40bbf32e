"""Long-term linear trend per trust, to distinguish sustained recovery from month-to-month noise."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from triagelake.functions.dates import month_number
from triagelake.reports.trusts import is_monthly, deduplicate_returns


def fit_trends(providers_df: DataFrame, origin: date, min_months: int = 6) -> DataFrame:
    """Fit a least-squares regression of each trust's monthly share on calendar months since ``origin``."""
    points_df = (
        deduplicate_returns(providers_df.filter(is_monthly()))
        .filter(isnotnull("pct_within_4h"))
        .select(
            "org_code",
            (month_number("report_date") - month_number(lit(origin))).alias("x"),
            col("pct_within_4h").alias("y"),
        )
    )
    slope = regr_slope("y", "x")
    sum_squared_residuals = greatest(
        regr_syy("y", "x") - slope * regr_sxy("y", "x"), lit(0.0)
    )
    return (
        # Rows per trust are bounded by the date range, and the distinct count reuses this shuffle.
        points_df.repartition("org_code")
        .groupBy("org_code")
        .agg(
            count_distinct("x").alias("months"),
            count("*").alias("points"),
            F.round(slope, 12).alias("slope"),
            F.round(regr_intercept("y", "x"), 12).alias("intercept"),
            F.round(sqrt(sum_squared_residuals / count("*")), 6).alias("rmse"),
        )
        .filter(col("months") >= min_months)
        .drop("months")
    )
