"""Forecast each trust's twelve-hour waits.

A trust has only two or three winters of history, too few to estimate its own seasonality. All trusts therefore
share one national curve, a linear trend plus a month-of-year effect. Only a level (a scale factor on that curve)
is fitted per trust, using exponential weights that favour recent months.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    try_divide,
    zeroifnull,
)

from triagelake.functions.dates import month_number
from triagelake.sources.scratch import materialise

MONTHS_PER_YEAR = 12

# Exponential decay factor for a trust's level: the weight of each month relative to the following month.
LEVEL_DECAY = 0.8


def forecast_long_waits(
    summary: DataFrame,
    first_month: date,
    horizon_months: int = 6,
    min_history_months: int = 12,
) -> DataFrame:
    """Return the forecast, historical mean baseline and actual per horizon month for each trust with enough history.

    Only rows dated before ``first_month`` are used for fitting. Later rows only populate ``actual``.
    """
    monthly_waits = materialise(
        summary.filter(isnotnull("report_date") & (col("wait_12h_plus") >= 0))
        .groupBy(
            "org_code",
            (month_number("report_date") - month_number(lit(first_month))).alias(
                "step"
            ),
        )
        .agg(F.max("wait_12h_plus").alias("waits"))
    )
    trust_window = Window.partitionBy("org_code")
    history = (
        monthly_waits.filter(col("step") < 0)
        .withColumns(
            {
                "months": count("*").over(trust_window),
                "baseline": avg("waits").over(trust_window),
                "weight": F.pow(
                    LEVEL_DECAY, F.max("step").over(trust_window) - col("step")
                ),
            }
        )
        .filter(col("months") >= min_history_months)
    )
    curve = materialise(_fit_national_curve(history))

    level = try_divide(
        F.sum(col("weight") * col("waits")), F.sum(col("weight") * col("curve"))
    )
    horizon = (
        _with_curve_value(history, curve)
        .groupBy("org_code")
        .agg(F.max("baseline").alias("baseline"), level.alias("level"))
        .withColumn("step", explode(lit(list(range(horizon_months)))))
    )
    return (
        _with_curve_value(horizon, curve)
        .join(monthly_waits.filter(col("step") >= 0), ["org_code", "step"], "left")
        .select(
            "org_code",
            add_months(lit(first_month.replace(day=1)), "step").alias("forecast_month"),
            "baseline",
            col("waits").alias("actual"),
            F.round(coalesce(col("level") * col("curve"), "baseline"), 3).alias(
                "forecast"
            ),
        )
    )


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", pmod("step", lit(MONTHS_PER_YEAR)))


def _fit_national_curve(history: DataFrame) -> DataFrame:
    """Fit an intercept per season and a least-squares slope shared by all seasons. Returns at most twelve rows.

    Each month's waits are normalised by the baselines of the trusts that reported it, so trusts that open,
    close or skip a month do not bias the curve.
    """
    monthly_index = history.groupBy("step").agg(
        try_divide(F.sum("waits"), F.sum("baseline")).alias("index")
    )
    season_stats = (
        _with_season(monthly_index.filter(isnotnull("index")))
        .groupBy("season")
        .agg(
            avg("step").alias("mean_step"),
            avg("index").alias("mean_index"),
            regr_sxy("index", "step").alias("sxy"),
            regr_sxx("index", "step").alias("sxx"),
        )
    )
    slope = zeroifnull(
        season_stats.agg(try_divide(F.sum("sxy"), F.sum("sxx"))).scalar()
    )
    return season_stats.withColumn("slope", slope).select(
        "season",
        "slope",
        (col("mean_index") - col("slope") * col("mean_step")).alias("intercept"),
    )


def _with_curve_value(df: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``curve``, the fitted value at each row's step, floored at 0. Defaults to 1 for unobserved seasons."""
    fitted_value = coalesce(col("intercept") + col("slope") * col("step"), lit(1.0))
    joined = _with_season(df).join(broadcast(curve), "season", "left")
    return joined.withColumn("curve", greatest(fitted_value, lit(0.0)))
