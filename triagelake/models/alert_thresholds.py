"""Alert thresholds for the number of patients who leave before treatment (leavers) in one shift.

A single global threshold would constantly flag small units, where one leaver is a large share, and would miss
anomalies at large ones. Thresholds are therefore fitted per trust and shift of the day:

* the trust's baseline rate is shrunk towards the pooled rate of all trusts for that shift, with more shrinkage
  when it has few events or between-trust variance is low (empirical Bayes, by the method of moments);
* a shift's leaver count is modelled as beta-binomial around that rate. The upper quantile is approximated from
  the mean, variance and skewness (Cornish-Fisher), so the cost does not depend on shift size.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
)

from triagelake.functions.dates import utc_date, utc_hour
from triagelake.operators.events import left_before_treatment, shift_start
from triagelake.sources.scratch import materialise

FALSE_ALARM_RATE = 0.01

# Bounds on the between-trust share of variance, which keep the prior's weight positive and finite.
_LEAST_HETEROGENEITY = 1e-4
_MOST_HETEROGENEITY = 0.5


def count_events_by_shift(events: DataFrame) -> DataFrame:
    """Count events and leavers per trust and shift. Expects deduplicated events."""
    return (
        events.filter(isnotnull("org_code"))
        .groupBy("org_code", shift_start().alias("shift_start"))
        .agg(
            count("*").alias("events"),
            count_if(left_before_treatment()).alias("left_before"),
            F.max("ingested_at").alias("last_capture"),
        )
    )


def fit_thresholds(
    shifts: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Fit the baseline rate and the alert threshold for an average-sized shift, per trust and UTC shift start hour.

    An ``alert_rate`` above 1 means that an average-sized shift is too small to trigger an alert.
    """
    observed = materialise(
        shifts.groupBy("org_code", utc_hour("shift_start").alias("shift_hour")).agg(
            count("*").alias("shifts"),
            F.sum("events").alias("events"),
            F.sum("left_before").alias("left_before"),
        )
    )
    posterior_weight = col("events") + col("prior_events")
    posterior_rate = (
        col("left_before") + col("prior_events") * col("pooled_rate")
    ) / posterior_weight
    return (
        observed.join(broadcast(_estimate_priors(observed)), "shift_hour")
        .select(
            *observed.columns,
            F.round(posterior_rate, 9).alias("usual_rate"),
            F.round(posterior_weight, 3).alias("evidence"),
            ceil(col("events") / col("shifts")).alias("typical_events"),
        )
        .withColumn(
            "alert_leavers",
            _alert_count_threshold(col("typical_events"), false_alarm_rate),
        )
        .withColumn("alert_rate", col("alert_leavers") / col("typical_events"))
    )


def flag_alerts(
    shifts: DataFrame, thresholds: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Flag shifts that reach the threshold for their size. ``is_alert`` is null if the trust and hour have none."""
    join_keys = ["org_code", "shift_hour"]
    return (
        shifts.withColumn("shift_hour", utc_hour("shift_start"))
        .join(
            thresholds.select(*join_keys, "usual_rate", "evidence"), join_keys, "left"
        )
        .select(
            *shifts.columns,
            "usual_rate",
            _alert_count_threshold(col("events"), false_alarm_rate).alias(
                "alert_leavers"
            ),
        )
        .withColumn("is_alert", col("left_before") >= col("alert_leavers"))
    )


def flag_last_day_alerts(
    shifts: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Run `flag_alerts` on shifts on or after the latest ingestion date, with thresholds fitted on earlier days."""
    materialised = materialise(shifts)
    is_current = (
        utc_date("shift_start")
        >= materialised.agg(utc_date(F.max("last_capture"))).scalar()
    )
    thresholds = fit_thresholds(materialised.filter(~is_current), false_alarm_rate)
    return flag_alerts(
        materialised.filter(is_current).drop("last_capture"),
        thresholds,
        false_alarm_rate,
    )


def _estimate_priors(observed: DataFrame) -> DataFrame:
    """Estimate the pooled rate and its prior weight in events. Returns three rows, one per shift of the day."""
    events = col("events").cast("double")
    leavers = col("left_before").cast("double")
    total_events = F.sum(events)
    degrees_of_freedom = count("*") - 1
    # A pseudocount of 0.5 keeps the rate away from 0 and 1, where any deviation would have zero probability.
    pooled_rate = (F.sum(leavers) + 0.5) / (total_events + 1)
    between_sum_squares = (
        F.sum(leavers * leavers / events) - F.sum(leavers) ** 2 / total_events
    )
    heterogeneity = try_divide(
        between_sum_squares / (pooled_rate * (1 - pooled_rate)) - degrees_of_freedom,
        total_events - F.sum(events * events) / total_events - degrees_of_freedom,
    )
    clamped = least(
        greatest(heterogeneity, lit(_LEAST_HETEROGENEITY)), lit(_MOST_HETEROGENEITY)
    )
    return observed.groupBy("shift_hour").agg(
        pooled_rate.alias("pooled_rate"), (1 / clamped - 1).alias("prior_events")
    )


def _alert_count_threshold(n_events: Column, false_alarm_rate: float) -> Column:
    """Approximate the minimum leaver count that a normal shift of this size reaches at most at ``false_alarm_rate``."""
    z = NormalDist().inv_cdf(1 - false_alarm_rate)
    rate = col("usual_rate")
    posterior_weight = col("evidence")
    variance = (
        n_events
        * rate
        * (1 - rate)
        * (posterior_weight + n_events)
        / (posterior_weight + 1)
    )
    skew_times_stddev = (
        (1 - 2 * rate) * (posterior_weight + 2 * n_events) / (posterior_weight + 2)
    )
    quantile = (
        n_events * rate + z * sqrt(variance) + (z * z - 1) / 6 * skew_times_stddev
    )
    return ceil(quantile + 0.5)
