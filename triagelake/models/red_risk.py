"""Logistic regression for the probability that a trust will be in the red band some months ahead."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    cos,
    exp,
    isnan,
    isnotnull,
    least,
    lit,
    month,
    signum,
    sin,
    when,
)

from triagelake.functions.measures import RED_THRESHOLD
from triagelake.reports.growth import over_month_range, build_trust_months
from triagelake.sources.scratch import materialise

# Margin and growth are clipped to this magnitude. Larger values add no signal, and clipping also bounds invalid ones.
FEATURE_LIMIT = 0.25

# Just enough regularisation to keep the coefficients finite when the classes are perfectly separable.
REGULARISATION = 1e-4


def predict_red_risk(
    providers_df: DataFrame,
    growth_df: DataFrame,
    first_month: date,
    months_ahead: int = 3,
) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for each trust and month with a share, from ``first_month`` on.

    ``red_later`` is null if the target month has no share yet. To avoid data leakage, the model is trained only
    on outcomes dated before ``first_month``, and the features use only trailing windows.
    """
    features = _build_features(months_ahead)
    red_later = (
        over_month_range(F.max("share"), months_ahead, months_ahead) < RED_THRESHOLD
    )
    examples_df = materialise(
        build_trust_months(growth_df, providers_df)
        .withColumns({"red_later": red_later, **features})
        .filter(isnotnull("share"))
        .select("org_code", "report_month", "red_later", *features)
    )
    is_outcome_known = isnotnull("red_later") & (
        add_months("report_month", months_ahead) < first_month
    )
    risk = _fit_risk_model(examples_df.filter(is_outcome_known), list(features))
    return examples_df.filter(col("report_month") >= first_month).select(
        "org_code", "report_month", "red_later", F.round(risk, 4).alias("risk")
    )


def _fit_risk_model(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its scoring expression. Without training data, predict the current red status."""
    if training_df.isEmpty():
        return (col("margin") < 0).cast("double")
    labelled_df = training_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("red_later").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION).fit(labelled_df)
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _clip_feature(value: Column) -> Column:
    return when(
        value.isNotNull() & ~isnan(value),
        signum(value) * least(F.abs(value), lit(FEATURE_LIMIT)),
    )


def _build_features(months_ahead: int) -> dict[str, Column]:
    """Build features for current and rolling margin over the red threshold, admission growth and target seasonality."""
    margin = _clip_feature(col("share") - RED_THRESHOLD)
    season_angle = (month("report_month") + months_ahead) * (2 * math.pi / 12)
    features = {
        "margin": margin,
        "margin_quarter": over_month_range(avg(margin), -2, 0),
        "margin_year": over_month_range(avg(margin), -11, 0),
        "growth_quarter": over_month_range(avg(_clip_feature(col("growth"))), -2, 0),
        "season_sine": sin(season_angle),
        "season_cosine": cos(season_angle),
    }
    return {name: coalesce(value, lit(0.0)) for name, value in features.items()}
