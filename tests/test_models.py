"""Tests that evaluate models on held-out data. Time series and shifts with known ground truth are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.support import assert_matches_sql, assert_rows, to_records, run_sql, utc
from triagelake.models import alert_thresholds, forecast, peer_groups, red_risk
from triagelake.queries import models, models_sql
from triagelake.sources.datasets import GROWTH_RATES, PROVIDERS
from triagelake.sources.tables import SourceTables

JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)
MIX_COLUMNS = {"org_code": "string"} | dict.fromkeys(
    peer_groups.SHARE_COLUMNS, "double"
)


def test_winter_forecast_outperforms_mean_baseline(spark, odd_tables):
    result_df = models.winter_wait_forecast(spark, odd_tables)
    assert_matches_sql(
        result_df.drop("forecast"), models_sql.WINTER_BASELINES_AND_ACTUALS, odd_tables
    )
    baseline, actual, predicted = np.array(
        to_records(result_df.select("baseline", "actual", "forecast")), float
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.nansum(abs(predicted - actual)) <= 0.7 * np.nansum(abs(baseline - actual))


def test_forecast_captures_seasonality_and_trend_without_leakage(frame):
    def get_true_waits(size: int, month_offset: int) -> int:
        return size * (
            100 + 2 * month_offset + (60 if month_offset % 12 in (2, 3) else 0)
        )

    def get_month_start(month_offset: int) -> date:
        year, month_index = divmod(
            OCTOBER.year * 12 + OCTOBER.month - 1 + month_offset, 12
        )
        return date(year, month_index + 1, 1)

    sizes = {"small": 1, "large": 50, "never": 0}
    rows = [
        (code, get_month_start(offset), get_true_waits(size, offset))
        for code, size in sizes.items()
        for offset in range(-24, 0)
    ]
    rows += [("too new", get_month_start(offset), 5) for offset in range(-11, 0)]
    rows += [
        ("small", get_month_start(-1), -1),
        ("small", None, 10**6),
        ("small", get_month_start(2), 10**6),
    ]
    summary_df = frame(rows, "org_code string, report_date date, wait_12h_plus bigint")
    assert_rows(
        forecast.forecast_long_waits(summary_df, OCTOBER).select(
            "org_code", "forecast_month", "forecast"
        ),
        [
            (code, get_month_start(offset), float(get_true_waits(size, offset)))
            for code, size in sizes.items()
            for offset in range(6)
        ],
    )


def test_red_risk_outperforms_base_rate_without_leakage(spark, odd_tables):
    examples = to_records(run_sql(models_sql.RED_THREE_MONTHS_LATER, odd_tables))
    result = models.red_band_risks(spark, odd_tables).toArrow()
    assert_rows(
        result.drop(["risk"]), [example for example in examples if example[1] >= JULY]
    )

    base_rate = np.mean(
        [label for _, month, label in examples if month < date(2025, 4, 1)]
    )
    labels, risks = np.array(to_records(result.select(["red_later", "risk"])), float).T
    assert ((0 <= risks) & (risks <= 1)).all()
    assert np.mean((risks - labels) ** 2) <= 0.5 * np.mean((base_rate - labels) ** 2)

    tables = SourceTables(spark, odd_tables)
    is_before_cutoff = col("report_date") < date(2025, 8, 1)
    inputs_as_of_july = (
        tables.cleaned(dataset).filter(is_before_cutoff)
        for dataset in (PROVIDERS, GROWTH_RATES)
    )
    risks_as_of_july = dict(
        to_records(
            red_risk.predict_red_risk(*inputs_as_of_july, JULY).select(
                "org_code", "risk"
            )
        )
    )
    assert all(
        risks_as_of_july[code] == risk
        for code, month, _, risk in to_records(result)
        if month == JULY
    )


@pytest.mark.parametrize("first_month", [7, 1], ids=["no examples", "one class"])
def test_red_risk_handles_empty_or_single_class_training_data(frame, first_month):
    rows = [
        ("Monthly", date(2025, month, 1), "A", 0.5) for month in range(first_month, 8)
    ]
    providers_df = frame(
        rows,
        "period_type string, report_date date, org_code string, pct_within_4h double",
    )
    growth_df = frame(
        [],
        "report_date date, org_code string, is_region_row boolean, ytd_growth double",
    )
    assert_rows(
        red_risk.predict_red_risk(providers_df, growth_df, JULY),
        [("A", JULY, None, 1.0)],
    )


def test_peer_groups_have_low_within_cluster_variance(spark, sample_tables):
    result_df = models.age_mix_peer_groups(spark, sample_tables)
    assert_matches_sql(result_df.drop("peer_group"), models_sql.AGE_MIX, sample_tables)
    shares_by_group = defaultdict(list)
    for _, *shares, group in sorted(to_records(result_df)):
        shares_by_group[group].append(shares)

    def sum_squared_deviations(points: list) -> float:
        return ((points - np.mean(points, axis=0)) ** 2).sum()

    assert list(shares_by_group) == [1, 2, 3, 4]
    assert sum(
        map(sum_squared_deviations, shares_by_group.values())
    ) <= 0.3 * sum_squared_deviations(np.concatenate(list(shares_by_group.values())))


def test_peer_groups_are_independent_of_row_order_on_uniform_data(frame):
    shares = np.random.default_rng(10).dirichlet(np.ones(4), 60).tolist()
    rows = [(f"{i:02}", *mix) for i, mix in enumerate(shares)]
    expected = to_records(
        peer_groups.assign_peer_groups(frame(rows, MIX_COLUMNS), attempts=1)
    )
    assert_rows(
        peer_groups.assign_peer_groups(
            frame(rows[::-1], MIX_COLUMNS).repartition(3), attempts=1
        ),
        expected,
    )


@pytest.mark.parametrize("groups", ["", "1", "1121", "123412344321"])
def test_identical_age_mixes_share_peer_group_on_small_inputs(frame, groups):
    rows = [
        (f"{i:02}", *np.eye(4)[-int(group)].tolist(), int(group))
        for i, group in enumerate(groups)
    ]
    age_mix_df = frame([row[:-1] for row in rows], MIX_COLUMNS)
    assert_rows(peer_groups.assign_peer_groups(age_mix_df), rows)


def test_thresholds_limit_false_alarms_and_detect_rate_increases(frame):
    rng = random.Random(9)
    start = utc("2026-07-01 00:00")
    trusts = [
        (f"T{i}", rng.choice([5, 40, 300]), rng.uniform(0.02, 0.07)) for i in range(150)
    ]

    def generate_shifts(shift_indices: range, rate_multiplier: float = 1):
        rows = []
        for code, size, rate in trusts:
            for shift_index in shift_indices:
                left_before_count = rng.binomialvariate(
                    size, rate * rate_multiplier * (1.5 if shift_index % 3 == 2 else 1)
                )
                rows.append(
                    (
                        code,
                        start + timedelta(hours=8 * shift_index),
                        size,
                        left_before_count,
                    )
                )
        return frame(
            rows,
            "org_code string, shift_start timestamp, events bigint, left_before bigint",
        )

    thresholds_df = alert_thresholds.fit_thresholds(generate_shifts(range(42)))

    def get_alert_share_by_size(holdout_df) -> dict:
        alerts_df = alert_thresholds.flag_alerts(holdout_df, thresholds_df)
        return dict(
            to_records(
                alerts_df.groupBy("events").agg(avg(col("is_alert").cast("int")))
            )
        )

    assert (
        max(get_alert_share_by_size(generate_shifts(range(42, 102))).values())
        <= 1.5 * alert_thresholds.FALSE_ALARM_RATE
    )
    recall_by_size = get_alert_share_by_size(
        generate_shifts(range(42, 48), rate_multiplier=4)
    )
    assert recall_by_size[300] >= 0.99 and recall_by_size[40] >= 0.5


def test_thresholds_and_alerts_cover_all_shifts(spark, odd_tables):
    thresholds = models.left_before_thresholds(spark, odd_tables).toArrow()
    assert_rows(
        thresholds.select(range(5)),
        to_records(run_sql(models_sql.LEAVERS_BY_TIME_OF_DAY, odd_tables)),
    )
    assert all(
        0 < usual_rate < alert_rate
        for usual_rate, alert_rate in to_records(
            thresholds.select(["usual_rate", "alert_rate"])
        )
    )

    alerts = models.left_before_alerts(spark, odd_tables).toArrow()
    assert_rows(
        alerts.select(range(4)),
        to_records(run_sql(models_sql.SHIFTS_OF_LAST_DAY, odd_tables)),
    )
    assert alerts["is_alert"].to_pylist().count(True) <= 0.05 * len(alerts)
