"""Tests that skew-resistant operators match naive reference implementations."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc_nulls_last, lit, md5, nullif, rank, when

from tests.support import assert_rows, get_physical_plan, to_records, shuffling_at_most
from triagelake.operators.components import connected_components
from triagelake.operators.joins import join_summary
from triagelake.operators.metrics import pivot_metrics
from triagelake.operators.ordering import (
    exact_quantiles,
    with_descending_rank,
    join_nearest,
)
from triagelake.session import session_settings


def generate_skewed_rows(row_count: int) -> list[tuple]:
    """Generate rows skewed towards one hot key, with ties, near ties, nulls and extreme values."""
    rng = random.Random(3)
    edge_values = [None, 0.0, -0.0, 1e-300, -1e300, math.inf, -math.inf]
    values = [
        rng.choice(
            [
                rng.choice(edge_values),
                round(rng.random(), 1),
                rng.uniform(0.7, 0.702),
                rng.gauss(0, 1e4),
            ]
        )
        for _ in range(row_count)
    ]
    return [
        (rng.choice(["hot", "hot", "hot", "", None]), value) for value in values
    ] + [("single", 1.0)]


def test_descending_rank_matches_window_rank(frame):
    df = frame(
        generate_skewed_rows(600) + [("hot", math.nan)] * 2,
        "group string, value double",
    )
    group_window = Window.partitionBy("group").orderBy(desc_nulls_last("value"))
    expected = to_records(df.withColumn("rank", rank().over(group_window)))
    assert_rows(with_descending_rank(df, ["group"], "value", "rank"), expected)


def test_exact_quantiles_match_nearest_rank_method(frame):
    rows = generate_skewed_rows(600)
    quantiles = {"q1": 0.25, "q3": 0.75, "highest": 1.0}
    expected = []
    for group_key in {group for group, _ in rows}:
        values = sorted(
            value for group, value in rows if group == group_key and value is not None
        )
        expected.append(
            (
                group_key,
                *(
                    values[math.ceil(quantile * len(values)) - 1]
                    for quantile in quantiles.values()
                ),
            )
        )
    assert_rows(
        exact_quantiles(
            frame(rows, "group string, value double"), ["group"], "value", quantiles
        ),
        expected,
    )


def test_join_nearest_matches_brute_force(frame):
    rng = random.Random(4)

    def generate_rows(prefix: str, groups: list) -> list[tuple]:
        sizes = (
            rng.choice([rng.randrange(40), 10**6 + rng.randrange(3000)])
            for _ in range(150)
        )
        return [
            (rng.choice(groups), size, f"{prefix}{i:03}")
            for i, size in enumerate(sizes)
        ]

    rows = generate_rows("r", ["a", "b", "lonely", None])
    candidates = generate_rows("c", ["a", "a", "b", None])

    def find_nearest(group: str | None, size: int) -> str | None:
        distances = [
            (abs(size - peer_size), code)
            for peer_group, peer_size, code in candidates
            if group and peer_group == group
        ]
        return min(distances)[1] if distances else None

    schema = "group string, size bigint, code string"
    joined_df = join_nearest(
        frame(rows, schema), frame(candidates, schema), ["group"], "size", "peer"
    )
    expected = [(code, find_nearest(group, size)) for group, size, code in rows]
    assert_rows(joined_df.select("code", col("peer.code").alias("peer")), expected)


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    nodes = random.Random(5).sample(range(1000), 200)
    path = nodes[:64]
    star = nodes[64:190]
    cycle = nodes[190:199]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [*edges[:20], (nodes[-1], nodes[-1]), (nodes[-1], None)]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows(connected_components(frame(edges, "one int, other int")), expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin(skew=true)")]
)
def test_join_summary_chooses_broadcast_or_skew_join_by_size(spark, limit, join):
    df = spark.range(0, 30_000, numPartitions=6).withColumn(
        "key", when(col("id") % 2 == 1, col("id") % 64)
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = join_summary(
            df, df.groupBy("key").count(), ["key"], max_broadcast_bytes=limit
        )
        actual = to_records(joined_df)
    assert join in get_physical_plan(joined_df)
    assert len(actual) == 30_000
    assert {count for _, key, count in actual if key is None} == {15_000}


CELLS_SCHEMA = "kind string, org string, metric string, value string"


def test_pivot_creates_one_column_per_metric_in_each_table(frame):
    cells = [
        ("age", "A", "Aged: 0-4", "9"),
        ("age", "A", "aged (0–4)", "10"),
        ("age", "A", "AGED 0 4", None),
        ("age", None, "Org", "*"),
        ("age", "unlabelled", "%", "1"),
        ("age", "unlabelled", None, "1"),
        ("sex", "A", "Male", "3"),
    ]
    tables = pivot_metrics(
        frame(cells, CELLS_SCHEMA), "kind", ["age", "sex", "absent"], ["org"]
    )
    assert [table.columns for table in tables.values()] == [
        ["org", "aged_0_4", "org_1"],
        ["org", "male"],
        ["org"],
    ]
    assert_rows(
        tables["age"], [("A", "9", None), (None, None, "*"), ("unlabelled", None, None)]
    )
    assert_rows(tables["sex"], [("A", "3")])
    assert_rows(tables["absent"], [])


def test_pivot_raises_when_metrics_exceed_max_values(spark, frame):
    cells_df = frame([("age", "A", f"metric {i}", "1") for i in range(4)], CELLS_SCHEMA)
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="more than 3"
    ):
        pivot_metrics(cells_df, "kind", ["age"], ["org"])


def test_inner_join_with_large_summary_prefilters_before_shuffle(spark, frame):
    df = spark.range(50_000).select(
        nullif("id", lit(0)).alias("key"), md5(col("id").cast("string"))
    )
    summary_keys = {None, *range(1, 50_000, 100)}
    with shuffling_at_most(spark, 200_000):
        summary_df = frame([(key,) for key in summary_keys], "key bigint")
        joined_df = join_summary(
            df, summary_df, ["key"], "inner", max_broadcast_bytes=10
        )
        assert_rows(
            joined_df, [row for row in to_records(df) if row[0] in summary_keys]
        )


def test_large_summary_join_handles_mismatched_key_types(spark, frame):
    joined_df = join_summary(
        spark.range(100),
        frame([(7,), (200,)], "id int"),
        ["id"],
        "inner",
        max_broadcast_bytes=10,
    )
    assert_rows(joined_df, [(7,)])
