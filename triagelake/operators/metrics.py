"""Operators for long-format tables with a string ``value`` and a ``metric`` label that drifts between releases.

Normalising a label costs more than reading its row, and labels have low cardinality. Rows are therefore
aggregated by raw label wherever possible, and only the aggregated rows are normalised.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from triagelake.functions.evaluation import prevent_inlining
from triagelake.functions.names import deduplicate_names
from triagelake.functions.numbers import is_withheld, number
from triagelake.functions.text import normalised_label
from triagelake.sources.scratch import materialise


def normalise_metrics(df: DataFrame) -> DataFrame:
    """Normalise ``metric`` labels so that spelling variants share one name."""
    return df.withColumn("metric", prevent_inlining(normalised_label("metric")))


def aggregate_by_raw_label(cells_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and raw label, then normalise ``metric``. The caller must sum the resulting subtotals.

    ``cells`` is the group's row count, ``value_count`` and ``total_value`` are the count and sum of its numeric
    values, and ``suppressed_cells`` counts its privacy suppression markers.
    """
    value = col("value")
    return normalise_metrics(
        cells_df.groupBy(*keys, "metric").agg(
            count("*").alias("cells"),
            count_if(is_withheld(value)).alias("suppressed_cells"),
            count(number(value)).alias("value_count"),
            F.sum(number(value)).alias("total_value"),
        )
    )


def pivot_metrics(
    cells_df: DataFrame, group_col: str, groups: Collection[str], keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Pivot each of the ``groups`` in ``group_col`` to a wide table: one row per key, one string column per metric.

    All tables share one pass to discover their metrics and one shuffle to pivot them. If a cell has several
    values the maximum is kept, so the result is independent of row order. A metric whose name collides with a
    key column gets a numeric suffix. ``keys`` should be ordered from least to most specific.
    """
    metrics = _collect_metric_names(cells_df, group_col, groups)
    pivoted_df = _pivot_to_slots(cells_df, group_col, keys, metrics)
    if len(groups) > 1:
        pivoted_df = materialise(pivoted_df)

    def build_wide_table(group: str) -> DataFrame:
        columns = deduplicate_names([*keys, *metrics[group]])
        slot_cols = (f"_slot_{slot}" for slot in range(len(metrics[group])))
        return (
            pivoted_df.filter(col(group_col) == group)
            .select(*keys, *slot_cols)
            .toDF(*columns)
        )

    return {group: build_wide_table(group) for group in groups}


def _collect_metric_names(
    cells_df: DataFrame, group_col: str, groups: Collection[str]
) -> dict[str, list[str]]:
    """Collect each group's sorted, non-empty metric names. Like ``pivot``, raise above ``spark.sql.pivotMaxValues``."""
    max_values = int(cells_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    raw_labels_df = cells_df.select(group_col, "metric").distinct()
    metric_rows = (
        normalise_metrics(raw_labels_df)
        .filter(col("metric") != "")
        .distinct()
        .take(max_values + 1)
    )
    if len(metric_rows) > max_values:
        raise ValueError(
            f"more than {max_values} metrics would become columns; see spark.sql.pivotMaxValues"
        )
    return {
        group: sorted(
            metric for metric_group, metric in metric_rows if metric_group == group
        )
        for group in groups
    }


def _pivot_to_slots(
    cells_df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    metrics: Mapping[str, list[str]],
) -> DataFrame:
    """Pivot to one row per group and key, where slot n holds the value of that group's n-th metric."""
    metrics_map = map_from_arrays(
        lit(list(metrics)), lit(list(metrics.values())).cast("array<array<string>>")
    )
    indexed_df = cells_df.withColumn(
        "_slot",
        array_position(metrics_map[col(group_col)], normalised_label("metric")) - 1,
    )
    agg_exprs = (
        F.max(when(col("_slot") == slot, col("value"))).alias(f"_slot_{slot}")
        for slot in range(max(1, *map(len, metrics.values())))
    )
    # Spark uses a sort aggregate for max over strings, which is twice as fast with a high-cardinality key first.
    return indexed_df.groupBy(*reversed(keys), group_col).agg(*agg_exprs)
