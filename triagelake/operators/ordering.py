"""Exact ranks, quantiles and nearest values within groups too large for one task.

A window sorts a whole group in one task. These operators instead aggregate equal values first, then split
the value range into narrow buckets (``_band``). One window orders the distinct values within each bucket,
and another runs across the group with one row per bucket. Buckets are a deterministic function of the
value, so no sampling is needed and task retries produce the same result.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    log1p,
    rint,
    row_number,
    signum,
    struct,
    when,
    zeroifnull,
)

from triagelake.operators.joins import join_summary, null_safe_join

# Bucket width is about 0.001 near zero, and about 0.1% of the value at larger magnitudes.
_BUCKETS_PER_LOG_UNIT = 1024


def _band(value_col: str) -> Column:
    return signum(value_col) * rint(
        log1p(F.abs(col(value_col).cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows of a total order, numbered by ``position``. Each task emits at most ``n`` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row of rank statistics per group and distinct value, with nulls sorted last.

    ``rows_before`` counts preceding rows, ``rows_equal`` counts rows with the value, ``rows_in_group`` is the total.
    """
    sort_order = desc_nulls_last if descending else asc_nulls_last
    counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows_equal"))
        .withColumn("_band", _band(value_col))
    )
    buckets_df = (
        counts_df.groupBy(*group_cols, "_band")
        .agg(F.sum("rows_equal").alias("_in_band"))
        .select(
            *group_cols,
            "_band",
            F.sum("_in_band")
            .over(_preceding_rows_window(group_cols, sort_order("_band")))
            .alias("_in_earlier_bands"),
            F.sum("_in_band")
            .over(Window.partitionBy(*group_cols))
            .alias("rows_in_group"),
        )
    )
    offset_in_bucket = F.sum("rows_equal").over(
        _preceding_rows_window([*group_cols, "_band"], sort_order(value_col))
    )
    joined_df = null_safe_join(
        counts_df.withColumn("_earlier_in_band", offset_in_bucket),
        buckets_df,
        [*group_cols, "_band"],
    )
    rows_before = zeroifnull("_in_earlier_bands") + zeroifnull("_earlier_in_band")
    return joined_df.select(
        *group_cols,
        value_col,
        rows_before.alias("rows_before"),
        "rows_equal",
        "rows_in_group",
    )


def with_descending_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add SQL's ``RANK()``: the highest value is 1, ties share a rank and leave a gap, nulls come last."""
    ranks_df = rank_distinct_values(df, group_cols, value_col, descending=True).select(
        *group_cols, value_col, (col("rows_before") + 1).cast("int").alias(rank_col)
    )
    return join_summary(df, ranks_df, [*group_cols, value_col])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and one column per quantile q: the value at position ``ceil(q * n)`` of n values."""
    ranks_df = rank_distinct_values(
        df.filter(isnotnull(value_col)), group_cols, value_col
    )
    cumulative_count = col("rows_before") + col("rows_equal")

    def get_quantile(quantile: float) -> Column:
        # Use Decimal because in floating point 0.07 * 100 is just above 7, which would select the next value.
        return F.min(
            when(
                cumulative_count >= col("rows_in_group") * Decimal(str(quantile)),
                col(value_col),
            )
        )

    return ranks_df.groupBy(*group_cols).agg(
        *(get_quantile(quantile).alias(name) for name, quantile in quantiles.items())
    )


def join_nearest(
    df: DataFrame,
    candidates_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to the candidate in its group with the nearest value, without a cross join.

    ``output_col`` is a struct of the candidate's value and its other columns, which are used in order as
    tie-breakers. It is null if there is no candidate. Null keys and values never match.
    """
    keys = [*group_cols, value_col]
    tiebreak_cols = [column for column in candidates_df.columns if column not in keys]
    candidate_structs_df = candidates_df.select(
        *keys, struct(value_col, *tiebreak_cols).alias("_here")
    )
    points_df = (
        candidate_structs_df.unionByName(df.select(*keys), allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("_here").alias("_here"))
    )

    def build_sort_key(candidate_col: str) -> Column:
        candidate = col(candidate_col)
        distance = F.abs(candidate[value_col] - col(value_col)).alias("distance")
        sort_key = struct(
            distance,
            *(candidate[name].alias(name) for name in tiebreak_cols),
            candidate.alias("candidate"),
        )
        return when(candidate.isNotNull(), sort_key)

    nearest = least(
        build_sort_key("_here"), build_sort_key("_below"), build_sort_key("_above")
    )["candidate"]
    return null_safe_join(
        df,
        _with_neighbours(points_df, group_cols, value_col).select(
            *keys, nearest.alias(output_col)
        ),
        keys,
    )


def _with_neighbours(
    points_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``_below`` and ``_above``: the closest non-null ``_here`` on either side of each point."""
    points_df = points_df.withColumn("_band", _band(value_col))
    bucket_keys = [*group_cols, "_band"]
    buckets_df = (
        points_df.groupBy(*bucket_keys)
        .agg(F.min("_here").alias("_lowest"), F.max("_here").alias("_highest"))
        .select(
            *bucket_keys,
            F.max("_highest")
            .over(_preceding_rows_window(group_cols, asc("_band")))
            .alias("_below_band"),
            F.min("_lowest")
            .over(_preceding_rows_window(group_cols, desc("_band")))
            .alias("_above_band"),
        )
    )
    within_bucket_df = points_df.withColumns(
        {
            "_below": F.max("_here").over(
                _preceding_rows_window(bucket_keys, asc(value_col))
            ),
            "_above": F.min("_here").over(
                _preceding_rows_window(bucket_keys, desc(value_col))
            ),
        }
    )
    return null_safe_join(within_bucket_df, buckets_df, bucket_keys).withColumns(
        {
            "_below": coalesce("_below", "_below_band"),
            "_above": coalesce("_above", "_above_band"),
        }
    )
