"""Helpers to union DataFrames, select columns by type and control output file layout."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including decimals."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def rebalance_by_partition(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits partitions too large for one task."""
    return df.hint("rebalance", partition_col) if partition_col else df


def cluster_within_partitions(df: DataFrame, cluster_col: str | None) -> DataFrame:
    """Cluster equal values within each file, without a shuffle, so that filters on the column can skip whole pages.

    Rows are sorted by hash because value order does not matter and Spark sorts hashes much faster than strings.
    """
    return df.sortWithinPartitions(F.hash(cluster_col)) if cluster_col else df
