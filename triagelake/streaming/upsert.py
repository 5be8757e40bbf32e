"""Streaming upserts into file-based tables, rewriting only the partitions affected by each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from triagelake.operators.joins import null_safe_join
from triagelake.operators.reshape import rebalance_by_partition
from triagelake.session import create_literal_df
from triagelake.sources import storage
from triagelake.sources.lakehouse import Layer

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def make_upsert_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that inserts incoming rows, replacing all existing rows with matching keys."""
    return lambda existing_df, changes_df: null_safe_join(
        existing_df, changes_df.select(*keys), keys, "left_anti"
    ).unionByName(changes_df)


def upsert(
    changes_df: DataFrame,
    batch_id: int,
    layer: Layer,
    table: str,
    merge_fn: MergeFunction,
    date_column: str | None = None,
) -> None:
    """Merge a batch into a table that is optionally partitioned by ``date_column``.

    Overwriting files is not atomic, so the merged partitions are first staged in the stream's checkpoint directory.
    A batch replayed after a crash publishes the staged copy instead of merging into a table that
    may be partially overwritten.
    """
    # Adaptive query execution splits skewed keys and dates, but is disabled in the streaming session. To use the
    # layer's session instead, every plan starts from the existing rows, or an empty DataFrame if there are none.
    if layer.holds(table):
        if date_column:
            layer.require_partitioned(table)
        merged_df = _stage_merged_partitions(
            changes_df, batch_id, layer, table, merge_fn, date_column
        )
    else:
        merged_df = create_literal_df(
            layer.spark, [], dict(changes_df.dtypes)
        ).unionByName(changes_df)
    if merged_df is not None:
        overwrite_day_partitions(merged_df, layer, table, date_column)


def overwrite_day_partitions(
    df: DataFrame, layer: Layer, table: str, date_column: str | None
) -> None:
    """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
    writer = rebalance_by_partition(df, date_column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(layer.folder(table), layer.table_format, "overwrite", date_column)


def _stage_merged_partitions(
    changes_df: DataFrame,
    batch_id: int,
    layer: Layer,
    table: str,
    merge_fn: MergeFunction,
    date_column: str | None,
) -> DataFrame | None:
    """Merge and stage the affected partitions once per batch. Return the staged rows, or None if there are none."""
    spark = layer.spark
    staging_path = f"{layer.checkpoint_folder(table)}/pending"
    batch_path = f"{staging_path}/batch_id={batch_id}"
    reader = spark.read.schema(changes_df.schema).format(layer.table_format)

    if not (
        storage.exists(spark, batch_path)
        and storage.exists(spark, f"{staging_path}/_SUCCESS")
    ):
        changes_df.persist()
        try:
            existing_df = filter_affected_partitions(
                reader.load(layer.folder(table)), changes_df, date_column
            )
            merged_df = merge_fn(existing_df, changes_df).withColumn(
                "batch_id", lit(batch_id)
            )
            writer = merged_df.write.option("partitionOverwriteMode", "static")
            writer.save(staging_path, layer.table_format, "overwrite", "batch_id")
        finally:
            changes_df.unpersist()
    return reader.load(batch_path) if storage.exists(spark, batch_path) else None


def filter_affected_partitions(
    existing_df: DataFrame, changes_df: DataFrame, date_column: str | None
) -> DataFrame:
    """Filter existing rows to the changed dates. Dates are few enough to collect, and literals enable partition pruning."""
    if date_column is None:
        return existing_df
    affected_dates = [
        date for (date,) in changes_df.select(date_column).distinct().collect()
    ]
    return existing_df.filter(col(date_column).isin(affected_dates))
