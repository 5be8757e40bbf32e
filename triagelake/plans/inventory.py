"""Table statistics computed from storage, so that jobs report what was actually written."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    posexplode,
)

from triagelake.functions.measures import total
from triagelake.functions.names import quoted
from triagelake.operators.cleaning import LOAD_TIME_COLUMN, SOURCE_FILE_COLUMN
from triagelake.operators.reshape import union_by_name
from triagelake.session import create_literal_df
from triagelake.sources import storage
from triagelake.sources.datasets import DATASETS, Dataset
from triagelake.sources.lakehouse import Layer


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table (0 if empty), scanning all tables in one stage."""
    spark = next(iter(tables.values())).sparkSession
    names_df = create_literal_df(
        spark, [(name,) for name in tables], {"table_name": "string"}
    )
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), lit(True).alias("mark"))
        for name, df in tables.items()
    )
    return (
        union_by_name([names_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(count("mark").alias("row_count"))
    )


def layer_row_counts(layer: Layer, tables: Iterable[str]) -> DataFrame:
    """Return `row_counts` for tables read by catalog name, with a leading ``layer`` column."""
    return row_counts({table: layer.table(table) for table in tables}).select(
        lit(layer.name).alias("layer"), "*"
    )


def table_sizes(layer: Layer, tables: Iterable[str]) -> DataFrame:
    """Return each table's row, column and file counts and its size in bytes."""

    def measure_table(table: str) -> DataFrame:
        df = layer.table(table)
        size = storage.folder_size(layer.spark, layer.folder(table))
        return row_counts({table: df}).withColumns(
            {
                "column_count": lit(len(df.columns)),
                "file_count": lit(size.files).cast("bigint"),
                "size_bytes": lit(size.bytes).cast("bigint"),
            }
        )

    return union_by_name(map(measure_table, tables))


def list_columns(layer: Layer, tables: Iterable[str]) -> DataFrame:
    """Return one row per column in each table's catalog schema, with the table's row count."""

    def describe_table(table: str) -> DataFrame:
        names, types = zip(*layer.table(table).dtypes)
        columns = arrays_zip(
            lit(list(names)).alias("column_name"), lit(list(types)).alias("data_type")
        )
        return layer_row_counts(layer, [table]).withColumn("columns", columns)

    return (
        union_by_name(map(describe_table, tables))
        .select("*", posexplode("columns"))
        .select(
            "layer",
            "table_name",
            (col("pos") + 1).alias("position"),
            "col.*",
            "row_count",
        )
    )


def profile_bronze_tables(
    bronze: Layer, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count the rows, columns, nulls and characters of each Bronze table to detect changes in ingestion."""

    def profile_dataset(dataset: Dataset) -> DataFrame:
        bronze_df = bronze.table(dataset.name)
        source_dtypes = bronze_df.drop(SOURCE_FILE_COLUMN, LOAD_TIME_COLUMN).dtypes
        null_counts = (count_if(isnull(quoted(column))) for column, _ in source_dtypes)
        char_counts = (
            total(length(quoted(column)))
            for column, data_type in source_dtypes
            if data_type == "string"
        )
        return bronze_df.agg(
            lit(dataset.name).alias("dataset"),
            coalesce(F.max(SOURCE_FILE_COLUMN), lit(dataset.file_name)).alias(
                "source_file"
            ),
            count("*").alias("row_count"),
            lit(len(bronze_df.columns)).alias("column_count"),
            reduce(add, null_counts, lit(0).cast("bigint")).alias("null_cells"),
            reduce(add, char_counts, lit(0).cast("bigint")).alias("text_chars"),
        )

    return union_by_name(map(profile_dataset, datasets))
