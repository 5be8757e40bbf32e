"""Test helpers for building small tables, querying Parquet with DuckDB, and comparing rows in any order."""

import csv
import math
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triagelake.sources.datasets import DATASETS, to_ddl_schema
from triagelake.sources.lakehouse import stream_files


def arrow_table(rows: list, schema: str | Mapping[str, str]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl_schema(schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


class FileStreamSource:
    """A streaming source directory that tests add Parquet files to between runs."""

    def __init__(
        self, spark: SparkSession, folder: Path, columns: Mapping[str, str]
    ) -> None:
        folder.mkdir()
        self.folder, self.columns = folder, columns
        self.stream = stream_files(spark, str(folder), to_ddl_schema(columns))

    def deliver(self, rows: list | pa.Table) -> None:
        table = rows if isinstance(rows, pa.Table) else arrow_table(rows, self.columns)
        temp_file = self.folder / ".unfinished"
        pq.write_table(table, temp_file)
        temp_file.rename(self.folder / f"{uuid.uuid4().hex}.parquet")


def write_published_files(source_dir: str, output_dir: Path) -> str:
    """Write the six statistics tables as CSV files with headers like ``Org_Code``, without using Spark."""
    for dataset in DATASETS:
        table = pq.read_table(f"{source_dir}/{dataset.name}.parquet")
        with open(
            output_dir / dataset.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            writer.writerows([map(str.title, table.column_names), *to_records(table)])
    return str(output_dir)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timestamps in UTC."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*map(_column_values, columns)))


def assert_rows(actual: pa.Table | DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual_counts = Counter(to_records(actual))
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(extra) == len(
        missing
    ), f"surplus {extra[len(missing) :][:5]}, missing {missing[len(extra) :][:5]}"


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    expected = run_sql(sql, tables_dir)
    assert (
        result_df.columns == expected.column_names
    ), f"found {result_df.columns}, expected {expected.column_names}"
    assert_rows(result_df, to_records(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffling_at_most(spark: SparkSession, most_bytes: float) -> Iterator[None]:
    """Assert that the new shuffle files left by the ``with`` block total at most ``most_bytes``."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    yield
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
    assert (
        shuffle_bytes <= most_bytes
    ), f"{shuffle_bytes} bytes were shuffled, at most {most_bytes} should be"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return [
            value and value.replace(tzinfo=UTC)
            for value in column.cast(pa.timestamp("us")).to_pylist()
        ]
    return column.to_pylist()


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        round(value, 9) + 0.0 if isinstance(value, float) else None for value in row
    ]
    return repr(non_floats), repr(rounded_floats)
