"""Bronze layer: the published files ingested as is, with source file and load time lineage columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from triagelake.functions.names import quoted
from triagelake.operators.cleaning import LOAD_TIME_COLUMN, SOURCE_FILE_COLUMN
from triagelake.operators.deliveries import (
    select_valid_lines,
    parse_summary_lines,
    select_rejected_lines,
)
from triagelake.operators.reshape import union_by_name
from triagelake.session import create_literal_df, run_concurrently
from triagelake.sources.csv_files import read_csv
from triagelake.sources.datasets import DATASETS, Dataset
from triagelake.sources.lakehouse import Lakehouse, Layer
from triagelake.sources.scratch import materialise

STACKED_TABLE = "monthly_files_stacked"
QUARANTINED_LINES_TABLE = "quarantined_summary_lines"
SCHEMA_MISMATCH_TABLE = "misfit_records"

_SCHEMA_MISMATCH_COLUMNS = dict.fromkeys(("dataset", "record", "stored_as"), "string")


def ingest_datasets(
    raw_folder: str,
    bronze: Layer,
    datasets: Sequence[Dataset] = DATASETS,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Overwrite each dataset's Bronze table from its CSV file, keeping headers, duplicates and footers.

    Types are inferred for columns that the registry does not declare. See `read_csv` for ``multiline``.

    Returns the records that do not match the schema, such as one with a text marker in a count column, each with
    the row stored for it. Mismatches are observed during the load, so only the affected files are read again.
    """
    corrupt_record = col("_misfit")
    file_col = col("_file")

    def ingest_dataset(dataset: Dataset) -> DataFrame | None:
        path = f"{raw_folder.rstrip('/')}/{dataset.file_name}"
        column_types = None if infer_types else dataset.column_types
        df = read_csv(
            bronze.spark,
            path,
            column_types,
            multiline,
            misfit_column="_misfit",
            file_column="_file",
        )
        observation = Observation()
        observed_df = df.observe(
            observation,
            collect_set(when(corrupt_record.isNotNull(), file_col)).alias("files"),
        )
        bronze.replace(
            dataset.name,
            with_lineage(
                observed_df.drop(corrupt_record, file_col), lit(dataset.file_name)
            ),
        )
        if not (affected_files := list(observation.get["files"])):
            return None
        stored_as = to_json(
            struct(*map(quoted, df.drop(corrupt_record, file_col).columns)),
            {"ignoreNullFields": "false"},
        )
        mismatches_df = df.filter(
            file_col.isin(affected_files) & corrupt_record.isNotNull()
        )
        return mismatches_df.select(lit(dataset.name), corrupt_record, stored_as).toDF(
            *_SCHEMA_MISMATCH_COLUMNS
        )

    mismatch_dfs = [
        df
        for df in run_concurrently(bronze.spark, ingest_dataset, datasets)
        if df is not None
    ]
    return (
        union_by_name(mismatch_dfs)
        if mismatch_dfs
        else create_literal_df(bronze.spark, [], _SCHEMA_MISMATCH_COLUMNS)
    )


def with_lineage(df: DataFrame, source_file: Column) -> DataFrame:
    """Add the source file and load time columns."""
    return df.withColumns(
        {SOURCE_FILE_COLUMN: source_file, LOAD_TIME_COLUMN: current_timestamp()}
    )


def read_bronze_datasets(bronze: Layer) -> dict[Dataset, DataFrame]:
    """Read the Bronze table of every dataset."""
    return {dataset: bronze.read(dataset.name) for dataset in DATASETS}


def ingest_deliveries(files_df: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Overwrite the stacked table with the valid lines of the delivered files, and quarantine the rejected lines."""
    lines_df = materialise(
        parse_summary_lines(files_df).withColumn(
            "line", when(isnotnull("reason"), col("line"))
        )
    )
    outputs = [
        (
            lakehouse.bronze,
            STACKED_TABLE,
            select_valid_lines(lines_df, "file_id", "line_no", "source_file"),
        ),
        (lakehouse.audit, QUARANTINED_LINES_TABLE, select_rejected_lines(lines_df)),
    ]
    stacked_df, _ = run_concurrently(
        lakehouse.spark, lambda output: Layer.replace(*output), outputs
    )
    return stacked_df
