"""Lossless CSV I/O that preserves leading and trailing whitespace, quotes, and empty strings versus nulls."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    regexp_replace,
    replace,
    trim,
    url_decode,
    xxhash64,
)

from triagelake.functions.cell_types import cell_type, column_type
from triagelake.functions.csv_text import ends_inside_quotes
from triagelake.functions.names import quoted, standardize_names
from triagelake.session import run_concurrently
from triagelake.sources import storage
from triagelake.sources.datasets import to_ddl_schema
from triagelake.sources.lakehouse import stream_files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader substitutes this value for unquoted empty fields, then converts it to null. With the default
# nullValue (an empty string), quoted empty fields would also become null.
_NULL_SENTINEL = "\x00null\x00"

# Maximum rows per compressed part file, since each must be read by a single task.
COMPRESSED_PART_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> bool:
    """Overwrite a CSV dataset, with a header in every part file. ``compression`` is a codec such as ``gzip``.

    Returns whether any field contains a line break, for use as the ``multiline`` argument of `read_csv`.
    """
    observation = Observation()
    text = concat_ws(
        "", *(quoted(name) for name, data_type in df.dtypes if data_type == "string")
    )
    observed_df = df.observe(
        observation,
        count_if(text.contains("\n") | text.contains("\r")).alias("multiline_rows"),
    )
    compression_options = (
        {"compression": compression, "maxRecordsPerFile": COMPRESSED_PART_ROWS}
        if compression
        else {}
    )
    observed_df.write.options(**_CSV_OPTIONS, **compression_options).csv(
        path, mode="overwrite"
    )
    return observation.get["multiline_rows"] > 0


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool | None = None,
    misfit_column: str | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory of part files, preserving header names. Mismatched headers raise an error.

    ``column_types`` maps standardised column names to types. Values that cannot be parsed as the declared type, such
    as a marker in a count column, become null. Undeclared columns take an extra pass to infer the narrowest type that
    fits all their values. Without ``column_types``, Spark infers the schema. ``misfit_column`` names a corrupt record
    column holding the raw text of records with an unparseable value or a field count that differs from the header.
    ``file_column`` names a column holding each row's source file path.

    Spark cannot split files across tasks in multiline mode, so it is used only for files with line breaks inside
    fields. Pass ``multiline`` to set the mode for all files and skip the detection scan.
    """
    multiline_files = (
        _find_files_with_unclosed_quotes(spark, path) if multiline is None else []
    )
    any_multiline = bool(multiline or multiline_files)
    headers = _csv_reader(spark, any_multiline).csv(path).columns
    if column_types is None:
        known_types = dict(
            _csv_reader(spark, any_multiline).csv(path, inferSchema=True).dtypes
        )
    else:
        name_pairs = zip(headers, standardize_names(headers))
        known_types = {
            header: column_types[name]
            for header, name in name_pairs
            if name in column_types
        }
    schema = to_ddl_schema(
        {
            name: known_types.get(name, "string")
            for name in [*headers, misfit_column]
            if name
        }
    )

    # Spark validates each part file's header on read, but cannot once it adds an index to blank or duplicate names.
    has_indexed_headers = any(
        header.endswith(str(index)) for index, header in enumerate(headers)
    )
    if has_indexed_headers:
        _require_consistent_headers(spark, path)

    file_path = col("_metadata.file_path")

    def read_files(
        file_filter: Column, use_multiline: bool, line_sep: str | None = None
    ) -> DataFrame:
        options = {
            "enforceSchema": has_indexed_headers,
            "columnNameOfCorruptRecord": misfit_column,
            "lineSep": line_sep,
        }
        df = (
            _csv_reader(spark, use_multiline)
            .csv(path, schema, **options)
            .filter(file_filter)
        )
        return df.withColumn(file_column, file_path) if file_column else df

    # Without an explicit lineSep, Spark normalises a file's line separator to LF even inside fields.
    files_by_line_sep = defaultdict(list)
    for file, line_sep in zip(
        multiline_files,
        run_concurrently(
            spark, partial(_detect_line_separator, spark), multiline_files
        ),
    ):
        files_by_line_sep[line_sep].append(file)
    multiline_dfs = (
        read_files(file_path.isin(files), True, line_sep)
        for line_sep, files in files_by_line_sep.items()
    )
    df = reduce(
        DataFrame.union,
        multiline_dfs,
        read_files(~file_path.isin(multiline_files), bool(multiline)),
    )
    return _cast_to_inferred_types(
        df, [header for header in headers if header not in known_types]
    )


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL, multiLine=multiline
    )


def _find_files_with_unclosed_quotes(spark: SparkSession, path: str) -> list[str]:
    """Return files with a line that ends inside quotes. Collects at most the paths Spark has already listed."""
    line = col("value")
    unclosed_lines_df = spark.read.text(path).filter(
        line.contains('"') & ends_inside_quotes(line)
    )
    return [
        file
        for (file,) in unclosed_lines_df.select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _detect_line_separator(spark: SparkSession, file: str) -> str | None:
    """Return the line separator after the file's header, or None if the header is too long to detect it."""
    header_match = re.match(
        rb'(?:[^"\r\n]|"[^"]*+")*+(\r\n|\r|\n)',
        storage.read_first_bytes(spark, unquote(file), 1024**2),
    )
    return header_match and header_match[1].decode()


def _require_consistent_headers(spark: SparkSession, path: str) -> None:
    def read_header(file: str) -> tuple[str, ...]:
        return tuple(
            _csv_reader(spark, False)
            .csv(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)))
            .columns
        )

    if (
        len(
            set(
                run_concurrently(spark, read_header, spark.read.text(path).inputFiles())
            )
            - {()}
        )
        > 1
    ):
        raise ValueError(
            f"the header of a part of {path} does not conform to that of the others"
        )


def _cast_to_inferred_types(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    if not headers:
        return df
    cell_types_df = df.select(
        *(
            cell_type(quoted(header)).alias(f"cell_{index}")
            for index, header in enumerate(headers)
        )
    )
    inferred_types = zip(
        headers, cell_types_df.agg(*map(column_type, cell_types_df.columns)).first()
    )
    return df.withColumns(
        {
            name: trim(quoted(name)).try_cast(data_type)
            for name, data_type in inferred_types
            if data_type != "string"
        }
    )


def stream_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw lines from CSV files arriving in a directory, with their file metadata and block offset."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return stream_files(spark, input_dir, "value string", "text", lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        file_name.alias("file_name"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
