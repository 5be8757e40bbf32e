"""Parsing of delivered monthly CSV files, handling schema drift in column order, spelling and count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from triagelake.functions import csv_text
from triagelake.functions.cell_types import cell_type, column_type
from triagelake.functions.evaluation import prevent_inlining
from triagelake.functions.names import standardize_name, deduplicate_name_array
from triagelake.functions.numbers import integer
from triagelake.functions.text import is_footer_code, normalised_label
from triagelake.operators.cleaning import parse_report_date
from triagelake.operators.joins import join_summary
from triagelake.sources.datasets import MONTHLY_SUMMARY, SUMMARY_COUNTS
from triagelake.sources.scratch import materialise

LINES_PER_BLOCK = 1000


def _with_headers(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("header_line", csv_text.header_line("content"))
        .withColumn("headers", csv_text.cells(col("header_line")))
        .withColumn("width", array_size("headers"))
    )


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add the headers and ``positions``: the 1-based header index of each summary column, or 0 if missing."""
    summary_columns = lit(list(MONTHLY_SUMMARY.column_types))
    return (
        _with_headers(files)
        .withColumn("names", prevent_inlining(transform("headers", normalised_label)))
        .withColumn(
            "positions",
            transform(
                summary_columns, lambda name: array_position("names", name).cast("int")
            ),
        )
    )


def _parse_data_lines(
    files_with_headers_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Split whole files into numbered lines and parse them with `_with_cells`.

    File sizes vary widely, so lines are repartitioned in blocks before parsing. Each block includes its
    file's metadata, which avoids a join that a large file would skew.
    """
    metadata_cols = ["file_id", *passthrough_cols, "width"]
    block_starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    line_no = col("block_no") * LINES_PER_BLOCK + col("offset") + 1
    return _with_cells(
        files_with_headers_df.select(
            *metadata_cols, csv_text.lines("content").alias("lines")
        )
        .select(*metadata_cols, posexplode(blocks).alias("block_no", "block"))
        .repartition("file_id", "block_no")
        .select(*metadata_cols, "block_no", posexplode("block").alias("offset", "line"))
        .select(*metadata_cols, line_no.alias("line_no"), "line")
    )


def _with_cells(numbered_lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into ``cells``, with a rejection ``reason`` if it is invalid."""
    reason = (
        when(isnull("width"), "broken_header")
        .when(isnull("cells"), "broken_quoting")
        .when(size("cells") != col("width"), "wrong_cell_count")
    )
    return (
        numbered_lines_df.filter((col("line_no") > 1) & (col("line") != ""))
        .withColumn("cells", prevent_inlining(csv_text.cells(col("line"))))
        .withColumn("reason", reason)
    )


def parse_summary_lines(files: DataFrame) -> DataFrame:
    """Parse each file into the twelve-column monthly summary schema, matching columns by normalised header.

    Returns one row per line, with ``file_id``, ``line_no``, ``source_file``, ``delivered_at`` and the raw
    ``line``. A malformed line has a rejection ``reason`` and null values. Empty lines, repeated
    headers and footers are skipped.
    """
    return _parse_summary_rows(
        _parse_data_lines(
            _with_column_positions(files),
            "file_name",
            "delivered_at",
            "header_line",
            "positions",
        )
    )


def parse_summary_blocks(lines: DataFrame) -> DataFrame:
    """Parse files of any size like `parse_summary_lines`, given the lines of their blocks in read order.

    Lines within a block get consecutive ids, so one row per block is enough to convert ids to line numbers
    and propagate the header. No task processes more than one block of a file.
    """
    block_keys = ["file_id", "block"]
    file_window = Window.partitionBy("file_id").orderBy("block")
    indexed_df = materialise(lines.withColumn("line_id", monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        (F.sum(count("*")).over(file_window) - F.max("line_id")).alias("id_to_number"),
        first(min_by("line", "line_id")).over(file_window).alias("content"),
    )
    layouts_df = _with_column_positions(blocks_df).select(
        *block_keys, "id_to_number", "header_line", "width", "positions"
    )
    numbered_df = join_summary(indexed_df, layouts_df, block_keys).withColumn(
        "line_no", col("line_id") + col("id_to_number")
    )
    return _parse_summary_rows(_with_cells(numbered_df))


def _parse_summary_rows(lines: DataFrame) -> DataFrame:
    def get_cell_text(index: int) -> Column:
        cell = get("cells", col("positions")[index] - 1)
        return when(isnull("reason") & (cell != ""), cell)

    text_cols = (
        get_cell_text(index).alias(column)
        for index, column in enumerate(MONTHLY_SUMMARY.column_types)
    )
    return parse_report_date(
        lines.filter(col("line") != col("header_line"))
        .select(
            "file_id",
            "line_no",
            col("file_name").alias("source_file"),
            "delivered_at",
            "line",
            "reason",
            *text_cols
        )
        .filter(~is_footer_code("org_code"))
        .withColumns(
            {count_col: integer(col(count_col)) for count_col in SUMMARY_COUNTS}
        )
    )


def select_valid_lines(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the valid lines, with the given lineage columns followed by the twelve summary columns."""
    return parsed_df.filter(isnull("reason")).select(
        *lineage_cols, *MONTHLY_SUMMARY.column_types
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines, with their source file, line number and rejection reason."""
    return parsed_df.filter(isnotnull("reason")).select(
        "file_id", "source_file", "line_no", "reason", "line"
    )


def map_header_names(files: DataFrame) -> DataFrame:
    """Map each file's raw headers to column names. An empty or malformed header line produces no rows."""
    names = deduplicate_name_array(
        transform("headers", lambda header, index: standardize_name(header, index + 1))
    )
    headers_df = _with_headers(files).select(
        "file_id", col("headers").alias("raw_header"), names.alias("column_name")
    )
    return headers_df.select(
        "file_id", posexplode(arrays_zip("raw_header", "column_name"))
    ).select("file_id", (col("pos") + 1).alias("position"), "col.*")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells of each column in each file.

    A column falls back to string if it contains any marker or malformed date, or has no values.
    """
    cell_types_df = (
        _parse_data_lines(_with_headers(files))
        .filter(isnull("reason"))
        .select("file_id", posexplode("cells").alias("index", "cell"))
        .select("file_id", "index", cell_type("cell").alias("cell_type"))
    )
    headers_df = _with_headers(files).select(
        "file_id", posexplode("headers").alias("index", "raw_header")
    )
    inferred_types_df = cell_types_df.groupBy("file_id", "index").agg(
        count("cell_type").alias("filled_cells"),
        column_type("cell_type").alias("inferred_type"),
    )
    return headers_df.join(inferred_types_df, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("position"),
        "raw_header",
        zeroifnull("filled_cells").alias("filled_cells"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
    )
