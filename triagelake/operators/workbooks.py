"""Parsing of workbook sheets with two header rows: group labels spanning several columns, and a label per column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from triagelake.functions.names import standardize_name, deduplicate_name_array
from triagelake.functions.text import is_blank
from triagelake.operators.joins import join_summary

# The leading cells of every row, which precede the metric values.
ORGANISATION_CELLS = ("org_region", "org_name", "org_code")


def _flat_headers() -> Column:
    """Prefix each column label with its forward-filled group label. Unlabelled columns get null."""

    def flatten_header(child_label: Column, index: Column) -> Column:
        preceding_labels = F.filter(
            F.slice("group_labels", 1, index + 1), lambda label: ~is_blank(label)
        )
        group_label = try_element_at(preceding_labels, lit(-1))
        return when(
            ~is_blank(child_label), concat_ws(" ", trim(group_label), trim(child_label))
        )

    return transform("child_labels", flatten_header)


def flatten_headers(sheets_df: DataFrame) -> DataFrame:
    """Return one row per labelled column of each sheet, with its flattened header and a unique column name."""
    indexed_headers = transform(
        _flat_headers(),
        lambda header, index: struct(
            (index + 1).alias("position"), header.alias("header")
        ),
    )
    labelled_headers = F.filter(
        indexed_headers, lambda column: column["header"].isNotNull()
    )
    column_names = transform(
        "labelled",
        lambda column: standardize_name(column["header"], column["position"]),
    )
    return (
        sheets_df.select("sheet_id", labelled_headers.alias("labelled"))
        .withColumn("column_name", deduplicate_name_array(column_names))
        .select("sheet_id", inline(arrays_zip("labelled", "column_name")))
        .select("sheet_id", "labelled.position", "labelled.header", "column_name")
    )


def unpivot_sheets(
    sheets_df: DataFrame, rows_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Unpivot sheets of any layout to one row per non-null cell in a labelled column.

    Rows without an organisation code, such as notes and repeated headers, are dropped. Headers
    are flattened once per sheet and joined to the rows before those are exploded into cells.
    ``passthrough_cols`` are additional columns of ``sheets_df`` to include in the output.
    """
    code_index = ORGANISATION_CELLS.index("org_code")
    org_code = get("cells", code_index)
    layouts_df = sheets_df.select(
        "sheet_id",
        "sheet",
        "period_label",
        "report_date",
        get("child_labels", code_index).alias("code_label"),
        _flat_headers().alias("headers"),
        *passthrough_cols,
    )
    metric = get("headers", col("index"))
    return (
        join_summary(
            rows_df.filter(~is_blank(org_code)), layouts_df, ["sheet_id"], "inner"
        )
        .filter(~org_code.eqNullSafe(col("code_label")))
        .withColumns(
            {name: get("cells", index) for index, name in enumerate(ORGANISATION_CELLS)}
        )
        .select("*", posexplode("cells").alias("index", "value"))
        .filter(
            (col("index") >= len(ORGANISATION_CELLS))
            & metric.isNotNull()
            & isnotnull("value")
        )
        .select(
            "sheet_id",
            "row_no",
            (col("index") + 1).alias("position"),
            "sheet",
            *ORGANISATION_CELLS,
            "period_label",
            "report_date",
            metric.alias("metric"),
            "value",
            *passthrough_cols,
        )
    )
