"""Monthly update entry point: from newly published workbooks to the detailed report's summary tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from triagelake.functions.names import standardize_names
from triagelake.operators.cleaning import standardise_columns
from triagelake.operators.workbooks import ORGANISATION_CELLS, unpivot_sheets
from triagelake.plans.bronze import with_lineage
from triagelake.plans.gold import build_summary_tables
from triagelake.plans.silver import write_silver_table
from triagelake.sources.datasets import ACTIVITY
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.sheet_catalog import PUBLISHED_SHEETS, Sheet
from triagelake.sources.tables import StoredSilver

DETAILED_SUMMARIES = ("ecds_demographic_summary", "ecds_org_summary")


def deliver_workbooks(
    tabs_df: DataFrame,
    sheet_rows_df: DataFrame,
    lakehouse: Lakehouse,
    sheets: Sequence[Sheet] = PUBLISHED_SHEETS,
) -> None:
    """Append the unpivoted workbooks to the Bronze activity table, and rebuild its Silver table and two summaries.

    Bronze keeps every load and Silver deduplicates identical rows, so it is safe to reload the same workbooks or
    rerun a job that failed partway.
    """
    bronze, table = lakehouse.bronze, ACTIVITY.name
    org_columns = (ACTIVITY.region_column, ACTIVITY.name_column, ACTIVITY.code_column)
    cells_df = unpivot_sheets(tabs_df, sheet_rows_df, "file_name").withColumnsRenamed(
        dict(zip(ORGANISATION_CELLS, org_columns))
    )
    incoming_df = with_lineage(
        cells_df.select(*ACTIVITY.column_types, "file_name"), col("file_name")
    ).drop("file_name")

    existing_df = bronze.read(table)
    bronze.append(
        table, _align_to_schema(existing_df, standardise_columns(incoming_df))
    )
    write_silver_table(
        bronze.register(table, existing_df.schema), ACTIVITY, lakehouse.silver
    )
    build_summary_tables(
        StoredSilver(lakehouse.silver, sheets), lakehouse.gold, DETAILED_SUMMARIES
    )


def _align_to_schema(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Rename and cast columns to match the target's raw schema, filling missing columns with null."""
    columns = (
        col(name) if name in df.columns else lit(None)
        for name in standardize_names(target_df.columns)
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, target_df.schema)
        )
    )
