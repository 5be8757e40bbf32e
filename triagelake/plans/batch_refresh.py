"""Batch pipeline entry point: from the six published CSV files to the dashboard's summary tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Row

from triagelake.plans.bronze import (
    SCHEMA_MISMATCH_TABLE,
    ingest_datasets,
    read_bronze_datasets,
)
from triagelake.plans.gold import (
    SUMMARY_TABLES,
    build_summary_tables,
    clear_summary_tables,
)
from triagelake.plans.inventory import layer_row_counts
from triagelake.plans.run_log import run_stages
from triagelake.plans.silver import (
    clean_datasets,
    require_checks_passed,
    run_quality_gate,
)
from triagelake.session import create_literal_df
from triagelake.sources.datasets import DATASETS
from triagelake.sources.lakehouse import Lakehouse, Layer
from triagelake.sources.sheet_catalog import PUBLISHED_SHEETS, Sheet
from triagelake.sources.tables import StoredSilver

JOB_NAME = "batch_refresh"

_DATASET_TABLES = tuple(dataset.name for dataset in DATASETS)


def refresh_batch(
    raw_folder: str,
    lakehouse: Lakehouse,
    sheets: Sequence[Sheet] = PUBLISHED_SHEETS,
    resume: bool = False,
    max_failing_percent: float | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Refresh Bronze, Silver and Gold, each from the previous stage's stored output, and return table row counts.

    A failure raises `StageFailed`; Gold is left unchanged if an earlier stage fails. ``resume`` continues
    from the last successful stage. If ``max_failing_percent`` is set, Bronze must pass the quality gate
    before Silver is written. ``multiline=False`` assumes that no field contains a line break, which saves a scan.
    """
    bronze = lakehouse.bronze
    silver = lakehouse.silver
    gold = lakehouse.gold
    tables_by_layer = {
        bronze: _DATASET_TABLES,
        silver: _DATASET_TABLES,
        gold: SUMMARY_TABLES,
    }

    @cache
    def collect_row_counts(layer: Layer) -> list[Row]:
        return layer_row_counts(layer, tables_by_layer[layer]).collect()

    def count_layer_rows(layer: Layer) -> int:
        return sum(row.row_count for row in collect_row_counts(layer))

    def load_bronze() -> int:
        for layer in (bronze, silver, gold):
            layer.create_schema()
        mismatches_df = ingest_datasets(raw_folder, bronze, multiline=multiline)
        lakehouse.audit.replace(SCHEMA_MISMATCH_TABLE, mismatches_df)
        return count_layer_rows(bronze)

    def validate_bronze() -> None:
        require_checks_passed(
            run_quality_gate(
                read_bronze_datasets(bronze), lakehouse.audit, max_failing_percent
            )
        )

    def build_silver() -> int:
        clean_datasets(read_bronze_datasets(bronze), lakehouse)
        return count_layer_rows(silver)

    def clear_gold() -> int:
        clear_summary_tables(gold)
        return 0

    def build_gold() -> int:
        build_summary_tables(StoredSilver(silver, sheets), gold)
        return count_layer_rows(gold)

    gate_stage = {} if max_failing_percent is None else {"gate": validate_bronze}
    stages = {
        "bronze": load_bronze,
        **gate_stage,
        "silver": build_silver,
        "clear_gold": clear_gold,
        "gold": build_gold,
    }
    run_stages(JOB_NAME, stages, lakehouse.audit, resume)
    counts = [row for layer in tables_by_layer for row in collect_row_counts(layer)]
    return create_literal_df(
        lakehouse.spark,
        counts,
        {"layer": "string", "table_name": "string", "row_count": "bigint"},
    )
