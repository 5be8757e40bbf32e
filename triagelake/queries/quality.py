"""Data quality checks for the published data and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from triagelake.operators.metrics import normalise_metrics
from triagelake.plans.silver import run_quality_gate
from triagelake.quality import feed, gate, metrics, returns
from triagelake.sources.datasets import (
    DATASETS,
    EVENTS_TABLE,
    METRIC_DATASETS,
    MONTHLY_SUMMARY,
    PROVIDERS,
    DATASETS_BY_REPORT,
)
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.sheet_catalog import SHEET_CATALOG_TABLE
from triagelake.sources.tables import SourceTables


def gate_checks(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Validate the six raw tables, store the failing rows and return the result of each check."""
    audit_layer = (lakehouse or Lakehouse.scratch(spark)).audit
    return run_quality_gate(SourceTables(spark, source).raw(DATASETS), audit_layer)


def date_repairs(spark: SparkSession, source: str) -> DataFrame:
    """List spreadsheet-corrupted dates with the corrected values derived from their period labels."""
    return gate.date_repairs(SourceTables(spark, source).raw(DATASETS))


def footer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile national monthly totals against the source files' footer rows."""
    return returns.reconcile_footer_totals(
        SourceTables(spark, source).read(MONTHLY_SUMMARY.name)
    )


def quarters_against_months(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each trust's quarterly attendances against the sum of its monthly attendances."""
    return returns.reconcile_quarterly_totals(
        SourceTables(spark, source).dated(PROVIDERS)
    )


def restatement_overcounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the overcount in national totals caused by including every version of a restated return."""
    return returns.compute_restatement_overcounts(
        SourceTables(spark, source).cleaned(MONTHLY_SUMMARY)
    )


def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each trust's monthly returns, which distort totals and period-over-period changes."""
    return returns.find_reporting_gaps(SourceTables(spark, source).dated(PROVIDERS))


def estimated_trusts(spark: SparkSession, source: str) -> DataFrame:
    """Compute a cheap approximate distinct count of organisations in each dataset, per year and overall."""
    tables = SourceTables(spark, source)
    return returns.estimated_trusts(
        {dataset: tables.dated(dataset) for dataset in DATASETS}
    )


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """List the raw label variants that map to each normalised metric name."""
    return metrics.find_label_variants(
        SourceTables(spark, source).raw(METRIC_DATASETS).values()
    )


def sheet_coverage(spark: SparkSession, source: str) -> DataFrame:
    """List every sheet with its department basis, including sheets that are empty or not mapped to a breakdown."""
    tables = SourceTables(spark, source)
    report_dfs = {
        report: tables.read(dataset.name)
        for report, dataset in DATASETS_BY_REPORT.items()
    }
    return metrics.check_sheet_coverage(report_dfs, tables.read(SHEET_CATALOG_TABLE))


def merged_eras(spark: SparkSession, source: str) -> DataFrame:
    """Union the older and newer detailed reports into one long-format table, tagged by report, breakdown and basis."""
    return normalise_metrics(SourceTables(spark, source).breakdown_rows()).drop("sheet")


def era_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the organisation and month combinations present in both reporting eras."""
    return metrics.find_era_overlaps(
        SourceTables(spark, source).breakdown_rows(repeats_ok=True)
    )


def cell_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find cells with conflicting values in the wide breakdown tables."""
    return metrics.find_cell_collisions(
        SourceTables(spark, source).breakdown_rows(repeats_ok=True)
    )


def suppression_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count suppressed cells per metric, and compute totals both excluding them and treating them as zero."""
    tables = SourceTables(spark, source)
    return metrics.summarise_suppression(
        {dataset: tables.cleaned(dataset) for dataset in METRIC_DATASETS}
    )


def event_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Report redeliveries, invalid rows and latency per trust to assess the feed and the ten-minute lateness limit."""
    return feed.audit_deliveries(SourceTables(spark, source).read(EVENTS_TABLE))
