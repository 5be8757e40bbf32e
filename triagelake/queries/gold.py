"""Build Gold tables individually or as a set. Each query overwrites its tables and reads them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from triagelake.operators.eras import BREAKDOWN_KEYS
from triagelake.plans import gold, inventory
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.tables import SourceTables

INVENTORY_TABLE = "gold_inventory"


def _metric_names(measures: str, categories: str) -> list[str]:
    return [
        f"{measure}_{category}"
        for measure in measures.split()
        for category in categories.split()
    ]


# Expected metrics per breakdown. The stored tables contain whichever metrics appear in the source data.
EXPECTED_METRICS: dict[str, Sequence[str]] = {
    "org": (
        "total_attendances total_admitted over_4_hours over_12_hours left_before_treatment share_over_12_hours"
    ).split(),
    "age": _metric_names(
        "attendances admitted",
        "0_4_years 5_14_years 15_24_years 25_44_years 45_64_years 65_79_years 80_years unknown_age",
    ),
    "gender": _metric_names("attendances admitted", "female male other"),
    "ethnicity": _metric_names(
        "attendances", "asian black mixed white other_group not_stated"
    ),
    "chief_complaint": _metric_names(
        "attendances",
        "abdominal_pain breathing chest_pain falls fever head_injury limb_injury self_harm skin_wounds other_complaint",
    ),
    "frailty": _metric_names(
        "attendances admitted", "robust slowing mild moderate severe"
    ),
}


def build_report_tables(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Build the eleven report tables and return their row counts, plus metric column counts for the wide tables."""
    sizes_df = report_table_sizes(spark, source, lakehouse)
    is_wide = col("table_name").isin(*gold.BREAKDOWN_TABLES.values())
    metric_column_count = when(is_wide, col("column_count") - len(BREAKDOWN_KEYS))
    return sizes_df.select(
        "table_name", "row_count", metric_column_count.alias("metric_columns")
    )


def report_table_sizes(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Build the eleven report tables and write their row, column, file and byte counts to the audit layer."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    gold.build_report_tables(SourceTables(spark, source), lakehouse.gold)
    return lakehouse.audit.replace(
        INVENTORY_TABLE, inventory.table_sizes(lakehouse.gold, gold.REPORT_TABLES)
    )


def rebuild_summary_tables(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Clear and rebuild the eight summary tables and return their row counts."""
    layer = (lakehouse or Lakehouse.scratch(spark)).gold
    gold.clear_summary_tables(layer)
    gold.build_summary_tables(SourceTables(spark, source), layer)
    return inventory.layer_row_counts(layer, gold.SUMMARY_TABLES).drop("layer")


def national_monthly_trend(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish each count column of the monthly summary, summed across all trusts by month."""
    return _publish(
        gold.SUMMARY_TABLES, "national_monthly_trend", spark, source, lakehouse
    )


def national_yearly_trend(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish national totals per calendar year, with the percentage of attendances over four hours."""
    return _publish(
        gold.SUMMARY_TABLES, "national_yearly_trend", spark, source, lakehouse
    )


def trust_performance_ranking(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish each trust's four-hour performance per period, with its rank and period-over-period change."""
    return _publish(
        gold.SUMMARY_TABLES, "trust_performance_ranking", spark, source, lakehouse
    )


def regional_summary(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish total attendances, mean four-hour performance and trust count per region."""
    return _publish(gold.SUMMARY_TABLES, "regional_summary", spark, source, lakehouse)


def region_growth_benchmark(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish each trust's admission growth with its regional average."""
    return _publish(
        gold.SUMMARY_TABLES, "nel_ytd_growth_rates", spark, source, lakehouse
    )


def demographic_summary(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish totals and means per category for the five demographic breakdowns in one table."""
    return _publish(
        gold.SUMMARY_TABLES, "ecds_demographic_summary", spark, source, lakehouse
    )


def org_lifetime(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the total and mean of each summary metric per organisation across all periods."""
    return _publish(gold.SUMMARY_TABLES, "ecds_org_summary", spark, source, lakehouse)


def performance_spread(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the mean, minimum and maximum of each performance metric per period."""
    return _publish(gold.SUMMARY_TABLES, "ecds_performance", spark, source, lakehouse)


def trust_kpis_monthly(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish monthly trust KPIs separately from quarterly KPIs to prevent double counting."""
    return _publish(
        gold.DIRECT_REPORT_TABLES, "trust_kpis_monthly", spark, source, lakehouse
    )


def trust_kpis_quarterly(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish quarterly trust KPIs separately from monthly KPIs to prevent double counting."""
    return _publish(
        gold.DIRECT_REPORT_TABLES, "trust_kpis_quarterly", spark, source, lakehouse
    )


def growth_rates(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the cleaned admission growth rates as reported, including regional subtotals."""
    return _publish(
        gold.DIRECT_REPORT_TABLES, "nel_ytd_growth_rates", spark, source, lakehouse
    )


def performance_long(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the cleaned performance metrics, kept in long format because their sheets share no metrics."""
    return _publish(
        gold.DIRECT_REPORT_TABLES, "ecds_performance", spark, source, lakehouse
    )


def org_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the organisation summary sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("org", spark, source, lakehouse)


def age_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the age sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("age", spark, source, lakehouse)


def gender_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the gender sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("gender", spark, source, lakehouse)


def ethnicity_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the ethnicity sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("ethnicity", spark, source, lakehouse)


def chief_complaint_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the chief complaint sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("chief_complaint", spark, source, lakehouse)


def frailty_breakdown(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the frailty sheets from both reporting eras, pivoted by metric."""
    return _publish_breakdown("frailty", spark, source, lakehouse)


def _publish(
    recipes: gold.TableBuilders,
    table: str,
    spark: SparkSession,
    source: str,
    lakehouse: Lakehouse | None,
) -> DataFrame:
    layer = (lakehouse or Lakehouse.scratch(spark)).gold
    return layer.replace(table, recipes[table](SourceTables(spark, source)))


def _publish_breakdown(
    breakdown: str, spark: SparkSession, source: str, lakehouse: Lakehouse | None
) -> DataFrame:
    """Write all metrics found, but return only the expected ones (null if missing) so callers get a stable schema."""
    layer = (lakehouse or Lakehouse.scratch(spark)).gold
    (breakdown_df,) = gold.build_breakdowns(
        SourceTables(spark, source), layer, [breakdown]
    )
    expected_metrics = EXPECTED_METRICS[breakdown]
    missing_columns = {
        metric: lit(None).cast("string")
        for metric in expected_metrics
        if metric not in breakdown_df.columns
    }
    return breakdown_df.withColumns(missing_columns).select(
        *BREAKDOWN_KEYS, *expected_metrics
    )
