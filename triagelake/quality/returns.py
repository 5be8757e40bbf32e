"""Completeness checks on the trusts' returns, and reconciliation against the published totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    when,
    year,
)

from triagelake.functions.dates import month_number, month_start
from triagelake.functions.measures import total
from triagelake.functions.sketches import distinct_sketch, estimate_union_count
from triagelake.functions.text import is_footer_code
from triagelake.operators.cleaning import conform
from triagelake.operators.reshape import union_by_name
from triagelake.reports.growth import drop_region_subtotals
from triagelake.reports.trusts import (
    filter_valid_returns,
    is_monthly,
    get_monthly_shares,
)
from triagelake.sources.datasets import (
    MONTHLY_SUMMARY,
    GROWTH_RATES,
    SUMMARY_COUNTS,
    Dataset,
)


def reconcile_footer_totals(raw_summary_df: DataFrame) -> DataFrame:
    """Compare the sum over trusts with the sum over the footer rows that Silver drops, per date and metric."""
    is_footer = is_footer_code("org_code")
    totals = (
        struct(
            lit(metric).alias("metric"),
            F.sum(when(is_footer, col(metric))).alias("footer_total"),
            F.sum(when(~is_footer, col(metric))).alias("trust_total"),
        )
        for metric in SUMMARY_COUNTS
    )
    return (
        conform(raw_summary_df, MONTHLY_SUMMARY)
        .filter(isnotnull("report_date") & isnotnull("org_code"))
        .distinct()
        .groupBy("report_date")
        .agg(array(*totals).alias("totals"))
        .select("report_date", inline("totals"))
        .withColumn("difference", col("trust_total") - col("footer_total"))
        .withColumn("matches", col("difference").eqNullSafe(0))
    )


def reconcile_quarterly_totals(providers_df: DataFrame) -> DataFrame:
    """Compare published quarterly attendances with the sum of the monthly figures, per trust and quarter.

    If a figure was restated, the maximum is used.
    """
    monthly_df = (
        filter_valid_returns(providers_df)
        .filter(isnotnull("attendances"))
        .groupBy("org_code", month_start("report_date").alias("report_month"))
        .agg(
            F.max(when(is_monthly(), col("attendances"))).alias("monthly"),
            F.max(when(~is_monthly(), col("attendances"))).alias("quarterly"),
        )
    )
    status = (
        when(isnull("quarterly_attendances"), "no_quarter")
        .when(col("months_reported") < 3, "months_missing")
        .when(col("difference") != 0, "mismatch")
        .otherwise("ok")
    )
    return (
        monthly_df.groupBy(
            "org_code", trunc("report_month", "quarter").alias("quarter_start")
        )
        .agg(
            F.max("quarterly").alias("quarterly_attendances"),
            F.sum("monthly").alias("monthly_attendances"),
            count("monthly").cast("int").alias("months_reported"),
        )
        .withColumn(
            "difference", col("quarterly_attendances") - col("monthly_attendances")
        )
        .withColumn("status", status)
    )


def compute_restatement_overcounts(summary_df: DataFrame) -> DataFrame:
    """Compare the sum over all cleaned rows with the sum of each trust's maximum, per date and metric."""
    trust_totals_df = (
        summary_df.filter(isnotnull("report_date"))
        .groupBy("report_date", "org_code")
        .agg(
            count("*").alias("versions"),
            *(F.sum(metric).alias(f"all_{metric}") for metric in SUMMARY_COUNTS),
            *(F.max(metric).alias(metric) for metric in SUMMARY_COUNTS),
        )
    )
    totals = (
        struct(
            lit(metric).alias("metric"),
            total(f"all_{metric}").alias("all_versions"),
            total(metric).alias("one_version"),
        )
        for metric in SUMMARY_COUNTS
    )
    return (
        trust_totals_df.groupBy("report_date")
        .agg(
            count_if(col("versions") > 1).alias("restating_trusts"),
            array(*totals).alias("totals"),
        )
        .select("report_date", "restating_trusts", inline("totals"))
        .withColumn("overcount", col("all_versions") - col("one_version"))
    )


def find_reporting_gaps(providers_df: DataFrame) -> DataFrame:
    """Find each range of consecutive missing months between two months that a trust reported."""
    previous_month = lag("report_month").over(
        Window.partitionBy("org_code").orderBy("report_month")
    )
    return (
        get_monthly_shares(providers_df)
        .withColumn("previous_month", previous_month)
        .select(
            "org_code",
            add_months("previous_month", 1).alias("gap_start"),
            add_months("report_month", -1).alias("gap_end"),
            (month_number("report_month") - month_number("previous_month") - 1).alias(
                "months_missing"
            ),
        )
        .filter(col("months_missing") > 0)
    )


def estimated_trusts(cleaned_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Estimate the distinct organisation codes per dataset and year. Rows with a null year cover all years."""
    codes_df = union_by_name(
        (drop_region_subtotals(df) if dataset == GROWTH_RATES else df).select(
            lit(dataset.name).alias("dataset"),
            year("report_date").alias("report_year"),
            col(dataset.code_column).alias("code"),
        )
        for dataset, df in cleaned_tables.items()
    )
    return (
        codes_df.filter(isnotnull("report_year") & isnotnull("code"))
        .groupBy("dataset", "report_year")
        .agg(distinct_sketch("code").alias("sketch"))
        .groupingSets(
            [["dataset", "report_year"], ["dataset"]], "dataset", "report_year"
        )
        .agg(estimate_union_count("sketch").alias("trusts"))
    )
