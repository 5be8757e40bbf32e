"""Patient demographics reports built from the merged eras of the detailed report.

Only numeric values are aggregated: suppressed values are not treated as zero. Shares use windows over
per-category totals, so each window partition has one row per breakdown label regardless of input size.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    day,
    desc_nulls_last,
    isnotnull,
    month,
    rank,
    regexp_extract,
    try_divide,
    when,
    year,
)

from triagelake.functions.numbers import number
from triagelake.functions.text import canonical_code
from triagelake.operators.eras import (
    BREAKDOWN_KEYS,
    MAJOR_DEPARTMENTS,
    drop_overlapping_sheets,
)
from triagelake.operators.joins import null_safe_join
from triagelake.operators.metrics import normalise_metrics, aggregate_by_raw_label
from triagelake.reports.trusts import is_monthly, deduplicate_returns
from triagelake.sources.datasets import NEWER_REPORT
from triagelake.sources.sheet_catalog import ORGANISATION_BREAKDOWN

# Category name prefixes for attendance counts and for the subset that were admitted.
ATTENDANCE_PREFIX = "attendances_"
ADMISSION_PREFIX = "admitted_"


def _category_subtotals(breakdown_df: DataFrame, *keys: str) -> DataFrame:
    demographic_df = breakdown_df.filter(
        col("breakdown_type") != ORGANISATION_BREAKDOWN
    )
    return aggregate_by_raw_label(
        demographic_df, "breakdown_type", *keys
    ).withColumnRenamed("metric", "category")


def _attendance_totals(subtotals_df: DataFrame, key: str) -> DataFrame:
    """Sum ``total_value`` per key and attendance category, omitting groups with no numeric values."""
    return (
        subtotals_df.filter(
            col("category").startswith(ATTENDANCE_PREFIX) & isnotnull("total_value")
        )
        .groupBy(key, "breakdown_type", "category")
        .agg(F.sum("total_value").alias("total_value"))
    )


def _share_within(*keys: str) -> Column:
    return try_divide(
        "total_value", F.sum("total_value").over(Window.partitionBy(*keys))
    )


def summarise_categories(breakdown_df: DataFrame) -> DataFrame:
    """Compute the count, sum and mean per category across all organisations, periods, eras and bases."""
    return (
        _category_subtotals(breakdown_df)
        .filter(col("category") != "")
        .groupBy("breakdown_type", "category")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("total_value").alias("total_value"),
        )
        .withColumn("avg_value", try_divide("total_value", "value_count"))
    )


def compute_category_shares(
    summary_df: DataFrame, breakdown_types: Collection[str]
) -> DataFrame:
    """Compute each attendance category's share and rank within its breakdown from `summarise_categories` output."""
    is_selected = col("breakdown_type").isin(list(breakdown_types)) & col(
        "category"
    ).startswith(ATTENDANCE_PREFIX)
    rank_window = Window.partitionBy("breakdown_type").orderBy(
        desc_nulls_last("total_value")
    )
    return summary_df.filter(is_selected).select(
        "breakdown_type",
        "category",
        "total_value",
        _share_within("breakdown_type").alias("share"),
        rank().over(rank_window).alias("share_rank"),
    )


def compute_mix_over_time(breakdown_df: DataFrame) -> DataFrame:
    """Compute current and prior-year category shares per report date, using the only basis common to both eras."""
    comparable_df = breakdown_df.filter(
        (col("basis") == MAJOR_DEPARTMENTS) & isnotnull("report_date")
    )
    prior_year_window = (
        Window.partitionBy(
            "breakdown_type", "category", month("report_date"), day("report_date")
        )
        .orderBy(year("report_date"))
        .rangeBetween(-1, -1)
    )
    return (
        _attendance_totals(
            _category_subtotals(comparable_df, "report_date"), "report_date"
        )
        .select("breakdown_type", "category", "report_date", "total_value")
        .withColumn("share", _share_within("breakdown_type", "report_date"))
        .withColumn("share_year_before", F.max("share").over(prior_year_window))
    )


def compute_admission_rates(breakdown_df: DataFrame) -> DataFrame:
    """Compute admissions per attendance for each patient group. Only the newer era reports admissions.

    Admission counts are smaller and so more often suppressed. A unit's month is therefore included only if both
    counts are present. Restated values are deduplicated by taking the maximum.
    """
    metric_pattern = rf"^({ATTENDANCE_PREFIX}|{ADMISSION_PREFIX})(.+)"

    def max_metric_value(prefix: str) -> Column:
        return F.max(when(col("metric").startswith(prefix), number(col("value"))))

    return (
        normalise_metrics(
            drop_overlapping_sheets(breakdown_df).filter(
                col("source_report") == NEWER_REPORT
            )
        )
        .groupBy(
            "breakdown_type",
            regexp_extract("metric", metric_pattern, 2).alias("patient_group"),
            *BREAKDOWN_KEYS,
        )
        .agg(
            max_metric_value(ATTENDANCE_PREFIX).alias("attendances"),
            max_metric_value(ADMISSION_PREFIX).alias("admitted"),
        )
        .dropna(subset=["attendances", "admitted"])
        .groupBy("breakdown_type", "patient_group")
        .agg(
            F.sum("attendances").alias("attendances"),
            F.sum("admitted").alias("admitted"),
        )
        .withColumn("admission_rate", try_divide("admitted", "attendances"))
    )


def build_trust_drilldown(
    breakdown_df: DataFrame, crosswalk_df: DataFrame, providers_df: DataFrame
) -> DataFrame:
    """Join each provider trust's patient mix to its mean monthly four-hour share.

    Values are aggregated per code before joining to the crosswalk, which has one row per code, so the join
    causes neither skew nor fan-out.
    """
    code_mapping_df = crosswalk_df.filter(isnotnull("provider_code")).select(
        "detail_code", "provider_code"
    )
    mapped_df = (
        _category_subtotals(drop_overlapping_sheets(breakdown_df), "org_code")
        .withColumn("detail_code", canonical_code("org_code"))
        .join(code_mapping_df, "detail_code")
    )
    share = _share_within("provider_code", "breakdown_type")
    patient_mix_df = _attendance_totals(mapped_df, "provider_code").withColumn(
        "share", share
    )
    performance_df = (
        deduplicate_returns(providers_df.filter(is_monthly()))
        .groupBy(canonical_code("org_code").alias("provider_code"))
        .agg(avg("pct_within_4h").alias("avg_pct_within_4h"))
    )
    return patient_mix_df.join(performance_df, "provider_code", "left")


def find_complaint_hotspots(
    breakdown_df: DataFrame, min_attendances: float = 100, min_ratio: float = 1.5
) -> DataFrame:
    """Return chief complaints whose share at an organisation is at least ``min_ratio`` times their national share."""
    complaints_df = drop_overlapping_sheets(breakdown_df).filter(
        (col("breakdown_type") == "chief_complaint") & isnotnull("org_code")
    )
    org_totals_df = _attendance_totals(
        _category_subtotals(complaints_df, "org_code"), "org_code"
    )
    national_df = (
        org_totals_df.groupBy("breakdown_type", "category")
        .agg(F.sum("total_value").alias("total_value"))
        .select("category", _share_within("breakdown_type").alias("national_share"))
    )
    return (
        null_safe_join(
            org_totals_df.withColumn("org_share", _share_within("org_code")),
            national_df,
            ["category"],
        )
        .select(
            "org_code",
            "category",
            col("total_value").alias("attendances"),
            "org_share",
            "national_share",
            F.round(try_divide("org_share", "national_share"), 9).alias("ratio"),
        )
        .filter((col("attendances") >= min_attendances) & (col("ratio") >= min_ratio))
    )
