"""Queries for the statistics dashboard metrics and related analyses."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triagelake.plans import dashboards, gold
from triagelake.reports import (
    demographics,
    growth,
    national,
    organisations,
    performance,
    trusts,
)
from triagelake.sources.datasets import (
    FIRST_PUBLISHED_DAY,
    GROWTH_RATES,
    LAST_PUBLISHED_DAY,
    MONTHLY_SUMMARY,
    PERFORMANCE,
    PROVIDERS,
)
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.sheet_catalog import (
    DEMOGRAPHIC_BREAKDOWNS,
    ORGANISATION_BREAKDOWN,
)
from triagelake.sources.tables import Source, SourceTables, cleaned_tables


def whole_page(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the dashboard's Gold tables and return the data for all tiles."""
    layer = (lakehouse or Lakehouse.scratch(spark)).gold
    gold.build_dashboard_tables(SourceTables(spark, source), layer)
    return dashboards.statistics_page(layer)


def headline_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the KPIs: attendances, trust count, share over four hours, average improvement and twelve-hour waits."""
    return national.compute_headline_kpis(
        _read_national_counts(spark, source),
        trusts.deduplicate_returns(_read_trust_shares(spark, source)),
    )


def trend_with_target(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_PUBLISHED_DAY,
    last_day: date = LAST_PUBLISHED_DAY,
) -> DataFrame:
    """Return monthly national four-hour performance against the 95% target, with twelve-hour waits."""
    return national.trend_against_target(
        _read_national_counts(spark, source), first_day, last_day
    )


def seasonal_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate performance and twelve-hour waits by region and month of year to show winter pressure."""
    return national.seasonal_profile(
        cleaned_tables(spark, source).cleaned(MONTHLY_SUMMARY)
    )


def long_waits_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year change in twelve-hour waits by region and month."""
    return national.long_waits_year_over_year(
        cleaned_tables(spark, source).cleaned(MONTHLY_SUMMARY)
    )


def worst_performers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten large trusts with the lowest four-hour performance, with their RAG status."""
    return trusts.find_worst_performers(
        cleaned_tables(spark, source).cleaned(PROVIDERS)
    )


def biggest_improvers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten trusts by average month-over-month change in four-hour performance."""
    return trusts.biggest_improvers(_read_trust_shares(spark, source))


def rag_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the red/amber/green (RAG) status for each trust and period."""
    return trusts.rag_status(_read_trust_shares(spark, source))


def performance_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p90-p10 gap in trust performance per period to show variation that the national rate hides."""
    return trusts.performance_gap(_read_trust_shares(spark, source))


def red_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find consecutive red-rated months per trust to distinguish sustained underperformance from one bad month."""
    return trusts.red_streaks(_read_trust_shares(spark, source))


def peer_learning_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Match each red-rated trust to an improving peer of similar size in the same region."""
    return trusts.find_peer_pairs(cleaned_tables(spark, source).cleaned(PROVIDERS))


def growth_pressure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trusts whose latest admission growth is above their region's average."""
    return growth.find_above_average_growth(
        cleaned_tables(spark, source).cleaned(GROWTH_RATES)
    )


def growth_as_leading_indicator(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate admission growth with four-hour performance up to six months later."""
    tables = cleaned_tables(spark, source)
    return growth.compute_lagged_correlations(
        tables.dated(GROWTH_RATES), tables.dated(PROVIDERS)
    )


def demographic_shares(
    spark: SparkSession,
    source: Source,
    breakdowns: Collection[str] = DEMOGRAPHIC_BREAKDOWNS,
) -> DataFrame:
    """Compute each category's attendance share and rank within the given breakdowns."""
    if isinstance(source, Lakehouse):
        summary_df = source.gold.table("ecds_demographic_summary")
    else:
        summary_df = demographics.summarise_categories(
            SourceTables(spark, source).breakdown_rows(breakdowns)
        )
    return demographics.compute_category_shares(summary_df, breakdowns)


def demographic_mix_over_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly patient mix of major (Type 1 & 2) departments across both reporting eras."""
    breakdown_df = cleaned_tables(spark, source).breakdown_rows(
        DEMOGRAPHIC_BREAKDOWNS, major_only=True
    )
    return demographics.compute_mix_over_time(breakdown_df)


def admission_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of attendances ending in admission per patient group, as an indicator of bed demand."""
    breakdown_df = cleaned_tables(spark, source).breakdown_rows(
        DEMOGRAPHIC_BREAKDOWNS, repeats_ok=True
    )
    return demographics.compute_admission_rates(breakdown_df)


def complaint_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Find trusts where a chief complaint is disproportionately common, to help target prevention."""
    return demographics.find_complaint_hotspots(
        cleaned_tables(spark, source).breakdown_rows(["chief_complaint"])
    )


def activity_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Measure attendance variability per organisation to distinguish sustained volume from occasional spikes."""
    return organisations.compute_activity_consistency(
        cleaned_tables(spark, source).breakdown_rows([ORGANISATION_BREAKDOWN])
    )


def performance_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find organisations that are high or low outliers for each metric and month."""
    return performance.find_outliers(cleaned_tables(spark, source).cleaned(PERFORMANCE))


def performance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles for each performance metric."""
    return performance.estimate_quantiles(
        cleaned_tables(spark, source).cleaned(PERFORMANCE)
    )


def _read_national_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Read rows that sum to national counts per date, from the Gold trend table or the cleaned monthly summary."""
    if isinstance(source, Lakehouse):
        return source.gold.table("national_monthly_trend")
    return SourceTables(spark, source).cleaned(MONTHLY_SUMMARY)


def _read_trust_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Read four-hour performance by trust and period, from the Gold ranking or the provider data with parsed dates."""
    if isinstance(source, Lakehouse):
        return source.gold.table("trust_performance_ranking")
    return SourceTables(spark, source).dated(PROVIDERS)
