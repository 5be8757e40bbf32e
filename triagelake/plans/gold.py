"""Gold layer: the tables that analysts and dashboards read.

There are two sets. The report tables reshape Silver and keep its detail; the summary tables aggregate it.
Three table names occur in both with different contents, so use a separate layer for each set if you build both.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from triagelake.operators.eras import BREAKDOWN_KEYS
from triagelake.operators.metrics import pivot_metrics
from triagelake.reports import (
    demographics,
    growth,
    national,
    organisations,
    performance,
    trusts,
)
from triagelake.session import run_concurrently
from triagelake.sources.datasets import (
    GROWTH_RATES,
    MONTHLY_SUMMARY,
    PERFORMANCE,
    PROVIDERS,
)
from triagelake.sources.lakehouse import Layer
from triagelake.sources.sheet_catalog import (
    DEMOGRAPHIC_BREAKDOWNS,
    ORGANISATION_BREAKDOWN,
)
from triagelake.sources.tables import CleanedTables

TableBuilders = Mapping[str, Callable[[CleanedTables], DataFrame]]

SUMMARY_TABLES: TableBuilders = {
    "national_monthly_trend": lambda silver: national.monthly_trend(
        silver.cleaned(MONTHLY_SUMMARY)
    ),
    "national_yearly_trend": lambda silver: national.yearly_trend(
        silver.cleaned(MONTHLY_SUMMARY)
    ),
    "trust_performance_ranking": lambda silver: trusts.rank_by_performance(
        silver.dated(PROVIDERS)
    ),
    "regional_summary": lambda silver: trusts.regional_summary(
        silver.cleaned(PROVIDERS)
    ),
    "nel_ytd_growth_rates": lambda silver: growth.benchmark_against_region(
        silver.cleaned(GROWTH_RATES)
    ),
    "ecds_demographic_summary": lambda silver: demographics.summarise_categories(
        silver.breakdown_rows(DEMOGRAPHIC_BREAKDOWNS)
    ),
    "ecds_org_summary": lambda silver: organisations.compute_lifetime_totals(
        silver.breakdown_rows([ORGANISATION_BREAKDOWN])
    ),
    "ecds_performance": lambda silver: performance.compute_spread(
        silver.cleaned(PERFORMANCE)
    ),
}

DIRECT_REPORT_TABLES: TableBuilders = {
    "national_monthly_trend": SUMMARY_TABLES["national_monthly_trend"],
    "trust_kpis_monthly": lambda silver: trusts.filter_by_period_type(
        silver.cleaned(PROVIDERS), trusts.MONTHLY
    ),
    "trust_kpis_quarterly": lambda silver: trusts.filter_by_period_type(
        silver.cleaned(PROVIDERS), trusts.QUARTERLY
    ),
    "nel_ytd_growth_rates": lambda silver: silver.cleaned(GROWTH_RATES),
    "ecds_performance": lambda silver: silver.cleaned(PERFORMANCE),
}

# Maps each breakdown type to its wide report table.
BREAKDOWN_TABLES = {
    ORGANISATION_BREAKDOWN: "ecds_org_summary",
    **{
        breakdown: f"ecds_{breakdown}_breakdown" for breakdown in DEMOGRAPHIC_BREAKDOWNS
    },
}

REPORT_TABLES = (*DIRECT_REPORT_TABLES, *BREAKDOWN_TABLES.values())


def build_breakdowns(
    silver: CleanedTables, gold: Layer, breakdowns: Collection[str]
) -> list[DataFrame]:
    """Overwrite the wide tables of the given breakdown types, pivoting each metric in the data into a column."""
    tables = pivot_metrics(
        silver.breakdown_rows(breakdowns, repeats_ok=True),
        "breakdown_type",
        breakdowns,
        BREAKDOWN_KEYS,
    )
    return run_concurrently(
        gold.spark,
        lambda name: gold.replace(BREAKDOWN_TABLES[name], tables[name]),
        breakdowns,
    )


def build_report_tables(silver: CleanedTables, gold: Layer) -> None:
    """Overwrite the eleven report tables."""
    build_direct = partial(_build_tables, DIRECT_REPORT_TABLES, silver, gold)
    build_wide = partial(build_breakdowns, silver, gold, BREAKDOWN_TABLES)
    run_concurrently(gold.spark, call, [build_wide, build_direct])


def clear_summary_tables(gold: Layer) -> None:
    """Clear the eight summary tables so readers never mix old and new versions. Other tables are unaffected."""
    for table in SUMMARY_TABLES:
        gold.withdraw(table)


def build_summary_tables(
    silver: CleanedTables, gold: Layer, tables: Collection[str] = tuple(SUMMARY_TABLES)
) -> None:
    """Overwrite the given summary tables (all eight by default), regardless of what their folders contain."""
    _build_tables({table: SUMMARY_TABLES[table] for table in tables}, silver, gold)


def build_dashboard_tables(silver: CleanedTables, gold: Layer) -> None:
    """Overwrite the tables that the statistics dashboard reads: the summary tables and the monthly trust KPIs."""
    _build_tables(
        {
            **SUMMARY_TABLES,
            "trust_kpis_monthly": DIRECT_REPORT_TABLES["trust_kpis_monthly"],
        },
        silver,
        gold,
    )


def _build_tables(recipes: TableBuilders, silver: CleanedTables, gold: Layer) -> None:
    run_concurrently(
        gold.spark, lambda table: gold.replace(table, recipes[table](silver)), recipes
    )
