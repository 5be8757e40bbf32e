"""Check that every query with an exact expected result matches its reference SQL in DuckDB."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from triagelake.cli import QUERIES
from triagelake.sources.lakehouse import Lakehouse

# Estimates, models and queries with more than one valid result. Other tests check their guarantees.
OPEN_QUERIES = {
    "dashboard.performance_quantiles",
    "gold.report_table_sizes",
    "identity.cover_sheet_providers",
    "identity.proposed_providers",
    "live.daily_estimates",
    "live.silver_events",
    "models.age_mix_peer_groups",
    "models.left_before_alerts",
    "models.left_before_thresholds",
    "models.red_band_risks",
    "models.winter_wait_forecast",
    "quality.estimated_trusts",
}

# Queries that store, measure or stream intermediate results, where empty input can cause failures.
MULTI_STEP_QUERIES = (
    "dashboard.growth_as_leading_indicator",
    "dashboard.headline_cards",
    "gold.build_report_tables",
    "gold.rebuild_summary_tables",
    "identity.identity_groups",
    "ingestion.clean_datasets",
    "ingestion.combine_workbooks",
    "ingestion.merge_monthly_files",
    "live.freshness",
    "live.left_before_rises",
    "live.refresh",
    "quality.gate_checks",
)


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL from the matching constant in its sibling ``_sql`` module."""
    module_name, function_name = name.split(".")
    return getattr(
        importlib.import_module(f"triagelake.queries.{module_name}_sql"),
        function_name.upper(),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_tables, tmp_path_factory):
    """Run the selected comparisons on the edge-case tables concurrently, since one alone leaves most cores idle."""
    root = tmp_path_factory.mktemp("lakehouses")

    def check_query(name: str) -> None:
        query = QUERIES[name]
        prefix = name.replace(".", "_") + "_"
        writes_tables = "lakehouse" in inspect.signature(query).parameters
        kwargs = (
            {"lakehouse": Lakehouse.under(spark, str(root / prefix), prefix)}
            if writes_tables
            else {}
        )
        result_df = query(spark, odd_tables, **kwargs)
        assert_matches_sql(result_df, get_query_sql(name), odd_tables)
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
            assert slow_operator not in get_physical_plan(result_df)

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_on_odd_tables
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in OPEN_QUERIES])
def test_on_odd_tables(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), get_query_sql(name), empty_tables
    )
