"""End-to-end tests for the batch and live refreshes, run through the CLI as a scheduler would."""

from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_records,
    run_sql,
    write_published_files,
)
from triagelake import cli
from triagelake.operators.eras import BREAKDOWN_KEYS
from triagelake.plans import batch_refresh, live_refresh, run_log
from triagelake.plans.bronze import ingest_datasets
from triagelake.plans.silver import QualityGateFailed, clean_datasets
from triagelake.queries import (
    common_sql,
    dashboard,
    dashboard_sql,
    gold,
    gold_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
)
from triagelake.sources.datasets import (
    DATASETS,
    GROWTH_RATES,
    MONTHLY_SUMMARY,
    DATASETS_BY_REPORT,
)
from triagelake.sources.lakehouse import Lakehouse

SUMMARY_SQL = {
    "national_monthly_trend": gold_sql.NATIONAL_MONTHLY_TREND,
    "national_yearly_trend": gold_sql.NATIONAL_YEARLY_TREND,
    "trust_performance_ranking": gold_sql.TRUST_PERFORMANCE_RANKING,
    "regional_summary": gold_sql.REGIONAL_SUMMARY,
    "nel_ytd_growth_rates": gold_sql.REGION_GROWTH_BENCHMARK,
    "ecds_demographic_summary": gold_sql.DEMOGRAPHIC_SUMMARY,
    "ecds_org_summary": gold_sql.ORG_LIFETIME,
    "ecds_performance": gold_sql.PERFORMANCE_SPREAD,
}
MEASURES_ON_GOLD = """
    headline_cards trend_with_target biggest_improvers rag_status performance_gap red_streaks demographic_shares
""".split()
PREFIX = "team_"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Create a lakehouse root whose Gold layer has stale files from a dropped table and an unrelated directory."""
    root_dir = tmp_path_factory.mktemp("lake")
    for table in ("regional_summary", "unrelated"):
        (root_dir / "gold" / table).mkdir(parents=True)
        (root_dir / "gold" / table / "old.parquet").write_text("left over")
    return root_dir


@pytest.fixture(scope="module")
def command(spark, root):
    return lambda *args: cli.main(
        [*map(str, args), "--lakehouse", str(root), "--schema-prefix", PREFIX]
    )


@pytest.fixture(scope="module")
def raw_folder(tiny_tables, tmp_path_factory):
    return write_published_files(tiny_tables, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def refreshed(spark, command, raw_folder, root):
    assert command("refresh-batch", "--raw", raw_folder) == 0
    return Lakehouse.under(spark, str(root), PREFIX)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_bronze_preserves_source_data_and_adds_lineage_columns(
    refreshed, tiny_tables, dataset
):
    source_table = pq.read_table(f"{tiny_tables}/{dataset.name}.parquet")
    bronze_table = refreshed.bronze.table(dataset.name).toArrow()
    assert bronze_table.column_names == [
        *map(str.title, source_table.column_names),
        "_source_file",
        "_ingested_at",
    ]
    assert_rows(
        bronze_table.select(range(source_table.num_columns)), to_records(source_table)
    )
    ((file_name, ingested_at),) = set(
        to_records(bronze_table.select(["_source_file", "_ingested_at"]))
    )
    assert file_name == dataset.file_name and ingested_at


def test_inferred_types_match_registry(raw_folder, lakehouse):
    ingest_datasets(raw_folder, lakehouse.bronze, [GROWTH_RATES], infer_types=True)
    inferred = [
        data_type for _, data_type in lakehouse.bronze.table(GROWTH_RATES.name).dtypes
    ]
    assert inferred[:-2] == [
        data_type.replace("bigint", "int")
        for data_type in GROWTH_RATES.column_types.values()
    ]


def test_ingestion_preserves_raw_text_of_malformed_records(lakehouse, tmp_path):
    # The malformed records are synthetic.
    (tmp_path / GROWTH_RATES.file_name).write_text(
        "Org. Code,YTD Activity\nA,1\nB,\nC,*\nD,4,surplus\nE\n"
    )
    malformed_df = ingest_datasets(str(tmp_path), lakehouse.bronze, [GROWTH_RATES])
    bronze_df = lakehouse.bronze.table(GROWTH_RATES.name).drop(
        "_source_file", "_ingested_at"
    )
    assert_rows(bronze_df, [("A", 1), ("B", None), ("C", None), ("D", 4), ("E", None)])
    assert_rows(
        malformed_df,
        [
            (GROWTH_RATES.name, "C,*", '{"Org. Code":"C","YTD Activity":null}'),
            (GROWTH_RATES.name, "D,4,surplus", '{"Org. Code":"D","YTD Activity":4}'),
            (GROWTH_RATES.name, "E", '{"Org. Code":"E","YTD Activity":null}'),
        ],
    )


@pytest.mark.parametrize("report", DATASETS_BY_REPORT)
def test_silver_files_are_clustered_by_sheet(refreshed, root, report):
    files = list(root.glob(f"silver/{DATASETS_BY_REPORT[report].name}/*.parquet"))
    assert files
    for file in files:
        sheet_groups = [
            sheet for sheet, _ in groupby(pq.read_table(file)["sheet"].to_pylist())
        ]
        assert len(sheet_groups) == len(set(sheet_groups)) > 1


@pytest.mark.parametrize("table", SUMMARY_SQL)
def test_gold_built_from_persisted_silver_matches_sql(
    spark, refreshed, tiny_tables, table
):
    assert_matches_sql(
        spark.table(f"{PREFIX}gold.{table}"), SUMMARY_SQL[table], tiny_tables
    )


def test_rebuild_clears_only_its_own_table_directories(refreshed, root):
    assert list(root.glob("gold/*/old.parquet")) == [
        root / "gold" / "unrelated" / "old.parquet"
    ]


def test_reports_read_silver_without_recleaning(
    spark, refreshed, command, tiny_tables, tmp_path
):
    assert all(
        "/silver/" in file
        for file in dashboard.seasonal_profile(spark, refreshed).inputFiles()
    )
    assert (
        command(
            "run-query", "dashboard.seasonal_profile", "--output", tmp_path / "seasons"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "seasons")),
        dashboard_sql.SEASONAL_PROFILE,
        tiny_tables,
    )


@pytest.mark.parametrize("name", MEASURES_ON_GOLD)
def test_gold_measures_match_sql_without_reading_silver(
    spark, refreshed, tiny_tables, name
):
    measure_df = getattr(dashboard, name)(spark, refreshed)
    assert not any("/silver/" in file for file in measure_df.inputFiles())
    assert_matches_sql(measure_df, getattr(dashboard_sql, name.upper()), tiny_tables)


def test_new_count_column_propagates_to_national_trend(
    spark, empty_tables, lakehouse, tmp_path
):
    raw_dir = write_published_files(empty_tables, tmp_path)
    header = ",".join(MONTHLY_SUMMARY.column_types)
    csv_rows = [
        f"2026-01-01,January,{code},Name,North,1,1,1,1,1,1,1,{booked}"
        for code, booked in ("A5", "B7")
    ]
    (tmp_path / MONTHLY_SUMMARY.file_name).write_text(
        "\n".join([f"{header},Booked Appointments", *csv_rows])
    )
    assert (
        cli.main(
            [
                "refresh-batch",
                "--raw",
                raw_dir,
                "--lakehouse",
                f"{tmp_path}/lake",
                "--single-line-records",
            ]
        )
        == 0
    )
    assert_rows(
        lakehouse.gold.table("national_monthly_trend").select("booked_appointments"),
        [(12,)],
    )


def test_merge_is_repeatable_after_inventory_and_rebuild(spark, lakehouse, tiny_tables):
    rejected_counts = []
    for rebuild in (ingestion.catalog_inventory, ingestion.clean_monthly_summary):
        rebuild(spark, tiny_tables, lakehouse)
        merged_df = ingestion.merge_monthly_files(spark, tiny_tables, lakehouse)
        assert_matches_sql(merged_df, ingestion_sql.MERGE_MONTHLY_FILES, tiny_tables)
        rejected_counts.append(lakehouse.audit.table("rejected_summary_lines").count())
    assert rejected_counts[0] == rejected_counts[1] > 0


def test_workbook_delivery_is_idempotent_in_silver_and_gold(
    spark, raw_folder, lakehouse, tiny_tables, tmp_path
):
    def deliver_workbooks() -> list[list[tuple]]:
        assert (
            cli.main(
                [
                    "deliver-workbooks",
                    "--workbooks",
                    tiny_tables,
                    "--lakehouse",
                    f"{tmp_path}/lake",
                ]
            )
            == 0
        )
        return [to_records(spark.table(name)) for name in table_names]

    table_names = (
        "silver.ecds_activity",
        "gold.ecds_demographic_summary",
        "gold.ecds_org_summary",
    )
    ingest_datasets(raw_folder, lakehouse.bronze, list(DATASETS_BY_REPORT.values()))
    clean_datasets(
        {
            dataset: lakehouse.bronze.table(dataset.name)
            for dataset in DATASETS_BY_REPORT.values()
        },
        lakehouse,
    )
    first_results = deliver_workbooks()
    deliver_workbooks()
    for name, rows in zip(table_names, first_results):
        assert_rows(spark.table(name), rows)
    summary_sql = (
        f"SELECT * EXCLUDE (count_before) FROM ({ingestion_sql.DELIVER_WORKBOOKS})"
    )
    assert_matches_sql(spark.table(table_names[1]), summary_sql, tiny_tables)
    assert (
        lakehouse.bronze.table("ecds_activity")
        .select("_ingested_at")
        .distinct()
        .count()
        == 3
    )


def test_report_tables_are_written_to_separate_layer(
    spark, refreshed, command, tiny_tables, tmp_path
):
    assert command("build-reports", "--reports", tmp_path / "reports") == 0
    age_df = spark.table(f"{PREFIX}reports.ecds_age_breakdown").select(
        *BREAKDOWN_KEYS, *gold.EXPECTED_METRICS["age"]
    )
    assert_matches_sql(age_df, gold_sql.AGE_BREAKDOWN, tiny_tables)
    assert_matches_sql(
        spark.table(f"{PREFIX}reports.ecds_performance"),
        gold_sql.PERFORMANCE_LONG,
        tiny_tables,
    )
    assert_matches_sql(
        spark.table(f"{PREFIX}gold.ecds_performance"),
        gold_sql.PERFORMANCE_SPREAD,
        tiny_tables,
    )


def test_report_table_sizes_match_files_on_disk(
    spark, lakehouse, tiny_tables, tmp_path
):
    def get_table_stats(path: Path) -> tuple:
        table = pq.read_table(path)
        files = list(path.glob("[!.]*"))
        return (
            path.name,
            table.num_rows,
            table.num_columns,
            len(files),
            sum(file.stat().st_size for file in files),
        )

    sizes_df = gold.report_table_sizes(spark, tiny_tables, lakehouse)
    assert_rows(
        sizes_df,
        [get_table_stats(path) for path in (tmp_path / "lake" / "gold").glob("[!_]*")],
    )


def test_quality_gate_exits_nonzero_when_check_fails(refreshed, command):
    assert command("check-bronze", "--max-failing-percent", 0) == 1


def test_quality_gate_failure_stops_refresh_before_silver(raw_folder, lakehouse):
    with pytest.raises(run_log.StageFailed, match="stage gate") as exc_info:
        batch_refresh.refresh_batch(raw_folder, lakehouse, max_failing_percent=0)
    assert isinstance(exc_info.value.__cause__, QualityGateFailed)
    assert not any(lakehouse.silver.holds(dataset.name) for dataset in DATASETS)


def test_failed_refresh_leaves_gold_readable_and_resumes_from_bronze(
    refreshed, raw_folder, tiny_tables, monkeypatch
):
    def fail_after_partial_write(tables, lakehouse):
        lakehouse.silver.replace("ae_by_provider", lakehouse.spark.range(3))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        run_log.StageFailed, match="stage silver"
    ):
        patch.setattr(batch_refresh, "clean_datasets", fail_after_partial_write)
        batch_refresh.refresh_batch(raw_folder, refreshed)
    assert_matches_sql(
        refreshed.gold.table("regional_summary"), gold_sql.REGIONAL_SUMMARY, tiny_tables
    )

    row_counts = batch_refresh.refresh_batch("/no/files/here", refreshed, resume=True)
    expected = [
        ("gold", *row)
        for row in to_records(run_sql(gold_sql.REBUILD_SUMMARY_TABLES, tiny_tables))
    ]
    for table in common_sql.TABLES:
        for layer, relation in (
            ("bronze", table),
            ("silver", common_sql.silver(table)),
        ):
            expected += to_records(
                run_sql(
                    f"SELECT '{layer}', '{table}', count(*) FROM {relation}",
                    tiny_tables,
                )
            )
    assert_rows(row_counts, expected)


def test_run_log_records_failures_and_stages_reused_on_resume(lakehouse):
    executed_stages = []
    pending_errors = ["disk full"]

    def make_stage(name: str):
        def run() -> int:
            executed_stages.append(name)
            if name == "second" and pending_errors:
                raise OSError(pending_errors.pop())
            return len(name)

        return run

    stages = {name: make_stage(name) for name in ("first", "second", "third")}
    with pytest.raises(run_log.StageFailed):
        run_log.run_stages("job", stages, lakehouse.audit, resume=True)
    resumed_run_id = run_log.run_stages("job", stages, lakehouse.audit, resume=True)

    history_df = run_log.read_run_history("job", lakehouse.audit)
    assert_rows(
        history_df.select(
            history_df.run_id == resumed_run_id, "stage", "status", "rows_stored"
        ),
        [
            (False, "first", "succeeded", 5),
            (False, "second", "failed", None),
            (False, "third", "skipped", None),
        ]
        + [
            (True, "first", "reused", None),
            (True, "second", "succeeded", 6),
            (True, "third", "succeeded", 5),
        ],
    )
    notices_df = lakehouse.audit.read(run_log.FAILURE_NOTICES_TABLE).join(
        history_df, "run_id", "left_semi"
    )
    assert_rows(
        notices_df.select("job_name", "status", "error"),
        [("job", "Failed", "OSError: disk full")],
    )

    for table in (run_log.RUN_LOG_TABLE, run_log.FAILURE_NOTICES_TABLE):
        assert_rows(
            lakehouse.spark.table(f"audit.{table}"),
            to_records(lakehouse.audit.read(table)),
        )

    run_log.run_stages("job", stages, lakehouse.audit, resume=True)
    assert executed_stages == [
        "first",
        "second",
        "second",
        "third",
        "first",
        "second",
        "third",
    ]


def test_resume_reruns_all_stages_after_first_stage_is_interrupted(lakehouse):
    def run_job(first_stage: Mock, second_stage: Mock, resume: bool) -> None:
        run_log.run_stages(
            "job",
            {"first": first_stage, "second": second_stage},
            lakehouse.audit,
            resume,
        )

    successful_stage = Mock(return_value=0)
    with pytest.raises(run_log.StageFailed):
        run_job(successful_stage, Mock(side_effect=OSError), resume=False)
    with pytest.raises(KeyboardInterrupt):
        run_job(Mock(side_effect=KeyboardInterrupt), successful_stage, resume=False)
    run_job(successful_stage, successful_stage, resume=True)
    assert successful_stage.call_count == 3


def test_live_refresh_is_idempotent_without_new_messages(spark, lakehouse, tiny_tables):
    for _ in range(2):
        assert_matches_sql(
            live.refresh(spark, tiny_tables, lakehouse), live_sql.REFRESH, tiny_tables
        )
    assert (
        live.freshness(spark, lakehouse).first().events
        == lakehouse.gold.table(live_refresh.SNAPSHOT_TABLE).count()
    )


def test_monitors_match_snapshot_after_live_refresh(
    spark, refreshed, command, tiny_tables
):
    assert (
        command(
            "refresh-live",
            "--messages",
            f"{tiny_tables}/ae_event_messages.parquet",
            "--forget-ids",
        )
        == 0
    )
    assert command("refresh-monitors") == 0
    snapshot_df = refreshed.gold.table(live_refresh.SNAPSHOT_TABLE).dropna(
        subset="org_code"
    )
    board_df = refreshed.gold.table("live_trust_board").select("org_code", "events")
    assert_rows(board_df, to_records(snapshot_df.groupBy("org_code").count()))


def test_inbox_files_are_merged_into_silver(spark, lakehouse, tiny_tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "june return.csv").write_text(
        "Org Code,Report Date,Over 4H\nNEW,2026-06-01,7\n"
    )
    lakehouse_args = ["--lakehouse", str(tmp_path / "lake")]
    assert (
        cli.main(
            [
                "run-query",
                "ingestion.clean_monthly_summary",
                "--tables",
                tiny_tables,
                *lakehouse_args,
            ]
        )
        == 0
    )
    count_before = lakehouse.silver.table("monthly_ae_summary").count()
    assert (
        cli.main(["merge-files", "--inbox", str(tmp_path / "inbox"), *lakehouse_args])
        == 0
    )

    merged_df = lakehouse.silver.table("monthly_ae_summary")
    assert merged_df.count() == count_before + 1
    assert_rows(
        merged_df.filter("org_code = 'NEW'").select("over_4h", "source_file"),
        [(7, "june return.csv")],
    )


def test_list_queries_prints_every_query_with_description(capsys):
    assert cli.main(["list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_raw_table_query_requires_tables_option(tmp_path):
    with pytest.raises(SystemExit, match="needs --tables"):
        cli.main(["run-query", "quality.date_repairs", "--lakehouse", str(tmp_path)])
