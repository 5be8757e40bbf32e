"""Tests for lakehouse table storage and the shared scratch folder for intermediate results."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, md5

from tests.support import assert_rows, to_records
from triagelake.plans.live_refresh import SNAPSHOT_TABLE, publish_snapshot
from triagelake.session import run_concurrently, session_settings
from triagelake.sources import storage
from triagelake.sources.lakehouse import Lakehouse, Layer, TableNotFoundError
from triagelake.sources.scratch import materialise, new_scratch_folder
from triagelake.streaming.runner import append_available


def test_replace_accepts_new_schema_and_raw_headers(spark, frame, lakehouse):
    lakehouse.bronze.replace("returns", frame([(1,), (2,)], "old int"))
    raw_headers = {"Wait: 4-12h (all), {x}": "int", "Trust's `name`": "string"}
    lakehouse.bronze.replace("returns", frame([(3, "a")], raw_headers))
    assert spark.table("bronze.returns").dtypes == list(raw_headers.items())
    assert_rows(spark.table("bronze.returns"), [(3, "a")])


@pytest.mark.parametrize(
    "name",
    ["", ".", "..", "../silver", "a/b", "/etc", "_checkpoints", "x; DROP TABLE y"],
)
def test_replace_rejects_unsafe_table_names(frame, lakehouse, name):
    with pytest.raises(ValueError, match="not a plain name"):
        lakehouse.gold.replace(name, frame([(1,)], "value int"))


def test_failed_write_preserves_existing_table(spark, frame, lakehouse, tmp_path):
    lakehouse.gold.replace("totals", frame([("old",)], "word string"))
    failing_df = spark.range(1000).filter(
        assert_true(col("id") != 999, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        lakehouse.gold.replace("totals", failing_df)
    unregistered_lakehouse = Lakehouse.under(
        spark, str(tmp_path / "lake"), "unregistered_"
    )
    for stored_df in (
        spark.table("gold.totals"),
        unregistered_lakehouse.gold.table("totals"),
    ):
        assert_rows(stored_df, [("old",)])
    assert_rows(lakehouse.gold.replace("totals", spark.range(2)), [(0,), (1,)])


def test_failed_swap_rolls_back_to_previous_table(spark, lakehouse, monkeypatch):
    def fail_staging_move(spark, source, target, original_move=storage.move):
        if "_staging" in source:
            raise OSError("storage went away")
        original_move(spark, source, target)

    lakehouse.gold.replace("totals", spark.range(1))
    monkeypatch.setattr(storage, "move", fail_staging_move)
    with pytest.raises(OSError):
        lakehouse.gold.replace("totals", spark.range(5))
    assert_rows(spark.table("gold.totals"), [(0,)])


def test_withdrawn_table_is_unreadable_until_replaced(spark, lakehouse):
    gold = lakehouse.gold
    for table in ("totals", "unrelated"):
        gold.replace(table, spark.range(1))
    for table in ("totals", "totals", "never_built"):
        gold.withdraw(table)
    assert (
        not spark.catalog.tableExists("gold.totals")
        and gold.table("unrelated").count() == 1
    )
    for read in (gold.table, gold.read):
        with pytest.raises(TableNotFoundError, match="gold.totals"):
            read("totals")
    gold.replace("totals", spark.range(2))
    assert gold.read("totals").count() == 2


def test_tables_are_isolated_between_lakehouses(spark, lakehouse, tmp_path):
    lakehouse.gold.replace("totals", spark.range(1))
    scratch = Lakehouse.scratch(spark)
    scratch.gold.replace("totals", spark.range(2))
    assert spark.table("gold.totals").count() == 1

    same_schema_lakehouse = Lakehouse.under(spark, str(tmp_path / "other"))
    same_schema_lakehouse.gold.replace("totals", spark.range(3))
    assert [
        lake.gold.table("totals").count()
        for lake in (lakehouse, scratch, same_schema_lakehouse)
    ] == [1, 2, 3]


def test_persistent_lakehouse_takes_over_scratch_schema(spark, tmp_path):
    scratch_gold = Lakehouse.under(
        spark, new_scratch_folder(spark, "lakehouse"), "yielded_"
    ).gold
    scratch_gold.replace("totals", spark.range(1))
    Lakehouse.under(spark, str(tmp_path), "yielded_").gold.replace(
        "totals", spark.range(2)
    )
    with pytest.raises(ValueError, match="belongs to the lakehouse"):
        scratch_gold.replace("totals", spark.range(3))
    assert spark.table("yielded_gold.totals").count() == 2


def test_append_batch_is_idempotent_and_rejects_unpartitioned_table(spark, lakehouse):
    for batch_id in (0, 1, 1):
        lakehouse.silver.append_batch("events", spark.range(2), batch_id)
    assert lakehouse.silver.read("events").count() == 4
    with pytest.raises(ValueError, match="a stream appends"):
        lakehouse.silver.replace("events", spark.range(1))

    lakehouse.silver.replace("flat", spark.range(1))
    with pytest.raises(ValueError, match="without partitions"):
        lakehouse.silver.append_batch("flat", spark.range(2), 0)


def test_rejects_blank_and_nested_locations(spark, lakehouse, tmp_path):
    with pytest.raises(ValueError, match="lakehouse is blank"):
        Lakehouse.under(spark, " ")
    with pytest.raises(ValueError, match="silver layer is blank"):
        Lakehouse.under(spark, str(tmp_path), elsewhere={"silver": ""})
    with pytest.raises(ValueError, match="within the gold layer"):
        Lakehouse.under(
            spark,
            str(tmp_path),
            elsewhere={"silver": f"{tmp_path}/bronze/../gold/silver"},
        )
    with pytest.raises(ValueError, match="within"):
        lakehouse.extra_layer("reports", lakehouse.gold.root)


def test_replace_does_not_overwrite_managed_table(spark, frame, tmp_path):
    gold = Lakehouse.under(spark, str(tmp_path), "guarded_").gold
    gold.create_schema()
    frame([(1,)], "value int").write.saveAsTable("guarded_gold.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        gold.replace("theirs", frame([(2,)], "value int"))
    assert_rows(spark.table("guarded_gold.theirs"), [(1,)])


def test_replace_rejects_streaming_sink_table(frame, lakehouse):
    events_df = lakehouse.bronze.replace("events", frame([(1,)], "value int"))
    append_available(
        lakehouse.bronze.read_stream("events", events_df.schema),
        lakehouse.silver,
        "events",
    )
    with pytest.raises(ValueError, match="a stream appends"):
        lakehouse.silver.replace("events", events_df)


def test_supports_orc_and_special_characters_in_root_path(spark, frame, tmp_path):
    root = tmp_path / "the team's lake"
    gold = Lakehouse.under(spark, str(root), "orc_", "orc").gold
    rows = [(1, "a"), (2, None)]
    assert_rows(
        gold.replace("totals", frame(rows, "value int, kind string"), "kind"), rows
    )
    assert list(root.glob("gold/totals/kind=a/*.orc"))


@pytest.mark.parametrize("store", [Layer.replace, Layer.append])
def test_uses_high_compression_unless_session_sets_codec(spark, lakehouse, store):
    silver = lakehouse.silver
    df = spark.range(50_000).select(md5(col("id").cast("string")).alias("code"))
    store(silver, "packed", df)
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        store(silver, "chosen", df)
    default_bytes, snappy_bytes = (
        storage.folder_size(spark, silver.folder(table)).bytes
        for table in ("packed", "chosen")
    )
    assert default_bytes < 0.7 * snappy_bytes
    assert_rows(silver.read("packed"), to_records(df))


def test_snapshot_ignores_later_appends_and_can_be_republished_after_drop(
    spark, frame, lakehouse
):
    lakehouse.silver.append("events", frame([("a",)], "event_id string"))
    publish_snapshot(lakehouse.silver.read("events"), lakehouse.gold)
    lakehouse.silver.append("events", frame([("b",)], "event_id string"))
    assert_rows(lakehouse.gold.read(SNAPSHOT_TABLE), [("a",)])

    spark.sql("DROP TABLE gold.live_ae_events")
    publish_snapshot(lakehouse.silver.read("events"), lakehouse.gold)
    assert_rows(spark.table("gold.live_ae_events"), [("a",), ("b",)])


def test_materialise_writes_to_checkpoint_dir(spark, frame):
    files = materialise(frame([(1,)], "value int")).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf = {"spark.master": "yarn"}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "rows")


def test_session_settings_are_restored_and_defaults_do_not_override(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    with session_settings(
        spark,
        {"test.forced": "1"},
        {"spark.sql.session.timeZone": "UTC", "test.default": "2"},
    ):
        assert [spark.conf.get(key) for key in ("test.forced", "test.default")] == [
            "1",
            "2",
        ]
        assert spark.conf.get("spark.sql.session.timeZone") == time_zone
    assert (
        spark.conf.get("test.forced", None) is None
        and spark.conf.get("test.default", None) is None
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), range(20))
    assert len(results) == 19
