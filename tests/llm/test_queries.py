"""Tests for the corpus queries on the sample tables."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, assert_matches_sql, get_physical_plan, to_records
from triagelake.llm import queries, queries_sql
from triagelake.llm.__main__ import main


@pytest.fixture
def one_document(tmp_path):
    def write_document(text):
        pq.write_table(
            arrow_table([(7, text)], "doc_id bigint, text string"),
            tmp_path / "documents.parquet",
        )
        return str(tmp_path)

    return write_document


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_duplicates", "contamination", "repeated_passages"]
)
def test_queries_match_reference_sql(spark, sample_tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_tables),
        getattr(queries_sql, name.upper()),
        sample_tables,
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.shard_assignment, queries.contamination]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, tiny_tables, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_physical_plan(query(spark, tiny_tables)),
    )


def test_cli_runs_query(spark, tiny_tables, tmp_path):
    main(["exact-copies", "--tables", tiny_tables, "--output", f"{tmp_path}/copies"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copies"), queries_sql.EXACT_COPIES, tiny_tables
    )


def test_span_reports(spark, one_document):
    # The credential and contact details are synthetic test data.
    sf_dir = one_document(f"é 10.0.0.1 token={'ab' * 16} jo@example.org")
    expected_spans = "assign:11:49,hex:17:49"
    assert to_records(queries.secrets(spark, sf_dir)) == [
        (7, 1, 0, 1, sha256(expected_spans), expected_spans)
    ]
    expected_spans = "email:50:64,ip:2:10"
    assert to_records(queries.personal_spans(spark, sf_dir)) == [
        (7, 1, 1, 0, 0, sha256(expected_spans), expected_spans)
    ]


@pytest.mark.parametrize(("text", "size"), [("é!", 4), (None, 1)])
def test_shard_report(spark, one_document, text, size):
    (row,) = queries.shard_assignment(spark, one_document(text)).collect()
    assert (row.size, row.text_crc32, row.law, row.slot) == (
        size,
        zlib.crc32((text or "").encode()),
        "key",
        0,
    )
    assert row.grown_shard in (row.shard, 8)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_tables, tmp_path):
    table = pq.read_table(f"{tiny_tables}/documents.parquet")
    held_out_ids = {
        doc_id
        for doc_id in table["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in table.to_pylist()
    ]
    pq.write_table(
        table.from_pylist(corrupted_rows, table.schema), tmp_path / "documents.parquet"
    )
    actual = sorted(to_records(queries.languages(spark, str(tmp_path))))
    assert actual == sorted(to_records(queries.languages(spark, tiny_tables)))
    assert {row[0] for row in actual if row[1]} == held_out_ids


def test_training_sequences_preserve_total_token_count(spark, tiny_tables):
    sequences = queries.training_sequences(spark, tiny_tables).collect()
    documents = queries.token_round_trip(spark, tiny_tables).collect()
    assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) == sum(
        row.n_tokens + 1 for row in documents
    )
