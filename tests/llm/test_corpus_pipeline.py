"""End-to-end tests that run the corpus pipeline stages in sequence."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, random_words
from tests.support import arrow_table
from triagelake.llm.frames import materialize

BENCHMARK_ITEM = random_words(1, 20)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        arrow_table([(1, " ".join(BENCHMARK_ITEM))], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        arrow_table([], "doc_id bigint, text string, lang string"),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("lang", ["en", None])
def test_each_stage_drops_expected_rows(spark, corpus, folder, lang):
    exact_base = random_words(2, 80)
    near_base = random_words(3, 200)
    uppercased = [word.replace("w", "W") for word in exact_base]
    texts = [
        exact_base,
        uppercased,
        near_base,
        replace_random_words(near_base, 1, 2),
        random_words(4, 40) + BENCHMARK_ITEM[5:15],
        random_words(5, 30_000),
    ]
    docs = corpus([*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]).withColumn(
        "lang", lit(lang).cast("string")
    )
    columns = docs.columns
    expected_ids = [row.doc_id for row in docs.select("doc_id").collect()]
    dropped_ids_by_stage = [
        [9001, 9002, 9003, None, 2**63 - 1],
        [0, 9005],
        [3],
        [4],
        [],
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str), name
    assert docs.filter(
        (col("n_tokens") == 0) | (length("token_ids") != 4 * col("n_tokens"))
    ).isEmpty()


def test_empty_corpus_returns_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
