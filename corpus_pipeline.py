"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last only
filter rows and preserve the schema. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from triagelake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    queries,
)
from triagelake.llm.frames import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the ``lang`` labels.

    Documents mixing known languages are kept. ``lang`` is nullable; if all null, only texts without letters are dropped.
    """
    model = language_id.train_language_model(docs.filter(~queries.is_held_out()))
    return language_id.filter_by_language(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest ID (nulls last)."""
    return exact_dedup.drop_exact_duplicates(
        docs, keep="largest", ignore_ascii_case=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by Jaccard similarity >= 0.75 on 5-word shingles. Keep one row each, with the smallest ID (nulls last)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(docs, queries.benchmark(spark, sf_dir))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text."""
    encoded_df = bpe.round_trip(docs, bpe.WordTokenizer.load())
    return encoded_df.select(
        "doc_id", "n_tokens", *queries.token_digests(), "token_ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
