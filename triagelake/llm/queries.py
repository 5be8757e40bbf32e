"""Queries that run each corpus operator on a folder's full ``documents`` table, reducing large outputs to hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    sort_array,
    trim,
)

from triagelake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    personal_data,
    secret_scan,
    sharding,
    spans,
    substring_dedup,
    training_order,
)
from triagelake.llm.frames import ascii_lower, materialize, text_or_empty
from triagelake.llm.personal_candidates import STRICT_KINDS
from triagelake.sources.scratch import new_scratch_folder
from triagelake.sources.tables import SourceTables

SHARDS = 8
SHUFFLE_KEY = "epoch-0"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and, where known, ``lang``."""
    return SourceTables(spark, folder).read("documents")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return SourceTables(spark, folder).read("benchmark")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language ID training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def token_digests() -> list[Column]:
    """Return SHA-256 columns for the token ids and decoded text from `bpe.round_trip`."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shuffled training shards under the shared scratch folder and read back every sequence."""
    shards_path = new_scratch_folder(spark, "training-shards")
    training_order.write_training_shards(
        documents(spark, folder), shards_path, bpe.WordTokenizer.load(), SHUFFLE_KEY
    )
    sequences_df = training_order.read_training_shards(spark, shards_path)
    return sequences_df.withColumn("ids_sha256", sha2("token_ids", 256)).drop(
        "token_ids"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets, using the rules plus formats learned from rule matches and synthetic tokens."""
    docs_df = documents(spark, folder)
    formats = secret_scan.learn_formats(
        secret_scan.label_with_rules(docs_df).union(
            secret_scan.generate_synthetic_secrets(spark)
        )
    )
    return _build_span_report(
        secret_scan.find_secrets(docs_df, formats),
        col("secrets"),
        secret_scan.RULE_KINDS,
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, using the strict formats plus a classifier trained on this corpus."""
    docs_df = documents(spark, folder)
    pii_df = personal_data.find_personal_data(
        docs_df, personal_data.train_span_model(docs_df)
    )
    return _build_span_report(pii_df, col("personal_data"), STRICT_KINDS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return jaccard_join.near_duplicate_groups(documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    doc_sizes_df = materialize(
        documents(spark, folder).select(
            "doc_id", size, crc32(text_or_empty()).alias("text_crc32")
        )
    )
    return sharding.assign_shards(
        doc_sizes_df, SHARDS, order_by=doc_sizes_df.columns
    ).select(
        *doc_sizes_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and segment count, using a model trained without the holdout set."""
    docs_df = documents(spark, folder)
    model = language_id.train_language_model(docs_df.filter(~is_held_out()))
    return language_id.identify_languages(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest (newest) id in each group as kept."""
    docs_df = documents(spark, folder).withColumn(
        "text_sha256", sha2(ascii_lower(text_or_empty()), 256)
    )
    marked_df = exact_dedup.mark_exact_duplicates(
        docs_df, keep="largest", ignore_ascii_case=True
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    n_words = regexp_count(text_or_empty(), lit(decontamination.WORD_PATTERN)).cast(
        "bigint"
    )
    docs_df = documents(spark, folder).withColumn("n_words", n_words)
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return decontamination.mark_contamination(docs_df, benchmark(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the ids and decoded text."""
    encoded_df = bpe.round_trip(documents(spark, folder), bpe.WordTokenizer.load())
    return encoded_df.select("doc_id", "n_tokens", *token_digests())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the removed word count and a hash of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = substring_dedup.remove_repeated_passages(documents(spark, folder))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _build_span_report(
    df: DataFrame, spans_col: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each document's span count per base kind, a hash of its base spans, and all its spans as a string."""
    return df.select(
        "doc_id",
        *(
            F.size(spans.filter_spans_by_kind(spans_col, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_spans_by_kind(spans_col, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )
