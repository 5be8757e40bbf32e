"""Exact deduplication by 128-bit content hash, verified by byte comparison, using only built-in Spark functions.

The first shuffle contains only hashes. Rows with a duplicate hash are then grouped by content. Partial aggregation
combines duplicates before that shuffle, so even a text that makes up a third of the corpus shuffles one row per task.
The grouping key excludes the hash; otherwise Spark would reuse the join's partitions and could not split skewed ones.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
    xxhash64,
)

from triagelake.llm.frames import (
    ascii_lower,
    column,
    materialize_join_side,
    unused_column_names,
    materialize,
    text_or_empty,
)
from triagelake.llm.shortlist import BloomFilteredLookup

KeepStrategy = Literal["smallest", "largest"]


def content_hash(content: Column) -> Column:
    """Return the 16-byte MD5 digest. A weak hash is safe here because matches are always verified by content."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    ignore_ascii_case: bool = False,
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Add ``keep_id`` (the id retained among identical texts), ``group_size`` and a ``kept`` flag to every row.

    Null and empty texts form one group. A null id is retained only if its group has no other id. Rows with the same id
    and text all count toward ``group_size`` and are marked identically; `drop_exact_duplicates` keeps one of them.
    """
    hash_col, content_col, keep_id_col, size_col = unused_column_names(
        docs, "digest", "content", "winner", "size"
    )
    hashed_docs, duplicate_hashes = _hash_rows(
        docs.withColumn(content_col, _normalized_text(ignore_ascii_case)),
        hash_col,
        hash_fn(col(content_col)),
    )
    agg_fn = {"smallest": F.min, "largest": F.max}[keep]
    groups = materialize(
        duplicate_hashes.listed(hashed_docs)
        .groupBy(content_col)
        .agg(agg_fn("doc_id").alias(keep_id_col), count("*").alias(size_col))
        .withColumn(hash_col, hash_fn(col(content_col)))
    )

    # If there are no hash collisions, the final join does not need the content in its join key.
    collision_free = groups.groupBy(hash_col).count().filter(col("count") > 1).isEmpty()
    join_keys = [hash_col] if collision_free else [hash_col, content_col]
    keep_id = coalesce(keep_id_col, "doc_id")
    return hashed_docs.join(
        materialize_join_side(groups.select(*join_keys, keep_id_col, size_col)),
        join_keys,
        "left",
    ).select(
        *map(column, docs.drop("keep_id", "group_size", "kept").columns),
        keep_id.alias("keep_id"),
        coalesce(size_col, lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    ignore_ascii_case: bool = False,
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return exactly one unchanged row per `mark_exact_duplicates` group, breaking id ties by a hash of the row."""
    (hash_col,), content = unused_column_names(docs, "digest"), _normalized_text(
        ignore_ascii_case
    )
    hashed_docs, duplicate_hashes = _hash_rows(docs, hash_col, hash_fn(content))
    input_cols = [column(name) for name in docs.columns]
    agg_fn, null_order = {"smallest": (min_by, isnull), "largest": (max_by, isnotnull)}[
        keep
    ]
    sort_key = struct(
        null_order("doc_id"), "doc_id", xxhash64(struct(*input_cols).cast("string"))
    )
    deduplicated = (
        duplicate_hashes.listed(hashed_docs)
        .groupBy(content)
        .agg(agg_fn(struct(*input_cols), sort_key).alias("winner"))
    )
    return (
        duplicate_hashes.unlisted(hashed_docs)
        .select(*input_cols)
        .union(deduplicated.select("winner.*"))
    )


def _normalized_text(ignore_ascii_case: bool) -> Column:
    return ascii_lower(text_or_empty()) if ignore_ascii_case else text_or_empty()


def _hash_rows(
    docs: DataFrame, hash_col: str, hash_expr: Column
) -> tuple[DataFrame, BloomFilteredLookup]:
    """Return the rows with a hash column added, and a lookup of the hashes that occur more than once."""
    # A non-nullable join key stops Spark from inferring a null filter that would hash every text a second time.
    hashed_docs = docs.withColumn(hash_col, coalesce(hash_expr, lit(b"")))
    return hashed_docs, BloomFilteredLookup(
        hashed_docs.groupBy(hash_col).count().filter(col("count") > 1).select(hash_col),
        hash_col,
    )
