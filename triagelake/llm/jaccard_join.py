"""An exact Jaccard self-join on word shingles that returns groups of near duplicates.

This module converts documents to distinct token sets and prunes those that cannot reach the similarity threshold.
`triagelake.llm.token_groups` joins the remaining sets using a token-group matrix.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from triagelake.llm.batches import (
    to_binary_array,
    enumerate_runs,
    map_texts,
    lengths_to_offsets,
    to_list_array,
)
from triagelake.llm.frames import (
    column,
    document_key,
    materialize_merge_side,
    materialize_join_side,
    unused_column_names,
    materialize,
)
from triagelake.llm.shortlist import BloomFilteredLookup
from triagelake.llm.token_groups import similar_set_components, similar_set_weights
from triagelake.llm.words import mix64, hash_ngrams, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) for each row.

    A document is represented by its distinct shingles of ``shingle_words`` words, after lowercasing A to Z and
    splitting on ASCII whitespace. A shorter text is one shingle. A text without words has none and matches nothing.
    Two sets are linked when their Jaccard similarity is at least ``similarity_percent``. The result is exact, except
    that shingles are compared by 64-bit hash.

    Duplicate rows are linked like any identical texts, and each produces an output row. Rows with a null id are also
    linked, but ``component_id`` is null only if the component has no other id.
    """
    shingled_docs, components = _run_similarity_join(
        docs, shingle_words, similarity_percent
    )
    return shingled_docs.join(components, "digest", "left").select(
        "document.doc_id",
        "n_shingles",
        coalesce("winner.doc_id", "document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group found by `near_duplicate_groups`.

    Ties are broken by text hash, and rows with the same id and text are deduplicated. Texts without words are all kept.
    """
    shingled_docs, components = _run_similarity_join(
        docs, shingle_words, similarity_percent
    )
    join_key, keep_col = unused_column_names(docs, "document", "stays")
    duplicate_keys = materialize(
        shingled_docs.join(components, "digest")
        .groupBy(
            col("document").alias(join_key),
            (col("document") == col("winner")).alias(keep_col),
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    passthrough_docs = (
        BloomFilteredLookup(duplicate_keys.select(join_key), join_key)
        .unlisted(keyed_docs)
        .drop(join_key)
    )
    tied_keys = duplicate_keys.filter(keep_col).select(join_key)
    if tied_keys.isEmpty():
        return passthrough_docs
    row = struct(*map(column, docs.columns))
    deduplicated = (
        BloomFilteredLookup(tied_keys, join_key)
        .listed(keyed_docs)
        .groupBy(join_key)
        .agg(min_by(row, row.cast("string")))
    )
    return passthrough_docs.union(deduplicated.toDF("document", "row").select("row.*"))


def count_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other rows directly linked to it in `near_duplicate_groups`.

    Identical sets are counted by their multiplicity. Distinct sets must be compared pairwise, so unlike grouping this
    takes quadratic time in the size of a near-duplicate cluster.
    """
    shingled_docs, token_sets = _build_token_sets(
        docs, shingle_words, similarity_percent
    )
    weighted_sets = token_sets.join(
        materialize_merge_side(similar_set_weights(token_sets, similarity_percent)),
        "set_no",
        "left",
    )
    link_counts = weighted_sets.select(
        "digest", (col("weight") - 1 + zeroifnull("linked_weight")).alias("n_links")
    )
    return shingled_docs.join(link_counts, "digest", "left").select(
        "document.doc_id", zeroifnull("n_links").alias("n_links")
    )


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document``, ``n_shingles`` and set ``digest``, and the ``winner`` for each candidate digest."""
    shingled_docs, token_sets = _build_token_sets(docs, shingle_words, percent)
    components = similar_set_components(token_sets, percent)
    labelled_sets = token_sets.join(
        materialize_join_side(components), "set_no", "left"
    ).withColumn("component", coalesce("component", "set_no"))
    representatives = materialize_join_side(
        labelled_sets.groupBy("component").agg(_first_document().alias("winner"))
    )
    return shingled_docs, materialize_join_side(
        labelled_sets.join(representatives, "component").select("digest", "winner")
    )


def _first_document() -> Column:
    return min_by("document", struct(isnull("document.doc_id"), "document"))


def _build_token_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingled rows, and each distinct candidate set with its first ``document`` and row count ``weight``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.select("doc_id", "text", document_key().alias("document"))
    shingled_docs = materialize(
        map_texts(
            texts.join(
                materialize_merge_side(
                    _count_unique_tokens(texts, shingle_words, percent)
                ),
                "doc_id",
                "left",
            ),
            partial(_summarize_shingle_sets, shingle_words, percent),
            "n_shingles bigint, digest binary, tokens array<bigint>",
            keep=["document"],
            arguments=["private"],
        )
    )
    token_sets = materialize(
        shingled_docs.filter(size("tokens") > 0)
        .groupBy("digest")
        .agg(
            _first_document().alias("document"),
            first("tokens").alias("tokens"),
            count("*").alias("weight"),
        )
        .withColumn("set_no", monotonically_increasing_id())
    )
    return shingled_docs, token_sets


def _count_unique_tokens(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``doc_id`` and ``private``, a lower bound on the number of its tokens that appear in no other row.

    Only a fraction of the hash space is counted, a third more than the fraction of tokens a match may leave unshared.
    This prunes nearly all documents without a match at a fraction of the shuffle cost, and never prunes a true match.
    """
    share = min(1.0, (101 - percent) / 100 * 4 / 3)
    sampled_tokens = map_texts(
        texts, partial(_tokens_in_range, shingle_words, share), "tokens array<bigint>"
    )
    unique_tokens = (
        sampled_tokens.select("doc_id", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .select("doc_id", lit(1).alias("private"), lit(0).alias("rows"))
    )
    return (
        unique_tokens.union(texts.select("doc_id", lit(0), lit(1)))
        .groupBy("doc_id")
        .agg(F.sum("private").alias("private"), F.sum("rows").alias("rows"))
        .filter(col("rows") == 1)
        .drop("rows")
    )


def _build_shingle_sets(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices, positions = enumerate_runs(shingle_counts)
    tokens = hash_ngrams(
        words,
        words.first[text_indices] + positions,
        np.minimum(words.counts, shingle_words)[text_indices],
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_new = (positions == 0) | (tokens != np.roll(tokens, 1))
    return tokens[is_new], lengths_to_offsets(is_new)[offsets]


def _tokens_in_range(
    shingle_words: int, share: float, texts: pa.Array
) -> list[pa.Array]:
    tokens, offsets = _build_shingle_sets(shingle_words, texts)
    in_range = (tokens & 0xFFFF) < share * 0x10000
    return [to_list_array(tokens[in_range], lengths_to_offsets(in_range)[offsets])]


def _summarize_shingle_sets(
    shingle_words: int, percent: int, texts: pa.Array, private: pa.Array
) -> list:
    """Return each set's size, 128-bit digest and tokens, omitting the tokens if too many are unshared for a match."""
    tokens, offsets = _build_shingle_sets(shingle_words, texts)
    sizes = np.diff(offsets)
    digest_halves = [
        np.diff(lengths_to_offsets(hashes)[offsets])
        for hashes in (tokens, mix64(tokens.view(np.uint64)).view(np.int64))
    ]
    digests = to_binary_array(
        np.column_stack(digest_halves).ravel(), 2 * np.arange(len(sizes) + 1)
    )
    is_candidate = 100 * (sizes - private.fill_null(0).to_numpy()) >= percent * sizes
    return [
        sizes,
        digests,
        to_list_array(
            tokens[np.repeat(is_candidate, sizes)],
            lengths_to_offsets(sizes * is_candidate),
        ),
    ]
