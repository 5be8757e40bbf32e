"""Remove long passages that already occur in an earlier document, using difference-cover anchors.

A difference cover modulo v is a set of residues among which every difference occurs (Burkhardt and Kärkkäinen, 2003).
For any two positions, some common shift smaller than v therefore puts both in the cover. Hashing a short anchor only
at cover positions (about one word in five) guarantees that two copies of a window share an anchor at the same offset.

Shared anchors are expanded to the full windows that contain them, and identical windows are grouped to find their
first document. There is no pairwise comparison, so the cost stays linear however many documents repeat a passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from triagelake.llm.batches import (
    to_binary_array,
    enumerate_runs,
    map_texts,
    lengths_to_offsets,
    to_list_array,
)
from triagelake.llm.exact_dedup import content_hash
from triagelake.llm.frames import (
    document_key,
    materialize_merge_side,
    let,
    unused_column_names,
    materialize,
)
from triagelake.llm.words import hash_ngrams, split_words

WINDOW_WORDS = 50


@dataclass(frozen=True)
class DifferenceCover:
    """Sorted residues whose pairwise differences cover every value modulo ``period``."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period or list(self.residues) != sorted(
            {r % self.period for r in self.residues}
        ):
            raise ValueError(
                f"{self.residues} is no ascending difference cover modulo {self.period}"
            )

    def count_below(self, ends: np.ndarray) -> np.ndarray:
        """Count the cover positions strictly below each position in ``ends``."""
        periods, remainder = np.divmod(np.maximum(ends, 0), self.period)
        return periods * len(self.residues) + np.searchsorted(self.residues, remainder)

    def positions(self, numbers: np.ndarray) -> np.ndarray:
        """Return the cover position for each zero-based index in ``numbers``."""
        periods, residue_idx = np.divmod(numbers, len(self.residues))
        return periods * self.period + np.take(self.residues, residue_idx)


# The perfect difference set of order 5, in which every difference occurs exactly once.
SPARSE_COVER = DifferenceCover(31, (0, 1, 3, 8, 12, 18))


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    cover: DifferenceCover = SPARSE_COVER,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, deduplicated ``text``, ``n_words``, ``n_removed`` and the ``removed`` ranges.

    Words are split on ASCII whitespace. A word is removed if it is in a window of ``window_words`` words that also
    occurs in an input document with a smaller id. Its trailing whitespace is removed too; all other bytes are
    preserved. Ranges are zero-based, end-exclusive word indices. Windows are compared by 128-bit hashes.

    Repeats within a document are kept, and rows with the same id are not deduplicated against each other. Rows with a
    null id are left unchanged and cause no removals from other rows.
    """
    if window_words < cover.period:
        raise ValueError(
            f"windows of {window_words} words need a cover with at most that period"
        )
    key_col, ranges_col = unused_column_names(docs, "document", "ranges")
    texts = docs.filter(isnotnull("doc_id")).select(
        document_key().alias("document"), "text"
    )
    doc_anchors = materialize(
        map_texts(
            texts.withColumn("digest", content_hash(col("text"))),
            partial(_compute_anchors, window_words, cover),
            "n_words int, anchors array<bigint>",
            keep=["document", "digest"],
        ).filter(col("n_words") >= window_words)
    )
    exact_duplicates = materialize(_find_duplicate_documents(doc_anchors))
    shared_anchors = _find_shared_anchors(doc_anchors).join(
        exact_duplicates.hint("merge"), "document", "left_anti"
    )
    partial_duplicates = _find_repeated_ranges(
        texts.join(materialize_merge_side(shared_anchors), "document"),
        window_words,
        cover,
    )
    removal_ranges = exact_duplicates.union(partial_duplicates).toDF(
        key_col, ranges_col
    )
    return map_texts(
        docs.withColumn(key_col, document_key()).join(
            materialize_merge_side(removal_ranges), key_col, "left"
        ),
        _remove_ranges,
        "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>",
        keep,
        [ranges_col],
    )


def _find_duplicate_documents(doc_anchors: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier documents, each with one full-text range. These need no window search."""
    digests = doc_anchors.select("document", "document.doc_id", "digest", "n_words")
    full_range = array(struct(lit(0).alias("start"), col("n_words").alias("end")))
    return _filter_later_occurrences(digests, ["digest"]).select(
        "document", full_range.alias("ranges")
    )


def _find_shared_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Return each ``document`` with the indices (``numbers``) of its anchors that also occur in a different text."""
    anchors = doc_anchors.select(
        "document.*", posexplode("anchors").alias("number", "anchor")
    )
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("text_hash") < F.max("text_hash")).alias("is_shared")
    )
    matches = anchors.join(
        materialize_merge_side(anchor_flags.filter("is_shared").select("anchor")),
        "anchor",
        "left_semi",
    )
    indices_by_doc = matches.groupBy("doc_id", "text_hash").agg(
        collect_set("number").alias("numbers")
    )
    return indices_by_doc.select(
        struct("doc_id", "text_hash").alias("document"), "numbers"
    )


def _filter_later_occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose keys also occur with a smaller ``doc_id``."""
    first_occurrences = (
        df.groupBy(keys)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    return df.join(materialize_merge_side(first_occurrences), keys).filter(
        col("doc_id") > col("first_id")
    )


def _find_repeated_ranges(
    candidates: DataFrame, window_words: int, cover: DifferenceCover
) -> DataFrame:
    """Return the key and the word ranges to remove for each document with duplicate passages."""
    windows = map_texts(
        candidates,
        partial(_expand_anchors_to_windows, window_words, cover),
        "windows array<struct<start: int, high: bigint, low: bigint>>",
        keep=["document"],
        arguments=["numbers"],
    ).select("document.*", inline("windows"))
    return (
        _filter_later_occurrences(windows, ["high", "low"])
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .select(
            struct("doc_id", "text_hash"),
            let(col("starts"), partial(_merge_windows, window_words)),
        )
    )


def _merge_windows(window_words: int, starts: Column) -> Column:
    """Merge overlapping or adjacent windows into ranges. ``starts`` must be sorted in ascending order."""
    first_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start - get(starts, i - 1) > window_words)
    )
    last_starts = F.filter(
        starts,
        lambda start, i: coalesce(get(starts, i + 1) - start > window_words, lit(True)),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("start"), (last + window_words).alias("end")
        ),
    )


def _compute_anchors(
    window_words: int, cover: DifferenceCover, texts: pa.Array
) -> list:
    """Return word counts and anchor hashes, using the longest anchor that fits a window after the maximum shift."""
    words = split_words(texts)
    anchor_words = window_words - cover.period + 1
    anchor_counts = cover.count_below(words.counts - anchor_words + 1) * (
        words.counts >= window_words
    )
    text_idx, anchor_idx = enumerate_runs(anchor_counts)
    anchors = hash_ngrams(
        words, words.first[text_idx] + cover.positions(anchor_idx), anchor_words
    )
    return [words.counts, to_list_array(anchors, lengths_to_offsets(anchor_counts))]


def _expand_anchors_to_windows(
    window_words: int, cover: DifferenceCover, texts: pa.Array, numbers: pa.ListArray
) -> list[pa.Array]:
    """Return the start and hash of every window that contains an anchor in ``numbers``, once per window."""
    words = split_words(texts)
    text_idx = pc.list_parent_indices(numbers).to_numpy()
    anchor_pos = cover.positions(numbers.flatten().to_numpy())
    begin = words.first[text_idx] + np.maximum(anchor_pos - cover.period + 1, 0)
    end = (
        words.first[text_idx]
        + np.minimum(anchor_pos, words.counts[text_idx] - window_words)
        + 1
    )
    window_starts = np.flatnonzero(
        _coverage_mask(len(words.starts), begin[begin < end], end[begin < end])
    )

    offsets = np.searchsorted(window_starts, np.append(words.first, len(words.starts)))
    relative_starts = (window_starts - np.repeat(words.first, np.diff(offsets))).astype(
        np.int32
    )
    high, low = (
        hash_ngrams(words, window_starts, window_words, seed) for seed in (2, 3)
    )
    return [
        to_list_array(
            pa.StructArray.from_arrays(
                [relative_starts, high, low], ["start", "high", "low"]
            ),
            offsets,
        )
    ]


def _remove_ranges(texts: pa.Array, ranges: pa.ListArray) -> list:
    words = split_words(texts)
    text_idx = pc.list_parent_indices(ranges).to_numpy()
    flat_ranges = ranges.flatten()
    start, end = (flat_ranges.field(name).to_numpy() for name in ("start", "end"))
    byte_offsets = np.append(words.starts, len(words.data))
    start_byte = byte_offsets[words.first[text_idx] + start]
    end_byte = np.minimum(
        byte_offsets[words.first[text_idx] + end], words.text_offsets[text_idx + 1]
    )

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    remaining_bytes = words.data[~_coverage_mask(len(words.data), start_byte, end_byte)]
    return [
        to_binary_array(
            remaining_bytes,
            words.text_offsets
            - lengths_to_offsets(sum_per_text(end_byte - start_byte)),
        ),
        words.counts,
        sum_per_text(end - start),
        to_list_array(flat_ranges, lengths_to_offsets(sum_per_text(None))),
    ]


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
