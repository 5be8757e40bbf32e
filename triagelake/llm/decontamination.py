"""Finding benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

Every k words in a row are hashed, and of every w hashes in a row the smallest is kept as a fingerprint. Two texts that
share w + k - 1 words keep the same fingerprint at the same place in them, so joining fingerprints misses no shared
window. Each hit is then extended to the whole window and compared word for word, so none is false either.
"""

from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from triagelake.llm.frames import (
    ascii_lower,
    column,
    document_key,
    materialize_join_side,
    let,
    unused_column_names,
    materialize,
    text_or_empty,
)
from triagelake.llm.shortlist import BloomFilteredLookup

WINDOW_WORDS = 10
GRAM_WORDS = 6

# A word: ASCII letters and digits, and anything beyond ASCII. Java matches a listed class much faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


class _WinnowingConfig(NamedTuple):
    """Settings that are sure to find every shared span of ``span_words``."""

    span_words: int
    gram_words: int

    def fingerprints(self, rows: DataFrame, key: str) -> DataFrame:
        """Each ``fingerprint`` of a row's ``words``, once, with its position ``at`` and the row's key.

        Every span becomes a row beside the word before it, so that all runs as generated code, as lambdas do not.
        """
        size = F.size("words")
        padded = array_prepend("words", "")
        shifts = [
            F.slice(padded, shift + 1, size - self.span_words + 1)
            for shift in range(self.span_words + 1)
        ]
        spans = rows.select(
            key, posexplode(when(size >= self.span_words, arrays_zip(*shifts)))
        )

        words = {
            f"word_{shift}": xxhash64(col("col")[str(shift)])
            for shift in range(len(shifts))
        }
        runs = zip(*(list(words)[shift:] for shift in range(self.gram_words)))
        grams = {f"gram_{shift}": xxhash64(*run) for shift, run in enumerate(runs)}
        kept = _leftmost_min_hash(list(grams)[1:], 0)
        kept_before = _leftmost_min_hash(list(grams)[:-1], -1)
        is_new = (col("pos") == 0) | (kept.at != kept_before.at)
        return (
            spans.withColumns(words)
            .withColumns(grams)
            .select(key, inline(when(is_new, array(kept))))
        )


def _leftmost_min_hash(grams: list[str], shift: int) -> Column:
    smallest = reduce(least, map(col, grams))
    offset = coalesce(
        *(when(col(gram) == smallest, place) for place, gram in enumerate(grams, shift))
    )
    return struct(smallest.alias("fingerprint"), (col("pos") + offset).alias("at"))


def tokenize_words(text: Column) -> Column:
    """The words that documents and benchmark items are compared by."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """All rows with ``hit_words``, the sorted positions of words inside a benchmark window, and those ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item; a shorter
    item is one window, and an item without words has none. An item with a null id hits words but is not listed.
    Each row is judged by its own text, whatever its id, so null ids and repeated rows need no rule.
    ``gram_words`` changes the cost and never the result.
    """
    (key,) = unused_column_names(docs, "document")
    hits = _find_contamination_hits(
        docs, benchmark, window_words, gram_words
    ).withColumnRenamed("document", key)
    others = docs.drop("hit_words", "item_ids")
    return (
        others.withColumn(key, document_key())
        .join(materialize_join_side(hits), key, "left")
        .select(
            *map(column, others.columns),
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """The rows, unchanged, in which `mark_contamination` finds no window."""
    (key,) = unused_column_names(docs, "document")
    contaminated = _find_contamination_hits(
        docs, benchmark, window_words, gram_words
    ).select(col("document").alias(key))
    return (
        BloomFilteredLookup(contaminated, key)
        .unlisted(docs.withColumn(key, document_key()))
        .drop(key)
    )


def _find_contamination_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """``document``, ``hit_words`` and ``item_ids`` of the contaminated documents."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    candidates = _find_candidate_spans(
        texts, _build_winnowing_tiers(windows, window_words, gram_words)
    )

    def passages(words: Column) -> Column:
        inside = F.filter(
            "spans", lambda span: span.start + span.length <= F.size(words)
        )
        return transform(
            inside,
            lambda span: span.withField(
                "passage", _join_words(F.slice(words, span.start + 1, span.length))
            ),
        )

    suspects = BloomFilteredLookup(candidates, "document").join(texts)
    extended = suspects.select(
        "document", inline(let(tokenize_words(col("text")), passages))
    )
    items = materialize_join_side(
        windows.select("item_id", _join_words(col("words")).alias("passage"))
    )
    covered = collect_set(sequence("start", col("start") + col("length") - 1))
    return (
        extended.join(items, "passage")
        .groupBy("document")
        .agg(
            sort_array(array_distinct(flatten(covered))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``item_id`` and ``words`` of each different window of each item."""

    def windows(words: Column) -> Column:
        length = greatest(lit(1), least(F.size(words), lit(window_words)))
        return transform(
            _window_starts(words, length),
            lambda start: F.slice(words, start + 1, length),
        )

    return benchmark.select(
        "item_id", explode(let(tokenize_words(text_or_empty()), windows)).alias("words")
    ).distinct()


def _build_winnowing_tiers(
    windows: DataFrame, window_words: int, gram_words: int
) -> list[tuple[_WinnowingConfig, DataFrame]]:
    """Settings with the windows that they serve. Short items, if any, get denser fingerprints of their own."""
    is_full = F.size("words") == window_words
    tiers = {window_words: windows.filter(is_full)}
    shortest = windows.filter(~is_full).agg(F.min(F.size("words"))).first()[0]
    if shortest:
        tiers[shortest] = windows.filter(~is_full)
    return [
        (_WinnowingConfig(span, min(span, gram_words)), served)
        for span, served in tiers.items()
    ]


def _find_candidate_spans(
    texts: DataFrame, tiers: list[tuple[_WinnowingConfig, DataFrame]]
) -> DataFrame:
    """``document`` and the ``spans`` of it that line up with a window at a shared fingerprint."""
    words = texts.select("document", tokenize_words(col("text")).alias("words"))

    def hits(winnowing: _WinnowingConfig, served: DataFrame) -> DataFrame:
        openings = served.select(
            F.size("words"), F.slice("words", 1, winnowing.span_words)
        ).toDF("length", "words")
        wanted = (
            winnowing.fingerprints(openings, "length")
            .withColumnRenamed("at", "offset")
            .distinct()
        )
        return BloomFilteredLookup(wanted, "fingerprint").join(
            winnowing.fingerprints(words, "document")
        )

    return (
        reduce(DataFrame.union, starmap(hits, tiers))
        .withColumn("start", col("at") - col("offset"))
        .filter(col("start") >= 0)
        .groupBy("document")
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )


def _window_starts(values: Column, length: Column | int) -> Column:
    """The positions, from 0, at which ``length`` elements of an array remain."""
    return when(
        F.size(values) >= length, sequence(lit(0), F.size(values) - length)
    ).otherwise(array())


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words)
