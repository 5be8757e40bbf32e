"""Text span utilities. A span has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive)."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat_ws,
    format_string,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from triagelake.llm.frames import let


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each row containing a match for ``pattern``. Arrow filters much faster than `re`."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield row_index, texts[row_index].as_py()


def drop_contained_spans(spans: Iterable, known_spans: Iterable) -> list:
    """Return the spans that are not fully contained in any of ``known_spans``."""
    ranges = sorted((span.start, span.end) for span in known_spans)
    starts = [start for start, _ in ranges]
    max_ends = [0, *accumulate((end for _, end in ranges), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span.kind.isin(list(kinds)))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and take the first span's kind."""

    def to_sortable_span(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("start", "end", "kind")))

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField("end", greatest(last_span.end, span.end))
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(span.start < last_span.end, merged_spans).otherwise(
            array_append(acc, span)
        )

    def build_redacted_text(parts: Column) -> Column:
        def get_text_before_span(span_index: Column, end: Column) -> Column:
            start = coalesce(get(parts.merged, span_index - 1).end, lit(0))
            return concat_ws("", F.slice(parts.characters, start + 1, end - start))

        redacted_segments = transform(
            parts.merged,
            lambda span, index: format_string(
                "%s[%s]", get_text_before_span(index, span.start), span.kind
            ),
        )
        return concat_ws(
            "",
            redacted_segments,
            get_text_before_span(size(parts.merged), size(parts.characters)),
        )

    sorted_spans = sort_array(transform(spans, to_sortable_span))
    disjoint_spans = aggregate(
        sorted_spans,
        array().cast("array<struct<start: int, end: int, kind: string>>"),
        merge_span,
    )
    # Split into a character array for O(1) indexing; indexing a string scans it from the start.
    parts = struct(split(text, "").alias("characters"), disjoint_spans.alias("merged"))
    return when(size(spans) > 0, let(parts, build_redacted_text)).otherwise(text)
