"""A combiner for streaming deduplication, which has none of its own."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def deduplicate_within_arrow_batches(
    rows: DataFrame,
    keys: Sequence[str],
    keep_greatest: str | None = None,
    tally_column: str | None = None,
) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` sends every copy of a key to one task, so a sender stuck in a retry loop
    could hand that task a third of the batch. After this step it gets one copy per Arrow batch: the one with
    the greatest value in column ``keep_greatest``, or else the first.

    With ``tally_column`` each Arrow batch also yields a spare copy of its greatest row, which alone has a value in
    that column: the number of rows before thinning. Unlike a metric, it stays exact when tasks are repeated.
    """
    keys = list(keys)

    def one_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if keep_greatest:
                order = pc.array_sort_indices(batch[keep_greatest], order="descending")
            else:
                order = pa.array(np.arange(batch.num_rows))
            ranked = pa.table(batch.select(keys).take(order)).append_column(
                "_row", order
            )
            kept = ranked.group_by(keys, use_threads=False).aggregate(
                [("_row", "first")]
            )
            thinned = batch.take(kept["_row_first"].combine_chunks())
            if tally_column:
                yield batch.take(order[:1]).append_column(
                    tally_column, pa.array([batch.num_rows])
                )
                thinned = thinned.append_column(
                    tally_column, pa.nulls(thinned.num_rows, pa.int64())
                )
            yield thinned

    schema = (
        StructType([*rows.schema]).add(tally_column, "long")
        if tally_column
        else rows.schema
    )
    return rows.mapInArrow(one_of_each, schema)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Each row of a stream once, however late its copies come. Every distinct row is kept as state."""
    return deduplicate_within_arrow_batches(stream, stream.columns).dropDuplicates()
