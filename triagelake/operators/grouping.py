"""Detection of duplicate candidates in large tables, so that unique rows can skip the shuffle.

Published tables compress about 50x and rarely contain duplicates. Grouping all rows would shuffle many times
their stored size, and spill as much again on both sides of the shuffle.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from triagelake.operators.joins import bloom_anti_join, bloom_semi_join
from triagelake.sources.scratch import materialise

# Up to this row count, a full shuffle is cheaper than detecting duplicates first.
SMALL_TABLE_ROWS = 250_000

# At this hash length, about 0.1% of a billion rows have a collision.
_HASH_BITS = 40

# Approximate number of hashes a task sorts at a time, regardless of table or partition size.
HASHES_AT_ONCE = 2**21

# Minimum number of ranges for a hash's offset within its range to fit in an int32.
_FEWEST_RANGES = 2 ** (_HASH_BITS - 31)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows whose ``keys`` are guaranteed unique. Nulls compare equal.

    Only a hash of each row's keys is shuffled. The candidates include hash collisions, so the caller must still
    compare the full keys. ``df`` is evaluated several times, so its keys must be deterministic.
    ``row_count`` is the size of the source table. For a small table, all rows are treated as candidates.
    """
    if row_count <= SMALL_TABLE_ROWS:
        return df, df.limit(0)
    hashed_df = df.withColumn(
        "_key_hash", shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS)
    )
    duplicate_hashes_df = materialise(
        _find_duplicate_hashes(hashed_df.select("_key_hash"), row_count)
    )
    return (
        bloom_semi_join(hashed_df, duplicate_hashes_df, ["_key_hash"]).drop(
            "_key_hash"
        ),
        bloom_anti_join(hashed_df, duplicate_hashes_df, ["_key_hash"]).drop(
            "_key_hash"
        ),
    )


def _find_duplicate_hashes(hashes_df: DataFrame, row_count: int) -> DataFrame:
    """Return each ``_key_hash`` that occurs more than once.

    A grouped count would keep a counter for nearly every row and spill on both sides of the shuffle. Instead,
    hashes are shuffled as packed lists of four-byte offsets within a range. A list holds each hash at most twice,
    so duplicates are reduced map-side. The numbers of ranges and tasks scale with the table size.
    """
    num_partitions = ceil(row_count / HASHES_AT_ONCE)
    range_width = ceil(2**_HASH_BITS / max(_FEWEST_RANGES, 8 * num_partitions))

    def group_by_range(chunks: list[np.ndarray]) -> pa.RecordBatch:
        unique_hashes, counts = np.unique(np.concatenate(chunks), return_counts=True)
        ranges, offsets = np.divmod(
            unique_hashes.repeat(np.minimum(counts, 2)), range_width
        )
        range_ids, starts = np.unique(ranges, return_index=True)
        offset_lists = pa.ListArray.from_arrays(
            np.append(starts, len(offsets)).astype(np.int32), offsets.astype(np.int32)
        )
        return pa.record_batch([range_ids, offset_lists], names=["range", "offsets"])

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_count = [], 0
        for batch in batches:
            chunks.append(batch.column(0).to_numpy())
            buffered_count += len(batch)
            if buffered_count >= HASHES_AT_ONCE:
                yield group_by_range(chunks)
                chunks, buffered_count = [], 0
        if buffered_count:
            yield group_by_range(chunks)

    def find_duplicates(table: pa.Table) -> pa.Table:
        offsets, counts = np.unique(
            table["offsets"].combine_chunks().flatten().to_numpy(), return_counts=True
        )
        return pa.table(
            {
                "_key_hash": offsets[counts > 1].astype(np.int64)
                + table["range"][0].as_py() * range_width
            }
        )

    packed_df = hashes_df.mapInArrow(pack_hashes, "range bigint, offsets array<int>")
    return (
        packed_df.repartition(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(find_duplicates, "_key_hash bigint")
    )
