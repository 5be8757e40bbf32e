"""Write token sequences to fixed-stride shards in a shuffled training order.

A keyed Feistel network with cycle-walking (Black and Rogaway, 2002) maps each sequence number to a unique slot, its
position in the global order, without a lookup table or a global sort. Each shard stores a contiguous range of slots as
fixed-size records, so a trainer can read the files sequentially and resume at any slot with one seek.

The texts are tokenized twice: once to count the sequences and once to assign their slots. This needs only one shuffle
between the input and the shards, and avoids materializing a copy of the corpus.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    length,
    lit,
    nullif,
    posexplode,
    sequence,
    substring,
    transform,
)

from triagelake.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    set_default_arrow_batch_size,
    valid_utf8_text,
    slice_text_batches,
)
from triagelake.llm.bpe import WordTokenizer
from triagelake.llm.frames import let
from triagelake.llm.words import mix64
from triagelake.session import create_literal_df

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
END_OF_TEXT = "<|endoftext|>"

# Process a whole batch per slice, because each distinct word is encoded once per slice and encoding dominates this job.
SLICE_BYTES = BATCH_BYTES

_FEISTEL_STEPS = 8
_END_MARK = "END\n"
_NO_ID = np.iinfo(np.int64).min
_COLUMNS = "slot bigint, shard int, byte_offset bigint, sequence bigint, doc_id bigint, n_tokens int, token_ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a directory of shards."""

    n_sequences: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    separator_id: int

    @property
    def record(self) -> np.dtype:
        """The record dtype: token ids, pre-shuffle sequence number, first document id, unpadded length, end marker."""
        token_ids_field = ("token_ids", f"<u{self.id_bytes}", (self.sequence_tokens,))
        return np.dtype(
            [
                token_ids_field,
                ("sequence", ">i8"),
                ("doc_id", ">i8"),
                ("n_tokens", ">i4"),
                ("end_mark", "S4"),
            ]
        )

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard and byte offset of the record at ``slot``."""
        shard, record_idx = divmod(slot, self.shard_sequences)
        return shard, record_idx * self.record.itemsize


def feistel_permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``numbers`` through the permutation of ``range(size)`` determined by ``key``.

    The network's domain has at most ``4 * size`` values. Out-of-range results are permuted again (cycle-walking).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    slots = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    if (slots >= size).any():
        raise ValueError(f"only numbers from 0 to {size - 1} have a slot")
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: WordTokenizer,
    key: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    separator: str = END_OF_TEXT,
) -> ShardLayout:
    """Write one file per ``folder``/shards/shard=N, then ``folder``/layout. Fail if the output already exists.

    The documents of each input partition are concatenated, each followed by ``separator``, which also pads the
    partition's last sequence. Rows are not deduplicated; an empty text produces only a separator, and a null id
    round-trips as null. Output is byte-identical for the same input files, split size and key. ``docs`` is read twice
    and must be partitioned deterministically, as file sources are; otherwise the job fails rather than leave a slot
    empty.
    """
    if min(sequence_tokens, shard_sequences) < 1:
        raise ValueError("sequences and shards cannot be empty")
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        valid_utf8_text().alias("text"), coalesce("doc_id", lit(_NO_ID)).alias("doc_id")
    )
    id_bytes = 2 if len(tokenizer.automaton.labels) <= 2**16 else 4
    layout = ShardLayout(
        0, sequence_tokens, shard_sequences, id_bytes, tokenizer.special_ids[separator]
    )

    # Collects only one row per input partition.
    counts = sorted(
        texts.mapInArrow(
            partial(_count_sequences, tokenizer, layout),
            "partition bigint, count bigint",
        ).collect()
    )
    offsets = lengths_to_offsets(
        np.array([count for _, count in counts], np.int64)
    ).tolist()
    sequence_ranges = {
        partition: range(start, start + count)
        for (partition, count), start in zip(counts, offsets)
    }
    layout = replace(layout, n_sequences=offsets[-1])

    n_shards = max(1, math.ceil(layout.n_sequences / shard_sequences))
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    # The text format writes string bytes unchanged, uses Spark's commit protocol and works on any file system.
    (
        texts.mapInArrow(
            partial(_assign_slots, tokenizer, layout, sequence_ranges, key),
            "slot bigint, record binary",
        )
        .withColumn("shard", expr(f"int(slot div {shard_sequences})"))
        .repartitionById(
            n_partitions, expr(f"int(bigint(shard) * {n_partitions} div {n_shards})")
        )
        .sortWithinPartitions("shard", "slot")
        .select("shard", col("record").cast("string"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("shard")
        .text(f"{folder}/shards", compression="none", lineSep=_END_MARK)
    )
    create_literal_df(
        docs.sparkSession, [[json.dumps(asdict(layout))]], {"value": "string"}
    ).write.text(f"{folder}/layout")
    return layout


def read_shard_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the layout metadata of a fully written shard directory."""
    return ShardLayout(**json.loads(spark.read.text(f"{folder}/layout").first()[0]))


def read_training_shards(
    spark: SparkSession, folder: str, from_slot: int = 0
) -> DataFrame:
    """Read the sequences starting at ``from_slot``. Partition pruning skips earlier shards.

    Columns: ``slot``, ``shard``, ``byte_offset``, and the record's ``sequence``, ``doc_id``, ``n_tokens`` and
    ``token_ids`` (including padding).
    """
    layout = read_shard_layout(spark, folder)
    if from_slot >= layout.n_sequences:
        return spark.createDataFrame([], _COLUMNS)
    stride = layout.record.itemsize

    def split_records(content: Column) -> Column:
        starts = sequence(lit(1), length(content), lit(stride))
        return transform(starts, lambda start: substring(content, start, stride))

    def extract_field(name: str) -> Column:
        data_type, offset = layout.record.fields[name]
        return substring("record", offset + 1, data_type.itemsize)

    def decode_int_field(name: str) -> Column:
        return conv(F.hex(extract_field(name)), 16, -10).cast("bigint")

    record_idx = col("place").cast("bigint")
    return (
        spark.read.load(f"{folder}/shards", "binaryFile")
        .filter(col("shard") >= layout.locate(from_slot)[0])
        .select(
            col("shard").cast("int"),
            posexplode(let(col("content"), split_records)).alias("place", "record"),
        )
        .select(
            (col("shard").cast("bigint") * layout.shard_sequences + record_idx).alias(
                "slot"
            ),
            "shard",
            (record_idx * stride).alias("byte_offset"),
            decode_int_field("sequence").alias("sequence"),
            nullif(decode_int_field("doc_id"), lit(_NO_ID)).alias("doc_id"),
            decode_int_field("n_tokens").cast("int").alias("n_tokens"),
            extract_field("token_ids").alias("token_ids"),
        )
        .filter(col("slot") >= from_slot)
    )


def _count_sequences(
    tokenizer: WordTokenizer, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = slice_text_batches(batches, SLICE_BYTES)
    n_tokens = sum(
        len(tokenizer.encode(chunk.column("text")).values) + len(chunk)
        for chunk in chunks
    )
    n_sequences = math.ceil(n_tokens / layout.sequence_tokens)
    yield pa.record_batch(
        {"partition": [TaskContext.get().partitionId()], "count": [n_sequences]}
    )


def _assign_slots(
    tokenizer: WordTokenizer,
    layout: ShardLayout,
    numbers: Mapping[int, range],
    key: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's records with their slots. Records exclude the end marker, which the writer appends."""
    sequence_range = numbers.get(TaskContext.get().partitionId(), range(0))
    n_packed = 0
    payload_size = layout.record.itemsize - len(_END_MARK)
    for records in _pack_sequences(tokenizer, layout, batches):
        records["sequence"] = sequence_range.start + n_packed + np.arange(len(records))
        n_packed += len(records)
        if n_packed > len(sequence_range):
            break
        payload = records.view(np.uint8).reshape(len(records), layout.record.itemsize)[
            :, :payload_size
        ]
        slots = feistel_permute(records["sequence"], layout.n_sequences, key)
        yield pa.record_batch(
            {
                "slot": slots,
                "record": to_binary_array(
                    payload, payload_size * np.arange(len(records) + 1)
                ),
            }
        )
    if n_packed != len(sequence_range):
        raise RuntimeError(
            "the documents changed between counting and writing; store them first"
        )


def _pack_sequences(
    tokenizer: WordTokenizer, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Pack a partition's tokens into fixed-length records, carrying any incomplete record over to the next slice."""
    seq_len = layout.sequence_tokens
    incomplete = np.zeros(0, layout.record)
    for chunk in slice_text_batches(batches, SLICE_BYTES):
        token_ids = tokenizer.encode(chunk.column("text"))
        offsets = token_ids.offsets.to_numpy()
        carryover = incomplete["token_ids"].ravel()[: incomplete["n_tokens"].sum()]
        stream = np.concatenate(
            [
                carryover,
                np.insert(
                    token_ids.values.to_numpy(), offsets[1:], layout.separator_id
                ),
            ]
        )
        text_starts = len(carryover) + offsets[:-1] + np.arange(len(chunk))

        seq_starts = np.arange(0, len(stream), seq_len)
        records = np.zeros(len(seq_starts), layout.record)
        padded = np.pad(
            stream, (0, -len(stream) % seq_len), constant_values=layout.separator_id
        )
        records["token_ids"] = padded.reshape(-1, seq_len)
        records["n_tokens"] = np.minimum(len(stream) - seq_starts, seq_len)
        records["doc_id"] = chunk.column("doc_id").to_numpy()[
            np.searchsorted(text_starts, seq_starts, "right") - 1
        ]
        records["doc_id"][: len(incomplete)] = incomplete["doc_id"]
        complete, incomplete = np.split(records, [len(stream) // seq_len])
        yield complete
    yield incomplete
