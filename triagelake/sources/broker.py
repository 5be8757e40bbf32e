"""Read arrival messages from a Kafka-compatible broker. Requires Spark's Kafka connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

_OFFSET_BITS = 48


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic's messages. The first run starts at the earliest offset; later runs resume from the checkpoint."""
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return to_messages(
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )


def to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the capture input schema, deriving a unique ID from each record's partition and offset."""
    return records_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("partition").alias("shard_no"),
        col("timestamp").alias("enqueued_at"),
        col("value").cast("string").alias("body"),
    )
