"""Delivery quality metrics for the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    unix_micros,
    when,
)

from triagelake.functions.dates import readable_time
from triagelake.operators.events import ALLOWED_LATENESS_SECONDS


def audit_deliveries(
    events_df: DataFrame, allowed_delay_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Summarise invalid rows, redeliveries and delay per trust. A negative delay means the sender's clock was ahead."""
    delay_micros = unix_micros("ingested_at") - unix_micros(
        readable_time(col("arrival_time"))
    )
    deliveries_df = events_df.select(
        "org_code",
        "event_id",
        when(isnotnull("event_id"), delay_micros / 1_000_000).alias("delay"),
    )
    valid_count = count("delay")
    event_count = count_distinct(when(isnotnull("delay"), col("event_id")))
    return deliveries_df.groupBy("org_code").agg(
        count("*").alias("deliveries"),
        (count("*") - valid_count).alias("invalid_rows"),
        event_count.alias("events"),
        (valid_count - event_count).alias("redeliveries"),
        count_if(col("delay") > allowed_delay_seconds).alias("delayed_rows"),
        avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
