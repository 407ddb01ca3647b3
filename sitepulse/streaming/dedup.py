"""Remove responses stored twice from the response stream.

Copies of a response are identical, fetch time included, so duplicates are
dropped within an event-time watermark on ``fetched_at``: state for a
response id is kept only until the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.hours import event_time


def dedup_responses(stream: DataFrame, delay: str = "6 hours") -> DataFrame:
    """The stream with one row per response_id."""
    return (
        stream.withColumn("_event", event_time(F.col("fetched_at")))
        .withWatermark("_event", delay)
        .dropDuplicatesWithinWatermark(["response_id"])
        .select("response_id", "feed_id", "hour", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "attempts")
    )


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, delay: str = "6 hours") -> StreamingQuery:
    """Append de-duplicated responses to the Parquet folder ``sink``."""
    return (
        dedup_responses(stream, delay).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").start()
    )
