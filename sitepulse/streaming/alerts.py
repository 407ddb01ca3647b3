"""Alerts for runs of three or more consecutive failed hours of a feed.

A feed-hour is failed when it has responses and none is ok. Each batch
updates the per feed-hour status table for the feeds it touches and then
recomputes their alerts, so a late ok response removes or splits an alert.
Feeds are kept in a fixed number of groups, so a batch writes few files
however many feeds there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.hours import hour_number
from ..operators import responses as resp
from .state_tables import materialize, read_keys, replace_keys, touched

STATUS_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()), T.StructField("any_ok", T.BooleanType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed_group", T.IntegerType()),
])
# Groups of feeds whose status and alerts are stored together.
FEED_GROUPS = 64
ALERT_SCHEMA = T.StructType([
    T.StructField("first_hour", T.StringType()), T.StructField("last_hour", T.StringType()),
    T.StructField("hours", T.IntegerType()), T.StructField("feed_id", T.LongType()),
    T.StructField("feed_group", T.IntegerType()),
])


def failure_runs(status: DataFrame, min_hours: int = 3) -> DataFrame:
    """Maximal runs of consecutive failed hours per feed, at least ``min_hours`` long."""
    failed = status.filter(~F.col("any_ok")).withColumn("_hn", hour_number(F.col("hour")))
    w = Window.partitionBy("feed_id").orderBy("_hn")
    runs = failed.withColumn("_run", F.col("_hn") - F.row_number().over(w)).groupBy("feed_id", "_run").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).cast("int").alias("hours")
    )
    return runs.filter(F.col("hours") >= min_hours).select("first_hour", "last_hour", "hours", "feed_id")


def start_failure_alerts(spark: SparkSession, stream: DataFrame, work: str, checkpoint: str) -> StreamingQuery:
    """Start the job; alerts land in ``{work}/alerts`` partitioned by groups of feeds."""
    status_path, alert_path = f"{work}/feed_hour_status", f"{work}/alerts"
    group = F.pmod("feed_id", F.lit(FEED_GROUPS)).cast("int")

    def update(batch: DataFrame, batch_id: int) -> None:
        c = resp.classify(batch.dropDuplicates(["response_id"]))
        new = c.groupBy("feed_id", "hour").agg(F.max(F.col("status") == "ok").alias("any_ok"))
        new = materialize(spark, new.withColumn("feed_group", group), f"{work}/batch")
        old = read_keys(spark, status_path, STATUS_SCHEMA, "feed_group", new)
        merged = old.unionByName(new).groupBy("feed_group", "feed_id", "hour").agg(F.max("any_ok").alias("any_ok"))
        merged = materialize(spark, merged.select(*STATUS_SCHEMA.names), f"{work}/merged")
        replace_keys(merged, status_path, "feed_group")
        alerts = failure_runs(merged).withColumn("feed_group", group)
        # A group whose alerts all cleared keeps one empty row, so its
        # partition is replaced rather than left with stale alerts.
        empty = touched(new, "feed_group").join(alerts.select("feed_group").distinct(), "feed_group", "left_anti").select(
            F.lit(None).cast("string").alias("first_hour"), F.lit(None).cast("string").alias("last_hour"),
            F.lit(None).cast("int").alias("hours"), F.lit(None).cast("long").alias("feed_id"), "feed_group",
        )
        replace_keys(alerts.unionByName(empty), alert_path, "feed_group")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).start()


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The current alerts."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts").filter(F.col("first_hour").isNotNull())
    return alerts.select("feed_id", "first_hour", "last_hour", "hours")
