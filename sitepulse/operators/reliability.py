"""Feed reliability from the stored responses: status mix, reruns, lateness, idle hours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hours import hour_range, hour_start
from .responses import STATUSES, feed_hour_status


def response_status_daily(classified: DataFrame) -> DataFrame:
    """Per kind and day: responses by status and the failure rate."""
    counts = [F.sum((F.col("status") == s).cast("long")).alias(s) for s in STATUSES]
    g = classified.groupBy("kind", F.substring("hour", 1, 10).alias("day")).agg(F.count(F.lit(1)).alias("total"), *counts)
    return g.select(
        "kind", "day", "total", *STATUSES, ((F.col("total") - F.col("ok")) / F.col("total")).alias("failure_rate")
    )


def rerun_conflicts(classified: DataFrame) -> DataFrame:
    """Feed-hours answered more than once, with the response the store keeps."""
    s = feed_hour_status(classified).filter(F.col("responses") >= 2)
    return s.select("feed_id", "hour", "responses", "ok_responses", "kept_response_id", "statuses_differ")


def late_responses(distinct: DataFrame) -> DataFrame:
    """Responses stored at or after the end of their hour, with the delay in minutes."""
    r = distinct.withColumn("_fa", F.col("fetched_at").cast("timestamp_ntz")).withColumn("_hs", hour_start(F.col("hour")))
    r = r.withColumn("delay_minutes", F.expr("timestampdiff(MINUTE, _hs, _fa)").cast("long"))
    r = r.filter(F.col("_fa") >= F.col("_hs") + F.expr("INTERVAL 60 MINUTES"))
    return r.select("response_id", "feed_id", "hour", F.col("_fa").alias("fetched_at"), "delay_minutes")


def idle_hours(spark, frames: list[DataFrame], first: str, last: str) -> DataFrame:
    """Hour keys in [first, last] that appear in none of ``frames`` (each has ``hour``)."""
    seen = reduce(DataFrame.unionByName, [f.select("hour") for f in frames]).distinct()
    return hour_range(spark, first, last).join(seen, "hour", "left_anti")


def plan_requests(feeds: DataFrame, first: str, last: str) -> DataFrame:
    """One fetch request per catalogued feed and hour, in catalog order."""
    from ..functions.hours import with_hours

    cols = ["feed_id", "source", "kind", "plant", "plant_ord", "carry", "endpoint"]
    return with_hours(feeds.select(*cols), first, last)


def feed_states(classified: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per catalogued feed: its responses and whether it ever delivers.

    ``state`` is 'unasked' without responses, 'delivers' with an ok one,
    'empty' when it answers but never has items, and else 'failing'.
    """
    def count(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    heard = classified.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("responses"), count("ok"), count("no_items"),
        F.max(F.when(F.col("status") == "ok", F.col("hour"))).alias("last_ok_hour"),
    )
    state = (
        F.when(F.col("responses") == 0, F.lit("unasked")).when(F.col("ok") > 0, F.lit("delivers"))
        .when(F.col("no_items") > 0, F.lit("empty")).otherwise(F.lit("failing"))
    )
    known = feeds.select("feed_id", "kind", "plant").join(heard, "feed_id", "left").fillna(0, ["responses", "ok", "no_items"])
    return known.select("feed_id", "kind", "plant", "responses", "ok", "no_items", "last_ok_hour", state.alias("state"))
