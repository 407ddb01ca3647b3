"""Hour keys.

Snapshots are keyed by the local wall-clock hour as text ``yyyy-MM-dd_HH``.
Arithmetic on keys goes through an hour number (hours since 1970-01-01 00,
wall clock), which is free of time zones and daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOUR_KEY_FORMAT = "yyyy-MM-dd_HH"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def hour_number(key: Column) -> Column:
    """Hours since 1970-01-01_00 for an hour key."""
    day = F.substring(key, 1, 10).cast("date")
    return F.datediff(day, _epoch()).cast("long") * 24 + F.substring(key, 12, 2).cast("long")


def hour_key(number: Column) -> Column:
    """The hour key of an hour number."""
    day = F.date_add(_epoch(), F.floor(number / 24).cast("int"))
    hh = F.lpad(F.pmod(number, F.lit(24)).cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("_"), hh)


def shift_hour(key: Column, hours: int) -> Column:
    """The hour key ``hours`` later (negative for earlier)."""
    return hour_key(hour_number(key) + F.lit(hours))


def hour_start(key: Column) -> Column:
    """Start of the hour as a zone-less timestamp."""
    text = F.concat(F.substring(key, 1, 10), F.lit(" "), F.substring(key, 12, 2), F.lit(":00:00"))
    return text.try_cast("timestamp_ntz")


def day_of(key: Column) -> Column:
    """The day part of an hour key."""
    return F.substring(key, 1, 10)


def key_number(key: str) -> int:
    """Hour number of a literal hour key, computed on the driver."""
    from datetime import datetime

    t = datetime.strptime(key, "%Y-%m-%d_%H")
    return int((t - datetime(1970, 1, 1)).total_seconds() // 3600)


def shift_key(key: str, hours: int) -> str:
    """A literal hour key moved by ``hours``, computed on the driver."""
    from datetime import datetime, timedelta

    return (datetime.strptime(key, "%Y-%m-%d_%H") + timedelta(hours=hours)).strftime("%Y-%m-%d_%H")


def hour_range(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per hour key from ``first`` to ``last`` inclusive (column ``hour``)."""
    lo, hi = key_number(first), key_number(last)
    return spark.range(lo, hi + 1).select(hour_key(F.col("id")).alias("hour"))


def with_hours(df: DataFrame, first: str, last: str, name: str = "hour") -> DataFrame:
    """Each row of ``df`` repeated once per hour key from ``first`` to ``last``.

    The hours are generated inside each row's task, so a catalog-sized
    ``df`` expands to its full hour grid without a join.
    """
    lo, hi = key_number(first), key_number(last)
    seq = F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long")))
    return df.select("*", seq.alias("_hn")).withColumn(name, hour_key(F.col("_hn"))).drop("_hn")


def absent_hours(feeds: DataFrame, stored: DataFrame, first: str, last: str) -> DataFrame:
    """Each row of ``feeds`` with every hour from ``first`` to ``last`` that ``stored`` lacks for its kind and plant.

    Only the gaps between a feed's stored hours are filled in, so the work
    grows with what is stored and what is absent, not with all feed-hours.
    """
    lo, hi = key_number(first), key_number(last)
    known = stored.select("kind", "plant", "hour").distinct().select("kind", "plant", hour_number(F.col("hour")).alias("_hn"))
    starts = feeds.select("kind", "plant", F.lit(lo - 1).cast("long").alias("_hn")).distinct()
    until = F.coalesce(F.lead("_hn").over(Window.partitionBy("kind", "plant").orderBy("_hn")), F.lit(hi + 1))
    gaps = known.where(F.col("_hn").between(lo, hi)).unionByName(starts).withColumn("_until", until).where("_until > _hn + 1")
    hours = gaps.select("kind", "plant", F.explode(F.sequence(F.col("_hn") + 1, F.col("_until") - 1)).alias("_hn"))
    return feeds.join(hours.select("kind", "plant", hour_key(F.col("_hn")).alias("hour")), ["kind", "plant"])


def event_time(ntz: Column) -> Column:
    """A zone-less wall-clock time as an instant, reading the wall clock as UTC.

    Watermarks need instants; this keeps the wall-clock order exactly (no
    daylight-saving gaps), at one-second precision.
    """
    return F.timestamp_seconds(F.unix_timestamp(ntz))
