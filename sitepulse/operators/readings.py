"""Raw readings of all plant kinds in one shape, and the questions asked of them.

``readings`` lines up the six raw tables as kind, plant, hour, idx, label,
tag, obs_time and value (the grade for air), keeping every row as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import LAYOUTS, NUMERIC_KINDS, PLANT_KINDS
from ..functions import labels
from ..functions.hours import hour_number, hour_start
from ..functions.values import OBS_TIME_LAYOUT, integer_index, typed_time, typed_value


def readings(raws: dict[str, DataFrame], kinds=PLANT_KINDS) -> DataFrame:
    """Rows of the raw tables of ``kinds`` in a common layout, plus ``idx_n``."""
    parts = []
    for kind in kinds:
        lay = LAYOUTS[kind]
        raw = raws[kind]
        parts.append(raw.select(
            F.lit(kind).alias("kind"), "plant", "hour", "idx",
            (F.col(lay.label) if lay.label else F.lit(None).cast("string")).alias("label"),
            F.col(lay.tag).alias("tag"), F.col(lay.time).alias("obs_time"), F.col(lay.value).alias("value"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("idx_n", integer_index(F.col("idx")))


def stale_observations(rd: DataFrame) -> DataFrame:
    """Readings whose observation time lies outside their snapshot's hour."""
    ts = typed_time(F.col("obs_time"))
    lag = F.expr("timestampdiff(MINUTE, _ts, _hs)")
    out = rd.withColumn("_ts", ts).withColumn("_hs", hour_start(F.col("hour"))).filter(F.col("_ts").isNotNull())
    out = out.withColumn("lag_minutes", lag.cast("long"))
    return out.filter((F.col("lag_minutes") > 0) | (F.col("lag_minutes") <= -60)).select(
        "kind", "plant", "hour", "idx", "obs_time", "lag_minutes"
    )


def time_format_violations(rd: DataFrame) -> DataFrame:
    """Readings whose obs_time is null or not a valid yyyy-MM-dd HH:mm time."""
    ok = F.col("obs_time").rlike(OBS_TIME_LAYOUT) & typed_time(F.col("obs_time")).isNotNull()
    return rd.filter(F.col("obs_time").isNull() | ~F.coalesce(ok, F.lit(False))).select(
        "kind", "plant", "hour", "idx", "obs_time"
    )


def value_parse_failures(rd: DataFrame) -> DataFrame:
    """Per kind and exact text, non-null values that give no typed number."""
    bad = rd.filter(F.col("kind").isin(*NUMERIC_KINDS) & F.col("value").isNotNull() & typed_value(F.col("value")).isNull())
    return bad.groupBy("kind", F.col("value").alias("value_text")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("plant").alias("plants")
    )


def label_parse_gaps(rd: DataFrame) -> DataFrame:
    """Per kind and exact label, labels whose parsed parts are empty or incomplete."""
    lab = F.col("label")
    kind = F.col("kind")
    gap = (
        F.when(kind == "pwr", (labels.unit_number(lab) == "") | labels.component(lab).isNull()
               | labels.measure(lab).isNull() | (labels.pwr_token_count(lab) > 3))
        .when(kind == "radiorate", labels.monitor_location(lab) == "")
        .when(kind == "inoutwater", labels.water_parameter(lab).isNull() | (labels.water_part_count(lab) > 2))
        .when(kind == "wastewater", labels.wastewater_type(lab) == "")
    )
    rows = rd.filter(kind.isin("pwr", "radiorate", "inoutwater", "wastewater"))
    rows = rows.filter(lab.isNull() | F.coalesce(gap, F.lit(False)))
    return rows.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("plant").alias("plants"))


def repeated_items(raws: dict[str, DataFrame]) -> DataFrame:
    """Items stored more than once within one snapshot (all cells equal, idx aside)."""
    parts = []
    for kind in PLANT_KINDS:
        lay = LAYOUTS[kind]
        g = raws[kind].groupBy("plant", "hour", *lay.fields).agg(
            F.count(F.lit(1)).alias("copies"), F.min(integer_index(F.col("idx"))).alias("first_idx")
        ).filter(F.col("copies") > 1)
        parts.append(g.select(F.lit(kind).alias("kind"), "plant", "hour", F.col(lay.tag).alias("tag"), "copies", "first_idx"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_profile(rd: DataFrame) -> DataFrame:
    """Per stored snapshot: rows, index range, distinct tags and null values."""
    return rd.groupBy("kind", "plant", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.min("idx_n").alias("min_idx"), F.max("idx_n").alias("max_idx"),
        F.countDistinct("tag").alias("tags"), F.sum(F.col("value").isNull().cast("long")).alias("null_values"),
    )


def tag_catalog(rd: DataFrame) -> DataFrame:
    """Per kind, plant and tag: first and last hour, hours seen, labels and the latest label."""
    rows = rd.filter(F.col("tag").isNotNull()).withColumn("_hn", hour_number(F.col("hour")))
    latest = F.min(F.struct((-F.col("_hn")).alias("a"), F.col("idx_n").alias("b"), F.col("idx").alias("c"), F.col("label").alias("label")))
    return rows.groupBy("kind", "plant", "tag").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.countDistinct("hour").alias("hours"), F.countDistinct("label").alias("labels"),
        latest.getField("label").alias("latest_label"),
    )


def _hours_of_day(rd: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and day, the hours with readings as the bits of ``_hours``; little is left of long histories before they are shuffled."""
    bit = F.expr("shiftleft(1L, try_cast(substring(hour, 12, 2) AS int))")
    return rd.groupBy(*keys, F.substring("hour", 1, 10).alias("_day")).agg(F.bit_or(bit).alias("_hours"))


def _hour_keys(wanted: Column) -> Column:
    """Keys of the hours of ``_day`` whose bits are set in ``wanted``."""
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit(wanted, h) == 1)
    return F.transform(hours, lambda h: F.concat("_day", F.lit("_"), F.lpad(h.cast("string"), 2, "0")))


def snapshot_tag_changes(rd: DataFrame) -> DataFrame:
    """Tags added and removed between consecutive snapshots of each feed.

    Every tag counts +1 in its own snapshot and -1 in the feed's next one;
    what does not cancel out has changed. Where a tag is there in two hours of a
    day that follow each other, the two cancel out at once, so only the ends of
    its stretches are counted. Only changes are gathered.
    """
    feed = Window.partitionBy("kind", "plant").orderBy("hour")
    days = _hours_of_day(rd.dropna(subset=["plant", "hour"]), "kind", "plant")
    snaps = days.select("kind", "plant", F.explode(_hour_keys(F.col("_hours"))).alias("hour"))
    snaps = snaps.withColumns({"prev_hour": F.lag("hour").over(feed), "_next": F.lead("hour").over(feed)})
    tags = _hours_of_day(rd.dropna(subset=["plant", "hour", "tag"]), "kind", "plant", "tag")
    begins, ends = F.expr("_hours & ~shiftleft(_hours, 1)"), F.expr("_hours & ~shiftright(_hours, 1)")
    came = tags.select("kind", "plant", "tag", F.explode(_hour_keys(begins)).alias("hour"), F.lit(1).alias("n"))
    last = tags.select("kind", "plant", "tag", F.explode(_hour_keys(ends)).alias("hour"))
    went = last.join(snaps.drop("prev_hour"), ["kind", "plant", "hour"]).select("kind", "plant", "tag", F.col("_next").alias("hour"), F.lit(-1).alias("n"))
    changes = came.unionByName(went).groupBy("kind", "plant", "hour", "tag").agg(F.sum("n").alias("n")).filter("n != 0")
    lists = changes.groupBy("kind", "plant", "hour").agg(
        F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.col("tag")))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("n") < 0, F.col("tag")))).alias("removed"),
    )
    return lists.join(snaps.filter("prev_hour is not null").drop("_next"), ["kind", "plant", "hour"]).select(
        "kind", "plant", "hour", "prev_hour", "added", "removed"
    )


def distinct_readings(rd: DataFrame) -> DataFrame:
    """One row per actual reading of a tag: copies collapsed, first stored value kept."""
    rows = rd.filter(F.col("tag").isNotNull() & F.col("obs_time").isNotNull())
    first = F.min(F.struct(F.col("hour").alias("h"), F.col("idx_n").alias("i"), F.col("idx").alias("x"), F.col("value").alias("v")))
    return rows.groupBy("kind", "plant", "tag", "obs_time").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "kind", "plant", "tag", "obs_time", F.col("_f.v").alias("value"), F.col("_f.h").alias("first_hour"), "copies"
    )


def latest_reading_per_tag(rd: DataFrame) -> DataFrame:
    """The latest stored reading of every tag: largest hour, then smallest index."""
    rows = rd.filter(F.col("tag").isNotNull()).withColumn("_hn", hour_number(F.col("hour")))
    best = F.min(F.struct((-F.col("_hn")).alias("a"), F.col("idx_n").alias("b"), F.col("idx").alias("c"),
                          F.col("hour").alias("hour"), F.col("obs_time").alias("obs_time"), F.col("value").alias("value")))
    return rows.groupBy("kind", "plant", "tag").agg(best.alias("_b")).select(
        "kind", "plant", "tag", "_b.hour", "_b.obs_time", "_b.value"
    )


def approx_distinct_tags_daily(rd: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (plant, tag) pairs reporting per kind and day (HyperLogLog++)."""
    rows = rd.filter(F.col("tag").isNotNull())
    pair = F.concat_ws("\u0000", F.col("plant"), F.col("tag"))
    return rows.groupBy("kind", F.substring("hour", 1, 10).alias("day")).agg(
        F.approx_count_distinct(pair, rsd).cast("long").alias("tags_est")
    )


def air_grade_distribution(raw_air: DataFrame) -> DataFrame:
    """Daily count of air-grade readings per site and exact grade text."""
    return raw_air.groupBy("plant", F.substring("hour", 1, 10).alias("day"), "grade").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("tag").alias("tags")
    )
