"""Weather, radiation, water and air analytics from raw or curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hours import hour_number, shift_hour
from ..functions.values import integer_index, typed_value
from .generation import labelled_rows

# Weather quantities by their exact label text, and the pivot column of each.
WEATHER_COLUMNS = (
    ("기온(℃)", "temp_c"),
    ("습도(%)", "humidity_pct"),
    ("풍속(m/s)", "wind_ms"),
    ("풍향(deg)", "wind_deg"),
    ("강수량(mm)", "rain_mm"),
    ("기압(hPa)", "pressure_hpa"),
)
# Cooling-water labels: temperature parameter, intake and outfall locations.
WATER_TEMP, INTAKE, OUTFALL = "수온", "취수구", "배수구"
# Air grades from best to worst.
AIR_GRADES = ("좋음", "보통", "나쁨", "매우나쁨")


def _stats(df: DataFrame, keys, value: str = "_v") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.avg(value).alias("avg_value"),
    )


def _day():
    return F.substring("hour", 1, 10).alias("day")


def weather_daily_summary(raw_weather: DataFrame, feeds: DataFrame) -> DataFrame:
    """Daily min, max and mean of each weather quantity per site."""
    rows = labelled_rows(raw_weather, feeds, "weather").withColumn("_v", typed_value(F.col("value")))
    rows = rows.filter(F.col("type").isNotNull() & F.col("_v").isNotNull())
    return _stats(rows, ["plant", "type", _day()])


def weather_pivot_hourly(raw_weather: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per site and hour with the six weather quantities side by side.

    Within a site-hour, row ids follow the integer index, so the row with the
    smallest id is the one with the smallest index.
    """
    rows = labelled_rows(raw_weather, feeds, "weather").withColumn("_i", integer_index(F.col("id")))
    aggs = [
        F.min(F.when(F.col("type") == label, F.struct(F.col("_i").alias("i"), F.col("id").alias("x"), typed_value(F.col("value")).alias("v")))).getField("v").alias(name)
        for label, name in WEATHER_COLUMNS
    ]
    return rows.groupBy("plant", "hour").agg(*aggs)


def wastewater_daily_stats(raw_wastewater: DataFrame, feeds: DataFrame) -> DataFrame:
    """Daily statistics of each parsed outfall quality parameter per site."""
    rows = labelled_rows(raw_wastewater, feeds, "wastewater").withColumn("_v", typed_value(F.col("value")))
    return _stats(rows.filter(F.col("_v").isNotNull()), ["plant", "type", _day()])


def radiation_daily_stats(raw_radiorate: DataFrame) -> DataFrame:
    """Daily min, max and mean dose rate per monitoring post."""
    rows = raw_radiorate.withColumn("_v", typed_value(F.col("obs_value")))
    rows = rows.filter(F.col("tag").isNotNull() & F.col("_v").isNotNull())
    return _stats(rows, ["plant", "tag", _day()])


def first_reading_per_hour(raw: DataFrame, tag: str = "tag", value: str = "obs_value") -> DataFrame:
    """Per plant, tag and hour: the typed value of the row with the smallest index."""
    rows = raw.filter(F.col(tag).isNotNull())
    best = F.min(F.struct(integer_index(F.col("idx")).alias("i"), F.col("idx").alias("x"), typed_value(F.col(value)).alias("v")))
    return rows.groupBy("plant", F.col(tag).alias("tag"), "hour").agg(best.getField("v").alias("value"))


def radiation_spikes(raw_radiorate: DataFrame, factor: float = 3.0, min_points: int = 12) -> DataFrame:
    """Dose-rate readings above ``factor`` times the post's median of the previous 24 hours."""
    kept = first_reading_per_hour(raw_radiorate).withColumn("_hn", hour_number(F.col("hour")))
    w = Window.partitionBy("plant", "tag").orderBy("_hn").rangeBetween(-24, -1)
    s = kept.withColumn("baseline", F.percentile(F.col("value"), F.lit(0.5)).over(w)).withColumn(
        "_pts", F.count("value").over(w)
    )
    s = s.filter(F.col("value").isNotNull() & (F.col("_pts") >= min_points) & (F.col("baseline") > 0))
    s = s.filter(F.col("value") > F.lit(factor) * F.col("baseline"))
    return s.select("plant", "tag", "hour", "value", "baseline", (F.col("value") / F.col("baseline")).alias("ratio"))


def dose_spikes_with_rain(spikes: DataFrame, weather: DataFrame) -> DataFrame:
    """Dose-rate spikes with the rain of their last three hours and the posts of the site that rose together.

    Rain washes radon products out of the air, which all posts of a site see;
    a spike of a single post in dry weather points to its sensor.
    """
    hours = F.explode(F.array(*[shift_hour(F.col("hour"), -h) for h in range(3)]))
    asked = spikes.select("plant", "hour").distinct().select("plant", "hour", hours.alias("_hour"))
    rain = weather.select("plant", F.col("hour").alias("_hour"), "rain_mm")
    fallen = asked.join(rain, ["plant", "_hour"]).groupBy("plant", "hour").agg(F.sum("rain_mm").alias("rain_mm"))
    together = spikes.groupBy("plant", "hour").agg(F.count(F.lit(1)).alias("posts"))
    found = spikes.join(fallen, ["plant", "hour"], "left").join(together, ["plant", "hour"])
    return found.select("plant", "tag", "hour", "value", "ratio", "rain_mm", "posts")


def approx_dose_quantiles(raw_radiorate: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per site: exact count and estimated 50th, 95th and 99th percentile dose rates."""
    rows = raw_radiorate.withColumn("_v", typed_value(F.col("obs_value"))).filter(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy("plant").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("plant", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def outfall_intake_delta(raw_inoutwater: DataFrame, feeds: DataFrame) -> DataFrame:
    """Hourly rise of cooling-water temperature from intake to outfall per site."""
    rows = labelled_rows(raw_inoutwater, feeds, "inoutwater").filter(F.col("parameter") == WATER_TEMP)
    v = typed_value(F.col("value"))
    g = rows.groupBy("plant", "hour").agg(
        F.avg(F.when(F.col("location") == INTAKE, v)).alias("intake_c"),
        F.avg(F.when(F.col("location") == OUTFALL, v)).alias("outfall_c"),
    )
    g = g.filter(F.col("intake_c").isNotNull() & F.col("outfall_c").isNotNull())
    return g.withColumn("delta_c", F.col("outfall_c") - F.col("intake_c"))


def hour_over_hour_change(raws: dict[str, DataFrame], kinds) -> DataFrame:
    """Per numeric tag and hour: the value, the value one hour earlier, and the change."""
    from functools import reduce

    parts = [first_reading_per_hour(raws[k]).withColumn("kind", F.lit(k)) for k in kinds]
    kept = reduce(DataFrame.unionByName, parts).withColumn("_hn", hour_number(F.col("hour")))
    w = Window.partitionBy("kind", "plant", "tag").orderBy("_hn")
    prev = F.when(F.lag("_hn").over(w) == F.col("_hn") - 1, F.lag("value").over(w))
    s = kept.withColumn("prev_value", prev)
    return s.select("kind", "plant", "tag", "hour", "value", "prev_value", (F.col("value") - F.col("prev_value")).alias("delta"))


def worst_air_grade(raw_air: DataFrame) -> DataFrame:
    """Per plant and day: the worst known air grade."""
    rank = F.lit(None).cast("int")
    for i, g in enumerate(AIR_GRADES):
        rank = F.when(F.col("grade") == g, F.lit(i)).otherwise(rank)
    names = F.array(*[F.lit(g) for g in AIR_GRADES])
    g = raw_air.groupBy("plant", _day()).agg(F.max(rank).alias("_r"))
    return g.select("plant", "day", F.when(F.col("_r").isNotNull(), F.get(names, F.col("_r"))).alias("worst_grade"))
