"""One daily status row per site, joined from the per-topic daily tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import plant_feeds


def site_days(raws: dict[str, DataFrame]) -> DataFrame:
    """Plant-days with any raw row in the given tables."""
    parts = [r.select("plant", F.substring("hour", 1, 10).alias("day")) for r in raws.values()]
    return reduce(DataFrame.unionByName, parts).distinct()


def site_daily_dashboard(
    days: DataFrame, generation: DataFrame, dose: DataFrame, air: DataFrame,
    water: DataFrame, availability: DataFrame, feeds: DataFrame,
) -> DataFrame:
    """Energy, peak dose, worst air grade, cooling-water rise and freshness per plant-day."""
    n_feeds = plant_feeds(feeds).groupBy("plant").agg(F.count(F.lit(1)).alias("_feeds"))
    fresh = availability.groupBy("plant", "day").agg(F.sum(F.col("fresh_hours") / 24.0).alias("_fresh"))
    fresh = fresh.join(n_feeds, "plant").select("plant", "day", (F.col("_fresh") / F.col("_feeds")).alias("fresh_share"))
    water_daily = water.groupBy("plant", F.substring("hour", 1, 10).alias("day")).agg(F.avg("delta_c").alias("delta_c_avg"))
    out = (
        days.join(generation.select("plant", "day", "energy_mwh"), ["plant", "day"], "left")
        .join(dose, ["plant", "day"], "left")
        .join(air, ["plant", "day"], "left")
        .join(water_daily, ["plant", "day"], "left")
        .join(fresh, ["plant", "day"], "left")
    )
    return out.select("plant", "day", "energy_mwh", "max_dose", "worst_grade", "delta_c_avg", "fresh_share")
