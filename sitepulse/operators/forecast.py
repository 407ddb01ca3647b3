"""Next-hour grid demand forecast from earlier hours only.

The model is a daily profile: the mean demand of each hour of the day over
the training days. A forecast for hour h takes the latest observed hour
before h and scales its demand by the profile ratio of h's hour of day to
that hour's. The grid series is one national series of one value per hour,
so the look-back window over it is small and does not grow with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hours import hour_number


def demand_next_hour_forecast(hourly: DataFrame, score_from: str) -> DataFrame:
    """Forecast for every hour from ``score_from`` on with a known demand."""
    s = hourly.filter(F.col("demand_mw").isNotNull()).select(
        "hour", hour_number(F.col("hour")).alias("_hn"), F.substring("hour", 12, 2).cast("int").alias("_hod"), "demand_mw"
    )
    profile = s.filter(F.col("hour") < score_from).groupBy("_hod").agg(F.avg("demand_mw").alias("_mean"))
    s = s.join(F.broadcast(profile), "_hod", "left")
    w = Window.orderBy("_hn")
    prev = s.withColumn("_pd", F.lag("demand_mw").over(w)).withColumn("_pm", F.lag("_mean").over(w))
    pred = F.col("_pd") * F.coalesce(F.col("_mean") / F.col("_pm"), F.lit(1.0))
    out = prev.filter((F.col("hour") >= score_from) & F.col("_pd").isNotNull())
    return out.select("hour", pred.alias("predicted_mw"), F.col("demand_mw").alias("actual_mw"))
