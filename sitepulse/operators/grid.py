"""Grid-balance analytics from the raw grid snapshots.

The grid feed is one national series, one snapshot per hour; it does not
grow with the number of sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hours import hour_number, hour_key
from ..functions.values import integer_index, plain_number


def grid_reserve_hourly(raw_sukub: DataFrame) -> DataFrame:
    """Per hour: the latest item's supply, demand and recomputed reserve margin."""
    best = F.max(F.struct(
        F.col("base_time").alias("base_time"), integer_index(F.col("idx")).alias("_i"), F.col("idx").alias("_x"),
        F.col("supply_mw").alias("s"), F.col("demand_mw").alias("d"),
    ))
    g = raw_sukub.groupBy("hour").agg(best.alias("_b"))
    supply = plain_number(F.col("_b.s"))
    demand = plain_number(F.col("_b.d"))
    out = g.select("hour", F.col("_b.base_time").alias("base_time"), supply.alias("supply_mw"), demand.alias("demand_mw"))
    out = out.withColumn("reserve_mw", F.col("supply_mw") - F.col("demand_mw"))
    return out.withColumn("reserve_pct", F.try_divide(F.lit(100.0) * F.col("reserve_mw"), F.col("demand_mw")))


def grid_peak_hour_daily(hourly: DataFrame) -> DataFrame:
    """Per day: the hour of peak demand (earliest on ties), peak and minimum demand."""
    rows = hourly.filter(F.col("demand_mw").isNotNull()).withColumn("_hn", hour_number(F.col("hour")))
    g = rows.groupBy(F.substring("hour", 1, 10).alias("day")).agg(
        F.max(F.struct(F.col("demand_mw").alias("d"), (-F.col("_hn")).alias("n"))).alias("_p"),
        F.min("demand_mw").alias("min_demand_mw"), F.count(F.lit(1)).alias("hours"),
    )
    return g.select(
        "day", hour_key(-F.col("_p.n")).alias("peak_hour"), F.col("_p.d").alias("peak_demand_mw"), "min_demand_mw", "hours"
    )


def fleet_share_of_demand(fleet: DataFrame, grid: DataFrame) -> DataFrame:
    """Per hour: fleet output as a share of national demand."""
    j = fleet.join(grid.select("hour", "demand_mw"), "hour", "inner")
    j = j.filter((F.col("units") > 0) & F.col("demand_mw").isNotNull() & (F.col("demand_mw") > 0))
    return j.select("hour", "fleet_mw", "units", "demand_mw", (F.col("fleet_mw") / F.col("demand_mw")).alias("share"))
