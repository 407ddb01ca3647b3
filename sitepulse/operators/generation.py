"""Generation analytics from curated generation rows.

Unit output rows are curated generation rows whose component is exactly
'발전기' (generator) and measure exactly '출력' (output); a unit is
``(plant, plant_num)``. Copied snapshots count as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hours import hour_key, hour_number
from ..functions.values import typed_value
from .curate import catalogued, derived_columns, rename_by_position

# Label parts that mark a unit's electrical output reading.
GENERATOR, OUTPUT = "발전기", "출력"
# Those of its thermal output.
REACTOR, THERMAL_OUTPUT = "원자로", "열출력"
UNIT = ("plant", "plant_num")


def labelled_rows(raw: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Curated rows of a kind without row ids (cheaper when ids are not needed)."""
    rows = catalogued(rename_by_position(raw, kind), feeds, kind)
    derived = derived_columns(kind)
    return rows.select(*rows.columns, *[c.alias(n) for n, c in derived.items()])


def hourly_unit_reading(raw_pwr: DataFrame, feeds: DataFrame, component: str, measure: str, name: str) -> DataFrame:
    """Per unit and hour: the mean typed value of one measure as ``name``, and the number of its rows."""
    rows = labelled_rows(raw_pwr, feeds, "pwr")
    rows = rows.filter((F.col("component") == component) & (F.col("measure") == measure))
    return rows.groupBy(*UNIT, "hour").agg(F.avg(typed_value(F.col("value"))).alias(name), F.count(F.lit(1)).alias("rows"))


def hourly_unit_output(raw_pwr: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per unit and hour: mean typed output (MW) and number of output rows."""
    return hourly_unit_reading(raw_pwr, feeds, GENERATOR, OUTPUT, "output_mw")


def unit_shutdown_periods(hourly: DataFrame) -> DataFrame:
    """Every run of hours at zero output of a unit, its return to service and the energy lost.

    Hours without a value are passed over. The energy is what the unit makes
    on average while it runs; ``back_hour`` is null when the data ends first.
    """
    out, by_hour = F.col("output_mw"), Window.partitionBy(*UNIT).orderBy("hour")
    known = hourly.filter(out.isNotNull()).withColumns({
        "_run": F.sum((out != 0).cast("long")).over(by_hour),
        "_next": F.lead("hour").over(by_hour),
        "_usual": F.avg(F.when(out > 0, out)).over(Window.partitionBy(*UNIT)),
    })
    periods = known.filter(out == 0).groupBy(*UNIT, "_run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
        F.max(F.struct("hour", "_next"))["_next"].alias("back_hour"), F.first("_usual").alias("_usual"),
    )
    hours = hour_number(F.col("end_hour")) - hour_number(F.col("start_hour")) + 1
    return periods.withColumn("hours", hours).select(
        *UNIT, "start_hour", "end_hour", "hours", "back_hour", (F.col("hours") * F.col("_usual")).alias("lost_mwh")
    )


def unit_thermal_efficiency(output: DataFrame, thermal: DataFrame, water: DataFrame) -> DataFrame:
    """Per unit and day: electricity as a share of heat over the hours with both, and the cooling water taken in."""
    both = output.filter("output_mw > 0").join(thermal.filter("thermal_mw > 0").drop("rows"), [*UNIT, "hour"])
    both = both.join(water.select("plant", "hour", "intake_c"), ["plant", "hour"], "left")
    return both.groupBy(*UNIT, F.substring("hour", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), (100 * F.sum("output_mw") / F.sum("thermal_mw")).alias("efficiency_pct"),
        F.avg("intake_c").alias("intake_c"),
    )


def daily_site_generation(hourly: DataFrame) -> DataFrame:
    """Per plant and day: energy (MWh, one hour per unit-hour), unit-hours and units."""
    return hourly.groupBy("plant", F.substring("hour", 1, 10).alias("day")).agg(
        F.sum("output_mw").alias("energy_mwh"), F.count("output_mw").alias("unit_hours"),
        F.countDistinct("plant_num").alias("units"),
    )


def unit_energy(hourly: DataFrame) -> DataFrame:
    """Energy per unit over all hours; units without any value are left out."""
    return hourly.groupBy(*UNIT).agg(F.sum("output_mw").alias("energy_mwh"), F.count("output_mw").alias("_n")).filter(
        F.col("_n") > 0
    ).drop("_n")


def top_units_by_energy(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the most energy; a distributed top-k, then ranks."""
    top = unit_energy(hourly).orderBy(F.col("energy_mwh").desc(), "plant", "plant_num").limit(k)
    w = Window.orderBy(F.col("energy_mwh").desc(), "plant", "plant_num")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "plant", "plant_num", "energy_mwh")


def unit_run_hours(hourly: DataFrame) -> DataFrame:
    """Per unit: hours running (>0), at zero and without a value; first and last hour."""
    out = F.col("output_mw")
    return hourly.groupBy(*UNIT).agg(
        F.sum((out > 0).cast("long")).alias("running_hours"),
        F.sum((out == 0).cast("long")).alias("zero_hours"),
        F.sum(out.isNull().cast("long")).alias("null_hours"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
    ).fillna(0, ["running_hours", "zero_hours", "null_hours"])


def rolling_24h_unit_output(hourly: DataFrame) -> DataFrame:
    """Trailing 24-hour mean output per unit-hour, by clock time."""
    h = hourly.withColumn("_hn", hour_number(F.col("hour")))
    w = Window.partitionBy(*UNIT).orderBy("_hn").rangeBetween(-23, 0)
    return h.select(
        *UNIT, "hour", F.avg("output_mw").over(w).alias("avg_24h"), F.count("output_mw").over(w).cast("int").alias("points")
    )


def unit_output_gap_fill(hourly: DataFrame) -> DataFrame:
    """Every unit's hourly series from first to last value, gaps filled linearly."""
    present = hourly.filter(F.col("output_mw").isNotNull()).select(*UNIT, hour_number(F.col("hour")).alias("_hn"), "output_mw")
    span = present.groupBy(*UNIT).agg(F.min("_hn").alias("_lo"), F.max("_hn").alias("_hi"))
    grid = span.select(*UNIT, F.explode(F.sequence("_lo", "_hi")).alias("_hn"))
    s = grid.join(present, [*UNIT, "_hn"], "left")
    before = Window.partitionBy(*UNIT).orderBy("_hn").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*UNIT).orderBy("_hn").rowsBetween(0, Window.unboundedFollowing)
    known = F.when(F.col("output_mw").isNotNull(), F.struct(F.col("_hn").alias("t"), F.col("output_mw").alias("v")))
    s = s.withColumn("_p", F.last(known, ignorenulls=True).over(before)).withColumn("_n", F.first(known, ignorenulls=True).over(after))
    frac = (F.col("_hn") - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))
    value = F.when(F.col("output_mw").isNotNull(), F.col("output_mw")).otherwise(
        F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * frac
    )
    return s.select(*UNIT, hour_key(F.col("_hn")).alias("hour"), value.alias("output_mw"), F.col("output_mw").isNull().alias("filled"))


def site_hourly_output(hourly: DataFrame) -> DataFrame:
    """Per plant and hour: summed unit output, over plants with at least one value."""
    return hourly.groupBy("plant", "hour").agg(F.sum("output_mw").alias("site_mw"), F.count("output_mw").alias("_n")).filter(
        F.col("_n") > 0
    ).drop("_n")


def fleet_hourly_output(hourly: DataFrame) -> DataFrame:
    """Per hour: summed output of all units and the number of unit-hours with a value."""
    return hourly.groupBy("hour").agg(F.sum("output_mw").alias("fleet_mw"), F.count("output_mw").alias("units"))


def asof_temperature(hourly: DataFrame, temps: DataFrame, max_hours: int = 6) -> DataFrame:
    """Attach to each unit-hour the latest temperature at most ``max_hours`` earlier.

    Each unit-hour looks up its ``max_hours + 1`` candidate hours through an
    equi-join on (plant, hour), so no site's rows are gathered in one task.
    """
    t = temps.filter(F.col("temp_c").isNotNull()).select("plant", hour_number(F.col("hour")).alias("_th"), "temp_c")
    u = hourly.withColumn("_hn", hour_number(F.col("hour")))
    cand = u.select(*UNIT, "hour", "_hn", F.explode(F.sequence(F.lit(0), F.lit(max_hours))).alias("_off"))
    cand = cand.withColumn("_th", F.col("_hn") - F.col("_off"))
    hit = cand.join(t, ["plant", "_th"], "inner").groupBy(*UNIT, "hour").agg(
        F.min(F.struct("_off", "_th", "temp_c")).alias("_b")
    )
    out = u.join(hit, [*UNIT, "hour"], "left")
    return out.select(
        *UNIT, "hour", "output_mw",
        F.when(F.col("_b").isNotNull(), hour_key(F.col("_b._th"))).alias("temp_hour"), F.col("_b.temp_c").alias("temp_c"),
    )


def output_temperature_correlation(hourly: DataFrame, temps: DataFrame) -> DataFrame:
    """Per plant: Pearson correlation of site output and air temperature over hours."""
    pairs = site_hourly_output(hourly).join(temps.select("plant", "hour", "temp_c"), ["plant", "hour"], "inner").filter(
        F.col("temp_c").isNotNull() & F.col("site_mw").isNotNull()
    )
    g = pairs.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n"), F.corr("site_mw", "temp_c").alias("_r"),
        F.stddev_pop("site_mw").alias("_sx"), F.stddev_pop("temp_c").alias("_sy"),
    )
    r = F.when((F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_r"))
    return g.select("plant", "n", r.alias("r"))
