"""Analytics jobs over the raw zone, the grid series and the stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import NUMERIC_KINDS, PLANT_KINDS
from ..operators import (
    anomalies, dashboard, environment, forecast, generation, grid, readings, reliability, snapshots,
)
from ..functions.values import typed_value
from ..operators import responses as resp
from ..session import run_folder
from ..sources.tables import raw_table, raw_tables, read_table
from . import zones


def _feeds(spark, root):
    return read_table(spark, root, "feeds")


def _hourly(spark, root) -> DataFrame:
    return generation.hourly_unit_output(raw_table(spark, root, "pwr"), _feeds(spark, root))


def _pivot(spark, root) -> DataFrame:
    return environment.weather_pivot_hourly(raw_table(spark, root, "weather"), _feeds(spark, root))


def _grid(spark, root) -> DataFrame:
    return grid.grid_reserve_hourly(raw_table(spark, root, "sukub"))


def _readings(spark, root, kinds=PLANT_KINDS) -> DataFrame:
    return readings.readings(raw_tables(spark, root, kinds), kinds)


def _states(spark, root) -> DataFrame:
    work = run_folder(spark, root, "states")
    return snapshots.feed_hour_states(raw_tables(spark, root), _feeds(spark, root), zones.RAW_FIRST, zones.RAW_LAST, work)


def _classified(spark, root) -> DataFrame:
    return resp.statuses(read_table(spark, root, "responses"))


# Generation ---------------------------------------------------------------

def hourly_unit_output(spark: SparkSession, root: str) -> DataFrame:
    """Hourly electrical output per reactor unit."""
    return _hourly(spark, root)


def daily_site_generation(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy generated per site."""
    return generation.daily_site_generation(_hourly(spark, root))


def top_units_by_energy(spark: SparkSession, root: str) -> DataFrame:
    """The ten units with the most energy over the raw zone."""
    return generation.top_units_by_energy(_hourly(spark, root), 10)


def unit_run_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: hours running, at zero and without a value."""
    return generation.unit_run_hours(_hourly(spark, root))


def rolling_24h_unit_output(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean output per unit-hour."""
    return generation.rolling_24h_unit_output(_hourly(spark, root))


def unit_output_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Unit output series with missing hours linearly interpolated."""
    return generation.unit_output_gap_fill(_hourly(spark, root))


def unit_shutdown_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every shutdown of every unit, its return to service and the energy lost."""
    return generation.unit_shutdown_periods(_hourly(spark, root))


def unit_thermal_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and day, how much heat became electricity, beside the cooling water's temperature."""
    feeds = _feeds(spark, root)
    thermal = generation.hourly_unit_reading(
        raw_table(spark, root, "pwr"), feeds, generation.REACTOR, generation.THERMAL_OUTPUT, "thermal_mw"
    )
    water = environment.outfall_intake_delta(raw_table(spark, root, "inoutwater"), feeds)
    return generation.unit_thermal_efficiency(_hourly(spark, root), thermal, water)


def dose_spikes_with_rain(spark: SparkSession, root: str) -> DataFrame:
    """Dose-rate spikes with recent rain and the posts that rose together."""
    return environment.dose_spikes_with_rain(environment.radiation_spikes(raw_table(spark, root, "radiorate")), _pivot(spark, root))


def revise_feed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The state of every catalogued feed; stores a catalog without those that never have data."""
    feeds, folder = _feeds(spark, root), run_folder(spark, root, "catalog")
    states = reliability.feed_states(_classified(spark, root), feeds).checkpoint()
    empty = states.filter("state = 'empty'").select("feed_id")
    feeds.join(empty, "feed_id", "left_anti").select(*feeds.columns).write.parquet(f"{folder}/feeds.parquet")
    return states


def fleet_share_of_demand(spark: SparkSession, root: str) -> DataFrame:
    """Fleet output as a share of national demand, hour by hour."""
    return grid.fleet_share_of_demand(generation.fleet_hourly_output(_hourly(spark, root)), _grid(spark, root))


def asof_weather_for_output(spark: SparkSession, root: str) -> DataFrame:
    """Each unit-hour with the site's latest air temperature within six hours."""
    return generation.asof_temperature(_hourly(spark, root), _pivot(spark, root), 6)


def output_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per site, correlation of hourly generation and air temperature."""
    return generation.output_temperature_correlation(_hourly(spark, root), _pivot(spark, root))


def unit_output_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Unit-hours whose output departs from the unit's normal level for that hour of day."""
    return anomalies.unit_output_anomalies(_hourly(spark, root))


def unit_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Units grouped by daily output profile with k-means."""
    return anomalies.unit_profile_clusters(_hourly(spark, root))


# Environment --------------------------------------------------------------

def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max and mean of each weather quantity per site."""
    return environment.weather_daily_summary(raw_table(spark, root, "weather"), _feeds(spark, root))


def weather_pivot_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Six weather quantities side by side per site and hour."""
    return _pivot(spark, root)


def wastewater_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics of each outfall quality parameter per site."""
    return environment.wastewater_daily_stats(raw_table(spark, root, "wastewater"), _feeds(spark, root))


def radiation_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max and mean dose rate per monitoring post."""
    return environment.radiation_daily_stats(raw_table(spark, root, "radiorate"))


def radiation_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Dose-rate readings far above the post's median of the previous day."""
    return environment.radiation_spikes(raw_table(spark, root, "radiorate"))


def approx_dose_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and high percentiles of dose rate per site."""
    return environment.approx_dose_quantiles(raw_table(spark, root, "radiorate"))


def outfall_intake_delta(spark: SparkSession, root: str) -> DataFrame:
    """Hourly cooling-water temperature rise from intake to outfall per site."""
    return environment.outfall_intake_delta(raw_table(spark, root, "inoutwater"), _feeds(spark, root))


def hour_over_hour_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of every numeric tag's value from the previous hour."""
    return environment.hour_over_hour_change(raw_tables(spark, root, NUMERIC_KINDS), NUMERIC_KINDS)


def air_grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of air-grade readings per site and grade."""
    return readings.air_grade_distribution(raw_table(spark, root, "air"))


# Grid ---------------------------------------------------------------------

def grid_reserve_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly grid supply, demand and reserve margin."""
    return _grid(spark, root)


def grid_peak_hour_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the hour of peak demand and the demand range."""
    return grid.grid_peak_hour_daily(_grid(spark, root))


def demand_next_hour_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour demand forecasts for the scored days."""
    return forecast.demand_next_hour_forecast(_grid(spark, root), zones.FORECAST_FROM)


# Snapshots and readings ---------------------------------------------------

def feed_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per plant feed and day: fresh, copied and absent hours."""
    return snapshots.feed_availability_daily(_states(spark, root))


def copy_chain_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per plant feed: chains of consecutive copied snapshots."""
    return snapshots.copy_chain_lengths(_states(spark, root), _feeds(spark, root))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of hours without fresh data per plant feed."""
    return snapshots.outage_episodes(_states(spark, root))


def stale_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings observed outside their snapshot's hour."""
    return readings.stale_observations(_readings(spark, root))


def time_format_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings whose observation time is not yyyy-MM-dd HH:mm."""
    return readings.time_format_violations(_readings(spark, root))


def value_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric reading values per kind and exact text."""
    return readings.value_parse_failures(_readings(spark, root, NUMERIC_KINDS))


def label_parse_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels whose parsed parts are empty or incomplete."""
    return readings.label_parse_gaps(_readings(spark, root, ("pwr", "radiorate", "inoutwater", "wastewater")))


def repeated_items_in_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Items stored more than once within one snapshot."""
    return readings.repeated_items(raw_tables(spark, root))


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, index range, distinct tags and nulls of every stored snapshot."""
    return readings.snapshot_profile(_readings(spark, root))


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor tag with first and last hour, hours seen and latest label."""
    return readings.tag_catalog(_readings(spark, root))


def snapshot_tag_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tags added and removed between consecutive snapshots of each feed."""
    return readings.snapshot_tag_changes(_readings(spark, root))


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per actual reading of a tag, copies collapsed."""
    return readings.distinct_readings(_readings(spark, root))


def latest_reading_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored reading of every tag."""
    return readings.latest_reading_per_tag(_readings(spark, root))


def approx_distinct_tags_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tags reporting per kind and day."""
    return readings.approx_distinct_tags_daily(_readings(spark, root))


def site_daily_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One daily status row per site."""
    feeds = _feeds(spark, root)
    raws = raw_tables(spark, root)
    dose = raws["radiorate"].groupBy("plant", F.substring("hour", 1, 10).alias("day")).agg(F.max(typed_value(F.col("obs_value"))).alias("max_dose"))
    return dashboard.site_daily_dashboard(
        dashboard.site_days(raws),
        generation.daily_site_generation(generation.hourly_unit_output(raws["pwr"], feeds)),
        dose,
        environment.worst_air_grade(raws["air"]),
        environment.outfall_intake_delta(raws["inoutwater"], feeds),
        snapshots.feed_availability_daily(_states(spark, root)),
        feeds,
    )


# Responses ----------------------------------------------------------------

def response_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per kind and day: responses by outcome and the failure rate."""
    return reliability.response_status_daily(_classified(spark, root))


def rerun_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Feed-hours answered more than once and the response kept."""
    return reliability.rerun_conflicts(_classified(spark, root))


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses stored after their hour had ended."""
    return reliability.late_responses(resp.distinct_responses(read_table(spark, root, "responses")))


def collector_idle_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which nothing at all was stored, in the raw zone and the responses zone."""
    raws = list(raw_tables(spark, root).values()) + [raw_table(spark, root, "sukub")]
    raw_idle = reliability.idle_hours(spark, raws, zones.RAW_FIRST, zones.RAW_LAST).select(F.lit("raw").alias("zone"), "hour")
    resp_idle = reliability.idle_hours(
        spark, [read_table(spark, root, "responses")], zones.RESPONSES_FIRST, zones.RESPONSES_LAST
    ).select(F.lit("responses").alias("zone"), "hour")
    return raw_idle.unionByName(resp_idle)


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """Fetch requests of the responses window: every feed once per hour."""
    return reliability.plan_requests(_feeds(spark, root), zones.RESPONSES_FIRST, zones.RESPONSES_LAST)
