"""Runnable queries: each takes a session and the folder holding the Parquet tables.

Every function reads the whole tables it needs (``snapshots``, ``places``,
``cloud_lines``) from ``data_dir`` and returns a lazy DataFrame; nothing is
collected. Functions that write files (exports, jobs, keyed tables, streams)
write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecastry.plans import coverage as cv
from forecastry.plans import forecast as fc
from forecastry.plans.archive import LandingArchive
from forecastry.plans import jobs
from forecastry.plans import landing as ld
from forecastry.plans import latest as lt
from forecastry.plans import models
from forecastry.plans import observations as ob
from forecastry.plans import outlook as ol
from forecastry.plans import planning as pl
from forecastry.plans import quality as q
from forecastry.plans import recovery as rc
from forecastry.plans import rerouting as rr
from forecastry.plans import spatial as sp
from forecastry.storage import run_folder
from forecastry.sources.tables import read_cloud_lines, read_places, read_snapshots


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local job, hourly table: first 24 hours of every distinct snapshot, labelled."""
    return fc.hourly_forecast(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local job, daily table: first two days of every distinct snapshot, labelled."""
    return fc.daily_forecast(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def hourly_forecast_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly table with exactly 24 rows per distinct snapshot and label."""
    return fc.hourly_forecast(read_snapshots(spark, data_dir), read_places(spark, data_dir), pad=True)


def daily_forecast_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table with exactly 2 rows per distinct snapshot and label."""
    return fc.daily_forecast(read_snapshots(spark, data_dir), read_places(spark, data_dir), pad=True)


def forecast_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole local job: both tables written from one shared input, read back with a grain column."""
    result = jobs.run_local_job(spark, read_snapshots(spark, data_dir), read_places(spark, data_dir),
                                run_folder(spark, "forecast_tables"))
    return jobs.read_local_outputs(spark, result)


def forecast_output_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and stored partition count (200 rows per partition) of both local tables."""
    result = jobs.run_local_job(spark, read_snapshots(spark, data_dir), read_places(spark, data_dir),
                                run_folder(spark, "forecast_output_stats"))
    return result.stats_frame(spark)


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cloud job over the landed lines: gzip CSV tables and quarantine, rows read back."""
    result = jobs.publish_forecasts(spark, read_cloud_lines(spark, data_dir), read_places(spark, data_dir),
                                    run_folder(spark, "publish_forecasts"))
    return jobs.read_published(spark, result)


def export_places_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place lookup written as gzip CSV with a header and read back unchanged."""
    return jobs.export_places_csv(spark, read_places(spark, data_dir), run_folder(spark, "export_places_csv"))


def places_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with id below 100, the comparison pushed into the source scan."""
    return jobs.places_below_id(read_places(spark, data_dir), 100)


def latest_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best current forecast per location and hour (most recent poll wins)."""
    return lt.latest_hourly_forecast(read_snapshots(spark, data_dir))


def latest_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best current forecast per location and day (most recent poll wins)."""
    return lt.latest_daily_forecast(read_snapshots(spark, data_dir))


def observed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation table from the history series, most recent poll winning."""
    return lt.observed_hourly(read_snapshots(spark, data_dir))


def state_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature outlook per state from the best current hourly forecasts."""
    return ol.state_daily_temperature(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def degree_hours_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling and heating degree-hours per place and day, base 18 degrees Celsius."""
    return ol.degree_hours_by_place(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def grid_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast summary per one-degree grid cell and day."""
    return ol.grid_cell_rollup(read_snapshots(spark, data_dir))


def state_hourly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and forecast hour: mean temp, strongest wind, total rain."""
    return ol.state_hourly_outlook(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def rain_outlook_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rain and snow per state and forecast day."""
    return ol.rain_outlook_by_state(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def top_hot_places_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten places with the highest forecast maximum per day."""
    return ol.top_hot_places_daily(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def daylight_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight seconds per location and forecast day."""
    return ol.daylight_length(read_snapshots(spark, data_dir))


def local_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best current hourly forecast in the location's civil time."""
    return ol.local_time_hourly(read_snapshots(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of 48 or more observed hours without rain per location."""
    return ob.dry_spells(read_snapshots(spark, data_dir))


def heat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of 3 or more forecast hours at or above 30 degrees per location."""
    return ob.heat_runs(read_snapshots(spark, data_dir))


def observed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly observed temperature with gaps interpolated linearly."""
    return ob.observed_gap_fill(read_snapshots(spark, data_dir))


def observed_temp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed hours more than three standard deviations from the location mean."""
    return ob.observed_temp_anomalies(read_snapshots(spark, data_dir))


def daily_rain_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed rainfall per state and day."""
    return ob.daily_rain_by_state(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature error against observations by lead hour."""
    return ob.forecast_error_by_lead(read_snapshots(spark, data_dir))


def forecast_temp_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares correction of forecast temperature per lead hour."""
    return ob.forecast_temp_calibration(read_snapshots(spark, data_dir))


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain forecast contingency counts by lead hour."""
    return ob.rain_forecast_skill(read_snapshots(spark, data_dir))


def pop_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed rain frequency per tenth of forecast precipitation probability."""
    return ob.pop_calibration(read_snapshots(spark, data_dir))


def forecast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of polls and forecast temperature range per location and hour."""
    return ob.forecast_revision_spread(read_snapshots(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled coordinates that match no place exactly."""
    return q.unmatched_locations(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates listed under more than one place."""
    return q.duplicate_places(read_places(spark, data_dir))


def snapshot_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshots per combination of series lengths."""
    return q.snapshot_shape_profile(read_snapshots(spark, data_dir))


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many polls are exact, poll-time-only or mapped-field repeats."""
    return q.duplicate_snapshot_report(spark, read_snapshots(spark, data_dir))


def repeated_forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hours repeated by overlapping polls in the hourly table."""
    return q.repeated_forecast_hours(hourly_forecast(spark, data_dir))


def null_profile_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the hourly forecast table."""
    return q.null_profile(hourly_forecast(spark, data_dir))


def poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and first and latest poll time per location."""
    return q.poll_freshness(read_snapshots(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than 24 hours between consecutive polls of a location."""
    return q.poll_gaps(read_snapshots(spark, data_dir))


def top_polled_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most polled locations and their share of polls."""
    return q.top_polled_locations(read_snapshots(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised spelling variants of condition descriptions per id."""
    return q.description_variants(read_snapshots(spark, data_dir))


def approx_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition descriptions holding at least 1% of forecast-hour entries."""
    return q.approx_top_conditions(read_snapshots(spark, data_dir))


def approx_distinct_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations polled per day."""
    return q.approx_distinct_locations_daily(read_snapshots(spark, data_dir))


def approx_temp_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per state."""
    return q.approx_temp_quantiles_by_state(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-conditions blocks of every distinct snapshot, labelled."""
    return q.current_conditions(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def hourly_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather entries of the first 24 forecast hours of distinct snapshots."""
    return q.hourly_weather_conditions(read_snapshots(spark, data_dir))


def current_temp_first_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """First available current temperature per distinct snapshot."""
    return q.current_temp_first_present(read_snapshots(spark, data_dir))


def leaf_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flattened leaf path with presence and non-null counts."""
    return q.leaf_path_profile(read_snapshots(spark, data_dir))


def flatten_snapshots_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshots in the wide layout, one column per leaf path."""
    return q.flatten_snapshots_wide(read_snapshots(spark, data_dir))


def cloud_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud job, hourly table from landed JSON lines."""
    return ld.cloud_hourly_forecast(read_cloud_lines(spark, data_dir), read_places(spark, data_dir))


def cloud_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud job, daily table from landed JSON lines."""
    return ld.cloud_daily_forecast(read_cloud_lines(spark, data_dir), read_places(spark, data_dir))


def combined_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecasts of both landing layouts with their source."""
    return ld.combined_hourly_forecast(read_snapshots(spark, data_dir), read_cloud_lines(spark, data_dir),
                                       read_places(spark, data_dir))


def quarantine_cloud_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are not exactly one cloud-layout record, with the reason."""
    return ld.quarantine_cloud_lines(read_cloud_lines(spark, data_dir))


def landing_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landing report: files, lines, blank, valid, quarantined, re-delivered."""
    return ld.landing_daily_summary(read_cloud_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records that arrived more than six hours after their poll."""
    return ld.late_arrivals(read_cloud_lines(spark, data_dir))


def number_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number and decimal forms per hourly field in landed JSON."""
    return ld.number_form_audit(read_cloud_lines(spark, data_dir))


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected regions of hot one-degree cells per day."""
    return sp.heat_regions(read_snapshots(spark, data_dir))


def nearest_place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each polled coordinate pair matched to the nearest place within 0.001 degrees."""
    return sp.nearest_place_match(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped by observed climate (k-means on per-location summaries)."""
    return models.climate_clusters(read_snapshots(spark, data_dir))


def rain_occurrence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of observed rain for every forecast hour, from a logistic regression."""
    return models.rain_occurrence_classifier(read_snapshots(spark, data_dir))


def next_day_max_temp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day maximum temperature per location from its observed day, by linear regression."""
    return models.next_day_max_temp_model(read_snapshots(spark, data_dir))


def day_ahead_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling demand per state and day as forecast the day before, against what was observed."""
    return pl.day_ahead_demand_backtest(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def demand_complement_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of states by how their hourly power demand moves together."""
    return pl.demand_complement_by_state(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def rain_decline_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed rain per state over the last week against the four weeks before."""
    return pl.rain_decline_by_state(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def build_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place lookup with one label per coordinate pair."""
    return pl.build_place_lookup(read_places(spark, data_dir))


def crawl_landed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and type in the landed JSON, with when it was first and last seen."""
    return rc.crawl_landed_schema(read_cloud_lines(spark, data_dir))


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the records that quarantined lines hold, written beside the published tables."""
    return rc.recover_quarantined_lines(spark, read_cloud_lines(spark, data_dir), read_places(spark, data_dir),
                                        run_folder(spark, "recover_quarantined_lines"))


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record once, from an archive of typed records divided by poll date."""
    archive = LandingArchive(spark, run_folder(spark, "compact_landing_zone"))
    archive.merge(read_cloud_lines(spark, data_dir))
    return archive.read()


def forecast_unpolled_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecast for places that are not polled, estimated from polled locations nearby."""
    return cv.forecast_unpolled_places(read_snapshots(spark, data_dir), read_places(spark, data_dir))


def power_reroute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power to move between states on each date so that all have the same demand left, over the shortest ways."""
    return rr.power_reroute_plan(read_snapshots(spark, data_dir), read_places(spark, data_dir))
