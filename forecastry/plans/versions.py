"""Every version of each hourly forecast, with the time during which it was the newest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastry.functions.time import epoch_to_date, epoch_to_iso, iso_to_timestamp
from forecastry.plans import latest as lt
from forecastry.sinks.dated import DatedTable, write_dates

VALUES = ["temp", "pop", "rain"]
POLLS_DDL = "lat double, lng double, dt_epoch bigint, date date, ts_us bigint, temp double, pop double, rain double"
VERSIONS_DDL = ("lat double, lng double, dt string, date date, valid_from timestamp, valid_to timestamp, "
                "temp double, pop double, rain double")


def polled_forecasts(snapshots: DataFrame) -> DataFrame:
    """What each poll said about each hour to come, with the hour's UTC date."""
    located = snapshots.where("lat IS NOT NULL AND lng IS NOT NULL").select(
        "lat", "lng", F.unix_micros(iso_to_timestamp("lastChecked")).alias("ts_us"), F.explode("forecast.hourly").alias("hour"))
    return located.where("ts_us IS NOT NULL AND hour.dt IS NOT NULL").select(
        "lat", "lng", F.col("hour.dt").alias("dt_epoch"), epoch_to_date("hour.dt").alias("date"), "ts_us",
        "hour.temp", "hour.pop", F.coalesce("hour.rain.1h", F.lit(0.0)).alias("rain"))


def versions(polls: DataFrame) -> DataFrame:
    """Runs of equal forecasts in order of poll time, from polls with one forecast per hour and poll time."""
    order = Window.partitionBy(*lt.KEYS, "date").orderBy("ts_us")
    said = F.struct(*VALUES)
    # The first poll has no predecessor, which differs from a forecast whose values are all null.
    starts = polls.withColumn("new", ~F.lag(said).over(order).eqNullSafe(said)).where("new")
    return starts.select(
        "lat", "lng", epoch_to_iso("dt_epoch").alias("dt"), "date", F.timestamp_micros("ts_us").alias("valid_from"),
        F.timestamp_micros(F.lead("ts_us").over(order)).alias("valid_to"), *VALUES)


class ForecastVersions:
    """Two tables below ``root``, divided by the date forecast: what each poll said, and the versions that follow.

    The polls are kept because a late one can split a version, and only the polls
    inside it tell when the second half begins. A load rewrites the dates that it
    forecasts and leaves the files of all others. Loads may come in any order and
    more than once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.polls = DatedTable(spark, os.path.join(root, "polls"), "date", [*lt.KEYS, "date", "ts_us"], VALUES, POLLS_DDL)
        self.versions = DatedTable(spark, os.path.join(root, "versions"), "date", ["lat", "lng", "dt", "date", "valid_from"],
                                   [], VERSIONS_DDL)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge one load of snapshots."""
        dates = self.polls.merge(polled_forecasts(snapshots))
        write_dates(versions(self.polls.read_dates(dates)), self.versions.path, "date")

    def read(self) -> DataFrame:
        """One row per version; ``valid_to`` is null for the current one."""
        return self.versions.read().drop("date")


# Reference SQL (DuckDB).
FORECAST_VERSION_HISTORY_SQL = """
WITH c AS (
  SELECT lat, lng, strftime(make_timestamp(it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt,
         try_cast(lastChecked AS TIMESTAMPTZ) AS ts, it.temp AS temp, it.pop AS pop, coalesce(it.rain."1h", 0.0) AS rain
  FROM snapshots, LATERAL (SELECT unnest(forecast.hourly) AS it) u
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND it.dt IS NOT NULL
), p AS (
  SELECT * FROM c WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lat, lng, dt, ts
    ORDER BY temp DESC NULLS LAST, pop DESC NULLS LAST, rain DESC NULLS LAST) = 1
), v AS (
  SELECT * FROM p WINDOW w AS (PARTITION BY lat, lng, dt ORDER BY ts)
  QUALIFY row_number() OVER w = 1 OR lag(temp) OVER w IS DISTINCT FROM temp
    OR lag(pop) OVER w IS DISTINCT FROM pop OR lag(rain) OVER w IS DISTINCT FROM rain
)
SELECT lat, lng, dt, ts AS valid_from, lead(ts) OVER (PARTITION BY lat, lng, dt ORDER BY ts) AS valid_to, temp, pop, rain FROM v
"""
