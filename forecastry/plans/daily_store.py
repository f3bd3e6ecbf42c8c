"""Observed weather per location and day, kept in tables divided by date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry.functions.time import epoch_to_date
from forecastry.plans import latest as lt
from forecastry.sinks.dated import DatedTable, write_dates

HOURS_DDL = ("lat double, lng double, dt_epoch bigint, date date, ts_us bigint, temp double, feels_like double, pressure bigint, "
             "humidity bigint, dew_point double, uvi double, clouds bigint, visibility bigint, wind_speed double, "
             "wind_deg bigint, wind_gust double, rain double")
DAYS_DDL = "lat double, lng double, date date, hours bigint, temp_min double, temp_max double, temp_avg double, rain_total double"


class ObservedDailyStore:
    """Two tables below ``root``: the newest value of each observed hour, and the days that these add up to.

    The hours are kept so that a later poll can change a day that an earlier load
    has stored. A load rewrites the dates of its observations in both tables and
    leaves the files of all others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.hours = DatedTable(spark, os.path.join(root, "hours"), "date", lt.KEYS + ["date"], ["ts_us", "temp"], HOURS_DDL)
        self.days = DatedTable(spark, os.path.join(root, "days"), "date", ["lat", "lng", "date"], [], DAYS_DDL)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge one load of snapshots; any order, repeats allowed."""
        rows = lt.observed_values(snapshots, with_poll_time=True)
        dates = self.hours.merge(rows.select("*", epoch_to_date("dt_epoch").alias("date"), F.unix_micros("ts").alias("ts_us")))
        days = self.hours.read_dates(dates).groupBy("lat", "lng", "date").agg(
            F.count("*").alias("hours"), F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
            F.avg("temp").alias("temp_avg"), F.sum("rain").alias("rain_total"))
        write_dates(days, self.days.path, "date")

    def read(self) -> DataFrame:
        """One row per location and UTC date."""
        return self.days.read()


# Reference SQL (DuckDB).
OBSERVED_DAILY_STORE_SQL = f"""
SELECT lat, lng, CAST(substr(dt, 1, 10) AS DATE) AS date, count(*) AS hours, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(temp) AS temp_avg, sum(rain) AS rain_total
FROM ({lt.OBSERVED_HOURLY_SQL}) GROUP BY 1, 2, 3
"""
