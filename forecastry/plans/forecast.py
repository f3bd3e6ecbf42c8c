"""The forecast tables: hourly and daily rows per distinct snapshot, labelled with city and state.

Plan shape per table: one snapshot scan, one whole-record de-duplication
(partial and final aggregate), one broadcast left join of the narrowed place
lookup on the snapshot grain (before the series are exploded, so the join sees
one row per snapshot rather than 24), then one generator. No Python runs on the
data path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.operators.relational import distinct_records, label_places, union_by_name
from forecastry.operators.reshape import extract_daily, extract_hourly

HOURS = 24
DAYS = 2


def narrow_forecast(snapshots: DataFrame) -> DataFrame:
    """lat, lng, timezone and the two forecast series of each row."""
    return snapshots.select(
        "lat", "lng",
        F.col("forecast.timeZone").alias("timezone"),
        F.col("forecast.hourly").alias("hourly"),
        F.col("forecast.daily").alias("daily"),
    )


def prepare_forecast_input(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct snapshots (equal in every column count once), narrowed and labelled.

    De-duplication runs on the whole record before narrowing: two polls that
    differ only in history or poll time stay apart.
    """
    distinct = distinct_records(snapshots)
    return label_places(narrow_forecast(distinct), places)


def hourly_table(prepared: DataFrame, hours: int = HOURS, pad: bool = False) -> DataFrame:
    """The hourly table from a prepared input, columns in output order."""
    return extract_hourly(prepared, hours, pad).select(*schemas.HOURLY_COLUMNS)


def daily_table(prepared: DataFrame, days: int = DAYS, pad: bool = False) -> DataFrame:
    """The daily table from a prepared input, columns in output order."""
    return extract_daily(prepared, days, pad).select(*schemas.DAILY_COLUMNS)


def hourly_forecast(snapshots: DataFrame, places: DataFrame, pad: bool = False) -> DataFrame:
    """First 24 forecast hours of every distinct snapshot, labelled; rain 0.0 when dry."""
    return hourly_table(prepare_forecast_input(snapshots, places), pad=pad)


def daily_forecast(snapshots: DataFrame, places: DataFrame, pad: bool = False) -> DataFrame:
    """First two forecast days of every distinct snapshot, labelled; temp over six columns."""
    return daily_table(prepare_forecast_input(snapshots, places), pad=pad)


def combine_tables(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Both tables in one frame with a ``grain`` column; columns one table lacks are null."""
    both = union_by_name(hourly.withColumn("grain", F.lit("hourly")), daily.withColumn("grain", F.lit("daily")))
    return both.select(*schemas.FORECAST_COLUMNS)


# Reference SQL (DuckDB) for the hourly table over views ``snapshots`` and ``places``.
HOURLY_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
items AS (
  SELECT lat, lng, forecast.timeZone AS timezone, unnest(forecast.hourly[1:24]) AS it FROM d
)
SELECT p.city, p.state, i.lat, i.lng, i.timezone,
       strftime(make_timestamp(i.it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt,
       i.it.uvi AS uvi, i.it.wind_speed AS wind_speed, i.it.wind_gust AS wind_gust,
       i.it.humidity AS humidity, i.it.dew_point AS dew_point, i.it.clouds AS clouds,
       i.it.pop AS pop, coalesce(i.it.rain."1h", 0.0) AS rain, i.it.temp AS temp
FROM items i LEFT JOIN places p ON i.lat = p.lat AND i.lng = p.lng
"""

# Reference SQL (DuckDB) for the daily table.
DAILY_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
items AS (
  SELECT lat, lng, forecast.timeZone AS timezone, unnest(forecast.daily[1:2]) AS it FROM d
)
SELECT p.city, p.state, i.lat, i.lng, i.timezone,
       strftime(make_timestamp(i.it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt,
       i.it.uvi AS uvi, i.it.wind_speed AS wind_speed, i.it.wind_gust AS wind_gust,
       i.it.humidity AS humidity, i.it.dew_point AS dew_point, i.it.clouds AS clouds,
       i.it.pop AS pop, coalesce(i.it.rain, 0.0) AS rain,
       i.it.temp.day AS temp_day, i.it.temp.eve AS temp_eve, i.it.temp.max AS temp_max,
       i.it.temp.min AS temp_min, i.it.temp.morn AS temp_morn, i.it.temp.night AS temp_night,
       strftime(make_timestamp(i.it.sunrise * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS sunrise,
       strftime(make_timestamp(i.it.sunset * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS sunset
FROM items i LEFT JOIN places p ON i.lat = p.lat AND i.lng = p.lng
"""

# Reference SQL (DuckDB) for the hourly table padded to 24 rows per snapshot and label.
HOURLY_FORECAST_PADDED_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
items AS (
  SELECT lat, lng, forecast.timeZone AS timezone, forecast.hourly[g.i + 1] AS it
  FROM d, range(24) AS g(i)
)
SELECT p.city, p.state, i.lat, i.lng, i.timezone,
       strftime(make_timestamp(i.it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt,
       i.it.uvi AS uvi, i.it.wind_speed AS wind_speed, i.it.wind_gust AS wind_gust,
       i.it.humidity AS humidity, i.it.dew_point AS dew_point, i.it.clouds AS clouds,
       i.it.pop AS pop, coalesce(i.it.rain."1h", 0.0) AS rain, i.it.temp AS temp
FROM items i LEFT JOIN places p ON i.lat = p.lat AND i.lng = p.lng
"""

# Reference SQL (DuckDB) for the daily table padded to 2 rows per snapshot and label.
DAILY_FORECAST_PADDED_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
items AS (
  SELECT lat, lng, forecast.timeZone AS timezone, forecast.daily[g.i + 1] AS it
  FROM d, range(2) AS g(i)
)
SELECT p.city, p.state, i.lat, i.lng, i.timezone,
       strftime(make_timestamp(i.it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt,
       i.it.uvi AS uvi, i.it.wind_speed AS wind_speed, i.it.wind_gust AS wind_gust,
       i.it.humidity AS humidity, i.it.dew_point AS dew_point, i.it.clouds AS clouds,
       i.it.pop AS pop, coalesce(i.it.rain, 0.0) AS rain,
       i.it.temp.day AS temp_day, i.it.temp.eve AS temp_eve, i.it.temp.max AS temp_max,
       i.it.temp.min AS temp_min, i.it.temp.morn AS temp_morn, i.it.temp.night AS temp_night,
       strftime(make_timestamp(i.it.sunrise * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS sunrise,
       strftime(make_timestamp(i.it.sunset * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS sunset
FROM items i LEFT JOIN places p ON i.lat = p.lat AND i.lng = p.lng
"""

# Reference SQL (DuckDB) for both tables in one frame.
FORECAST_TABLES_SQL = f"""
SELECT 'hourly' AS grain, * FROM ({HOURLY_FORECAST_SQL}) h
UNION ALL BY NAME
SELECT 'daily' AS grain, * FROM ({DAILY_FORECAST_SQL}) d
"""
