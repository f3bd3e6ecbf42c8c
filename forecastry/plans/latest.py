"""Best current values per location and time.

* ``latest_hourly``: per (lat, lng, dt), the forecast hour from the most recent
  poll that forecast it (ties: greatest temp).
* ``latest_daily``: the same for forecast days (ties: greatest temp.max).
* ``observed``: per (lat, lng, dt), the observed hour from the history series
  of the most recent poll, with the number of distinct polls holding it.

The internal frames keep ``dt`` as epoch seconds (``dt_epoch``) so that
downstream rollups can compute dates and hour steps with integer arithmetic;
the published tables write it as UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastry.functions.time import epoch_to_iso, iso_to_timestamp
from forecastry.operators.latest import latest_by_key
from forecastry.operators.relational import distinct_records

KEYS = ["lat", "lng", "dt_epoch"]

LATEST_HOURLY_PAYLOAD = ["issued", "lead_hours", "temp", "humidity", "clouds", "uvi", "wind_speed", "pop",
                         "rain", "timezone"]
LATEST_HOURLY_COLUMNS = ["lat", "lng", "dt", "issued", "lead_hours", "temp", "humidity", "clouds", "uvi",
                         "wind_speed", "pop", "rain"]

LATEST_DAILY_PAYLOAD = ["issued", "lead_days", "sunrise_epoch", "sunset_epoch", "temp_min", "temp_max", "rain",
                        "snow", "pop", "uvi"]
LATEST_DAILY_COLUMNS = ["lat", "lng", "dt", "issued", "lead_days", "sunrise", "sunset", "temp_min", "temp_max",
                        "rain", "snow", "pop", "uvi"]

OBSERVED_PAYLOAD = ["temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds", "visibility",
                    "wind_speed", "wind_deg", "wind_gust", "rain"]
OBSERVED_COLUMNS = ["lat", "lng", "dt"] + OBSERVED_PAYLOAD + ["polls"]


def latest_hourly(snapshots: DataFrame, usable: Column | None = None) -> DataFrame:
    """Best current hourly forecast, ``dt_epoch`` kept as epoch seconds, plus the chosen timezone.

    With ``usable``, a condition on the poll time ``ts`` and on ``dt_epoch``,
    only the forecasts that meet it take part.
    """
    polls = snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("lastChecked").isNotNull())
    items = polls.select(
        "lat", "lng", F.col("lastChecked").alias("issued"), F.col("forecast.timeZone").alias("timezone"),
        F.posexplode("forecast.hourly").alias("pos", "it"),
    ).where(F.col("it.dt").isNotNull())
    cands = items.select(
        "lat", "lng", F.col("it.dt").alias("dt_epoch"), iso_to_timestamp("issued").alias("ts"), "issued",
        F.col("pos").cast("int").alias("lead_hours"), "it.temp", "it.humidity", "it.clouds", "it.uvi",
        "it.wind_speed", "it.pop", F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"), "timezone",
    )
    if usable is not None:
        cands = cands.where(usable)
    return latest_by_key(cands, KEYS, ["ts", "temp"], LATEST_HOURLY_PAYLOAD)


def latest_hourly_forecast(snapshots: DataFrame) -> DataFrame:
    """Published best current hourly forecast, one row per (lat, lng, dt)."""
    return latest_hourly(snapshots).withColumn("dt", epoch_to_iso("dt_epoch")).select(*LATEST_HOURLY_COLUMNS)


def latest_daily(snapshots: DataFrame) -> DataFrame:
    """Best current daily forecast with epochs kept (``dt_epoch``, ``sunrise_epoch``, ``sunset_epoch``)."""
    polls = snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("lastChecked").isNotNull())
    items = polls.select(
        "lat", "lng", F.col("lastChecked").alias("issued"),
        F.posexplode("forecast.daily").alias("pos", "it"),
    ).where(F.col("it.dt").isNotNull())
    cands = items.select(
        "lat", "lng", F.col("it.dt").alias("dt_epoch"), iso_to_timestamp("issued").alias("ts"), "issued",
        F.col("pos").cast("int").alias("lead_days"),
        F.col("it.sunrise").alias("sunrise_epoch"), F.col("it.sunset").alias("sunset_epoch"),
        F.col("it.temp.min").alias("temp_min"), F.col("it.temp.max").alias("temp_max"),
        F.coalesce(F.col("it.rain"), F.lit(0.0)).alias("rain"), "it.snow", "it.pop", "it.uvi",
    )
    return latest_by_key(cands, KEYS, ["ts", "temp_max"], LATEST_DAILY_PAYLOAD)


def latest_daily_forecast(snapshots: DataFrame) -> DataFrame:
    """Published best current daily forecast, one row per (lat, lng, dt)."""
    return latest_daily(snapshots).select(
        "lat", "lng", epoch_to_iso("dt_epoch").alias("dt"), "issued", "lead_days",
        epoch_to_iso("sunrise_epoch").alias("sunrise"), epoch_to_iso("sunset_epoch").alias("sunset"),
        "temp_min", "temp_max", "rain", "snow", "pop", "uvi",
    )


def observed_values(snapshots: DataFrame, with_poll_time: bool = False) -> DataFrame:
    """One observed row per (lat, lng, dt_epoch) from the history series, newest poll winning.

    ``with_poll_time`` adds the time ``ts`` of that poll.

    Repeated snapshots can't change a maximum, so nothing is de-duplicated and
    only the keys and the history are read.
    """
    located = snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "lat", "lng", iso_to_timestamp("lastChecked").alias("ts"), F.col("history.hourly").alias("series"))
    items = located.select("lat", "lng", "ts", F.explode("series").alias("it")).where(F.col("it.dt").isNotNull())
    cands = items.select(
        "lat", "lng", F.col("it.dt").alias("dt_epoch"), "ts",
        *[F.col(f"it.{f}").alias(f) for f in OBSERVED_PAYLOAD if f != "rain"],
        F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"))
    return latest_by_key(cands, KEYS, ["ts", "temp"], OBSERVED_PAYLOAD + ["ts"] * with_poll_time)


def observed_with_polls(snapshots: DataFrame) -> DataFrame:
    """The rows of ``observed_values`` with the number of polls that hold each.

    ``polls`` counts distinct snapshots holding the key: snapshots are
    de-duplicated first, and an hour listed twice in one snapshot counts once
    (only its first position carries the poll flag). The winner and the count
    come out of the same aggregate.
    """
    distinct = distinct_records(snapshots).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    with_dts = distinct.select(
        "lat", "lng", iso_to_timestamp("lastChecked").alias("ts"), F.col("history.hourly").alias("series"),
    ).withColumn("dts", F.transform("series", lambda x: x["dt"]))
    items = with_dts.select("lat", "lng", "ts", "dts", F.posexplode("series").alias("pos", "it")) \
        .where(F.col("it.dt").isNotNull())
    cands = items.select(
        "lat", "lng", F.col("it.dt").alias("dt_epoch"), "ts",
        *[F.col(f"it.{f}").alias(f) for f in OBSERVED_PAYLOAD if f != "rain"],
        F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"),
        (F.array_position("dts", F.col("it.dt")) == F.col("pos") + 1).cast("int").alias("first_in_poll"),
    )
    return latest_by_key(cands, KEYS, ["ts", "temp"], OBSERVED_PAYLOAD,
                         extra_aggs=[F.sum("first_in_poll").cast("bigint").alias("polls")])


def observed_hourly(snapshots: DataFrame) -> DataFrame:
    """Published observation table, one row per (lat, lng, dt)."""
    return observed_with_polls(snapshots).withColumn("dt", epoch_to_iso("dt_epoch")).select(*OBSERVED_COLUMNS)


_ISO = "strftime(make_timestamp({x} * 1000000), '%Y-%m-%dT%H:%M:%S.000Z')"

# Reference SQL (DuckDB): best current hourly forecast.
LATEST_HOURLY_FORECAST_SQL = f"""
WITH c AS (
  SELECT lat, lng, lastChecked AS issued, try_cast(lastChecked AS TIMESTAMPTZ) AS ts,
         forecast.timeZone AS timezone, u.it, u.pos
  FROM snapshots,
       LATERAL (SELECT unnest(forecast.hourly) AS it, generate_subscripts(forecast.hourly, 1) - 1 AS pos) u
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND lastChecked IS NOT NULL AND u.it.dt IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, it.dt ORDER BY ts DESC NULLS LAST,
    it.temp DESC NULLS LAST, issued DESC NULLS LAST, pos DESC, it.humidity DESC NULLS LAST,
    it.clouds DESC NULLS LAST, it.uvi DESC NULLS LAST, it.wind_speed DESC NULLS LAST, it.pop DESC NULLS LAST,
    coalesce(it.rain."1h", 0.0) DESC, timezone DESC NULLS LAST) AS rn
  FROM c
)
SELECT lat, lng, {_ISO.format(x="it.dt")} AS dt, issued, CAST(pos AS INTEGER) AS lead_hours, it.temp AS temp,
       it.humidity AS humidity, it.clouds AS clouds, it.uvi AS uvi, it.wind_speed AS wind_speed, it.pop AS pop,
       coalesce(it.rain."1h", 0.0) AS rain
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): best current daily forecast.
LATEST_DAILY_FORECAST_SQL = f"""
WITH c AS (
  SELECT lat, lng, lastChecked AS issued, try_cast(lastChecked AS TIMESTAMPTZ) AS ts, u.it, u.pos
  FROM snapshots,
       LATERAL (SELECT unnest(forecast.daily) AS it, generate_subscripts(forecast.daily, 1) - 1 AS pos) u
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND lastChecked IS NOT NULL AND u.it.dt IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, it.dt ORDER BY ts DESC NULLS LAST,
    it.temp.max DESC NULLS LAST, issued DESC NULLS LAST, pos DESC, it.sunrise DESC NULLS LAST,
    it.sunset DESC NULLS LAST, it.temp.min DESC NULLS LAST, it.temp.max DESC NULLS LAST,
    coalesce(it.rain, 0.0) DESC, it.snow DESC NULLS LAST, it.pop DESC NULLS LAST, it.uvi DESC NULLS LAST) AS rn
  FROM c
)
SELECT lat, lng, {_ISO.format(x="it.dt")} AS dt, issued, CAST(pos AS INTEGER) AS lead_days,
       {_ISO.format(x="it.sunrise")} AS sunrise, {_ISO.format(x="it.sunset")} AS sunset,
       it.temp.min AS temp_min, it.temp.max AS temp_max, coalesce(it.rain, 0.0) AS rain, it.snow AS snow,
       it.pop AS pop, it.uvi AS uvi
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): observation table from the history series.
OBSERVED_HOURLY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM snapshots WHERE lat IS NOT NULL AND lng IS NOT NULL),
n AS (SELECT row_number() OVER () AS sid, * FROM d),
c AS (
  SELECT sid, lat, lng, try_cast(lastChecked AS TIMESTAMPTZ) AS ts, unnest(history.hourly) AS it FROM n
),
k AS (SELECT * FROM c WHERE it.dt IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, it.dt ORDER BY ts DESC NULLS LAST,
    it.temp DESC NULLS LAST, it.feels_like DESC NULLS LAST, it.pressure DESC NULLS LAST,
    it.humidity DESC NULLS LAST, it.dew_point DESC NULLS LAST, it.uvi DESC NULLS LAST,
    it.clouds DESC NULLS LAST, it.visibility DESC NULLS LAST, it.wind_speed DESC NULLS LAST,
    it.wind_deg DESC NULLS LAST, it.wind_gust DESC NULLS LAST, coalesce(it.rain."1h", 0.0) DESC) AS rn,
    count(DISTINCT sid) OVER (PARTITION BY lat, lng, it.dt) AS polls
  FROM k
)
SELECT lat, lng, {_ISO.format(x="it.dt")} AS dt, it.temp AS temp, it.feels_like AS feels_like,
       it.pressure AS pressure, it.humidity AS humidity, it.dew_point AS dew_point, it.uvi AS uvi,
       it.clouds AS clouds, it.visibility AS visibility, it.wind_speed AS wind_speed, it.wind_deg AS wind_deg,
       it.wind_gust AS wind_gust, coalesce(it.rain."1h", 0.0) AS rain, polls
FROM r WHERE rn = 1
"""
