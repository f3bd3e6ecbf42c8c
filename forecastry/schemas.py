"""Declared schemas of the inputs and outputs.

Snapshots are read with a declared nested schema so that a dry day, a short
series or a missing block can never change the shape of the output tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER = "array<struct<id: bigint, main: string, description: string, icon: string>>"

HOUR = (
    "struct<dt: bigint, temp: double, feels_like: double, pressure: bigint, humidity: bigint, "
    "dew_point: double, uvi: double, clouds: bigint, visibility: bigint, wind_speed: double, "
    "wind_deg: bigint, wind_gust: double, weather: " + WEATHER + ", pop: double, "
    "rain: struct<`1h`: double>>"
)

DAY = (
    "struct<dt: bigint, sunrise: bigint, sunset: bigint, moonrise: bigint, moonset: bigint, "
    "moon_phase: double, "
    "temp: struct<day: double, min: double, max: double, night: double, eve: double, morn: double>, "
    "feels_like: struct<day: double, night: double, eve: double, morn: double>, "
    "pressure: bigint, humidity: bigint, dew_point: double, wind_speed: double, wind_deg: bigint, "
    "wind_gust: double, weather: " + WEATHER + ", clouds: bigint, pop: double, rain: double, "
    "snow: double, uvi: double>"
)

CURRENT = (
    "struct<dt: bigint, sunrise: bigint, sunset: bigint, temp: double, feels_like: double, "
    "pressure: bigint, humidity: bigint, dew_point: double, uvi: double, clouds: bigint, "
    "visibility: bigint, wind_speed: double, wind_deg: bigint, weather: " + WEATHER + ">"
)

SNAPSHOT_DDL = (
    "lastChecked string, zipId bigint, active bigint, lat double, lng double, "
    f"forecast struct<timeZone: string, currentFuture: {CURRENT}, "
    f"daily: array<{DAY}>, hourly: array<{HOUR}>>, "
    f"history struct<timeZone: string, currentHistory: {CURRENT}, hourly: array<{HOUR}>>"
)

# The cloud landing layout: the forecast block is called ``future`` and its
# series carry other names.
CLOUD_DDL = (
    "lastChecked string, zipId bigint, active bigint, lat double, lng double, "
    f"future struct<timeZone: string, currentFuture: {CURRENT}, "
    f"dailyFuture: array<{DAY}>, hourlyFuture: array<{HOUR}>>"
)

PLACES_DDL = "id bigint, lat double, lng double, city string, state string"

CLOUD_LINES_DDL = "path string, line_no bigint, landed_at timestamp, body string"


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return T.StructType.fromDDL(ddl)

# Output column lists, in output order.
SHARED_COLUMNS = [
    "city", "state", "lat", "lng", "timezone", "dt", "uvi", "wind_speed", "wind_gust",
    "humidity", "dew_point", "clouds", "pop", "rain",
]
HOURLY_COLUMNS = SHARED_COLUMNS + ["temp"]
DAILY_TEMP_COLUMNS = ["temp_day", "temp_eve", "temp_max", "temp_min", "temp_morn", "temp_night"]
DAILY_COLUMNS = SHARED_COLUMNS + DAILY_TEMP_COLUMNS + ["sunrise", "sunset"]
# Both tables in one frame, with the grain in front.
FORECAST_COLUMNS = ["grain"] + SHARED_COLUMNS + ["temp"] + DAILY_TEMP_COLUMNS + ["sunrise", "sunset"]
