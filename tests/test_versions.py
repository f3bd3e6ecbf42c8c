"""The version history equals that of all polls at once, whatever the order of the loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecastry.plans.versions import FORECAST_VERSION_HISTORY_SQL, ForecastVersions

EVERY = "lat double, lng double, lastChecked string, forecast struct<hourly: array<struct<dt: bigint, temp: double, pop: double, rain: struct<`1h`: double>>>>"


def rows_of(df):
    times = [F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to")]
    return sorted(map(repr, map(tuple, df.select("lat", "lng", "dt", *times, "temp", "pop", "rain").collect())))


def test_late_polls_split_shorten_and_join_versions(spark, scratch_dir):
    def poll(minute, temp):
        return (1.0, 2.0, f"2026-03-01T00:{minute:02}:00.000Z", ([(1772330400, temp, None, None)],))

    def seen():
        return [(r.valid_from.minute, r.valid_to and r.valid_to.minute, r.temp) for r in store.read().orderBy("valid_from").collect()]

    store = ForecastVersions(spark, scratch_dir)
    store.merge(spark.createDataFrame([poll(10, 5.0), poll(20, 5.0), poll(40, 5.0)], EVERY))
    assert seen() == [(10, None, 5.0)]
    for _ in range(2):
        store.merge(spark.createDataFrame([poll(30, None)], EVERY))
        assert seen() == [(10, 30, 5.0), (30, 40, None), (40, None, 5.0)]
    store.merge(spark.createDataFrame([poll(25, None), poll(5, 5.0), poll(30, 5.0)], EVERY))
    assert seen() == [(5, 25, 5.0), (25, 30, None), (30, None, 5.0)]
