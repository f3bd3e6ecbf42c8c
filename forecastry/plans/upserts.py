"""Batch merges of new polls into keyed tables, newest poll winning, safe to re-run.

The forecast table is keyed by (lat, lng, dt) and resolves conflicts exactly
like the best-current-forecast rule (latest poll time, then greatest temp,
then the remaining fields), so after any sequence of loads, in any order and
with any repeats, it equals that query over all loaded snapshots.

The observation table resolves winners the same way; its ``polls`` column
needs the set of distinct snapshots holding each key, so a second keyed table
stores each snapshot once, by its fingerprint, with the hours it observed. The
fingerprint is the SHA-256 of the snapshot's full JSON text, so loading a
snapshot again never counts it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry.functions.time import epoch_to_iso, iso_to_timestamp
from forecastry.operators.relational import spread
from forecastry.plans import latest as lt
from forecastry.sinks.keyed import KeyedTable

FORECAST_TABLE_DDL = ("lat double, lng double, dt string, ts_us bigint, issued string, lead_hours int, temp double, "
                      "humidity bigint, clouds bigint, uvi double, wind_speed double, pop double, rain double")

OBSERVED_TABLE_DDL = ("lat double, lng double, dt string, ts_us bigint, temp double, feels_like double, "
                      "pressure bigint, humidity bigint, dew_point double, uvi double, clouds bigint, "
                      "visibility bigint, wind_speed double, wind_deg bigint, wind_gust double, rain double")

CONTRIBUTIONS_DDL = "snapshot binary, lat double, lng double, hours array<bigint>"


def forecast_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["lat", "lng", "dt"], ["ts_us", "temp"], FORECAST_TABLE_DDL)


def merge_forecasts(table: KeyedTable, snapshots: DataFrame) -> int:
    """Merge one load of snapshots into the forecast table; returns the version written."""
    polls = spread(snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                                   & F.col("lastChecked").isNotNull()))
    items = polls.select("lat", "lng", F.col("lastChecked").alias("issued"),
                         F.posexplode("forecast.hourly").alias("pos", "it")).where(F.col("it.dt").isNotNull())
    rows = items.select(
        "lat", "lng", epoch_to_iso("it.dt").alias("dt"), F.unix_micros(iso_to_timestamp("issued")).alias("ts_us"),
        "issued", F.col("pos").cast("int").alias("lead_hours"), "it.temp", "it.humidity", "it.clouds", "it.uvi",
        "it.wind_speed", "it.pop", F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"))
    return table.merge(rows)


def read_forecasts(table: KeyedTable) -> DataFrame:
    """The forecast table in published form."""
    return table.read().select(*lt.LATEST_HOURLY_COLUMNS)


def fingerprinted(snapshots: DataFrame) -> DataFrame:
    """Place, poll time, fingerprint and observed hours of each located snapshot."""
    located = spread(snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()))
    return located.select(
        "lat", "lng", F.unix_micros(iso_to_timestamp("lastChecked")).alias("ts_us"),
        F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in snapshots.columns])), 256)).alias("snapshot"),
        F.col("history.hourly").alias("hourly"))


def observation_rows(snapshots: DataFrame) -> DataFrame:
    """One row per observed history hour of each located snapshot, with the snapshot's fingerprint."""
    # Fingerprint in its own projection: expressions beside a generator are
    # evaluated per generated row, which would hash each snapshot once per
    # history hour.
    items = fingerprinted(snapshots).select("lat", "lng", "ts_us", "snapshot", F.explode("hourly").alias("it")) \
        .where(F.col("it.dt").isNotNull())
    return items.select(
        "lat", "lng", epoch_to_iso("it.dt").alias("dt"), "ts_us", "snapshot",
        *[F.col(f"it.{f}").alias(f) for f in lt.OBSERVED_PAYLOAD if f != "rain"],
        F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"))


def contribution_rows(snapshots: DataFrame) -> DataFrame:
    """The fingerprint of each located snapshot with its place and the hours it observed, each once."""
    return fingerprinted(snapshots).select("snapshot", "lat", "lng", F.array_distinct(F.array_compact("hourly.dt")).alias("hours"))


class ObservationTable:
    """Keyed observation table plus the contributions that give ``polls``."""

    def __init__(self, spark: SparkSession, root: str):
        self.winners = KeyedTable(spark, os.path.join(root, "winners"), ["lat", "lng", "dt"], ["ts_us", "temp"],
                                  OBSERVED_TABLE_DDL)
        self.contributions = KeyedTable(spark, os.path.join(root, "contributions"), ["snapshot"], [], CONTRIBUTIONS_DDL)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge one load of snapshots (any order, repeats allowed).

        Repeated snapshots need no shuffle of their own: winners are a
        maximum, and the other table keeps one row per fingerprint. Each table
        reads the load itself: the winners need only its history, which takes
        less than keeping every observed hour for both.
        """
        self.winners.merge(observation_rows(snapshots))
        self.contributions.merge(contribution_rows(snapshots))

    def read(self) -> DataFrame:
        """The observation table in published form."""
        hours = self.contributions.read().select("lat", "lng", F.explode("hours").alias("hour"))
        polls = hours.groupBy("lat", "lng", epoch_to_iso("hour").alias("dt")).agg(F.count("*").alias("polls"))
        # The size of the stored file says little about how many hours it holds: without the hint, Spark broadcasts them.
        return self.winners.read().join(polls.hint("merge"), ["lat", "lng", "dt"], "left").select(*lt.OBSERVED_COLUMNS)
