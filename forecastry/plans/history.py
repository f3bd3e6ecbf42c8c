"""Observed history from files: JSON snapshots and a places export in, one labelled row per observed hour out.

The job takes the wide route: snapshots are flattened to one column per leaf
path, and the numbered columns of the history series are turned back into rows.
How many positions there are comes from the data.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry.functions.selectors import equals, starts_with
from forecastry.operators.clean import epoch_to_iso, fill_missing
from forecastry.operators.columns import rename_columns, select_by_pattern
from forecastry.operators.relational import distinct_records, label_places
from forecastry.operators.reshape import array_lengths, flatten_nested, indexed_length, unpivot_indexed
from forecastry.sinks.files import sink_parquet
from forecastry.sources.connectors import read_places_source, scan_json

SERIES = "history_hourly"
ITEM_FIELDS = ["dt", "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds", "visibility", "wind_speed",
               "wind_deg", "wind_gust", "rain_1h"]
COLUMN_NAMES = {"lastChecked": "last_checked", "history_timeZone": "timezone", "rain_1h": "rain"}
HISTORY_COLUMNS = ["city", "state", "last_checked", "lat", "lng", "timezone", *ITEM_FIELDS[:-1], "rain"]


def history_records(snapshots: DataFrame) -> DataFrame:
    """Poll time, place and observed history of each distinct snapshot."""
    return distinct_records(snapshots).select("lastChecked", "lat", "lng", "history")


def hours_of_records(records: DataFrame, lengths: dict[str, int], places: DataFrame) -> DataFrame:
    """Every observed hour of each of the :func:`history_records`, labelled; ``lengths`` are those of their series."""
    lengths = lengths | {"history.hourly": max(lengths["history.hourly"], 1)}  # so that its columns exist without any item
    wide = flatten_nested(records, lengths, underscore_names=True)
    narrow = select_by_pattern(wide, starts_with(f"{SERIES}_") | equals("lastChecked", "lat", "lng", "history_timeZone"))
    labelled = label_places(narrow, places)
    items = unpivot_indexed(labelled, ["city", "state", "lastChecked", "lat", "lng", "history_timeZone"], SERIES, ITEM_FIELDS,
                            indexed_length(labelled, SERIES))
    present = items.where(F.coalesce(*[F.col(f).cast("string") for f in ITEM_FIELDS]).isNotNull())
    named = rename_columns(present, COLUMN_NAMES, HISTORY_COLUMNS)
    return fill_missing(epoch_to_iso(named, ["dt"]), ["rain"])


def observed_hours(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Every observed hour of each distinct snapshot, labelled with city and state.

    An item without a time and measures gives no row: in the wide layout it
    can't be told from a position that a shorter series lacks. Snapshots that
    several places match give a row for each.
    """
    return hours_of_records(history_records(snapshots), array_lengths(snapshots.select("history")), places)


def publish_history(spark: SparkSession, snapshots: str, places: str, out_dir: str, places_format: str = "json") -> DataFrame:
    """Write the observed hours of all snapshot files below a folder as a Parquet table and return it.

    ``snapshots`` holds JSON Lines files at any depth, ``places`` an export of
    the places collection, whose document ids are left out.
    """
    # Kept for the lengths and the table, so that the files are read once; on disk, as wide records need the memory.
    records = history_records(scan_json(spark, snapshots)).persist(StorageLevel.DISK_ONLY)
    table = os.path.join(out_dir, "observed_hours")
    try:
        hours = hours_of_records(records, array_lengths(records.select("history")), read_places_source(spark, places, places_format))
        sink_parquet(hours, table, mode="overwrite")
    finally:
        records.unpersist()
    return spark.read.parquet(table)


# Reference SQL (DuckDB).
HOURLY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
i AS (SELECT lastChecked, lat, lng, history.timeZone AS timezone, unnest(history.hourly) AS it FROM d)
SELECT p.city, p.state, lastChecked AS last_checked, i.lat, i.lng, timezone,
       strftime(make_timestamp(it.dt * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS dt, it.temp AS temp, it.feels_like AS feels_like,
       it.pressure AS pressure, it.humidity AS humidity, it.dew_point AS dew_point, it.uvi AS uvi, it.clouds AS clouds,
       it.visibility AS visibility, it.wind_speed AS wind_speed, it.wind_deg AS wind_deg, it.wind_gust AS wind_gust,
       coalesce(it.rain."1h", 0.0) AS rain
FROM i LEFT JOIN places p ON i.lat = p.lat AND i.lng = p.lng
WHERE coalesce(it.dt, it.temp, it.feels_like, it.pressure, it.humidity, it.dew_point, it.uvi, it.clouds, it.visibility,
               it.wind_speed, it.wind_deg, it.wind_gust, it.rain."1h") IS NOT NULL
"""
