"""Readers for the snapshot, landing and place tables.

Every reader takes its location as an argument. Snapshots are always read
with the declared nested schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forecastry import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots (local layout) with the declared nested schema."""
    return spark.read.schema(schemas.SNAPSHOT_DDL).parquet(table_path(data_dir, "snapshots"))


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place lookup (id, lat, lng, city, state)."""
    return spark.read.schema(schemas.PLACES_DDL).parquet(table_path(data_dir, "places"))


def read_cloud_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines with their file, line number and landing time."""
    return spark.read.schema(schemas.CLOUD_LINES_DDL).parquet(table_path(data_dir, "cloud_lines"))
