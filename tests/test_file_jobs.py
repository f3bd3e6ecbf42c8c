"""The jobs that start from files give the rows that the reference SQL gives for the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forecastry import catalog, schemas
from forecastry.plans import forecast, history, jobs
from forecastry.sources.tables import read_cloud_lines, read_places, read_snapshots


@pytest.fixture(scope="module")
def files(spark, odd_dir, tmp_path_factory):
    """The odd tables as files: snapshots and landed lines in nested folders, places as documents with an id."""
    root = str(tmp_path_factory.mktemp("files"))
    numbered = read_snapshots(spark, odd_dir).repartition(3).withColumn("part", F.spark_partition_id())
    numbered.write.partitionBy("part").json(f"{root}/snapshots/2026")
    read_places(spark, odd_dir).select(F.struct(F.lit("5f").alias("$oid")).alias("_id"), "*").write.json(f"{root}/places")
    read_cloud_lines(spark, odd_dir).repartition(4).select("body", F.spark_partition_id().alias("hour")).write.partitionBy(
        "hour").text(f"{root}/log/2026")
    return root


def test_history_without_observations(spark, odd_dir):
    bare = read_snapshots(spark, odd_dir).withColumn("history", F.lit(None).cast(read_snapshots(spark, odd_dir).schema["history"].dataType))
    got = history.observed_hours(bare, read_places(spark, odd_dir))
    assert got.columns == history.HISTORY_COLUMNS and got.count() == 0


def test_cloud_job_from_files(spark, files, odd_dir, scratch_dir):
    result = jobs.publish_forecasts(spark, f"{files}/log", f"{files}/places", scratch_dir, places_format="json")
    published = jobs.read_published(spark, result)
    assert published.columns == schemas.FORECAST_COLUMNS
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(published) == rows(catalog.publish_forecasts(spark, odd_dir))
    assert spark.read.parquet(result.path("quarantine")).count() == catalog.quarantine_cloud_lines(spark, odd_dir).count()
