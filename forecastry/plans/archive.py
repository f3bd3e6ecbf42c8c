"""An archive of landed records: few large files per poll date instead of many small landed ones, each record once."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.functions.time import iso_to_timestamp, timestamp_to_date
from forecastry.sinks.dated import DatedTable
from forecastry.sources.landing import valid_records

LANDINGS_DDL = "poll_date date, path string, line_no bigint, landed_at timestamp, record string"
RECORDS_DDL = f"poll_date date, record string, {schemas.CLOUD_DDL}"


class LandingArchive:
    """Two tables below ``root``, divided by the records' UTC poll date; records without one have a folder of their own.

    ``records`` holds every distinct record with all its fields. Records are the
    same when their texts are, white space around them aside; ``record`` is the
    text's SHA-256. ``landings`` has a small row for each line that brought one,
    so archiving lines again changes nothing and no record gathers its copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.landings = DatedTable(spark, os.path.join(root, "landings"), "poll_date", ["path", "line_no", "poll_date"], [], LANDINGS_DDL)
        self.records = DatedTable(spark, os.path.join(root, "records"), "poll_date", ["record", "poll_date"], [], RECORDS_DDL)

    def merge(self, lines: DataFrame) -> None:
        """Archive the valid records of landed lines; only the poll dates among them are rewritten."""
        records = valid_records(lines).select(
            timestamp_to_date(iso_to_timestamp("lastChecked")).alias("poll_date"), F.sha2("text", 256).alias("record"), "*")
        # Each merge reads its rows twice, first for their dates: keep them, so that lines are parsed once.
        records = records.drop("text", "variant").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.landings.merge(records)
            self.records.merge(records)
        finally:
            records.unpersist()

    def read(self) -> DataFrame:
        """One row per record: its first landing, how many lines brought it, and its main fields."""
        first = F.min(F.struct("landed_at", "path", "line_no")).alias("first")
        landed = self.landings.read().groupBy("record").agg(first, F.count("*").alias("copies"))
        series = {name: F.coalesce(F.size(f"future.{field}"), F.lit(0)).alias(name)
                  for name, field in (("hours", "hourlyFuture"), ("days", "dailyFuture"))}
        return self.records.read().join(landed, "record").select(
            "poll_date", "first.path", "first.line_no", "first.landed_at", "copies", iso_to_timestamp("lastChecked").alias("last_checked"),
            F.col("zipId").alias("zip_id"), "lat", "lng", F.col("future.timeZone").alias("timezone"),
            *[F.greatest(size, F.lit(0)).alias(name) for name, size in series.items()])
