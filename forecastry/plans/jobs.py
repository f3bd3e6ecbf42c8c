"""File-to-file jobs: the local forecast job, the cloud publish job and exports.

Both forecast jobs build one prepared input (de-duplicated, narrowed and
labelled), persist it once and derive the hourly and daily tables from it, so
the input is scanned, parsed and shuffled once for both outputs. A lost
executor only costs recomputing its persisted blocks from lineage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.operators.relational import drop_duplicates, filter_rows, label_places
from forecastry.plans import forecast as fc
from forecastry.sinks.files import read_csv, sink_csv_gzip, sink_parquet, sink_parts
from forecastry.sources.connectors import read_places_source, scan_jdbc_query, scan_json
from forecastry.sources.landing import QUARANTINE_REASONS, map_to_forecast, parse_lines, read_landing_json

HOURLY_DDL = ", ".join(f"{c} {t}" for c, t in [
    ("city", "string"), ("state", "string"), ("lat", "double"), ("lng", "double"), ("timezone", "string"),
    ("dt", "string"), ("uvi", "double"), ("wind_speed", "double"), ("wind_gust", "double"),
    ("humidity", "bigint"), ("dew_point", "double"), ("clouds", "bigint"), ("pop", "double"),
    ("rain", "double"), ("temp", "double")])
DAILY_DDL = ", ".join(f"{c} {t}" for c, t in [
    ("city", "string"), ("state", "string"), ("lat", "double"), ("lng", "double"), ("timezone", "string"),
    ("dt", "string"), ("uvi", "double"), ("wind_speed", "double"), ("wind_gust", "double"),
    ("humidity", "bigint"), ("dew_point", "double"), ("clouds", "bigint"), ("pop", "double"),
    ("rain", "double"), ("temp_day", "double"), ("temp_eve", "double"), ("temp_max", "double"),
    ("temp_min", "double"), ("temp_morn", "double"), ("temp_night", "double"), ("sunrise", "string"),
    ("sunset", "string")])

# The local job's target rows per output partition.
LOCAL_ROWS_PER_PARTITION = 200
# The cloud job's cap on rows per output file.
CLOUD_ROWS_PER_FILE = 2000


@dataclass
class JobResult:
    """Where a job wrote its tables, and one (table, rows, partitions) entry per table."""

    out_dir: str
    stats: list[tuple[str, int, int]] = field(default_factory=list)

    def path(self, table: str) -> str:
        return os.path.join(self.out_dir, table)

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stats, "table_name string, n_rows bigint, n_partitions bigint")


def run_local_job(spark: SparkSession, snapshots: DataFrame | str, places: DataFrame | str, out_dir: str,
                  rows_per_partition: int = LOCAL_ROWS_PER_PARTITION, places_format: str = "parquet") -> JobResult:
    """Snapshots to the hourly and daily tables (Parquet) under ``out_dir``.

    ``snapshots`` is a DataFrame or a folder or file of JSON Lines (read with
    the declared schema); ``places`` a DataFrame or a document-store export. Each table is
    stored in ``ceil(rows / rows_per_partition)`` partitions (at least 1), a
    file each, and its row and partition counts are reported.
    """
    if isinstance(snapshots, str):
        snapshots = scan_json(spark, snapshots)
    lookup = read_places_source(spark, places, places_format)
    prepared = fc.prepare_forecast_input(snapshots, lookup).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = JobResult(out_dir)
        for name, table in (("hourly", fc.hourly_table(prepared)), ("daily", fc.daily_table(prepared))):
            result.stats.append((name, *sink_parts(table, result.path(name), rows_per_partition, mode="overwrite")))
        return result
    finally:
        prepared.unpersist()


def read_local_outputs(spark: SparkSession, result: JobResult) -> DataFrame:
    """Both tables written by :func:`run_local_job`, with a grain column."""
    return fc.combine_tables(spark.read.parquet(result.path("hourly")), spark.read.parquet(result.path("daily")))


def publish_forecasts(spark: SparkSession, landing: DataFrame | str | list[str], places: DataFrame | str,
                      out_dir: str, max_rows_per_file: int = CLOUD_ROWS_PER_FILE,
                      places_format: str = "parquet") -> JobResult:
    """Landed JSON to ``hourly/`` and ``daily/`` gzip CSV folders and a ``quarantine/`` folder.

    ``landing`` is a prefix (or list of prefixes) read recursively, or an
    already landed frame of lines (path, line_no, landed_at, body). Invalid
    lines are written to the quarantine with their reason and produce no row.
    Raises when the input has non-blank lines but no valid record, which is
    what reading the wrong layout looks like.
    """
    lines = landing if isinstance(landing, DataFrame) else read_landing_json(spark, landing)
    parsed = parse_lines(lines).select("path", "line_no", "landed_at", "status", "record")
    mapped_valid = parsed.where(F.col("status") == "valid").select("record.*")
    lookup = read_places_source(spark, places, places_format)
    checked = parsed.select("path", "line_no", "landed_at", "status").persist(StorageLevel.MEMORY_AND_DISK)
    prepared = label_places(fc.narrow_forecast(drop_duplicates(map_to_forecast(mapped_valid))), lookup) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = checked.agg(F.count(F.when(F.col("status") != "blank", 1)).alias("non_blank"),
                             F.count(F.when(F.col("status") == "valid", 1)).alias("valid")).first()
        if counts["non_blank"] > 0 and counts["valid"] == 0:
            raise ValueError("landed input holds no valid cloud-layout record; is it the local layout?")
        result = JobResult(out_dir)
        bad = checked.where(F.col("status").isin(*QUARANTINE_REASONS)).withColumnRenamed("status", "reason")
        sink_parquet(bad, result.path("quarantine"), mode="overwrite")
        for name, table in (("hourly", fc.hourly_table(prepared)), ("daily", fc.daily_table(prepared))):
            written = Observation(f"{name}_written")
            sink_csv_gzip(table.observe(written, F.count(F.lit(1)).alias("rows")), result.path(name),
                          max_rows_per_file=max_rows_per_file, mode="overwrite")
            result.stats.append((name, int(written.get["rows"]), table.rdd.getNumPartitions()))
        return result
    finally:
        checked.unpersist()
        prepared.unpersist()


def read_published(spark: SparkSession, result: JobResult) -> DataFrame:
    """Both CSV folders written by :func:`publish_forecasts`, later additions included, with a grain."""
    return fc.combine_tables(read_csv(spark, result.path("hourly"), HOURLY_DDL, nested=True),
                             read_csv(spark, result.path("daily"), DAILY_DDL, nested=True))


def export_places_csv(spark: SparkSession, places: DataFrame, out_dir: str) -> DataFrame:
    """Write the place lookup as gzip CSV with a header and return the rows read back."""
    sink_csv_gzip(places.select("id", "lat", "lng", "city", "state"), out_dir, mode="overwrite")
    return read_csv(spark, out_dir, schemas.PLACES_DDL)


def places_below_id(places: DataFrame, max_id: int = 100) -> DataFrame:
    """Places with ``id < max_id``; the comparison is pushed into the source's scan."""
    return filter_rows(places, F.col("id") < max_id).select("id", "lat", "lng", "city", "state")


def places_below_id_jdbc(spark: SparkSession, url: str, table: str, max_id: int = 100, **options: str) -> DataFrame:
    """The same query evaluated inside a relational database."""
    query = f"SELECT id, lat, lng, city, state FROM {table} WHERE id < {int(max_id)}"
    return scan_jdbc_query(spark, url, query, **options)


# Reference SQL (DuckDB).
PLACES_BY_ID_SQL = "SELECT id, lat, lng, city, state FROM places WHERE id < 100"

EXPORT_PLACES_CSV_SQL = "SELECT id, lat, lng, city, state FROM places"

FORECAST_OUTPUT_STATS_SQL = f"""
WITH h AS (SELECT count(*) AS n FROM ({fc.HOURLY_FORECAST_SQL})),
d AS (SELECT count(*) AS n FROM ({fc.DAILY_FORECAST_SQL}))
SELECT 'hourly' AS table_name, n AS n_rows, CAST(greatest(1, ceil(n / 200)) AS BIGINT) AS n_partitions FROM h
UNION ALL
SELECT 'daily' AS table_name, n AS n_rows, CAST(greatest(1, ceil(n / 200)) AS BIGINT) AS n_partitions FROM d
"""
