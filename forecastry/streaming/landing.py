"""Incremental processing of the landing folder with Structured Streaming.

Sources are file streams: landed lines stored as Parquet files (path,
line_no, landed_at, body) or raw JSON files below a prefix. Every job runs
with a checkpoint, so a restart resumes after the last committed batch and
only new files are read. Sinks are idempotent per batch: each batch
overwrites its own ``batch=<id>`` folder or its own keyed-table version, so a
batch replayed after a stop adds nothing twice and loses nothing.

Cross-arrival state lives in Spark's state store (``dropDuplicates`` and
streaming aggregations without a watermark keep every key), so duplicates
landed days apart are still recognised.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecastry import schemas
from forecastry.functions.time import epoch_to_iso, iso_to_timestamp
from forecastry.operators.relational import label_places
from forecastry.plans import forecast as fc
from forecastry.sinks.files import read_csv, sink_csv_gzip, sink_parquet
from forecastry.sinks.keyed import KeyedTable
from forecastry.sources.landing import QUARANTINE_REASONS, parse_lines, parse_valid

def landed_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from Parquet files in ``folder`` (oldest files first)."""
    reader = spark.readStream.schema(schemas.CLOUD_LINES_DDL).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_json_stream(spark: SparkSession, prefix: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from raw JSON files below ``prefix``, numbered within each file."""
    reader = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(prefix).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace("value", r"\n$", "").alias("content"))
    lines = files.select("path", "landed_at", F.posexplode(F.split("content", "\n")).alias("pos", "body"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "landed_at", "body")


def run_until_done(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                   output_mode: str = "append", sink: Callable | None = None) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode) \
        .trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query: StreamingQuery = writer.start() if sink is None else sink(writer)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _mapped_record() -> F.Column:
    """The mapped fields of a valid parsed line: lat, lng and forecast{timeZone, daily, hourly}."""
    return F.struct(
        F.col("record.lat").alias("lat"), F.col("record.lng").alias("lng"),
        F.struct(F.col("record.future.timeZone").alias("timeZone"),
                 F.col("record.future.dailyFuture").alias("daily"),
                 F.col("record.future.hourlyFuture").alias("hourly")).alias("forecast"))


def _dedup_keys(parsed: DataFrame) -> DataFrame:
    """Valid lines keyed by their mapped record, invalid lines by (path, line_no); blank lines dropped."""
    valid = F.col("status") == "valid"
    return parsed.where(F.col("status") != "blank").select(
        "path", "line_no", "landed_at", "status", F.when(valid, _mapped_record()).alias("mapped"),
        F.when(~valid, F.struct("path", "line_no")).alias("line_key"))


def publish_incremental(spark: SparkSession, lines: DataFrame, places: DataFrame, out_dir: str,
                        checkpoint: str) -> None:
    """Run the cloud job incrementally over a stream of landed lines until all are processed.

    Writes ``hourly/batch=<id>`` and ``daily/batch=<id>`` gzip CSV folders and
    ``quarantine/batch=<id>`` Parquet folders below ``out_dir``. A mapped record
    seen in any earlier batch is never published again; each invalid line is
    quarantined once.
    """
    deduped = _dedup_keys(parse_lines(lines)).dropDuplicates(["mapped", "line_key"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Three sinks read the batch: keep it so its lines are parsed once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = batch.where(F.col("status").isin(*QUARANTINE_REASONS)).select(
                "path", "line_no", "landed_at", F.col("status").alias("reason"))
            sink_parquet(bad, os.path.join(out_dir, "quarantine", f"batch={batch_id}"), mode="overwrite")
            records = batch.where(F.col("status") == "valid").select("mapped.*")
            prepared = label_places(fc.narrow_forecast(records), places)
            sink_csv_gzip(fc.hourly_table(prepared), os.path.join(out_dir, "hourly", f"batch={batch_id}"),
                          mode="overwrite")
            sink_csv_gzip(fc.daily_table(prepared), os.path.join(out_dir, "daily", f"batch={batch_id}"),
                          mode="overwrite")
        finally:
            batch.unpersist()

    run_until_done(deduped, checkpoint, write_batch)


def read_incremental_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every batch's hourly and daily rows, with a grain column."""
    from forecastry.plans.jobs import DAILY_DDL, HOURLY_DDL

    def read(table: str, ddl: str) -> DataFrame:
        try:
            return read_csv(spark, os.path.join(out_dir, table), ddl).drop("batch")
        except AnalysisException:  # no batch has been written yet
            return spark.createDataFrame([], ddl)

    return fc.combine_tables(read("hourly", HOURLY_DDL), read("daily", DAILY_DDL))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every quarantined line written by :func:`publish_incremental`."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).drop("batch")


def landing_counts_table(spark: SparkSession, table_root: str) -> KeyedTable:
    """The keyed table of :func:`landing_counts` (counts only grow, so the greatest wins)."""
    return KeyedTable(spark, table_root, ["window_start"], ["lines", "valid", "blank", "quarantined"],
                      "window_start timestamp, lines bigint, valid bigint, blank bigint, quarantined bigint")


def landing_counts(spark: SparkSession, lines: DataFrame, table_root: str, checkpoint: str) -> KeyedTable:
    """Lines, valid, blank and quarantined lines per one-hour window of landing time.

    A streaming aggregation without a watermark, so a late file still counts
    in its own window; in update mode each batch merges the windows it touched
    into a keyed table.
    """
    parsed = parse_lines(lines).select("landed_at", "status")
    counts = parsed.groupBy(F.window("landed_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status").isin(*QUARANTINE_REASONS), 1)).alias("quarantined"))
    table = landing_counts_table(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_until_done(counts, checkpoint, merge, output_mode="update")
    return table


def distinct_records_table(spark: SparkSession, table_root: str) -> KeyedTable:
    """The keyed table of :func:`distinct_records` (first landing wins)."""
    return KeyedTable(spark, table_root, ["record"], ["landed_at", "path", "line_no"],
                      "record " + _MAPPED_DDL + ", landed_at timestamp, path string, line_no bigint, "
                      "lat double, lng double", keep="first")


def distinct_records(spark: SparkSession, lines: DataFrame, table_root: str, checkpoint: str) -> KeyedTable:
    """The first landed line of every distinct mapped record, across all arrivals.

    Each batch merges its records into a table keyed by the mapped record,
    keeping the least (landed_at, path, line_no), so the result does not
    depend on how files are split into batches or in which order they run.
    """
    rows = parse_valid(lines).select(
        _mapped_record().alias("record"), "landed_at", "path", "line_no",
        F.col("record.lat").alias("lat"), F.col("record.lng").alias("lng"))
    table = distinct_records_table(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_until_done(rows, checkpoint, merge)
    return table


_MAPPED_DDL = (f"struct<lat: double, lng: double, forecast: struct<timeZone: string, daily: array<{schemas.DAY}>, "
               f"hourly: array<{schemas.HOUR}>>>")


def latest_forecast_table(spark: SparkSession, table_root: str) -> KeyedTable:
    """The keyed table of :func:`latest_forecast_upsert` (last landed line wins)."""
    return KeyedTable(spark, table_root, ["lat", "lng", "dt"], ["landed_at", "source_path", "source_line"],
                      "lat double, lng double, dt string, landed_at timestamp, source_path string, "
                      "source_line bigint, temp double, pop double, rain double, wind_speed double")


def latest_forecast_upsert(spark: SparkSession, lines: DataFrame, table_root: str, checkpoint: str) -> KeyedTable:
    """Keyed (lat, lng, dt) table of the newest landed forecast hour, merged per batch.

    The newest line is the greatest (landed_at, path, line_no); each batch's
    candidates are merged with that order, so the final table does not depend
    on batching, restarts or replays.
    """
    recs = parse_valid(lines).select(
        "path", "line_no", "landed_at", F.col("record.lat").alias("lat"), F.col("record.lng").alias("lng"),
        F.col("record.future.hourlyFuture").alias("hourly"))
    items = recs.select("path", "line_no", "landed_at", "lat", "lng", F.explode("hourly").alias("it")) \
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("it.dt").isNotNull())
    cands = items.select(
        "lat", "lng", epoch_to_iso("it.dt").alias("dt"), "landed_at", F.col("path").alias("source_path"),
        F.col("line_no").alias("source_line"), F.col("it.temp").alias("temp"), F.col("it.pop").alias("pop"),
        F.coalesce(F.col("it.rain.1h"), F.lit(0.0)).alias("rain"), F.col("it.wind_speed").alias("wind_speed"))
    table = latest_forecast_table(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_until_done(cands, checkpoint, merge)
    return table


def poll_events(spark: SparkSession, lines: DataFrame, events_root: str, checkpoint: str) -> None:
    """Append every valid record's (zipId, poll time) as an event, one folder per batch (copies kept)."""
    recs = parse_valid(lines).select(
        F.col("record.zipId").alias("zip_id"), iso_to_timestamp(F.col("record.lastChecked")).alias("ts"),
        "path", "line_no")
    events = recs.where(F.col("zip_id").isNotNull() & F.col("ts").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        sink_parquet(batch, os.path.join(events_root, f"batch={batch_id}"), mode="overwrite")

    run_until_done(events, checkpoint, write)


def sessions(events: DataFrame, gap_hours: float = 3.0) -> DataFrame:
    """Sessions per zip code: polls separated by more than ``gap_hours`` start a new session.

    Skew-safe: events are first reduced to (first, last, count) per zip code
    and ``gap_hours``-wide time bucket (all events of one bucket are within the
    gap, so they share a session), and only the bucket summaries are walked in
    time order.
    """
    gap = int(gap_hours * 3600 * 1_000_000)
    us = F.unix_micros("ts")
    buckets = events.groupBy("zip_id", F.floor(us / gap).alias("b")).agg(
        F.min(us).alias("lo"), F.max(us).alias("hi"), F.count("*").alias("n"))
    w = Window.partitionBy("zip_id").orderBy("b")
    starts = buckets.withColumn("new", F.coalesce((F.col("lo") - F.lag("hi").over(w)) > gap, F.lit(True)))
    numbered = starts.withColumn("session", F.sum(F.col("new").cast("int")).over(w))
    out = numbered.groupBy("zip_id", "session").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                                    F.sum("n").alias("polls"))
    return out.select("zip_id", F.timestamp_micros("lo").alias("session_start"),
                      F.timestamp_micros("hi").alias("session_end"), F.col("polls").cast("bigint"))


def watermarked_hourly_temps(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                             lateness: str = "6 hours") -> None:
    """Hourly mean forecast temperature per location and poll hour, dropping lines later than ``lateness``.

    Event time is the poll time (lastChecked). The watermark lets Spark close
    an hour once polls ``lateness`` newer have arrived, emit it once (append
    mode) and drop its state; lines older than the watermark are dropped.
    """
    recs = parse_valid(lines).select(
        F.col("record.lat").alias("lat"), F.col("record.lng").alias("lng"),
        iso_to_timestamp(F.col("record.lastChecked")).alias("polled_at"),
        F.col("record.future.hourlyFuture").alias("hourly"))
    temps = recs.where(F.col("polled_at").isNotNull()).select(
        "lat", "lng", "polled_at", F.explode("hourly").alias("it")).select(
        "lat", "lng", "polled_at", F.col("it.temp").alias("temp"))
    hourly = temps.withWatermark("polled_at", lateness).groupBy(
        "lat", "lng", F.window("polled_at", "1 hour").alias("w")).agg(
        F.avg("temp").alias("temp_avg"), F.count("temp").alias("temps"))
    rows = hourly.select("lat", "lng", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "temp_avg", "temps")
    run_until_done(rows, checkpoint, sink=lambda w: w.format("parquet").option("path", out_dir).start())
