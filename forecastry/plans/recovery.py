"""Second looks at landed lines: what fields they hold, and records that quarantined lines still give."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.functions.json import json_to, leading_object
from forecastry.functions.json_text import WHITE_SPACE, field_types, split_values
from forecastry.operators.columns import apply_mapping
from forecastry.operators.relational import label_places, union_by_name
from forecastry.plans import forecast as fc
from forecastry.plans.jobs import DAILY_DDL, HOURLY_DDL
from forecastry.sinks.files import finished, read_csv, sink_csv_gzip, sink_parquet
from forecastry.sources.landing import CLOUD_TO_FORECAST, QUARANTINE_REASONS, map_to_forecast, parse_lines

LOCAL_RECORD_DDL = schemas.SNAPSHOT_DDL.split(", history struct")[0]


def crawl_landed_schema(lines: DataFrame) -> DataFrame:
    """Every field and type of the landed JSON objects, the lines that have it, and when the first and last landed.

    Each task counts its lines' fields before anything is shuffled, so what
    travels grows with the number of fields, not of lines.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list[int]] = {}
            for body, landed in zip(*(c.to_pylist() for c in batch.columns)):
                for field in field_types(body.strip(WHITE_SPACE)):
                    seen = found.setdefault(field, [0, landed, landed])
                    found[field] = [seen[0] + 1, min(seen[1], landed), max(seen[2], landed)]
            columns = [*zip(*found)] + [*zip(*found.values())] if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 3)],
                                             ["field", "type", "lines", "first", "last"])

    known = lines.where("body IS NOT NULL AND landed_at IS NOT NULL").select("body", F.unix_micros("landed_at"))
    counts = known.mapInArrow(count, "field string, type string, lines bigint, first bigint, last bigint")
    return counts.groupBy("field", "type").agg(
        F.sum("lines").alias("lines"), F.timestamp_micros(F.min("first")).alias("first_landed"),
        F.timestamp_micros(F.max("last")).alias("last_landed"))


def records_within(bad_lines: DataFrame) -> DataFrame:
    """The records in quarantined lines, in the forecast layout, with the line that each comes from.

    A line may hold several JSON values one after the other. Those in the cloud
    layout count, and those in the local layout, whose ``forecast`` stands for
    ``future``.
    """
    values = bad_lines.select("path", "line_no", "landed_at", F.explode(split_values(F.col("text"))).alias("body"))
    parsed = parse_lines(values)
    source = ["path", "line_no", "landed_at"]
    cloud = apply_mapping(parsed.where("status = 'valid'").select("record.*", F.struct(*source).alias("line")),
                          [*CLOUD_TO_FORECAST, ("line", "struct", "line", "struct")])
    is_local = F.exists(F.map_entries(leading_object(F.col("text"))),
                        lambda e: (F.lower(e["key"]) == "forecast") & F.coalesce(e["value"].startswith("{"), F.lit(False)))
    typed = json_to(F.col("text"), F.col("variant"), schemas.ddl_schema(LOCAL_RECORD_DDL))
    local = parsed.where((F.col("status") == "wrong_layout") & is_local).select(typed.alias("r"), F.struct(*source).alias("line"))
    block = F.struct(*[F.col(f"r.{target}").alias(target.split(".")[1]) for *_, target, _ in CLOUD_TO_FORECAST if "." in target])
    return union_by_name(cloud, local.select("r.lat", "r.lng", block.alias("forecast"), "line"))


def recover_quarantined_lines(spark: SparkSession, lines: DataFrame, places: DataFrame, out_dir: str) -> DataFrame:
    """Add the records that quarantined lines hold to the published tables below ``out_dir``; returns all rows so added.

    Records count once, and not at all if a valid line of ``lines`` or an earlier
    run has them. Each run adds its rows in folders of its own,
    ``hourly/recovered-<run>`` and ``daily/recovered-<run>``, and then notes its
    records in ``recovered/run=<run>``. A run that ended early has left no note
    and is written over by the next. ``quarantine`` then keeps the lines that
    gave no record.
    """
    parsed = parse_lines(lines).select("path", "line_no", "landed_at", "text", "status", "record").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(F.col("status").isin(*QUARANTINE_REASONS))
        found = records_within(bad).checkpoint()
        columns = ["lat", "lng", "forecast"]
        key = F.xxhash64(*columns).alias("key")
        keys = found.select(key).distinct()
        # Only published records with the key of a recovered one are compared whole.
        valid = map_to_forecast(parsed.where("status = 'valid'").select("record.*"))
        published = valid.select("*", key).join(keys, "key", "left_semi").select(*columns)
        notes = os.path.join(out_dir, "recovered")
        run = finished(spark, notes, "run") + 1
        if run:
            published = published.unionAll(spark.read.schema(found.select(*columns).schema).parquet(
                *[f"{notes}/run={i}" for i in range(run)]))
        new = found.select(*columns).subtract(published).checkpoint()
        labelled = label_places(fc.narrow_forecast(new), places)
        for name, table in (("hourly", fc.hourly_table(labelled)), ("daily", fc.daily_table(labelled))):
            sink_csv_gzip(table, os.path.join(out_dir, name, f"recovered-{run}"), mode="overwrite")
        left = bad.join(found.select("line.path", "line.line_no").distinct(), ["path", "line_no"], "left_anti")
        sink_parquet(left.select("path", "line_no", "landed_at", F.col("status").alias("reason")),
                     os.path.join(out_dir, "quarantine"), mode="overwrite")
        sink_parquet(new, f"{notes}/run={run}", mode="overwrite")
    finally:
        parsed.unpersist()
    return fc.combine_tables(*[union_by_name(*[read_csv(spark, os.path.join(out_dir, name, f"recovered-{i}"), ddl)
                                               for i in range(run + 1)]) for name, ddl in (("hourly", HOURLY_DDL), ("daily", DAILY_DDL))])
