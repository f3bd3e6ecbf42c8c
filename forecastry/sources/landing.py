"""Landed JSON lines of the cloud layout: validation and typed records.

``parse_lines`` adds to every landed line its ``status`` (blank, valid,
not_json, multiple_objects or wrong_layout) and, for valid lines, the record
typed with the declared cloud schema. Keys match ignoring case at every
level, absent fields are null, and whole numbers keep their value (``0`` is
``0.0``). Everything runs in the JVM: one JSON parse per line into a variant,
then casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.functions.json import (as_object, ci_get, is_single_value, json_to, leading_object, parse_single_value,
                                       strip_line)
from forecastry.operators.columns import apply_mapping
from forecastry.operators.relational import spread

QUARANTINE_REASONS = ("not_json", "multiple_objects", "wrong_layout")

# Cloud layout onto the forecast layout: (source path, source type, target path, target type).
CLOUD_TO_FORECAST = [
    ("lat", "double", "lat", "double"),
    ("lng", "double", "lng", "double"),
    ("future.timeZone", "string", "forecast.timeZone", "string"),
    ("future.dailyFuture", "array", "forecast.daily", "array"),
    ("future.hourlyFuture", "array", "forecast.hourly", "array"),
]


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer may copy an aliased expression into every filter and
    projection that uses it. Producing the values from a one-row generator
    stops that: later filters and projections refer to the generator's output
    and cannot be pushed below it, so an expensive parse is never repeated.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input column plus ``text`` (trimmed body), ``status``, ``variant`` and ``record``.

    Each line is parsed once into a variant (plus once more only for lines
    that are not a single JSON value, to tell trailing text from broken text).
    """
    cloud = schemas.ddl_schema(schemas.CLOUD_DDL)
    with_text = materialize(lines if lines.isStreaming else spread(lines), text=strip_line(F.col("body")))
    parsed = materialize(with_text, variant=parse_single_value(F.col("text")))
    future = as_object(ci_get(as_object(F.col("variant")), "future"))
    status = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("variant").isNotNull() & future.isNotNull(), F.lit("valid"))
        .when(F.col("variant").isNotNull(), F.lit("wrong_layout"))
        .when(is_single_value(F.col("text")), F.when(F.exists(
            F.map_entries(leading_object(F.col("text"))),
            lambda e: (F.lower(e["key"]) == "future") & F.coalesce(e["value"].startswith("{"), F.lit(False))),
            F.lit("valid")).otherwise(F.lit("wrong_layout")))
        .when(F.try_parse_json(F.col("text")).isNotNull() | leading_object(F.col("text")).isNotNull(),
              F.lit("multiple_objects"))
        .otherwise(F.lit("not_json"))
    )
    classified = materialize(parsed, status=status)
    record = F.when(F.col("status") == "valid", json_to(F.col("text"), F.col("variant"), cloud))
    return classified.withColumn("record", record)


def parse_valid(lines: DataFrame) -> DataFrame:
    """The valid lines of :func:`parse_lines`, each record typed once, however many filters and columns use it."""
    valid = parse_lines(lines).where(F.col("status") == "valid")
    return valid.select(*[c for c in valid.columns if c != "record"], F.inline(F.array(F.struct("record"))))


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid lines only, with their landing columns and the record's top-level fields."""
    parsed = parse_valid(lines)
    return parsed.select("path", "line_no", "landed_at", "text", "variant", "record.*")


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not yield exactly one cloud-layout record, with the reason."""
    parsed = parse_lines(lines).where(F.col("status").isin(*QUARANTINE_REASONS))
    return parsed.select("path", "line_no", "landed_at", F.col("status").alias("reason"))


def map_to_forecast(records: DataFrame) -> DataFrame:
    """Cloud records mapped onto the local forecast layout: lat, lng, forecast{timeZone, daily, hourly}."""
    return apply_mapping(records, CLOUD_TO_FORECAST)


def read_landing_json(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every file below the given prefixes, recursively, as landed lines.

    Returns ``path``, ``line_no`` (from 1 within the file), ``landed_at`` (the
    file's modification time) and ``body``. Files are read as text, one row
    per file, and split into lines, so bad lines can be quarantined instead of
    silently dropped and line numbers are exact. A final newline does not add
    a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = (spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.regexp_replace("value", r"\n$", "").alias("content")))
    lines = files.select("path", "landed_at", F.posexplode(F.split("content", "\n")).alias("pos", "body"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "landed_at", "body")
