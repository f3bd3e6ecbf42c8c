"""The cloud landing path: cloud forecast tables, quarantine and landing reports.

Landed lines are validated and typed once (see ``forecastry.sources.landing``),
mapped onto the forecast layout, de-duplicated on the mapped fields and then
run through the same labelling and series extraction as the local job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastry.functions.json import as_object, ci_get, is_number, is_whole_number
from forecastry.functions.time import iso_to_timestamp, timestamp_to_date
from forecastry.operators.relational import drop_duplicates, label_places, union_by_name
from forecastry.plans import forecast as fc
from forecastry.sources.landing import map_to_forecast, parse_lines, quarantine, valid_records


def prepare_cloud_input(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Valid records mapped to the forecast layout, de-duplicated on the mapped fields, labelled."""
    mapped = drop_duplicates(map_to_forecast(valid_records(lines)))
    return label_places(fc.narrow_forecast(mapped), places)


def cloud_hourly_forecast(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Cloud job, hourly table: first 24 hours of every distinct mapped record, labelled."""
    return fc.hourly_table(prepare_cloud_input(lines, places))


def cloud_daily_forecast(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Cloud job, daily table: first two days of every distinct mapped record, labelled."""
    return fc.daily_table(prepare_cloud_input(lines, places))


def combined_hourly_forecast(snapshots: DataFrame, lines: DataFrame, places: DataFrame) -> DataFrame:
    """Hourly rows of both landing layouts, aligned by name, with their source."""
    local = fc.hourly_forecast(snapshots, places).withColumn("source", F.lit("local"))
    cloud = cloud_hourly_forecast(lines, places).withColumn("source", F.lit("cloud"))
    return union_by_name(local, cloud).select("source", *fc.schemas.HOURLY_COLUMNS)


def quarantine_cloud_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank landed line that is not exactly one cloud-layout record, with the reason."""
    return quarantine(lines)


def landing_daily_summary(lines: DataFrame) -> DataFrame:
    """Per UTC landing date: files, lines, blank, valid, quarantined and re-delivered lines.

    A valid line is re-delivered when a line with the same trimmed body landed
    before it (ties on landing time broken by path, then line number).
    """
    parsed = parse_lines(lines).select("path", "line_no", "landed_at", "text", "status")
    first_seen = Window.partitionBy("text").orderBy("landed_at", "path", "line_no")
    ranked = parsed.withColumn(
        "redelivered", (F.col("status") == "valid") & (F.row_number().over(first_seen) > 1))
    return ranked.groupBy(timestamp_to_date("landed_at").alias("date")).agg(
        F.count_distinct("path").alias("files"), F.count("*").alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status").isin("not_json", "multiple_objects", "wrong_layout"), 1)).alias("quarantined"),
        F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
    )


def late_arrivals(lines: DataFrame, hours: float = 6.0) -> DataFrame:
    """Valid records that landed more than ``hours`` after their poll time."""
    recs = valid_records(lines).select("path", "line_no", "landed_at",
                                       iso_to_timestamp("lastChecked").alias("last_checked"))
    delay_us = F.unix_micros("landed_at") - F.unix_micros("last_checked")
    late = recs.where(F.col("last_checked").isNotNull() & (delay_us > F.lit(int(hours * 3600 * 1_000_000))))
    return late.select("path", "line_no", "last_checked", "landed_at",
                       F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


# Hourly fields audited for number form; ``rain_1h`` is the 1h value inside rain.
AUDITED_FIELDS = ["temp", "feels_like", "dew_point", "uvi", "wind_speed", "wind_gust", "pop", "rain_1h"]


def _hourly_field(item: Column, field: str) -> Column:
    if field == "rain_1h":
        return ci_get(as_object(ci_get(item, "rain")), "1h")
    return ci_get(item, field)


def number_form_audit(lines: DataFrame) -> DataFrame:
    """Per audited hourly field: values written as whole numbers and as other numbers.

    Works on the parsed JSON value, which remembers whether a number was
    written with a fraction or exponent; re-delivered copies count each time.
    """
    recs = valid_records(lines)
    future = as_object(ci_get(as_object(F.col("variant")), "future"))
    items = recs.select(F.explode(ci_get(future, "hourlyFuture").try_cast("array<variant>")).alias("v")) \
        .select(as_object(F.col("v")).alias("item"))
    counts = []
    for f in AUDITED_FIELDS:
        v = _hourly_field(F.col("item"), f)
        counts.append(F.count(F.when(is_whole_number(v), 1)).alias(f"{f}__whole"))
        counts.append(F.count(F.when(is_number(v) & ~is_whole_number(v), 1)).alias(f"{f}__decimal"))
    wide = items.agg(*counts)
    stack = ", ".join(f"'{f}', `{f}__whole`, `{f}__decimal`" for f in AUDITED_FIELDS)
    return wide.selectExpr(f"stack({len(AUDITED_FIELDS)}, {stack}) AS (field, whole, decimal)")
