"""Validation and profiling reports over snapshots, places and the output tables.

Reports are aggregates with partial aggregation; one-row reports combine
scalar subqueries, so no report joins frames pairwise. Python runs only in the
description normaliser, and only on distinct raw descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecastry.functions.text import normalize_description, normalize_name
from forecastry.functions.time import epoch_to_iso, iso_to_timestamp
from forecastry.operators.relational import distinct_records, label_places, record_tasks
from forecastry.operators.reshape import array_lengths, flatten_nested
from forecastry.plans import forecast as fc
from forecastry.plans import latest as lt
from forecastry.plans.outlook import with_state


def _located(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def unmatched_locations(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Polled (lat, lng) pairs that equal no place exactly, with poll and zip-code counts.

    Snapshots are aggregated to one row per pair before the anti join.
    """
    per_pair = _located(snapshots).groupBy("lat", "lng").agg(
        F.count("*").alias("snapshots"), F.count_distinct("zipId").alias("zip_ids"))
    coords = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("lat", "lng").distinct()
    return per_pair.join(coords, ["lat", "lng"], "left_anti").select("lat", "lng", "snapshots", "zip_ids")


def duplicate_places(places: DataFrame) -> DataFrame:
    """Coordinates held by two or more places, their ids and how many city names really differ."""
    located = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    out = located.groupBy("lat", "lng").agg(
        F.count("*").alias("n_places"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count_distinct(normalize_name(F.col("city"))).alias("distinct_cities"),
    )
    return out.where(F.col("n_places") >= 2)


def _len_or_null(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def snapshot_shape_profile(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots per combination of hourly, daily and history series lengths."""
    d = distinct_records(snapshots)
    return d.groupBy(
        _len_or_null(F.col("forecast.hourly")).alias("hourly_len"),
        _len_or_null(F.col("forecast.daily")).alias("daily_len"),
        _len_or_null(F.col("history.hourly")).alias("history_len"),
    ).agg(F.count("*").alias("snapshots"))


def duplicate_snapshot_report(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """One row: total rows and distinct rows by whole record, ignoring poll time, and by mapped fields.

    Each level de-duplicates the previous level's result, so every shuffle is
    smaller than the one before.
    """
    tasks = record_tasks(snapshots)
    distinct_rows = distinct_records(snapshots, tasks)
    ignoring_checked = distinct_records(distinct_rows.drop("lastChecked"), tasks)
    mapped = distinct_records(ignoring_checked.select(
        "lat", "lng", F.col("forecast.timeZone").alias("tz"), F.col("forecast.daily").alias("daily"),
        F.col("forecast.hourly").alias("hourly")), tasks)

    def count_of(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    return spark.range(1).select(
        count_of(snapshots).alias("total_rows"), count_of(distinct_rows).alias("distinct_rows"),
        count_of(ignoring_checked).alias("distinct_ignoring_checked"), count_of(mapped).alias("distinct_mapped"),
    )


def repeated_forecast_hours(hourly: DataFrame) -> DataFrame:
    """One row: hourly rows, distinct (lat, lng, dt) keys and keys occurring more than once."""
    per_key = hourly.groupBy("lat", "lng", "dt").agg(F.count("*").alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
    ).select(F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "distinct_keys", "repeated_keys")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: how many rows are null in it, and the total row count."""
    counts = df.agg(F.count("*").alias("__rows"),
                    *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    long = counts.unpivot("__rows", df.columns, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("bigint"), F.col("__rows").alias("rows"))


def poll_freshness(snapshots: DataFrame) -> DataFrame:
    """Per located pair: distinct poll times, first and latest poll read as UTC times."""
    return _located(snapshots).groupBy("lat", "lng").agg(
        F.count_distinct("lastChecked").alias("polls"),
        F.min(iso_to_timestamp("lastChecked")).alias("first_checked"),
        F.max(iso_to_timestamp("lastChecked")).alias("last_checked"),
    )


def poll_gaps(snapshots: DataFrame, hours: float = 24.0) -> DataFrame:
    """Gaps longer than ``hours`` between consecutive distinct poll times of a location.

    Skew-safe: times are first reduced to the earliest and latest poll per
    location and bucket of ``hours`` width (partial aggregation; two times in
    one bucket are never more than ``hours`` apart), so the window only walks
    one row per non-empty bucket, however often a location is polled.
    """
    width = int(hours * 3600 * 1_000_000)
    polls = _located(snapshots).select("lat", "lng", F.unix_micros(iso_to_timestamp("lastChecked")).alias("us")) \
        .where(F.col("us").isNotNull())
    buckets = polls.groupBy("lat", "lng", F.floor(F.col("us") / width).alias("b")).agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"))
    w = Window.partitionBy("lat", "lng").orderBy("b")
    nxt = buckets.withColumn("next_lo", F.lead("lo").over(w))
    gaps = nxt.where(F.col("next_lo").isNotNull() & (F.col("next_lo") - F.col("hi") > width))
    return gaps.select(
        "lat", "lng", F.timestamp_micros("hi").alias("gap_start"), F.timestamp_micros("next_lo").alias("gap_end"),
        ((F.col("next_lo") - F.col("hi")) / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def top_polled_locations(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most polled pairs (repeats included) and their share of all located polls."""
    located = _located(snapshots)
    total = located.agg(F.count("*")).scalar()
    counts = located.groupBy("lat", "lng").agg(F.count("*").alias("polls"))
    top = counts.orderBy(F.desc("polls"), "lat", "lng").limit(n)
    w = Window.orderBy(F.desc("polls"), "lat", "lng")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lat", "lng", "polls",
                      (F.col("polls") / total).alias("share"))


def _weather_entries(d: DataFrame) -> Column:
    """Every weather entry of a snapshot's current blocks and series, in one array."""
    def series(path: str) -> Column:
        return F.coalesce(F.flatten(F.transform(F.col(path), lambda x: F.coalesce(x["weather"], F.array()))),
                          F.array())

    def block(path: str) -> Column:
        return F.coalesce(F.col(path), F.array())

    return F.concat(block("forecast.currentFuture.weather"), series("forecast.hourly"), series("forecast.daily"),
                    block("history.currentHistory.weather"), series("history.hourly"))


def description_variants(snapshots: DataFrame) -> DataFrame:
    """Per condition id: entries, distinct raw descriptions and distinct normalised descriptions."""
    d = distinct_records(snapshots)
    entries = d.select(F.explode(_weather_entries(d)).alias("w")).where(F.col("w.id").isNotNull())
    raw = entries.groupBy(F.col("w.id").alias("id"), F.col("w.description").alias("description")) \
        .agg(F.count("*").alias("n"))
    forms = raw.withColumn("normalized", normalize_description(F.col("description")))
    return forms.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("entries"), F.count("description").alias("raw_forms"),
        F.count_distinct("normalized").alias("normalized_forms"),
    )


def approx_top_conditions(snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalised descriptions holding at least ``share`` of the forecast-hour weather entries.

    Counts are exact (partial aggregation on the raw text, then Python
    normalisation of the distinct raw forms only), so they meet any error bound.
    """
    entries = snapshots.select(F.explode(F.flatten(F.transform(
        "forecast.hourly", lambda x: F.coalesce(x["weather"], F.array())))).alias("w")) \
        .where(F.col("w.description").isNotNull())
    total = entries.agg(F.count("*")).scalar()
    raw = entries.groupBy(F.col("w.description").alias("raw")).agg(F.count("*").alias("n"))
    norm = raw.groupBy(normalize_description(F.col("raw")).alias("description")).agg(F.sum("n").alias("n"))
    return norm.where(F.col("n") >= F.lit(share) * total).select(
        "description", F.col("n").cast("double").alias("entries_estimate"))


def approx_distinct_locations_daily(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (lat, lng) polled per UTC date of the poll (HyperLogLog++)."""
    polls = _located(snapshots).select("lat", "lng", iso_to_timestamp("lastChecked").alias("ts")) \
        .where(F.col("ts").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return polls.groupBy(day.alias("date")).agg(
        F.approx_count_distinct(F.struct("lat", "lng"), rsd).cast("double").alias("locations_estimate"))


def approx_temp_quantiles_by_state(snapshots: DataFrame, places: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of best current forecast temps per state."""
    rows = with_state(lt.latest_hourly(snapshots).where(F.col("temp").isNotNull()), places)
    q = F.percentile_approx("temp", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("state").agg(F.count("*").alias("hours"), q.alias("q"))
    return out.select("state", "hours", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


CURRENT_FIELDS = ["temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds", "visibility",
                  "wind_speed", "wind_deg"]


def current_conditions(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Forecast and history current blocks of every distinct snapshot, labelled, times as UTC text."""
    d = distinct_records(snapshots).select(
        "lat", "lng",
        F.array(
            F.struct(F.lit("forecast").alias("kind"), F.col("forecast.timeZone").alias("timezone"),
                     F.col("forecast.currentFuture").alias("block")),
            F.struct(F.lit("history").alias("kind"), F.col("history.timeZone").alias("timezone"),
                     F.col("history.currentHistory").alias("block")),
        ).alias("blocks"))
    labelled = label_places(d, places)
    rows = labelled.select("city", "state", "lat", "lng", F.inline("blocks")).where(F.col("block").isNotNull())
    first = F.get(F.col("block.weather"), 0)
    return rows.select(
        "city", "state", "lat", "lng", "kind", "timezone",
        epoch_to_iso("block.dt").alias("dt"), epoch_to_iso("block.sunrise").alias("sunrise"),
        epoch_to_iso("block.sunset").alias("sunset"),
        *[F.col(f"block.{f}").alias(f) for f in CURRENT_FIELDS],
        first["main"].alias("main"), first["description"].alias("description"),
    )


def hourly_weather_conditions(snapshots: DataFrame, hours: int = 24) -> DataFrame:
    """One row per weather entry of each of the first ``hours`` forecast items of distinct snapshots."""
    d = distinct_records(snapshots)
    items = d.select("lastChecked", "lat", "lng", F.explode(F.slice("forecast.hourly", 1, hours)).alias("it"))
    entries = items.select("lastChecked", "lat", "lng", F.col("it.dt").alias("dt_epoch"),
                           F.posexplode("it.weather").alias("entry", "w")).where(F.col("w").isNotNull())
    return entries.select("lastChecked", "lat", "lng", epoch_to_iso("dt_epoch").alias("dt"),
                          F.col("entry").cast("int").alias("entry"),
                          "w.id", "w.main", "w.description", "w.icon")


def current_temp_first_present(snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot: first non-null of current forecast, current history and first-hour temp."""
    d = distinct_records(snapshots)
    cf, ch = F.col("forecast.currentFuture.temp"), F.col("history.currentHistory.temp")
    fh = F.get(F.col("forecast.hourly"), 0)["temp"]
    source = (F.when(cf.isNotNull(), F.lit("current_future")).when(ch.isNotNull(), F.lit("current_history"))
              .when(fh.isNotNull(), F.lit("first_hour")))
    return d.select("lastChecked", "lat", "lng", F.coalesce(cf, ch, fh).alias("temp"), source.alias("source"))


def _leaf_entries(col: Column | None, dtype: T.DataType, name: Column | None) -> Column:
    """array<struct<name, non_null>> of every leaf path that exists under ``col``."""
    if isinstance(dtype, T.StructType):
        parts = []
        for f in dtype.fields:
            sub = F.col(f"`{f.name}`") if col is None else col.getField(f.name)
            sub_name = F.lit(f.name) if name is None else F.concat(name, F.lit("_" + f.name))
            parts.append(_leaf_entries(sub, f.dataType, sub_name))
        joined = F.concat(*parts) if len(parts) > 1 else parts[0]
        return joined if col is None else F.when(col.isNotNull(), joined).otherwise(F.array())
    if isinstance(dtype, T.ArrayType):
        per_item = F.transform(col, lambda x, i: _leaf_entries(
            x, dtype.elementType, F.concat(name, F.lit("_"), i.cast("string"))))
        return F.coalesce(F.flatten(per_item), F.array())
    return F.array(F.struct(name.alias("column_name"), col.isNotNull().alias("non_null")))


def leaf_path_profile(snapshots: DataFrame) -> DataFrame:
    """Every flattened leaf path of distinct snapshots, with how often it exists and is non-null."""
    d = distinct_records(snapshots)
    leaves = d.select(F.explode(_leaf_entries(None, d.schema, None)).alias("leaf"))
    return leaves.groupBy(F.col("leaf.column_name").alias("column_name")).agg(
        F.count("*").alias("present"), F.count(F.when(F.col("leaf.non_null"), 1)).alias("non_null"))


def flatten_snapshots_wide(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot, one column per leaf path named with underscores."""
    return flatten_nested(distinct_records(snapshots), array_lengths(snapshots), underscore_names=True)



# Reference SQL (DuckDB) for the reports with exact answers.
_ISO = "strftime(make_timestamp(({x}) * 1000000), '%Y-%m-%dT%H:%M:%S.000Z')"

UNMATCHED_LOCATIONS_SQL = """
SELECT s.lat, s.lng, count(*) AS snapshots, count(DISTINCT s.zipId) AS zip_ids
FROM snapshots s
WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM places p WHERE p.lat = s.lat AND p.lng = s.lng)
GROUP BY s.lat, s.lng
"""

DUPLICATE_PLACES_SQL = """
SELECT lat, lng, count(*) AS n_places, list_sort(list(id)) AS ids,
       count(DISTINCT lower(trim(city))) AS distinct_cities
FROM places WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY lat, lng HAVING count(*) >= 2
"""

SNAPSHOT_SHAPE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots)
SELECT CAST(len(forecast.hourly) AS INTEGER) AS hourly_len, CAST(len(forecast.daily) AS INTEGER) AS daily_len,
       CAST(len(history.hourly) AS INTEGER) AS history_len, count(*) AS snapshots
FROM d GROUP BY ALL
"""

DUPLICATE_SNAPSHOT_REPORT_SQL = """
SELECT (SELECT count(*) FROM snapshots) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM snapshots)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (lastChecked) FROM snapshots)) AS distinct_ignoring_checked,
       (SELECT count(*) FROM (SELECT DISTINCT lat, lng, forecast.timeZone, forecast.daily, forecast.hourly
                              FROM snapshots)) AS distinct_mapped
"""

REPEATED_FORECAST_HOURS_SQL = f"""
WITH h AS ({fc.HOURLY_FORECAST_SQL}),
k AS (SELECT lat, lng, dt, count(*) AS n FROM h GROUP BY lat, lng, dt)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM k
"""

NULL_PROFILE_HOURLY_SQL = f"""
WITH h AS ({fc.HOURLY_FORECAST_SQL})
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, rows FROM (
  UNPIVOT (
    SELECT count(*) AS rows, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in fc.schemas.HOURLY_COLUMNS)}
    FROM h
  ) ON {", ".join(fc.schemas.HOURLY_COLUMNS)} INTO NAME column_name VALUE nulls
)
"""

TOP_POLLED_LOCATIONS_SQL = """
WITH c AS (SELECT lat, lng, count(*) AS polls FROM snapshots WHERE lat IS NOT NULL AND lng IS NOT NULL
           GROUP BY lat, lng),
t AS (SELECT sum(polls) AS total FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY polls DESC, lat ASC, lng ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, lat, lng, polls, polls / (SELECT total FROM t) AS share FROM r WHERE rank <= 20
"""

POLL_FRESHNESS_SQL = """
SELECT lat, lng, count(DISTINCT lastChecked) AS polls,
       CAST(min(try_cast(lastChecked AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_checked,
       CAST(max(try_cast(lastChecked AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_checked
FROM snapshots WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY lat, lng
"""

POLL_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT lat, lng, try_cast(lastChecked AS TIMESTAMPTZ) AS ts FROM snapshots
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND try_cast(lastChecked AS TIMESTAMPTZ) IS NOT NULL
),
n AS (SELECT lat, lng, ts, lead(ts) OVER (PARTITION BY lat, lng ORDER BY ts) AS nts FROM t)
SELECT lat, lng, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS gap_start,
       CAST(nts AT TIME ZONE 'UTC' AS TIMESTAMP) AS gap_end,
       (epoch_us(nts) - epoch_us(ts)) / 3600000000.0 AS gap_hours
FROM n WHERE nts IS NOT NULL AND epoch_us(nts) - epoch_us(ts) > 24 * 3600000000
"""

CURRENT_CONDITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM snapshots),
b AS (
  SELECT lat, lng, 'forecast' AS kind, forecast.timeZone AS timezone, forecast.currentFuture AS blk FROM d
  UNION ALL
  SELECT lat, lng, 'history' AS kind, history.timeZone AS timezone, history.currentHistory AS blk FROM d
)
SELECT p.city, p.state, b.lat, b.lng, b.kind, b.timezone, {_ISO.format(x="b.blk.dt")} AS dt,
       {_ISO.format(x="b.blk.sunrise")} AS sunrise, {_ISO.format(x="b.blk.sunset")} AS sunset,
       b.blk.temp AS temp, b.blk.feels_like AS feels_like, b.blk.pressure AS pressure, b.blk.humidity AS humidity,
       b.blk.dew_point AS dew_point, b.blk.uvi AS uvi, b.blk.clouds AS clouds, b.blk.visibility AS visibility,
       b.blk.wind_speed AS wind_speed, b.blk.wind_deg AS wind_deg, b.blk.weather[1].main AS main,
       b.blk.weather[1].description AS description
FROM b LEFT JOIN places p ON b.lat = p.lat AND b.lng = p.lng
WHERE b.blk IS NOT NULL
"""

HOURLY_WEATHER_CONDITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM snapshots),
i AS (SELECT lastChecked, lat, lng, unnest(forecast.hourly[1:24]) AS it FROM d),
e AS (
  SELECT lastChecked, lat, lng, it.dt AS dt, u.w, u.pos FROM i,
    LATERAL (SELECT unnest(it.weather) AS w, generate_subscripts(it.weather, 1) - 1 AS pos) u
)
SELECT lastChecked, lat, lng, {_ISO.format(x="dt")} AS dt, CAST(pos AS INTEGER) AS entry, w.id AS id,
       w.main AS main, w.description AS description, w.icon AS icon
FROM e WHERE w IS NOT NULL
"""

CURRENT_TEMP_FIRST_PRESENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots)
SELECT lastChecked, lat, lng,
       coalesce(forecast.currentFuture.temp, history.currentHistory.temp, forecast.hourly[1].temp) AS temp,
       CASE WHEN forecast.currentFuture.temp IS NOT NULL THEN 'current_future'
            WHEN history.currentHistory.temp IS NOT NULL THEN 'current_history'
            WHEN forecast.hourly[1].temp IS NOT NULL THEN 'first_hour' END AS source
FROM d
"""
