"""Generic operators on small made-up frames, one case per documented decision."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from forecastry import schemas
from forecastry.functions import selectors as S
from forecastry.functions.time import epoch_to_iso
from forecastry.operators import clean, columns, relational, reshape
from forecastry.plans import forecast as fc
from forecastry.sinks import files
from forecastry.sinks.files import read_csv, sink_csv_gzip


def test_epoch_text_ignores_session_zone(spark):
    # 1710037800 is 02:30 UTC on the New York spring-forward day.
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    df = spark.createDataFrame([(1710037800,), (0,), (-1,), (None,)], "e bigint")
    got = [r.t for r in df.select(epoch_to_iso("e").alias("t")).collect()]
    assert got == ["2024-03-10T02:30:00.000Z", "1970-01-01T00:00:00.000Z", "1969-12-31T23:59:59.000Z", None]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_epoch_to_iso_operator_uses_suffix_selector(spark):
    df = spark.createDataFrame([(0, 1, 2, 3)], "a_dt bigint, sunrise bigint, moonset bigint, other bigint")
    out = clean.epoch_to_iso(df).first()
    assert out.a_dt == "1970-01-01T00:00:00.000Z" and out.sunrise.startswith("1970") and out.other == 3


def test_resolve_choice_keeps_whole_numbers(spark):
    df = spark.createDataFrame([(3, None), (None, 2.5)], "x_int bigint, x_double double")
    assert [r.x for r in columns.resolve_choice(df).collect()] == [3.0, 2.5]
    assert [r.x for r in columns.resolve_choice(df, keep_int=False).collect()] == [None, 2.5]
    whole = spark.createDataFrame([(1, 2)], "x_int bigint, y bigint")
    assert columns.resolve_choice(whole, keep_int=False).columns == ["y"]


def test_fill_missing_only_touches_rain(spark):
    df = spark.createDataFrame([(None, None)], "a_rain double, wind_gust double")
    row = clean.fill_missing(df).first()
    assert row.a_rain == 0.0 and row.wind_gust is None


def test_strip_suffix_merges_and_removes_only_the_last(spark):
    df = spark.createDataFrame([(None, 1.5, 7)], "rain double, rain_1h double, a_1h_b_1h int")
    out = columns.strip_column_suffix(df, "_1h")
    assert out.columns == ["rain", "a_1h_b"]
    assert tuple(out.first()) == (1.5, 7)


def test_sanitize_names_and_collision(spark):
    df = spark.createDataFrame([(1,)], "`a.b[0].c` int")
    assert columns.sanitize_column_names(df).columns == ["a_b_0_c"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    try:
        columns.sanitize_column_names(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("expected a collision error")


def test_coalesce_columns_merge(spark):
    df = spark.createDataFrame([(11, 4.5, None, 9.0), (12, None, None, None), (13, None, 0.0, 7.5)],
                               "station int, gust_10m double, gust_2m double, gust_model double")
    out = columns.coalesce_columns(df, S.starts_with("gust_"), "gust")
    assert out.columns == ["station", "gust"]
    assert [r.gust for r in out.collect()] == [4.5, None, 0.0]


def test_select_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3)], "lat int, forecast_hourly_0_dt int, x int")
    picked = columns.select_by_pattern(df, S.equals("lat") | S.starts_with("forecast_hourly_"))
    assert picked.columns == ["lat", "forecast_hourly_0_dt"]
    renamed = columns.rename_columns(picked, {"forecast_hourly_0_dt": "dt", "absent": "x"}, order=["dt", "lat"])
    assert renamed.columns == ["dt", "lat"]


def test_apply_mapping_moves_and_ignores_case(spark):
    df = spark.createDataFrame([(1.0, ("UTC", [1]))], "lat double, Future struct<TimeZone: string, h: array<int>>")
    out = columns.apply_mapping(df, [("lat", "double", "lat", "double"),
                                     ("future.timezone", "string", "forecast.timeZone", "string"),
                                     ("future.h", "array", "forecast.hourly", "array"),
                                     ("future.missing", "double", "forecast.extra", "double")])
    row = out.first()
    assert row.forecast.timeZone == "UTC" and row.forecast.hourly == [1] and row.forecast.extra is None


def _snap(spark, hourly, lat=1.0, checked="2026-03-01T00:00:00.000Z"):
    hour = schemas.ddl_schema(schemas.SNAPSHOT_DDL)
    row = {"lastChecked": checked, "lat": lat, "lng": 2.0,
           "forecast": {"timeZone": "UTC", "hourly": hourly, "daily": None}}
    return spark.createDataFrame([row], hour)


def _items(n):
    return [{"dt": 3600 * i, "temp": float(i)} for i in range(n)]


def test_series_lengths_and_padding(spark):
    places = spark.createDataFrame([], schemas.PLACES_DDL)
    for items, plain, padded in [(None, 0, 24), ([], 0, 24), (_items(20), 20, 24), (_items(24), 24, 24),
                                 (_items(48), 24, 24)]:
        snaps = _snap(spark, items)
        assert fc.hourly_forecast(snaps, places).count() == plain
        assert fc.hourly_forecast(snaps, places, pad=True).count() == padded


def test_labels_exact_match_and_repeats(spark):
    snaps = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (1.000000001, 2.0)], "lat double, lng double")
    places = spark.createDataFrame([(1, 1.0, 2.0, "a", "X"), (2, 1.0, 2.0, "b", "X"), (3, None, 2.0, "n", "Y")],
                                   schemas.PLACES_DDL)
    out = relational.label_places(snaps, places).collect()
    assert sorted((r.lat, r.city) for r in out if r.lat == 1.0) == [(1.0, "a"), (1.0, "b")]
    assert all(r.city is None for r in out if r.lat != 1.0)
    assert len(out) == 4


def test_dedup_keeps_poll_time_apart_unless_mapped(spark):
    a = _snap(spark, _items(2), checked="2026-03-01T00:00:00.000Z")
    b = _snap(spark, _items(2), checked="2026-03-01T01:00:00.000Z")
    both = a.unionByName(b)
    places = spark.createDataFrame([], schemas.PLACES_DDL)
    assert fc.hourly_forecast(both, places).count() == 4
    assert fc.hourly_forecast(both.unionByName(a), places).count() == 4


def test_daily_table_has_22_columns_without_snow(spark):
    row = {"lat": 1.0, "lng": 2.0, "forecast": {"timeZone": "UTC", "daily": [
        {"dt": 0, "sunrise": 1, "sunset": 2, "snow": 5.0, "temp": {"day": 1.0, "max": 3.0}}]}}
    snaps = spark.createDataFrame([row], schemas.ddl_schema(schemas.SNAPSHOT_DDL))
    out = fc.daily_forecast(snaps, spark.createDataFrame([], schemas.PLACES_DDL))
    assert out.columns == schemas.DAILY_COLUMNS and len(out.columns) == 22
    r = out.first()
    assert r.rain == 0.0 and r.temp_max == 3.0 and r.sunrise == "1970-01-01T00:00:01.000Z"


def test_size_partitions(spark):
    df = spark.range(201).repartition(8)
    assert relational.size_partitions(df, 200).rdd.getNumPartitions() == 2
    assert relational.size_partitions(spark.range(200).repartition(8), 200).rdd.getNumPartitions() == 1
    assert relational.size_partitions(spark.range(0).repartition(8), 200).rdd.getNumPartitions() == 1
    assert relational.partitions_for(0, 200) == 1


def test_flatten_keeps_rows_and_types(spark):
    schema = T.StructType.fromDDL("a struct<b: bigint>, s array<struct<x: double, w: array<string>>>")
    df = spark.createDataFrame([(None, []), ((1,), [(1.5, ["p", "q"])]), ((2,), None)], schema)
    flat = reshape.flatten_nested(df)
    assert flat.count() == 3
    assert flat.columns == ["a.b", "s[0].x", "s[0].w[0]", "s[0].w[1]"]
    assert dict(flat.dtypes)["s[0].x"] == "double"


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert relational.union_by_name(a, b).count() == 2
    assert relational.union_all(a, a).count() == 2


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up place names with commas, quotes, outer spaces, non-ASCII and empty text.
    rows = [(1, 0.5, 0.6, ' Spring, "Old" Town ', "CA"), (2, None, 1.25, None, ""), (3, 1.0, 2.0, "Zürich", "NY")]
    df = spark.createDataFrame(rows, schemas.PLACES_DDL)
    path = os.path.join(scratch_dir, "places")
    sink_csv_gzip(df, path, mode="overwrite")
    back = read_csv(spark, path, schemas.PLACES_DDL)
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert any(f.endswith(".csv.gz") for f in os.listdir(path))


def test_filter_is_pushed_into_the_scan(spark, small_dir):
    from forecastry.plans.jobs import places_below_id
    from forecastry.sources.tables import read_places

    plan = places_below_id(read_places(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(id,100)" in plan


def test_distinct_records_meet_before_they_are_held(spark, capsys):
    rows = [(i % 5, [{"dt": None, "temp": float(i % 5)}, {"dt": i % 5, "temp": None}]) for i in range(20)] + [(None, None)] * 2
    df = spark.createDataFrame(rows, "id int, hourly array<struct<dt: int, temp: double>>").repartition(3)
    distinct = relational.distinct_records(df, 4)
    assert sorted(str(r) for r in distinct.collect()) == sorted({str(r) for r in df.collect()})
    distinct.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("Aggregate") == 2 and "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM"):]


def test_small_files_are_full_and_share_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_TASK", 100)
    df = spark.range(0, 1003, 1, 7).where("id % 7 != 3 OR id > 500").cache()
    n = df.count()
    assert files.sink_parts(df, f"{scratch_dir}/t", 10) == (n, -(-n // 10))
    back = spark.read.parquet(f"{scratch_dir}/t")
    assert sorted(r.id for r in back.collect()) == sorted(r.id for r in df.collect())
    sizes = sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect())
    assert len(sizes) == -(-n // 10) and sizes == sorted([n % 10 or 10] + [10] * (len(sizes) - 1))
    assert len({name.split("-")[1] for name in os.listdir(f"{scratch_dir}/t") if name.startswith("part-")}) <= 10
    assert not [name for name in os.listdir(f"{scratch_dir}/t") if name.endswith(".crc")]
    assert files.sink_parts(df.limit(0), f"{scratch_dir}/none", 10) == (0, 1)
    assert spark.read.parquet(f"{scratch_dir}/none").isEmpty()
