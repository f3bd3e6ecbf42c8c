"""Incremental runs over landed files equal one batch run; restarts and replays add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forecastry.sinks.keyed import KeyedTable
from forecastry.plans import jobs
from forecastry.plans import landing as ld
from forecastry.sources.tables import read_cloud_lines, read_places
from forecastry.streaming import landing as st


def _land(lines, folder, wave_cut, wave):
    us = F.unix_micros("landed_at")
    part = lines.where(us <= wave_cut) if wave == 0 else lines.where(us > wave_cut)
    part.repartition(2).write.parquet(os.path.join(folder, f"wave={wave}"))


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return read_cloud_lines(spark, odd_dir)


@pytest.fixture(scope="module")
def cut(odd_lines):
    return odd_lines.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_publish_equals_batch(spark, odd_dir, odd_lines, cut, scratch_dir):
    places = read_places(spark, odd_dir)
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "checkpoint"))
    for wave in (0, 1):
        _land(odd_lines, landing, cut, wave)
        st.publish_incremental(spark, st.landed_lines_stream(spark, landing, 1), places, out, ck)
    first = _rows(st.read_incremental_outputs(spark, out))
    # A run with nothing new adds nothing.
    st.publish_incremental(spark, st.landed_lines_stream(spark, landing, 1), places, out, ck)
    assert _rows(st.read_incremental_outputs(spark, out)) == first
    batch = jobs.publish_forecasts(spark, odd_lines, places, os.path.join(scratch_dir, "batch"))
    assert first == _rows(jobs.read_published(spark, batch))
    quarantined = st.read_quarantine(spark, out).select("path", "line_no", "reason")
    assert _rows(quarantined) == _rows(ld.quarantine_cloud_lines(odd_lines).select("path", "line_no", "reason"))


def test_replayed_batch_changes_nothing(spark, odd_dir, odd_lines, cut, scratch_dir):
    landing, ck = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    root = os.path.join(scratch_dir, "table")
    _land(odd_lines, landing, cut, 0)
    _land(odd_lines, landing, cut, 1)
    table = st.latest_forecast_upsert(spark, st.landed_lines_stream(spark, landing, 1), root, ck)
    before = _rows(table.read())
    last = table.current_version()
    assert last >= 2
    # Replay: the last batch's rows (here every landed candidate) merged again.
    again = st.latest_forecast_table(spark, root)
    rows = table.read().select(*again.columns)
    again.merge(rows)
    assert _rows(again.read()) == before
    # A restart with no new file keeps the table as it is.
    st.latest_forecast_upsert(spark, st.landed_lines_stream(spark, landing, 1), root, ck)
    assert _rows(st.latest_forecast_table(spark, root).read()) == before
    # A new checkpoint starts over on the old table and loses nothing.
    st.latest_forecast_upsert(spark, st.landed_lines_stream(spark, landing, 1), root, f"{ck}-new")
    assert _rows(st.latest_forecast_table(spark, root).read()) == before


def test_unfinished_versions_are_ignored(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "table"), ["k"], ["t"], "k int, t int, v string")
    assert table.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], table.schema)) == 1
    spark.createDataFrame([(1, 9, "cut short")], table.schema).write.parquet(f"{table.root}/version=2")
    os.remove(f"{table.root}/version=2/_SUCCESS")
    assert table.current_version() == 1
    assert table.merge(spark.createDataFrame([(2, 2, "c")], table.schema)) == 2
    assert sorted(map(tuple, table.read().collect())) == [(1, 1, "a"), (2, 2, "c")]


def test_stream_results_equal_batch_rules(spark, odd_dir, odd_lines, cut, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(odd_lines, landing, cut, 0)
    _land(odd_lines, landing, cut, 1)

    counts = st.landing_counts(spark, st.landed_lines_stream(spark, landing, 1), os.path.join(scratch_dir, "c"),
                               os.path.join(scratch_dir, "ck_c")).read()
    parsed = ld.parse_lines(odd_lines)
    want = parsed.groupBy(F.window("landed_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status").isin("not_json", "multiple_objects", "wrong_layout"), 1)).alias("q"))
    assert _rows(counts) == _rows(want)

    first = st.distinct_records(spark, st.landed_lines_stream(spark, landing, 1), os.path.join(scratch_dir, "d"),
                                os.path.join(scratch_dir, "ck_d")).read().select("path", "line_no")
    valid = parsed.where(F.col("status") == "valid").select(
        "path", "line_no", "landed_at",
        F.struct("record.lat", "record.lng", "record.future.timeZone", "record.future.dailyFuture",
                 "record.future.hourlyFuture").alias("k"))
    want_first = valid.groupBy("k").agg(F.min(F.struct("landed_at", "path", "line_no")).alias("m")).select(
        "m.path", "m.line_no")
    assert _rows(first) == _rows(want_first)


def test_sessions_from_events(spark):
    # Made-up poll events of two zip codes.
    rows = [(1, "2026-03-01 00:00:00"), (1, "2026-03-01 02:59:00"), (1, "2026-03-01 06:00:00"),
            (1, "2026-03-01 06:00:00"), (2, "2026-03-01 00:00:00")]
    events = spark.createDataFrame(rows, "zip_id bigint, t string").select(
        "zip_id", F.to_timestamp("t").alias("ts"))
    got = sorted((r.zip_id, r.polls) for r in st.sessions(events).collect())
    assert got == [(1, 2), (1, 2), (2, 1)]


def test_raw_json_files_stream(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log", "2026", "03", "01", "00")
    os.makedirs(folder)
    # Made-up landed file: one good line, a blank line and a broken line.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('{"lat": 1, "lng": 2, "future": {"timeZone": "UTC", "hourlyFuture": [{"dt": 0, "temp": 1}]}}\n'
                 '\n{"future": \n')
    stream = st.landed_json_stream(spark, os.path.join(scratch_dir, "log"))
    root, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    table = st.landing_counts(spark, stream, root, ck)
    row = table.read().first()
    assert (row.lines, row.valid, row.blank, row.quarantined) == (3, 1, 1, 1)
