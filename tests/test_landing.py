"""Landed-line validation and the cloud tables against a brute-force Python reading."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.plans import landing as ld
from forecastry.sources.landing import parse_lines, parse_valid, read_landing_json
from forecastry.sources.tables import read_cloud_lines, read_places

WS = " \t\r\n\x0b\x0c"


def classify(body: str):
    text = body.strip(WS)
    if not text:
        return "blank", None
    try:
        value, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "not_json", None
    if text[end:].strip(WS):
        return "multiple_objects", None
    if not isinstance(value, dict):
        return "wrong_layout", None
    future = next((v for k, v in value.items() if k.lower() == "future"), None)
    if not isinstance(future, dict):
        return "wrong_layout", None
    return "valid", value


def ci(obj, key):
    if not isinstance(obj, dict):
        return None
    return next((v for k, v in obj.items() if k.lower() == key.lower()), None)


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def iso(epoch):
    if epoch is None:
        return None
    return datetime.fromtimestamp(int(epoch), tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")


HOUR_NUM = ["uvi", "wind_speed", "wind_gust", "dew_point", "pop", "temp"]
HOUR_INT = ["humidity", "clouds"]


def brute_hourly(lines: pd.DataFrame, places: pd.DataFrame) -> list[tuple]:
    seen = set()
    records = []
    for body in lines["body"]:
        status, rec = classify(body)
        if status != "valid":
            continue
        future = ci(rec, "future")
        hourly = ci(future, "hourlyFuture")
        items = []
        for it in hourly if isinstance(hourly, list) else []:
            if not isinstance(it, dict):
                items.append(None)
                continue
            rain = ci(it, "rain")
            items.append((ci(it, "dt"), *[num(ci(it, f)) for f in HOUR_NUM],
                          *[None if ci(it, f) is None else int(ci(it, f)) for f in HOUR_INT],
                          num(ci(rain, "1h"))))
        key = (num(ci(rec, "lat")), num(ci(rec, "lng")), ci(future, "timeZone"), tuple(items),
               json.dumps(ci(future, "dailyFuture"), sort_keys=True))
        if key in seen:
            continue
        seen.add(key)
        records.append(key)
    by_coord: dict = {}
    for p in places.itertuples():
        if p.lat is not None and p.lng is not None and not (isinstance(p.lat, float) and math.isnan(p.lat)):
            by_coord.setdefault((p.lat, p.lng), []).append((p.city, p.state))
    out = []
    for lat, lng, tz, items, _ in records:
        labels = by_coord.get((lat, lng), [(None, None)]) if lat is not None and lng is not None else [(None, None)]
        for it in items[:24]:
            for city, state in labels:
                if it is None:
                    out.append((city, state, lat, lng, tz) + (None,) * 10)
                    continue
                dt, uvi, ws, wg, dp, pop, temp, hum, clouds, rain = it
                out.append((city, state, lat, lng, tz, iso(dt), uvi, ws, wg, hum, dp, clouds, pop,
                            rain if rain is not None else 0.0, temp))
    return out


def _key(row):
    return tuple("~null" if v is None else (round(v, 9) if isinstance(v, float) else v) for v in row)


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return read_cloud_lines(spark, odd_dir)


def test_classification_matches_python_json(spark, odd_lines):
    got = {(r.path, r.line_no): r.status for r in parse_lines(odd_lines).select("path", "line_no", "status").collect()}
    pdf = odd_lines.toPandas()
    want = {(r.path, r.line_no): classify(r.body)[0] for r in pdf.itertuples()}
    assert got == want


def test_made_up_lines(spark):
    # Made-up landed lines covering each outcome.
    bodies = [
        "", "   \r", '{"future": {"timeZone": "UTC"}}\r', '{"Future": {"TimeZone": "UTC"}}',
        '{"future": {"a": 1}} {"future": {}}', '{"future": {"a": 1}', "[1, 2]", '{"forecast": {}}',
        '{"future": 5}', "not json", '{"future": {}},', '5 6',
    ]
    df = spark.createDataFrame([("f", i + 1, datetime(2026, 3, 1), b) for i, b in enumerate(bodies)],
                               "path string, line_no bigint, landed_at timestamp, body string")
    got = [r.status for r in parse_lines(df).orderBy("line_no").collect()]
    assert got == [classify(b)[0] for b in bodies]
    assert got == ["blank", "blank", "valid", "valid", "multiple_objects", "not_json", "wrong_layout",
                   "wrong_layout", "wrong_layout", "not_json", "multiple_objects", "multiple_objects"]


def test_whole_numbers_are_kept_and_keys_ignore_case(spark):
    # Made-up record mixing key case and number forms.
    body = ('{"LAT": 1, "lng": 2.5, "FUTURE": {"timezone": "UTC", "HourlyFuture": '
            '[{"DT": 0, "uvi": 0, "Rain": {"1H": 3}, "temp": 20}]}}')
    df = spark.createDataFrame([("f", 1, datetime(2026, 3, 1), body)],
                               "path string, line_no bigint, landed_at timestamp, body string")
    places = spark.createDataFrame([(1, 1.0, 2.5, "c", "s")], "id bigint, lat double, lng double, city string, "
                                                              "state string")
    row = ld.cloud_hourly_forecast(df, places).collect()[0]
    assert (row.lat, row.lng, row.timezone, row.dt, row.uvi, row.rain, row.temp, row.city) == (
        1.0, 2.5, "UTC", "1970-01-01T00:00:00.000Z", 0.0, 3.0, 20.0, "c")


def test_cloud_hourly_matches_brute_force(spark, odd_dir, odd_lines):
    places = read_places(spark, odd_dir)
    got = sorted((_key(r) for r in ld.cloud_hourly_forecast(odd_lines, places).collect()), key=repr)
    want = sorted((_key(r) for r in brute_hourly(odd_lines.toPandas(), places.toPandas())), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_landing_summary_adds_up(spark, odd_lines):
    rows = ld.landing_daily_summary(odd_lines).collect()
    assert sum(r.lines for r in rows) == odd_lines.count()
    for r in rows:
        assert r.blank + r.valid + r.quarantined == r.lines
        assert r.redelivered <= r.valid


def test_number_form_audit_matches_python(spark, odd_lines):
    fields = ["temp", "feels_like", "dew_point", "uvi", "wind_speed", "wind_gust", "pop", "rain_1h"]
    counts = {f: [0, 0] for f in fields}

    def form(raw_text: str, v) -> None:
        return None

    for body in odd_lines.toPandas()["body"]:
        status, rec = classify(body)
        if status != "valid":
            continue
        # Read numbers keeping their written form.
        rec = json.loads(body.strip(WS), parse_int=lambda s: ("whole", s), parse_float=lambda s: ("dec", s))
        for it in ci(ci(rec, "future"), "hourlyFuture") or []:
            if not isinstance(it, dict):
                continue
            for f in fields:
                v = ci(ci(it, "rain"), "1h") if f == "rain_1h" else ci(it, f)
                if isinstance(v, tuple):
                    counts[f][0 if v[0] == "whole" else 1] += 1
    got = {r.field: [r.whole, r.decimal] for r in ld.number_form_audit(odd_lines).collect()}
    assert got == counts


def test_reader_numbers_lines_and_keeps_bad_ones(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log", "2026", "03", "01", "00")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('{"future": {}}\n\n{"future": \n')
    rows = read_landing_json(spark, os.path.join(scratch_dir, "log")).orderBy("line_no").collect()
    assert [(r.line_no, r.body) for r in rows] == [(1, '{"future": {}}'), (2, ""), (3, '{"future": ')]


def test_early_brackets_repeated_keys_and_decimal_whole_numbers(spark):
    # Made-up lines, some of them deliberately broken.
    hour = '{"hourlyFuture": [{"dt": 3600.0, "humidity": 80.0, "clouds": 7}]}'
    cases = [
        ('{"future": {}}]', "multiple_objects"), ('{"future": {}}] x', "multiple_objects"), ('{"future": {}}, 2', "multiple_objects"),
        ('{"lat": 1, "lat": 2, "future": {}}', "valid"), ('{"lat": 1, "lat": 2}', "wrong_layout"),
        ('{"lat": 1, "lat": 2} {"future": {}}', "multiple_objects"), ("{'future': {}}", "not_json"), ('{"future": {}', "not_json"),
        (f'{{"future": {hour}}}', "valid"), (f'{{"Future": {hour}}}', "valid")]
    lines = spark.createDataFrame([("a.json", i, None, body) for i, (body, _) in enumerate(cases)],
                                  "path string, line_no bigint, landed_at timestamp, body string")
    got = parse_lines(lines).orderBy("line_no").collect()
    assert [r.status for r in got] == [status for _, status in cases]
    assert got[3].record.lat == 2.0
    for row in got[-2:]:
        hour = row.record.future.hourlyFuture[0]
        assert (hour.dt, hour.humidity, hour.clouds) == (3600, 80, 7)


def test_filters_and_columns_share_one_typed_record(spark):
    lines = spark.createDataFrame([], schemas.CLOUD_LINES_DDL)
    located = parse_valid(lines.coalesce(1)).where(F.col("record.lat").isNotNull())
    hours = located.select("record.lat", F.explode("record.future.hourlyFuture"))
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1
