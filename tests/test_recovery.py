"""The landed schema and recovered records against plain Python readings of the lines."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.functions.json_text import field_types, leading_values
from forecastry.plans import jobs, recovery
from forecastry.sources.tables import read_cloud_lines, read_places
from tests.test_landing import WS, ci, classify

# Made-up lines: several records, local layout, other key case, repeats of published records, and broken text.
RECORD = {"lat": 1.5, "lng": 2, "future": {"timeZone": "UTC", "hourlyFuture": [{"dt": 3600, "temp": 7}], "dailyFuture": []}}
LOCAL = {"LAT": 1, "lng": 2, "Forecast": {"timeZone": "UTC", "hourly": [{"dt": 7200, "temp": 8.5}], "daily": [{"dt": 0}]}}


def made_up_bodies():
    one, local = json.dumps(RECORD), json.dumps(LOCAL)
    other = one.replace("1.5", "2.5")
    return [one + other, local + "\r", " [1] " + other + local + one[:40], "nothing", '{"forecast": 3}', "{} 12 " + local + ", " + one,
            '{"lat": 3, "future": {"timeZone": NaN}}' + one, one, "", '{"a": {"a": 1, "a": 1.0}, "b": [[], {"c": null}]}']


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    rows = [("log/made-up.json", i, datetime(2026, 3, 1, tzinfo=timezone.utc), body) for i, body in enumerate(made_up_bodies())]
    return read_cloud_lines(spark, odd_dir).unionAll(spark.createDataFrame(rows, schemas.CLOUD_LINES_DDL)).repartition(4).cache()


def as_cloud_lines(bodies):
    """Each record that a quarantined line holds, rewritten as a line of its own in the cloud layout."""
    for body in bodies:
        if classify(body)[0] in ("blank", "valid"):
            continue
        for value in map(json.loads, leading_values(body.strip(WS))):
            forecast = ci(value, "forecast")
            if isinstance(ci(value, "future"), dict):
                yield json.dumps(value)
            elif isinstance(forecast, dict):
                yield json.dumps({"lat": ci(value, "lat"), "lng": ci(value, "lng"), "future": {
                    "timeZone": ci(forecast, "timeZone"), "hourlyFuture": ci(forecast, "hourly"), "dailyFuture": ci(forecast, "daily")}})


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_recovered_rows_are_those_that_publishing_lacked(spark, odd_dir, lines, tmp_path):
    places = read_places(spark, odd_dir)
    extra = list(as_cloud_lines(r.body for r in lines.select("body").collect()))
    mended = lines.unionByName(spark.createDataFrame([(b,) for b in extra], "body string"), allowMissingColumns=True)
    before = jobs.publish_forecasts(spark, lines, places, str(tmp_path / "out"))
    published = rows(jobs.read_published(spark, before))
    after = rows(jobs.read_published(spark, jobs.publish_forecasts(spark, mended, places, str(tmp_path / "mended"))))
    kept_apart = spark.read.parquet(before.path("quarantine")).count()

    got = rows(recovery.recover_quarantined_lines(spark, lines, places, before.out_dir))
    assert got == after - published and len(got) > 100
    assert rows(jobs.read_published(spark, before)) == after
    assert 0 < spark.read.parquet(before.path("quarantine")).count() < kept_apart

    again = rows(recovery.recover_quarantined_lines(spark, lines, places, before.out_dir))
    assert again == got
    assert rows(jobs.read_published(spark, before)) == after


def test_leading_values():
    assert leading_values(' {"a": 1}\n[2] "x" 3 tail') == ['{"a": 1}', "[2]", '"x"', "3"]
    assert leading_values("") == leading_values(" ") == leading_values('{"a": NaN}') == leading_values('{"a"') == []


def kinds(value, name=""):
    """Fields and types of a parsed value whose numbers are kept as text."""
    if isinstance(value, dict):
        inner = [(f"{name}.{k}".lstrip("."), v) for k, v in value.items()]
        yield name, "object"
    elif isinstance(value, list):
        inner = [(f"{name}[]", v) for v in value]
        yield name, "array"
    else:
        inner = []
        number = isinstance(value, str) and value[:1] == "#"
        yield name, ("decimal" if set(value) & set(".eE") else "integer") if number else {
            str: "string", bool: "boolean", type(None): "null"}[type(value)]
    for below, v in inner:
        yield from kinds(v, below)


def test_crawled_schema(spark, odd_dir):
    lines = read_cloud_lines(spark, odd_dir)
    want = {}
    for r in lines.select("body", F.unix_micros("landed_at").alias("at")).collect():
        try:
            value = json.loads(r.body.strip(WS), parse_int=lambda n: f"#{n}", parse_float=lambda n: f"#{n}")
        except ValueError:
            continue
        if isinstance(value, dict):
            for field in set(kinds(value)) - {("", "object")}:
                n, first, last = want.get(field, (0, r.at, r.at))
                want[field] = n + 1, min(first, r.at), max(last, r.at)
    got = recovery.crawl_landed_schema(lines).select("field", "type", "lines", F.unix_micros("first_landed"), F.unix_micros("last_landed"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want and len(want) > 50


def test_repeated_keys_and_nested_arrays():
    assert field_types(made_up_bodies()[-1]) == {
        ("a", "object"), ("a.a", "integer"), ("a.a", "decimal"), ("b", "array"), ("b[]", "array"), ("b[]", "object"), ("b[].c", "null")}
    assert field_types("[1]") == field_types("") == field_types("{} {}") == set()
