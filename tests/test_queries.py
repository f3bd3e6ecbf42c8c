"""Queries without reference SQL, checked against brute force, bounds or round trips."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from forecastry import catalog, schemas
from forecastry.functions.time import epoch_to_iso
from forecastry.operators import clean, columns, reshape
from forecastry.operators.components import connected_components
from forecastry.plans import forecast as fc
from forecastry.plans import latest as lt
from forecastry.plans import models, upserts
from forecastry.sources.tables import read_snapshots


def norm_text(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pytest.fixture(scope="module")
def odd_snapshots(spark, odd_dir):
    return read_snapshots(spark, odd_dir)


def test_wide_route_equals_nested_route(spark, odd_snapshots):
    """Flatten, sanitise, unpivot and clean gives the padded hourly table (without labels)."""
    distinct = odd_snapshots.dropDuplicates()
    nested = fc.extract_hourly(fc.narrow_forecast(distinct).withColumn("city", F.lit(None).cast("string"))
                               .withColumn("state", F.lit(None).cast("string")), pad=True)
    nested_rows = Counter(tuple(r) for r in nested.select("lat", "lng", "timezone", "dt", "temp", "rain").collect())
    lengths = reshape.array_lengths(distinct)
    lengths["forecast.hourly"] = 24
    wide = columns.sanitize_column_names(reshape.flatten_nested(distinct, lengths))
    long = reshape.unpivot_indexed(wide, ["lat", "lng", "forecast_timeZone"], "forecast_hourly",
                                   ["dt", "temp", "rain_1h"], 24)
    long = clean.fill_missing(clean.epoch_to_iso(long, "dt"), "rain_1h")
    wide_rows = Counter(tuple(r) for r in long.select("lat", "lng", "forecast_timeZone", "dt", "temp",
                                                      "rain_1h").collect())
    assert wide_rows == nested_rows


def test_hourly_plan_shape(spark, small_dir):
    df = catalog.hourly_forecast(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # snapshots and places
    assert plan.count("Generate") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_latest_hourly_reads_only_needed_fields(spark, small_dir):
    plan = catalog.latest_hourly_forecast(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "history" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_approx_distinct_within_bound(spark, odd_dir, odd_snapshots):
    got = {r.date: r.locations_estimate for r in catalog.approx_distinct_locations_daily(spark, odd_dir).collect()}
    ts = F.col("lastChecked").try_cast("timestamp")
    exact = odd_snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & ts.isNotNull()).groupBy(
        F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).alias("d")).agg(
        F.count_distinct("lat", "lng").alias("n")).collect()
    assert set(got) == {r.d for r in exact}
    for r in exact:
        assert abs(got[r.d] - r.n) <= 0.05 * r.n


def test_top_conditions_match_exact_counts(spark, odd_dir, odd_snapshots):
    got = {r.description: r.entries_estimate for r in catalog.approx_top_conditions(spark, odd_dir).collect()}
    counts: Counter = Counter()
    for r in odd_snapshots.select(F.explode("forecast.hourly").alias("h")).select(
            F.explode("h.weather").alias("w")).where(F.col("w.description").isNotNull()).collect():
        counts[norm_text(r.w.description)] += 1
    total = sum(counts.values())
    assert {d for d, c in counts.items() if c >= 0.01 * total} <= set(got)
    for d, est in got.items():
        assert counts[d] >= 0.009 * total and abs(est - counts[d]) <= 0.001 * total


def test_description_variants_brute_force(spark, odd_dir, odd_snapshots):
    got = {r.id: (r.entries, r.raw_forms, r.normalized_forms)
           for r in catalog.description_variants(spark, odd_dir).collect()}
    entries: Counter = Counter()
    raw: dict = {}
    for row in odd_snapshots.dropDuplicates().toLocalIterator():
        blocks = []
        for block, series in ((row.forecast, ("hourly", "daily")), (row.history, ("hourly",))):
            if block is None:
                continue
            current = block["currentFuture"] if "currentFuture" in block else block["currentHistory"]
            if current is not None and current.weather:
                blocks += current.weather
            for name in series:
                for item in block[name] or []:
                    if item is not None and item.weather:
                        blocks += item.weather
        for w in blocks:
            if w is not None and w.id is not None:
                entries[w.id] += 1
                raw.setdefault(w.id, set())
                if w.description is not None:
                    raw[w.id].add(w.description)
    want = {i: (entries[i], len(raw[i]), len({norm_text(d) for d in raw[i]})) for i in entries}
    assert got == want


def test_components_match_breadth_first_search(spark):
    # Made-up hot cells on one day: two regions and a diagonal neighbour that is not connected.
    cells = [(0, 0), (0, 1), (1, 1), (5, 5), (6, 6), (2, 1), (2, 2)]
    edges = spark.createDataFrame(
        [({"a": a, "b": b}, {"a": c, "b": d}) for a, b in cells for c, d in cells if abs(a - c) + abs(b - d) <= 1],
        "src struct<a: int, b: int>, dst struct<a: int, b: int>")
    got = {cell: cell for cell in cells} | {
        (r.node.a, r.node.b): (r.label.a, r.label.b) for r in connected_components(edges, "src", "dst").collect()}
    want = {}
    for start in cells:
        seen, todo = {start}, deque([start])
        while todo:
            a, b = todo.popleft()
            for n in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
                if n in cells and n not in seen:
                    seen.add(n)
                    todo.append(n)
        want[start] = min(seen)
    assert got == want


def test_winding_region_settles_as_one_component(spark):
    # A made-up arch: two columns of 400 cells joined at the far end, where the least labels meet last.
    arch = [(i, 0) for i in range(400)] + [(400, 0), (400, 1), (400, 2)] + [(i, 2) for i in range(399, -1, -1)]
    edges = spark.createDataFrame([({"a": p[0], "b": p[1]}, {"a": q[0], "b": q[1]}) for p, q in zip(arch, arch[1:])],
                                  "a struct<a: int, b: int>, b struct<a: int, b: int>")
    labels = connected_components(edges)
    assert labels.count() == len(arch)
    assert [tuple(r.label) for r in labels.select("label").distinct().collect()] == [(0, 0)]


def test_components_of_no_edges_are_empty(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_upserts_do_not_depend_on_load_order(spark, odd_dir, odd_snapshots, scratch_dir):
    indexed = odd_snapshots.select("*", F.col("_metadata.row_index").alias("i"))
    late_first = [indexed.where(F.col("i") % 3 == k).drop("i") for k in (2, 0, 1)]
    table = upserts.forecast_table(spark, os.path.join(scratch_dir, "forecast"))
    for load in late_first + [odd_snapshots]:
        upserts.merge_forecasts(table, load)
    got = sorted(tuple(r) for r in upserts.read_forecasts(table).collect())
    want = sorted(tuple(r) for r in lt.latest_hourly_forecast(odd_snapshots).collect())
    assert got == want
    observed = upserts.ObservationTable(spark, os.path.join(scratch_dir, "observed"))
    for load in late_first + [odd_snapshots]:
        observed.merge(load)
    got = sorted(tuple(r) for r in observed.read().collect())
    want = sorted(tuple(r) for r in lt.observed_hourly(odd_snapshots).collect())
    assert got == want


def test_observations_store_each_snapshot_once(spark, scratch_dir, capsys):
    hour = lambda dt, temp=None: {"dt": dt, "temp": temp}
    poll = lambda lat, checked, hours: {"lat": lat, "lng": 2.0, "lastChecked": checked, "history": {"hourly": hours}}
    first = poll(1.0, "2026-03-01T16:00:00.000Z", [hour(0, 1.0), hour(0, 2.0), hour(3600, 3.0), hour(None, 4.0), None])
    rows = [first, first, poll(1.0, None, [hour(0, 9.0)]), poll(None, "2026-03-01T17:00:00.000Z", [hour(0, 5.0)]),
            poll(1.0, "2026-03-01T18:00:00.000Z", []), poll(1.0, "2026-03-01T19:00:00.000Z", None), poll(-0.0, None, [hour(0)]),
            poll(0.0, None, [hour(0)]), {"lat": 1.0, "lng": 2.0}]
    snapshots = spark.createDataFrame(rows, schemas.SNAPSHOT_DDL)
    observed = upserts.ObservationTable(spark, os.path.join(scratch_dir, "observed"))
    for load in (snapshots.where("lastChecked IS NULL"), snapshots, snapshots):
        observed.merge(load)
    table = observed.read()
    assert sorted((r.lat, r.dt[11:13], r.temp, r.polls) for r in table.collect()) == [(0.0, "00", None, 2), (1.0, "00", 2.0, 2), (1.0, "01", 3.0, 1)]
    assert observed.contributions.read().count() == snapshots.where("lat IS NOT NULL").distinct().count() + 1  # 0.0 equals -0.0
    table.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rain_classifier_beats_chance_on_held_out_rows(spark, mid_dir):
    scored = models.rain_occurrence_classifier(read_snapshots(spark, mid_dir)).where("held_out").collect()
    pos = [r.rain_probability for r in scored if r.observed_rain]
    neg = [r.rain_probability for r in scored if not r.observed_rain]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_snapshot_fingerprint_is_hashed_below_the_explode(spark, small_dir, capsys):
    upserts.observation_rows(read_snapshots(spark, small_dir)).explain(mode="extended")
    plan = capsys.readouterr().out
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    generate = next(i for i, line in enumerate(optimized) if "Generate" in line)
    hashed = [i for i, line in enumerate(optimized) if "sha2(" in line]
    # Tree lines below the Generate are its input: the hash runs once per snapshot there.
    assert hashed and all(i > generate for i in hashed)


def test_linear_margin_scores_like_the_fitted_models(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    rows = [(Vectors.dense([float(i % 7), float(i % 3) - 1.0, 0.0]), float(i % 7 + (i % 3) > 4)) for i in range(60)]
    data = spark.createDataFrame(rows, ["features", "label"])
    logistic = LogisticRegression(maxIter=30).fit(data)
    got = data.select((1.0 / (1.0 + F.exp(-models._linear_margin("features", logistic.coefficients,
                                                                  logistic.intercept)))).alias("p"))
    want = [logistic.predictProbability(r.features)[1] for r in data.collect()]
    assert [r.p for r in got.collect()] == pytest.approx(want, rel=1e-9, abs=1e-12)
    linear = LinearRegression().fit(data)
    got = data.select(models._linear_margin("features", linear.coefficients, linear.intercept).alias("y"))
    want = [linear.predict(r.features) for r in data.collect()]
    assert [r.y for r in got.collect()] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_next_day_regression_beats_mean_on_held_out_rows(spark, mid_dir):
    scored = models.next_day_max_temp_model(read_snapshots(spark, mid_dir)).collect()
    rows = [r for r in scored if r.next_day_max is not None]
    last_days = [r for r in scored if r.next_day_max is None]
    assert last_days and all(r.predicted_next_day_max is not None for r in last_days)
    train = [r.next_day_max for r in rows if not r.held_out]
    held = [r for r in rows if r.held_out]
    mean = sum(train) / len(train)
    model_err = sum((r.predicted_next_day_max - r.next_day_max) ** 2 for r in held)
    mean_err = sum((mean - r.next_day_max) ** 2 for r in held)
    assert held and model_err < mean_err


def test_climate_clusters_cover_every_location(spark, mid_dir, ):
    snaps = read_snapshots(spark, mid_dir)
    out = models.climate_clusters(snaps)
    n_locations = lt.observed_values(snaps).select("lat", "lng").distinct().count()
    assert out.count() == n_locations
    assert out.select("cluster").distinct().count() > 1


def test_leaf_profile_counts_present_paths(spark, odd_dir, odd_snapshots):
    got = {r.column_name: (r.present, r.non_null) for r in catalog.leaf_path_profile(spark, odd_dir).collect()}
    distinct = odd_snapshots.dropDuplicates().collect()
    assert got["lastChecked"] == (len(distinct), sum(r.lastChecked is not None for r in distinct))
    with_hour3 = [r for r in distinct if r.forecast is not None and r.forecast.hourly is not None
                  and len(r.forecast.hourly) > 3 and r.forecast.hourly[3] is not None]
    rain = [h.forecast.hourly[3].rain for h in with_hour3]
    assert got["forecast_hourly_3_rain_1h"] == (sum(x is not None for x in rain),
                                                sum(x is not None and x["1h"] is not None for x in rain))


def test_time_text_functions(spark):
    df = spark.createDataFrame([(86399,)], "e bigint").select(epoch_to_iso("e").alias("t"))
    assert df.first().t == "1970-01-01T23:59:59.000Z"


def test_fingerprints_are_kept_as_bytes(spark, small_dir):
    rows = upserts.observation_rows(read_snapshots(spark, small_dir)).select("snapshot").limit(5).collect()
    assert rows and all(isinstance(r.snapshot, bytes) and len(r.snapshot) == 32 for r in rows)
