"""Tables divided by date: any loads end in the same rows, and dates that a load lacks keep their files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.plans.archive import LandingArchive
from forecastry.plans.daily_store import OBSERVED_DAILY_STORE_SQL, ObservedDailyStore
from forecastry.sinks.dated import write_dates
from forecastry.sources.tables import read_cloud_lines, read_snapshots
from tests.test_landing import WS, ci, classify


def stored(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_other_dates_keep_their_files(spark, odd_dir, scratch_dir):
    snapshots = read_snapshots(spark, odd_dir)
    store = ObservedDailyStore(spark, scratch_dir)
    store.merge(snapshots)
    before, rows = stored(scratch_dir), sorted(map(repr, store.read().collect()))
    one = snapshots.where("size(history.hourly) > 0 AND lat IS NOT NULL AND lng IS NOT NULL").limit(1).checkpoint()
    dates = {str(r[0]) for r in one.select(F.explode("history.hourly.dt").alias("dt")).where("dt IS NOT NULL").select(
        F.date_from_unix_date(F.floor(F.col("dt") / 86400).cast("int"))).distinct().collect()}
    store.merge(one)
    after = stored(scratch_dir)
    touched = lambda files: {p for p in files if p.parent.name.removeprefix("date=") in dates}
    assert before.keys() - after.keys() == touched(before) and len(touched(before)) == 2 * len(dates) < len(before)
    assert all(after[p] == at for p, at in before.items() if p not in touched(before))
    assert sorted(map(repr, store.read().collect())) == rows


def test_large_dates_get_several_files(spark, scratch_dir):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "2026-03-01").when(F.col("id") < 990, "2026-03-02").cast("date").alias("date"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else one task writes such small dates
    try:
        write_dates(rows, scratch_dir, "date", rows_per_file=300)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [p.parent.name for p in stored(scratch_dir)]
    assert 2 <= files.count("date=2026-03-01") <= 3 and files.count("date=2026-03-02") == 1 and len(set(files)) == 3
    assert spark.read.parquet(scratch_dir).count() == 1000


def test_archive_has_each_record_once(spark, odd_dir, scratch_dir):
    lines = read_cloud_lines(spark, odd_dir)
    want = {}
    for r in sorted(lines.select("path", "line_no", F.unix_micros("landed_at").alias("at"), "body").collect(), key=lambda r: (r.at, r.path, r.line_no)):
        status, record = classify(r.body)
        if status == "valid":
            first = want.setdefault(r.body.strip(WS), [r.path, r.line_no, r.at, 0, record])
            first[3] += 1
    archive = LandingArchive(spark, scratch_dir)
    some = F.xxhash64("path", "line_no") % 2 == 0
    for load in (lines.where(some), lines, lines.where(~some)):
        archive.merge(load)
    got = {(r.path, r.line_no): r for r in archive.read().withColumn("landed_at", F.unix_micros("landed_at")).withColumn(
        "last_checked", F.unix_micros("last_checked")).collect()}
    assert len(got) == len(want) > 100 and sum(n for *_, n, _ in want.values()) > len(want)
    for path, line, at, copies, record in want.values():
        r, future = got[path, line], ci(record, "future")
        assert (r.landed_at, r.copies, r.zip_id, r.timezone) == (at, copies, ci(record, "zipId"), ci(future, "timeZone"))
        assert (r.hours, r.days) == tuple(len(ci(future, f) or []) for f in ("hourlyFuture", "dailyFuture"))
        checked = ci(record, "lastChecked")
        moment = checked and datetime.fromisoformat(checked)
        assert r.last_checked == (moment and round(moment.timestamp() * 1_000_000)) and r.poll_date == (moment and moment.date())
    assert "future" in spark.read.parquet(f"{scratch_dir}/records").columns


def test_archive_reads_lines_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    body = '{"lastChecked": "2026-03-0%d", "future": {"timeZone": "UTC"}}'  # made up for the test
    lines = spark.createDataFrame([("a", n, datetime(2026, 3, 5), body % n) for n in (1, 2, 3)], schemas.CLOUD_LINES_DDL)
    LandingArchive(spark, scratch_dir).merge(lines.mapInArrow(count, lines.schema))
    assert seen.value == 3
