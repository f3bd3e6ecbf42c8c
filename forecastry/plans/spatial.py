"""Spatial queries: connected hot regions on the one-degree grid, tolerant place matching.

Neighbours are found with equi-joins on generated keys (the four edge
neighbours of a cell, the nine buckets around a point), never by pairing
every row with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.operators.components import connected_components
from forecastry.plans import latest as lt
from forecastry.plans.outlook import hot_cells
from forecastry.storage import shared_root

# Of the four edge neighbours two suffice: an edge joins its cells both ways.
NEIGHBOURS = [(1, 0), (0, 1)]


def heat_regions(snapshots: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Hot cells per UTC date, each with its connected region (edge neighbours) and its size."""
    shared_root(snapshots.sparkSession)
    node = F.struct("date", "cell_lat", "cell_lng")
    cells = hot_cells(snapshots, threshold).select(node.alias("node")).checkpoint()
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in NEIGHBOURS])
    edges = cells.select("node", F.explode(offsets).alias("o")).select("node", F.struct(
        F.col("node.date").alias("date"), (F.col("node.cell_lat") + F.col("o.a")).alias("cell_lat"),
        (F.col("node.cell_lng") + F.col("o.b")).alias("cell_lng")).alias("other")) \
        .join(cells.withColumnRenamed("node", "other"), "other")
    regions = cells.join(connected_components(edges, "node", "other"), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
    sizes = regions.groupBy("label").agg(F.count("*").alias("region_cells"))
    return regions.join(sizes, "label").select(
        "node.*", F.col("label.cell_lat").alias("region_lat"), F.col("label.cell_lng").alias("region_lng"),
        "region_cells")


def nearest_place_match(snapshots: DataFrame, places: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Each distinct polled (lat, lng) with the nearest place within ``tolerance`` degrees (Chebyshev).

    Places are bucketed on a grid of twice the tolerance, so every place in
    range lies in one of the nine buckets around a point; the join is an
    equi-join on bucket keys. Ties go to the smaller place id.
    """
    width = 2 * tolerance
    pairs = snapshots.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("lat", "lng").distinct()
    located = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        F.col("id").alias("place_id"), F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), "city", "state",
        F.floor(F.col("lat") / width).alias("bx"), F.floor(F.col("lng") / width).alias("by"))
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = pairs.select("lat", "lng", F.explode(around).alias("o")).select(
        "lat", "lng", (F.floor(F.col("lat") / width) + F.col("o.a")).alias("bx"),
        (F.floor(F.col("lng") / width) + F.col("o.b")).alias("by"))
    dist = F.greatest(F.abs(F.col("lat") - F.col("p_lat")), F.abs(F.col("lng") - F.col("p_lng")))
    cands = probes.join(located, ["bx", "by"]).withColumn("distance", dist).where(F.col("distance") <= tolerance)
    best = cands.groupBy("lat", "lng").agg(F.min(F.struct("distance", "place_id", "city", "state")).alias("b"))
    out = pairs.join(best, ["lat", "lng"], "left")
    return out.select("lat", "lng", F.col("b.place_id").alias("place_id"), F.col("b.city").alias("city"),
                      F.col("b.state").alias("state"), F.col("b.distance").alias("distance"),
                      F.coalesce(F.col("b.distance") == 0, F.lit(False)).alias("exact"))


# Reference SQL (DuckDB): nearest place within 0.001 degrees.
NEAREST_PLACE_MATCH_SQL = """
WITH pairs AS (SELECT DISTINCT lat, lng FROM snapshots WHERE lat IS NOT NULL AND lng IS NOT NULL),
c AS (
  SELECT p.lat, p.lng, pl.id, pl.city, pl.state,
         greatest(abs(p.lat - pl.lat), abs(p.lng - pl.lng)) AS d
  FROM pairs p JOIN places pl ON abs(p.lat - pl.lat) <= 0.001 AND abs(p.lng - pl.lng) <= 0.001
  WHERE pl.lat IS NOT NULL AND pl.lng IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY d, id) AS rn FROM c)
SELECT pairs.lat, pairs.lng, r.id AS place_id, r.city, r.state, r.d AS distance, coalesce(r.d = 0, false) AS exact
FROM pairs LEFT JOIN r ON pairs.lat = r.lat AND pairs.lng = r.lng AND r.rn = 1
"""

# Reference SQL (DuckDB): hot cells and their regions, by transitive closure.
HEAT_REGIONS_SQL = f"""
WITH RECURSIVE lh AS ({lt.LATEST_HOURLY_FORECAST_SQL}),
cells AS (
  SELECT CAST(substr(dt, 1, 10) AS DATE) AS date, CAST(floor(lat) AS INTEGER) AS cl,
         CAST(floor(lng) AS INTEGER) AS cg, max(temp) AS tmax
  FROM lh GROUP BY 1, 2, 3
),
hot AS (SELECT date, cl, cg FROM cells WHERE tmax >= 30),
edges AS (
  SELECT a.date, a.cl AS la, a.cg AS ga, b.cl AS lb, b.cg AS gb
  FROM hot a JOIN hot b ON a.date = b.date AND abs(a.cl - b.cl) + abs(a.cg - b.cg) = 1
),
reach(date, la, ga, lb, gb) AS (
  SELECT date, cl, cg, cl, cg FROM hot
  UNION
  SELECT r.date, r.la, r.ga, e.lb, e.gb FROM reach r
  JOIN edges e ON r.date = e.date AND r.lb = e.la AND r.gb = e.ga
)
SELECT date, la AS cell_lat, ga AS cell_lng, first(lb ORDER BY lb, gb) AS region_lat,
       first(gb ORDER BY lb, gb) AS region_lng, count(*) AS region_cells
FROM reach GROUP BY date, la, ga
"""
