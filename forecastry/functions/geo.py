"""Distances on the globe, and grid cells that find near points with plain equality joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    up, along = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lng_b - lng_a) / 2)
    half = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(lat: Column, lng: Column, width_km: float) -> list[Column]:
    """The cube of a grid through the globe that a point lies in.

    A straight line is never longer than the way over the surface. So points up
    to ``width_km`` apart lie in the same cube or in neighbouring ones, also at
    the poles and across the date line.
    """
    axes = (F.cos(F.radians(lat)) * F.cos(F.radians(lng)), F.cos(F.radians(lat)) * F.sin(F.radians(lng)), F.sin(F.radians(lat)))
    return [F.floor(axis * EARTH_RADIUS_KM / width_km) for axis in axes]


def pairs_within(points: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Every point with the ``others`` up to ``km`` away: lat, lng, other_lat, other_lng, distance_km.

    Both tables need lat and lng, each pair of coordinates once and none null.
    """
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = points.select("lat", "lng", *[c.alias(a) for c, a in zip(cube(F.col("lat"), F.col("lng"), km), "xyz")])
    for axis in "xyz":
        probes = probes.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    placed = others.select(F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"),
                           *[c.alias(a) for c, a in zip(cube(F.col("lat"), F.col("lng"), km), "xyz")])
    distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
    return probes.join(placed, ["x", "y", "z"]).select("lat", "lng", "other_lat", "other_lng", distance.alias("distance_km")) \
        .where(F.col("distance_km") <= km)
