"""Forecasts for places that are never polled, from the polled locations around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastry.functions.geo import pairs_within
from forecastry.functions.time import epoch_to_iso
from forecastry.plans import latest as lt

ESTIMATED = ["temp", "wind_speed", "rain"]


def forecast_unpolled_places(snapshots: DataFrame, places: DataFrame, km: float = 100.0) -> DataFrame:
    """Hourly forecast of each place without one of its own, as a mean of its neighbours weighted by nearness.

    One row per place and hour with a neighbour: a polled location up to ``km``
    away that has a temperature for that hour. Distances are worked out once
    per pair of coordinates, before the hours come in, and places that share
    coordinates are estimated together.
    """
    polled = snapshots.where("lat IS NOT NULL AND lng IS NOT NULL AND lastChecked IS NOT NULL").where(
        F.exists("forecast.hourly", lambda hour: hour["dt"].isNotNull())).select("lat", "lng").distinct()
    located = places.where("lat IS NOT NULL AND lng IS NOT NULL")
    open_ = located.select("lat", "lng").distinct().join(polled, ["lat", "lng"], "left_anti")
    near = pairs_within(open_, polled, km).select(
        F.col("lat").alias("at_lat"), F.col("lng").alias("at_lng"), F.col("other_lat").alias("lat"),
        F.col("other_lng").alias("lng"), (1 / (1 + F.col("distance_km"))).alias("weight"))
    hours = lt.latest_hourly(snapshots).where("temp IS NOT NULL").select(*lt.KEYS, *ESTIMATED)

    def mean(name: str) -> Column:
        known = F.when(F.col(name).isNotNull(), F.col("weight"))
        value = F.sum(F.col(name) * F.col("weight")) / F.sum(known)
        # Rounding must not carry a mean past the values that it is made of.
        return F.when(F.count(name) > 0, F.greatest(F.min(name), F.least(F.max(name), value))).alias(name)

    estimates = hours.join(near, ["lat", "lng"]).groupBy("at_lat", "at_lng", "dt_epoch").agg(
        F.count("*").alias("neighbours"), *map(mean, ESTIMATED))
    return estimates.withColumnsRenamed({"at_lat": "lat", "at_lng": "lng"}).join(located, ["lat", "lng"]).select(
        F.col("id").alias("place_id"), "city", "state", epoch_to_iso("dt_epoch").alias("dt"), "neighbours", *ESTIMATED)


# Reference SQL (DuckDB).
FORECAST_UNPOLLED_PLACES_SQL = f"""
WITH lh AS ({lt.LATEST_HOURLY_FORECAST_SQL}),
near AS (
  SELECT p.id, p.city, p.state, q.lat, q.lng,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(q.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lng - p.lng) / 2), 2)))) AS km
  FROM places p, (SELECT DISTINCT lat, lng FROM lh) q
  WHERE NOT EXISTS (SELECT 1 FROM lh WHERE lh.lat = p.lat AND lh.lng = p.lng)
)
SELECT id AS place_id, city, state, dt, count(*) AS neighbours, sum(temp / (1 + km)) / sum(1 / (1 + km)) AS temp,
       sum(wind_speed / (1 + km)) / sum(1 / (1 + km)) FILTER (WHERE wind_speed IS NOT NULL) AS wind_speed,
       sum(rain / (1 + km)) / sum(1 / (1 + km)) FILTER (WHERE rain IS NOT NULL) AS rain
FROM near JOIN lh USING (lat, lng) WHERE km <= 100 AND temp IS NOT NULL GROUP BY ALL
"""
