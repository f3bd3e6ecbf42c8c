"""A daily plan that moves power from states with little forecast demand to states with much, over short ways."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastry.functions.geo import great_circle_km
from forecastry.plans import outlook
from forecastry.plans.planning import BASE


def cheapest_flow(supply: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts from each sender (row) to each receiver (column) that meet all needs at the least total cost.

    Amounts go along the cheapest open way, one after the other. A way may take
    back what was sent before, so the plan is optimal at every step.
    """
    flow = np.zeros_like(cost)
    supply, need = supply.copy(), need.copy()
    least = 1e-12 * max(supply.sum(), need.sum())
    while supply.max() > least and need.max() > least:
        sender, came_from = np.where(supply > least, 0.0, np.inf), np.full(len(supply), -1)
        receiver, via = np.full(len(need), np.inf), np.full(len(need), -1)
        while True:
            # Only real gains count: a way back over the same pair costs as much and would lead in a circle.
            there = sender[:, None] + cost
            nearer = there.min(0) < receiver - 1e-9
            receiver[nearer], via[nearer] = there.min(0)[nearer], there.argmin(0)[nearer]
            back = np.where(flow > 0, receiver - cost, np.inf)
            shorter = back.min(1) < sender - 1e-9
            if not shorter.any():
                break
            sender[shorter], came_from[shorter] = back.min(1)[shorter], back.argmin(1)[shorter]
        end = int(np.where(need > least, receiver, np.inf).argmin())
        way, at = [], end
        while True:
            start = int(via[at])
            way.append((start, at, 1))
            if came_from[start] < 0:
                break
            at = int(came_from[start])
            way.append((start, at, -1))
        amount = min(supply[start], need[end], *[flow[i, j] for i, j, sign in way if sign < 0])
        for i, j, sign in way:
            flow[i, j] += sign * amount
        supply[start] -= amount
        need[end] -= amount
    return flow


def power_reroute_plan(snapshots: DataFrame, places: DataFrame, base: float = BASE) -> DataFrame:
    """Amounts to send per UTC date and pair of states, with the distance of the states' centres.

    A state's demand on a date is the mean number of degrees that its hourly
    temperature is away from ``base``. States below the mean of all states send
    what they lie below it, states above receive. Spark works out demands and
    distances; each date's plan is found on its own, from one row per pair of
    states.
    """
    daily = outlook.state_hourly_outlook(snapshots, places).where("temp_avg IS NOT NULL").groupBy(
        F.to_date(F.substring("dt", 1, 10)).alias("date"), "state").agg(F.avg(F.abs(F.col("temp_avg") - base)).alias("demand"))
    # A date has as many rows as there are states.
    needs = daily.select("date", "state", (F.col("demand") - F.avg("demand").over(Window.partitionBy("date"))).alias("need"))
    centres = places.where("lat IS NOT NULL AND lng IS NOT NULL AND state IS NOT NULL").groupBy("state").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    placed = needs.join(centres, "state")
    a, b = (placed.withColumnsRenamed({c: f"{end}_{c}" for c in ("state", "need", "lat", "lng")}) for end in ("from", "to"))
    pairs = a.where("from_need < 0").join(b.where("to_need > 0"), "date").select(
        "date", "from_state", "to_state", "from_need", "to_need",
        great_circle_km(*map(F.col, ("from_lat", "from_lng", "to_lat", "to_lng"))).alias("distance_km"))

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["from_state", "to_state"])
        senders, receivers = day.drop_duplicates("from_state"), day.drop_duplicates("to_state")
        cost = day["distance_km"].to_numpy().reshape(len(senders), len(receivers))
        amounts = cheapest_flow(-senders["from_need"].to_numpy(), receivers["to_need"].to_numpy(), cost)
        day = day.assign(amount=amounts.ravel())
        return day.loc[day["amount"] > 0, ["date", "from_state", "to_state", "amount", "distance_km"]]

    return pairs.groupBy("date").applyInPandas(
        plan, "date date, from_state string, to_state string, amount double, distance_km double")
