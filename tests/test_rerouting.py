"""Plans that move power are feasible and as cheap as the best of all plans."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from forecastry import catalog
from forecastry.plans.rerouting import cheapest_flow


def test_flow_is_cheapest():
    random = np.random.default_rng(5)
    for size in (1, 2, 4, 6):
        for _ in range(20):
            cost = random.random((size, size)) * 1000
            # With equal amounts the best plan is the best assignment, so all of them can be tried.
            flow = cheapest_flow(np.full(size, 2.0), np.full(size, 2.0), cost)
            best = min(sum(cost[i, j] for i, j in enumerate(p)) for p in permutations(range(size)))
            assert (flow * cost).sum() == pytest.approx(2 * best)


def test_flow_cannot_be_improved_by_any_potential():
    """A feasible plan is optimal if no cycle of changes lowers its cost."""
    random = np.random.default_rng(6)
    supply, need, cost = random.random(20), random.random(28), random.random((20, 28)) * 3000
    need *= supply.sum() / need.sum()
    flow = cheapest_flow(supply, need, cost)
    assert np.allclose(flow.sum(1), supply) and np.allclose(flow.sum(0), need) and (flow >= 0).all()
    # Cheapest change from one sender to another: send on one way, take back on another.
    change = np.array([[np.where(flow[j] > 0, cost[i] - cost[j], np.inf).min() for j in range(20)] for i in range(20)])
    for k in range(20):
        change = np.minimum(change, change[:, k:k + 1] + change[k:k + 1])
    assert change.diagonal().min() > -1e-6


def test_plan_meets_all_needs(spark, odd_dir):
    demand = defaultdict(lambda: defaultdict(list))
    for r in catalog.state_hourly_outlook(spark, odd_dir).where("temp_avg IS NOT NULL").collect():
        demand[r.dt[:10]][r.state].append(abs(r.temp_avg - 18))
    moved = defaultdict(float)
    for r in catalog.power_reroute_plan(spark, odd_dir).collect():
        assert r.amount > 0 and r.from_state != r.to_state and 0 < r.distance_km < 6000
        moved[str(r.date), r.from_state] -= r.amount
        moved[str(r.date), r.to_state] += r.amount
    assert moved
    for date, states in demand.items():
        means = {s: sum(v) / len(v) for s, v in states.items()}
        for state, mean in means.items():
            assert moved[date, state] == pytest.approx(mean - sum(means.values()) / len(means), abs=1e-9)
