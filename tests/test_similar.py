"""Similar trips against the distance between finely sampled paths."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.conftest import rows
from trackflow.operators import similar
from trackflow.operators.similar import similar_trips, trip_paths, within_frechet
from trackflow.sources.tables import read_table


def sampled(line, step):
    parts = [np.linspace(a, b, max(2, math.ceil(np.hypot(*(b - a)) / step) + 1)) for a, b in zip(line, line[1:])]
    return np.concatenate(parts)


def by_hand(p, q, step):
    """Fréchet distance of the sampled lines: at least the true one, and at most a step more."""
    p, q = sampled(p, step), sampled(q, step)
    apart = np.hypot(*(p[:, None] - q[None]).transpose(2, 0, 1))
    best = np.full((len(p) + 1, len(q) + 1), np.inf)
    best[0, 0] = 0
    for i in range(len(p)):
        for j in range(len(q)):
            best[i + 1, j + 1] = max(apart[i, j], min(best[i, j], best[i, j + 1], best[i + 1, j]))
    return best[-1, -1]


def test_decision_equals_sampled_distance():
    draw = np.random.default_rng(5)
    outcomes = []
    for case in range(150):
        p = np.cumsum(draw.normal(0, 2, (draw.integers(2, 7), 2)), axis=0)
        q = p[np.sort(draw.integers(0, len(p), draw.integers(2, 8)))] + draw.normal(0, 0.4, 2)
        if case % 3 == 0:
            q = np.cumsum(draw.normal(0, 2, (draw.integers(2, 7), 2)), axis=0)
        distance = by_hand(p, q, 0.1)
        for reach in (distance * 1.0001 + 1e-9, distance - 0.11, distance * 0.5 - 0.11, distance * 2 + 1e-9):
            if reach > 0:
                outcomes.append(within_frechet(p, q, reach))
                assert outcomes[-1] == within_frechet(q, p, reach) == (reach > distance), (case, reach, distance)
    assert 100 < sum(outcomes) < len(outcomes) - 100


def test_pairs_of_any_length_are_checked_together(monkeypatch):
    draw, pairs = np.random.default_rng(6), []
    for size in draw.integers(2, 12, 600):
        lats = 39.9 + np.cumsum(draw.normal(0, 0.0003, size))
        lons = 116.4 + np.cumsum(draw.normal(0, 0.0003, size))
        kept = np.unique([0, size - 1, *draw.integers(0, size, 6)])
        pairs.append((lats, lons, lats[kept] + draw.normal(0, 0.0001), lons[kept]))
    expected = []
    for lats, lons, *other in pairs:
        scale = 111_320 * np.array([math.cos(math.radians(lats[0])), 1])
        expected.append(within_frechet(np.column_stack([lons, lats]) * scale, np.column_stack(other[::-1]) * scale, 30.0))
    steps, free = [], similar._free
    monkeypatch.setattr(similar, "_free", lambda *lines: steps.append(1) or free(*lines))
    found = similar.same_paths(*[pd.Series(list(column)) for column in zip(*pairs)], 30.0)
    assert found.tolist() == expected and 100 < sum(expected) < 500
    assert len(steps) < len(pairs) / 4


def test_similar_trips_of_the_travel_study(spark, sf001):
    activities, points = (read_table(spark, sf001, name) for name in ("trip_activities", "trip_points"))
    paths = sorted((r["activity_id"], np.column_stack([r["lons"], r["lats"]]))
                   for r in trip_paths(activities, points).collect())
    for max_m in (50.0, 400.0):
        expected = set()
        for at, (a, p) in enumerate(paths):
            scale = 111_320 * np.array([math.cos(math.radians(p[0, 1])), 1])
            expected.update((a, b) for b, q in paths[at + 1:] if within_frechet(p * scale, q * scale, max_m))
        found = rows(similar_trips(activities, points, max_m))
        assert len(found) == len(set(found)) and set(found) == expected
    assert expected
