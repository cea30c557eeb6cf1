"""Private visit counts: each person's limited share, and noise of the promised shape."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.conftest import rows
from trackflow.operators.private import private_cell_counts
from trackflow.sources.tables import read_table


def tables(spark, visits):
    """Activities and points for (user, cell_lat, cell_lon)."""
    users = sorted({v[0] for v in visits}, key=str)
    return (spark.createDataFrame([(i, u) for i, u in enumerate(users)], "id long, user_id string"),
            spark.createDataFrame([(users.index(u), a / 100, b / 100) for u, a, b in visits] + [(99, 0.01, 0.01)],
                                  "activity_id long, lat double, lon double"))


def test_without_noise_the_counts_are_exact(spark, sf001):
    activities, points = (read_table(spark, sf001, name) for name in ("geo_activities", "geo_points"))
    owner = {a["id"]: a["user_id"] for a in activities.collect()}
    visits = {(owner[p["activity_id"]], round(p["lat"] * 100), round(p["lon"] * 100))
              for p in points.select("activity_id", "lat", "lon").collect() if p["activity_id"] in owner}
    people = Counter((a, b) for _, a, b in visits)
    found = rows(private_cell_counts(activities, points, 1e9, 10_000))
    assert len(found) == 21 * 21 and any(n for *_, n in found)
    assert all(n == people[a, b] for a, b, n in found)


def test_nobody_counts_in_more_cells_than_allowed(spark):
    visits = [("a", 1, n) for n in range(8)] * 2 + [("b", 0, 3), ("b", 9, 9), (None, 0, 0)]
    found = {(a, b): n for a, b, n in rows(private_cell_counts(
        *tables(spark, visits), 1e9, 3, (0, 1), (0, 8)))}
    assert len(found) == 18 and found[0, 3] == 1 and sum(found.values()) == 4
    alone = {(a, b): n for a, b, n in rows(private_cell_counts(
        *tables(spark, [v for v in visits if v[0] != "b"]), 1e9, 3, (0, 1), (0, 8)))}
    assert found == {**alone, (0, 3): 1}  # others' picks stay when a person goes


def test_noise_has_the_promised_shape(spark):
    epsilon, max_cells, size = 1.0, 2, 300
    counts = private_cell_counts(*tables(spark, [("a", 5, 5)]), epsilon, max_cells, (0, size - 1), (0, size - 1))
    first = rows(counts)
    assert sorted(first) == sorted(rows(counts.repartition(3)))  # a task that runs again adds no second draw
    noise = Counter(n for a, b, n in first if (a, b) != (5, 5))
    total, ratio = size * size - 1, math.exp(-epsilon / max_cells)
    for value in range(-6, 7):
        share = (1 - ratio) / (1 + ratio) * ratio ** abs(value)
        assert abs(noise[value] - total * share) < 5 * math.sqrt(total * share)
    assert sum(k for n, k in noise.items() if abs(n) <= 3 * max_cells / epsilon) >= 0.9 * total
    again = private_cell_counts(*tables(spark, [("a", 5, 5)]), epsilon, max_cells, (0, size - 1), (0, size - 1))
    assert sorted(first) != sorted(rows(again))


@pytest.mark.parametrize("epsilon, max_cells", [(0, 1), (math.nan, 1), (math.inf, 1), (1, 0)])
def test_settings_that_promise_nothing_are_refused(spark, epsilon, max_cells):
    with pytest.raises(ValueError):
        private_cell_counts(*tables(spark, [("a", 5, 5)]), epsilon, max_cells)
