"""Frequent routes against a count of every stretch of every trip."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import rows
from trackflow.operators.routes import frequent_routes, trip_cells
from trackflow.sources.tables import read_table


def by_hand(trips, min_users, min_cells):
    """trips: (user, cells)."""
    found = {}
    for number, (user, cells) in enumerate(trips):
        for first in range(len(cells)):
            for end in range(first + min_cells, len(cells) + 1):
                users, where = found.setdefault(tuple(cells[first:end]), (set(), set()))
                users.add(user)
                where.add(number)
    frequent = {r: (len(u), len(t)) for r, (u, t) in found.items() if len(u) >= min_users}
    covered = {part for route, (users, _) in frequent.items() for part in (route[1:], route[:-1])
               if part in frequent and frequent[part][0] == users}
    return {(" ".join(r), len(r), *counts) for r, counts in frequent.items() if r not in covered}


@pytest.mark.parametrize("min_users, min_cells", [(3, 3), (2, 1), (2, 6), (9, 4)])
def test_routes_equal_brute_force(spark, min_users, min_cells):
    draw = random.Random(min_cells)
    road = [draw.randint(0, 5) for _ in range(30)]  # passes some cells again
    activities, points, trips = [], [], []
    for trip in range(14):
        start = draw.randint(0, 15)
        walk = road[start:start + draw.randint(0, 14)]
        walk = walk[::-1] if trip % 5 == 4 else walk
        user, mode = f"u{trip % 8}", None if trip == 3 else "Bus"
        activities.append((trip, user, mode))
        for step, cell in enumerate(walk):
            # each step takes hours, so none is too fast
            points.append((len(points), trip, cell / 100, 7.0, dt.datetime(2009, 1, 1) + dt.timedelta(hours=9 * step)))
        if mode:
            trips.append((user, [f"{c}:700" for i, c in enumerate(walk) if i == 0 or walk[i - 1] != c]))
    points = [(i, t, 1e-9 if lat == 0 else lat, lon, at) for i, t, lat, lon, at in points]
    draw.shuffle(points)
    found = rows(frequent_routes(
        spark.createDataFrame(activities, "id long, user_id string, transportation_mode string"),
        spark.createDataFrame(points, "id long, activity_id long, lat double, lon double, date_time timestamp_ntz"),
        min_users, min_cells))
    expected = by_hand(trips, min_users, min_cells)
    assert (min_users == 9) == (not expected)
    assert len(found) == len(set(found)) and set(found) == expected


def test_routes_of_the_travel_study(spark, sf001):
    activities, points = (read_table(spark, sf001, name) for name in ("trip_activities", "trip_points"))
    trips = {}
    for row in trip_cells(activities, points).orderBy("trip", "pos").collect():
        trips.setdefault(row["trip"], (row["user_id"], []))[1].append(f"{row['cell_lat']}:{row['cell_lon']}")
    expected = by_hand(trips.values(), 3, 3)
    assert expected and set(rows(frequent_routes(activities, points))) == expected
