"""Places against a brute-force search for linked stays."""

from __future__ import annotations

import math
import random

import pytest

from tests.conftest import rows
from trackflow.operators.places import stay_points
from trackflow.operators.significant import linked_places, significant_places
from trackflow.sources.tables import read_table


def metres(a, b):
    phi, psi = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((psi - phi) / 2) ** 2
         + math.cos(phi) * math.cos(psi) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1, h)))


def groups_by_hand(spots, link_m):
    place = list(range(len(spots)))

    def top(i):
        while place[i] != i:
            i = place[i]
        return i

    for i, a in enumerate(spots):
        for j in range(i):
            if metres(a, spots[j]) <= link_m:
                place[top(i)] = top(j)
    return {frozenset(i for i in range(len(spots)) if top(i) == k) for k in range(len(spots)) if top(k) == k}


@pytest.mark.parametrize("lat, lon", [(39.9, 116.4), (0, 180), (-89.9995, 0), (90, 10), (60.1, -179.9999)])
def test_linked_places_equal_brute_force(spark, lat, lon):
    draw = random.Random(f"{lat} {lon}")
    degree = 111_195 * max(math.cos(math.radians(lat)), 1e-4)
    spots = [(lat, lon)] * 3
    for _ in range(260):  # loose chains and clusters over about a kilometre
        north, east = draw.gauss(0, 330), draw.gauss(0, 330)
        spots.append((max(-90.0, min(90.0, lat + north / 111_195)),
                      (lon + east / degree + 180) % 360 - 180))
    stays = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(spots)],
                                  "id int, lat double, lon double")
    found = {}
    for row in linked_places(stays, 40.0).collect():
        found.setdefault(row["place"], set()).add(row["id"])
    assert set(map(frozenset, found.values())) == groups_by_hand(spots, 40)


def test_places_of_the_travel_study(spark, sf001):
    activities = read_table(spark, sf001, "trip_activities")
    points = read_table(spark, sf001, "trip_points")
    stays = stay_points(activities, points).collect()
    expected = []
    for members in groups_by_hand([(s["lat"], s["lon"]) for s in stays], 100):
        here = [stays[i] for i in members]
        expected.append((min(s["first_point_id"] for s in here), len(here), len({s["user_id"] for s in here}),
                         sum(int((s["leave"] - s["arrive"]).total_seconds()) for s in here)))
    found = rows(significant_places(activities, points).select(
        "place_id", "stay_count", "user_count", "total_seconds"))
    assert len(expected) > 1 and sorted(found) == sorted(expected)
    assert rows(significant_places(activities.limit(0), points)) == []
