"""Groups that stay together, against a search over all sets of people."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from tests.conftest import rows
from trackflow.operators.companions import travelling_companions
from trackflow.sources.tables import read_table

MIDNIGHT = dt.datetime(2009, 3, 7)


def tables(spark, seen):
    """Activities and points for (user, hour, cell); one activity per user."""
    users = sorted({user for user, _, _ in seen}, key=str)
    activities = spark.createDataFrame([(i, user) for i, user in enumerate(users)], "id long, user_id string")
    points = spark.createDataFrame(
        [(users.index(user), cell / 1000, 116.0 if cell else 0.0, MIDNIGHT + dt.timedelta(hours=hour, minutes=7))
         for user, hour, cell in seen] or [],
        "activity_id long, lat double, lon double, date_time timestamp_ntz")
    return activities, points


def by_hand(seen, min_users, min_hours):
    slots = {}
    for user, hour, cell in seen:
        if cell and user is not None:
            slots.setdefault(hour, {}).setdefault(cell, set()).add(user)
    together = {hour: {frozenset(part) for group in cells.values() for size in range(min_users, len(group) + 1)
                       for part in combinations(sorted(group), size)} for hour, cells in slots.items()}
    stays = set()
    for hour, groups in together.items():
        for group in groups:
            if group not in together.get(hour - 1, ()):
                end = hour
                while group in together.get(end, ()):
                    end += 1
                for first in range(hour, end):
                    stays.update((group, first, last) for last in range(first + 1, end + 1))
    whole = {(g, a, b) for g, a, b in stays if b - a >= min_hours
             and (g, a - 1, b) not in stays and (g, a, b + 1) not in stays}
    return {(",".join(sorted(g)), MIDNIGHT + dt.timedelta(hours=a), b - a, len(g)) for g, a, b in whole
            if not any(g < other and (a, b) == (c, d) for other, c, d in stays)}


@pytest.mark.parametrize("seed, min_users, min_hours", [(10, 2, 2), (10, 3, 2), (5, 2, 1)])
def test_groups_equal_brute_force(spark, seed, min_users, min_hours):
    draw = random.Random(seed)
    seen = []
    for user in ["1", "10", "2", "007", "7", "b"]:
        cell = draw.randint(1, 2)
        for hour in range(20, 30):  # across midnight
            if draw.random() < 0.2:
                cell = draw.randint(0, 3)
            seen += [(user, hour, cell)] * draw.choice([0, 1, 1, 1, 1, 2])
            if draw.random() < 0.3:  # a second place in the same hour
                seen.append((user, hour, draw.randint(1, 3)))
    seen += [(None, hour, 1) for hour in range(20, 30)]
    found = rows(travelling_companions(*tables(spark, seen), min_users, min_hours))
    expected = by_hand(seen, min_users, min_hours)
    assert len(expected) > 2 and len(found) == len(set(found)) and set(found) == expected


def test_no_points_give_no_groups(spark):
    assert rows(travelling_companions(*tables(spark, []))) == []


def test_crews_of_the_travel_study(spark, sf001):
    activities, points = (read_table(spark, sf001, name) for name in ("trip_activities", "trip_points"))
    owner = {a["id"]: a["user_id"] for a in activities.collect()}
    seen = {(owner[p["activity_id"]], (p["date_time"] - MIDNIGHT) // dt.timedelta(hours=1),
             (round(p["lat"] * 1000), round(p["lon"] * 1000)))
            for p in points.collect() if p["activity_id"] in owner and (p["lat"] or p["lon"])}
    places = {}
    for user, hour, cell in seen:
        places.setdefault((hour, cell), set()).add(user)
    found = rows(travelling_companions(activities, points))
    assert found
    for members, start, hours, size in found:
        group, first = set(members.split(",")), (start - MIDNIGHT) // dt.timedelta(hours=1)
        stays = [any(group <= users for (at, _), users in places.items() if at == hour)
                 for hour in range(first - 1, first + hours + 1)]
        assert len(group) == size and stays == [False] + [True] * hours + [False]
