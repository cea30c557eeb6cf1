"""Exposure over chains of meetings."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.conftest import rows
from trackflow.operators.contacts import exposure_chain
from trackflow.sources.tables import ACTIVITIES_SCHEMA, POINTS_SCHEMA

START = datetime(2009, 3, 29)


def store(spark, visits):
    """Tables with one activity per user; ``visits`` has user, cell and hour."""
    users = sorted({user for user, _, _ in visits})
    activities = [(i, user, None, START, START) for i, user in enumerate(users)]
    points = [(i, users.index(user), cell / 1000, cell / 1000, 0, 0.0,
               START + timedelta(hours=hour, minutes=i % 60))
              for i, (user, cell, hour) in enumerate(visits)]
    return (spark.createDataFrame(activities, ACTIVITIES_SCHEMA),
            spark.createDataFrame(points, POINTS_SCHEMA))


def expected(visits, source):
    """Hour by hour: whoever meets somebody exposed earlier is exposed."""
    exposed, found = {source}, []
    for hour in sorted({hour for _, _, hour in visits}):
        here = {(user, cell) for user, cell, at in visits if at == hour and cell}
        new = {}
        for user, cell in here:
            givers = [other for other, place in here if place == cell and other in exposed]
            if user not in exposed and givers:
                new[user] = min([*givers, *([new[user]] if user in new else [])])
        found += [(user, START + timedelta(hours=hour), giver) for user, giver in new.items()]
        exposed |= set(new)
    return sorted(found)


def test_exposure_needs_an_earlier_hour(spark):
    visits = [("a", 1, 5), ("b", 1, 5), ("b", 2, 5), ("c", 2, 5), ("c", 3, 6), ("b", 3, 6),
              ("d", 3, 4), ("c", 3, 4), ("a", 0, 1), ("e", 0, 1)]
    found = rows(exposure_chain(*store(spark, visits)))
    assert sorted(found) == [("b", START + timedelta(hours=5), "a"),
                             ("c", START + timedelta(hours=6), "b")]


def test_exposure_matches_a_walk_through_the_hours(spark):
    draw = random.Random(4)
    visits = [(f"u{draw.randrange(30)}", draw.randrange(9), draw.randrange(40)) for _ in range(260)]
    assert sorted(rows(exposure_chain(*store(spark, visits), source="u7"))) == expected(visits, "u7")


def test_nobody_is_exposed_without_points(spark):
    activities, points = store(spark, [("a", 0, 1)])
    assert rows(exposure_chain(activities, points)) == []
    assert exposure_chain(activities, points).dtypes == [
        ("user_id", "string"), ("exposed_at", "timestamp_ntz"), ("exposed_by", "string")]
