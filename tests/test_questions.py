"""The standard questions on hand-built tracks with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows
from trackflow.operators import questions as Q
from trackflow.sources.tables import ACTIVITIES_SCHEMA, POINTS_SCHEMA, USERS_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def golden(spark):
    """Six users and nine small tracks covering ties, sentinels and gaps."""
    users = [("000", False), ("010", True), ("020", True), ("021", True),
             ("112", True), ("181", False)]
    acts = [
        (1, "000", None, "2008-10-23 02:53:04", "2008-10-23 02:58:13"),
        (2, "010", "taxi", "2008-12-31 23:00:00", "2009-01-01 01:00:00"),
        (3, "010", "bus", "2009-03-01 08:00:00", "2009-03-01 08:05:00"),
        (4, "020", None, "2009-04-01 08:00:00", "2009-04-01 08:00:00"),
        (5, "021", None, "2009-05-01 08:00:00", "2009-05-01 08:01:00"),
        (6, "112", "walk", "2008-06-01 10:00:00", "2008-06-01 10:02:00"),
        (7, "112", "Walk", "2008-06-02 10:00:00", "2008-06-02 10:01:00"),
        (8, "112", "walk", "2009-06-01 10:00:00", "2009-06-01 10:01:00"),
        (9, "112", None, "2009-06-02 10:00:00", "2009-06-02 10:01:00"),
    ]
    pts = [
        (1, 39.910, 116.397, 100, "2008-10-23 02:53:04"),
        (1, 39.911, 116.397, 150, "2008-10-23 02:58:03"),
        (1, 39.912, 116.397, -777, "2008-10-23 02:58:08"),
        (1, 39.913, 116.397, 400, "2008-10-23 02:58:13"),
        (2, 39.916, 116.397, 10, "2008-12-31 23:00:00"),
        (2, 39.917, 116.397, 5, "2009-01-01 01:00:00"),
        (3, 40.0, 116.0, 0, "2009-03-01 08:00:00"),
        (3, 40.0, 116.001, 10, "2009-03-01 08:05:00"),
        (4, 40.0, 116.0, 7, "2009-04-01 08:00:00"),
        (5, 40.0, 116.0, 20, "2009-05-01 08:00:00"),
        (5, 40.0, 116.0, 10, "2009-05-01 08:01:00"),
        (6, 0.0, 0.0, 0, "2008-06-01 10:00:00"),
        (6, 1.0, 0.0, 100, "2008-06-01 10:01:00"),
        (6, 2.0, 0.0, 50, "2008-06-01 10:02:00"),
        (7, 10.0, 0.0, 0, "2008-06-02 10:00:00"),
        (7, 11.0, 0.0, -12, "2008-06-02 10:01:00"),
        (8, 20.0, 0.0, 0, "2009-06-01 10:00:00"),
        (8, 21.0, 0.0, 0, "2009-06-01 10:01:00"),
        (9, 30.0, 0.0, 0, "2009-06-02 10:00:00"),
        (9, 31.0, 0.0, 0, "2009-06-02 10:01:00"),
    ]
    u = spark.createDataFrame(users, USERS_SCHEMA)
    a = spark.createDataFrame([(i, us, m, ts(s), ts(e)) for i, us, m, s, e in acts],
                              ACTIVITIES_SCHEMA)
    p = spark.createDataFrame(
        [(k + 1, aid, la, lo, al, 0.0, ts(t)) for k, (aid, la, lo, al, t) in enumerate(pts)],
        POINTS_SCHEMA)
    return u, a, p


def test_counts_and_averages(golden):
    u, a, p = golden
    assert rows(Q.dataset_counts(u, a, p)) == [(6, 9, 20)]
    assert rows(Q.avg_activities_per_user(a)) == [(1.8,)]
    assert rows(Q.top_users_by_activity_count(a)) == [
        ("112", 4), ("010", 2), ("000", 1), ("020", 1), ("021", 1)]


def test_modes(golden):
    _, a, _ = golden
    assert rows(Q.users_by_mode(a)) == [("010",)]
    assert rows(Q.users_by_mode(a, "WALK")) == [("112",)]
    assert rows(Q.mode_counts(a)) == [("walk", 3), ("bus", 1), ("taxi", 1)]
    assert rows(Q.most_used_mode_per_user(a)) == [("010", "bus"), ("112", "walk")]


def test_peak_years(golden):
    _, a, _ = golden
    assert rows(Q.year_most_activities(a)) == [(2009, 5)]
    # the New Year trip counts wholly in 2008
    assert rows(Q.year_most_hours(a)) == [(2008, 2.14)]
    assert rows(Q.compare_peak_years(a)) == [(2009, 2008, False)]


def test_distance_gain_gaps_location(golden):
    _, a, p = golden
    assert rows(Q.total_distance(a, p)) == [(333.59,)]
    assert rows(Q.total_distance(a, p, user_id="999")) == [(0.0,)]
    assert rows(Q.top_users_by_altitude_gain(a, p)) == [
        ("112", 30.48), ("000", 15.24), ("010", 3.05), ("021", 0.0)]
    assert rows(Q.invalid_activities_per_user(a, p)) == [("010", 2)]
    assert rows(Q.users_at_location(a, p)) == [("000",)]
    assert rows(Q.users_at_location(a, p, lat=39.916)) == [("010",)]


def test_empty_tables(spark, golden):
    u, a, p = golden
    u0, a0, p0 = u.limit(0), a.limit(0), p.limit(0)
    assert rows(Q.dataset_counts(u0, a0, p0)) == [(0, 0, 0)]
    assert rows(Q.avg_activities_per_user(a0)) == [(None,)]
    assert rows(Q.compare_peak_years(a0)) == [(None, None, True)]
    assert rows(Q.year_most_hours(a0)) == []
    assert rows(Q.total_distance(a0, p0)) == [(0.0,)]
