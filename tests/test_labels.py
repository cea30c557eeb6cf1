"""Label matching, coverage, audit and interval joins on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows
from trackflow.operators import labels as LB
from trackflow.sources.landing import scan_mode_labels
from trackflow.sources.tables import (ACTIVITIES_SCHEMA, FILE_LINES_SCHEMA, LABELED_IDS_SCHEMA,
                                      POINTS_SCHEMA, USERS_SCHEMA)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def store(spark):
    users = [("010", True), ("020", True), ("021", True), ("030", None), ("040", True),
             ("050", False)]
    acts = [
        (1, "010", "Taxi", "2008-12-31 23:00:00", "2009-01-01 01:00:00"),
        (2, "010", None, "2009-03-01 08:00:00", "2009-03-01 08:05:00"),
        (3, "021", "walk", "2009-05-01 08:00:00", "2009-05-01 08:01:00"),
        (4, "030", None, "2009-06-01 08:00:00", "2009-06-01 09:00:00"),
        (5, "050", None, "2009-06-01 08:00:00", "2009-06-01 09:00:00"),
        (6, "010", "car", "2009-07-01 08:00:00", "2009-07-01 09:00:00"),
    ]
    label_files = {
        "010": ["2008/12/31 23:00:00\t2009/01/01 01:00:00\ttaxi",
                "2009/03/01 08:00:00\t2009/03/01 08:05:00\tbus",
                "2009/03/01 08:00:00\t2009/03/01 08:05:00\tcar",
                "2009/07/01 07:00:00\t2009/07/01 10:00:00\tcar"],   # contains activity 6
        "021": ["2009/05/01 08:00:00\t2009/05/01 08:01:01\twalk"],  # one second longer
        "030": ["2009/06/01 08:00:00\t2009/06/01 09:00:00\tbus"],   # has_labels is NULL
        "040": [],                                                  # header only
        "050": ["2009/06/01 08:00:00\t2009/06/01 09:00:00\tbus"],   # not flagged
    }
    lines = []
    for user, body in label_files.items():
        path = f"Data/{user}/labels.txt"
        for k, text in enumerate(["Start\tEnd\tMode"] + body, start=1):
            lines.append((path, user, k, text, ts("2012-01-01 00:00:00")))
    listed = ["010", "021", "030", "040", "050"]  # 020 is flagged but neither listed nor filed
    u = spark.createDataFrame(users, USERS_SCHEMA)
    a = spark.createDataFrame([(i, us, m, ts(s), ts(e)) for i, us, m, s, e in acts],
                              ACTIVITIES_SCHEMA)
    ll = spark.createDataFrame(lines, FILE_LINES_SCHEMA)
    ids = spark.createDataFrame([(x,) for x in listed], LABELED_IDS_SCHEMA)
    return u, a, ll, ids, scan_mode_labels(ll, ids)


def test_exact_match_first_line_wins(store):
    u, a, ll, ids, labels = store
    assert sorted(rows(LB.match_labels(u, a, labels, ll, ids))) == [
        (1, "010", "taxi"), (2, "010", "bus")]


def test_coverage_audit_and_mismatches(store):
    u, a, ll, ids, labels = store
    assert sorted(rows(LB.label_coverage(u, a, labels, ll, ids))) == [
        ("020", "no_label_file"), ("021", "no_match"), ("040", "no_match")]
    # 010 has three activities, 021 one; only exact case-sensitive equality is correct
    assert rows(LB.verify_modes(u, a, labels, ll, ids)) == [(0, 4)]
    assert sorted(rows(LB.mode_mismatches(u, a, labels, ll, ids))) == [
        ("010", 1, "Taxi", "taxi"), ("010", 2, None, "bus")]


def test_relabelling_is_idempotent(store):
    u, a, ll, ids, labels = store
    once = LB.apply_labels(u, a, labels, ll, ids)
    twice = LB.apply_labels(u, once, labels, ll, ids)
    assert sorted(rows(once)) == sorted(rows(twice))
    modes = {r["id"]: r["transportation_mode"] for r in once.collect()}
    assert modes == {1: "taxi", 2: "bus", 3: "walk", 4: None, 5: None, 6: "car"}


def test_interval_joins(spark, store):
    u, a, ll, ids, labels = store
    overlaps = sorted(rows(LB.activity_label_overlaps(a, labels)))
    assert (6, "010", 5, "car", 3600) in overlaps
    assert (3, "021", 2, "walk", 60) in overlaps
    assert (5, "050", 2, "bus", 3600) in overlaps
    pts = spark.createDataFrame(
        [(1, 6, 0.0, 0.0, 0, 0.0, ts("2009-07-01 07:00:00")),
         (2, 6, 0.0, 0.0, 0, 0.0, ts("2009-07-01 10:00:00")),
         (3, 6, 0.0, 0.0, 0, 0.0, ts("2009-07-01 10:00:01")),
         (4, 2, 0.0, 0.0, 0, 0.0, ts("2009-03-01 08:01:00"))], POINTS_SCHEMA)
    assert sorted(rows(LB.label_points_by_interval(a, pts, labels))) == [
        (1, 6, "car", 5), (2, 6, "car", 5), (4, 2, "bus", 3)]
