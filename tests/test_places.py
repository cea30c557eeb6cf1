"""Places, graphs, stays and sketches, checked against brute force on built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from itertools import groupby

import duckdb
import numpy as np
import pytest

from tests.conftest import data_root, rows
from trackflow.functions.graph import connected_components
from trackflow.operators import approx as AP
from trackflow.operators import places as PL
from trackflow.sources.tables import ACTIVITIES_SCHEMA, POINTS_SCHEMA


def ts(minutes: float) -> dt.datetime:
    return dt.datetime(2009, 5, 1, 8) + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def crowd(spark):
    """Four users; a, b and c meet in one cell and hour, d is alone, e meets d."""
    acts = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "a")]
    pts = [
        (1, 39.9101, 116.3971, 0), (1, 39.9102, 116.3972, 5),
        (2, 39.9102, 116.3973, 10), (3, 39.9104, 116.3970, 30),
        (4, 10.0, 10.0, 0), (5, 10.0001, 10.0002, 20),
        (6, 39.9101, 116.3971, 24 * 60),  # same cell, next day: another slot
        (6, 39.9500, 116.3971, 24 * 60 + 1),
    ]
    a = spark.createDataFrame([(i, u, None, ts(0), ts(60)) for i, u in acts], ACTIVITIES_SCHEMA)
    p = spark.createDataFrame(
        [(k + 1, aid, la, lo, 0, 0.0, ts(m)) for k, (aid, la, lo, m) in enumerate(pts)],
        POINTS_SCHEMA)
    return a, p


def test_colocation_and_components(crowd):
    a, p = crowd
    assert sorted(rows(PL.user_colocation(a, p))) == [("a", "b", 1), ("a", "c", 1), ("b", "c", 1),
                                                      ("d", "e", 1)]
    assert sorted(rows(PL.colocation_components(a, p))) == [
        ("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")]


def test_connected_components_on_a_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(40)]
    edges = spark.createDataFrame([(nodes[i + 1], nodes[i]) for i in range(39)]
                                  + [("x", "y")], "src string, dst string")
    got = dict(rows(connected_components(edges)))
    assert all(got[n] == "n000" for n in nodes) and got["x"] == got["y"] == "x"


def _dense_page_rank(edges, damping=0.85):
    names = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        dangling = r[out == 0].sum()
        r = (1 - damping) / n + damping * (m @ flow + dangling / n)
    return dict(zip(names, r))


def test_page_rank_matches_dense_solution(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "c", 3),
             ("c", "e", 1), ("e", "f", 1)]  # f has no out-link
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = dict(rows(PL.page_rank(df)))
    expected = _dense_page_rank(edges)
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_place_transition_rank_sums_to_one(spark, crowd):
    _, p = crowd
    got = rows(PL.place_transition_rank(p))
    assert sum(r for *_, r in got) == pytest.approx(1.0)
    assert len(got) == 2  # the only move between different cells is in activity 6


def _brute_stays(points, dist, min_seconds):
    r = 6371008.8

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = (math.sin(math.radians(c - a) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
        return 2 * r * math.asin(math.sqrt(min(h, 1.0)))

    out = []
    for aid, grp in groupby(sorted(points, key=lambda x: (x[1], x[0])), key=lambda x: x[1]):
        g = list(grp)
        i = 0
        while i < len(g):
            j = i
            while j + 1 < len(g) and hav(g[i][2], g[i][3], g[j + 1][2], g[j + 1][3]) <= dist:
                j += 1
            if (g[j][4] - g[i][4]).total_seconds() >= min_seconds:
                out.append((aid, g[i][0], g[j][0], j - i + 1))
                i = j + 1
            else:
                i += 1
    return sorted(out)


def test_stay_points_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pts, pid = [], 1
    for aid in range(1, 6):
        lat, lon, t = 39.9, 116.4, 0.0
        for _ in range(120):
            # mostly lingering with occasional jumps, so stays start and end
            jump = rng.random() < 0.08
            lat += rng.normal(0, 0.01 if jump else 0.0003)
            lon += rng.normal(0, 0.01 if jump else 0.0003)
            t += float(rng.integers(0, 90))
            pts.append((pid, aid, round(lat, 6), round(lon, 6), ts(t / 60)))
            pid += 1
    p = spark.createDataFrame([(i, a, la, lo, 0, 0.0, t) for i, a, la, lo, t in pts],
                              POINTS_SCHEMA)
    a = spark.createDataFrame([(i, "u", None, ts(0), ts(1)) for i in range(1, 6)],
                              ACTIVITIES_SCHEMA)
    got = sorted((r["activity_id"], r["first_point_id"], r["last_point_id"], r["point_count"])
                 for r in PL.stay_points(a, p, 200, 600).collect())
    expected = _brute_stays(pts, 200, 600)
    assert got == expected and len(expected) > 3


def test_sketches_within_bounds(spark):
    from trackflow.sources.tables import read_store
    d = os.path.join(data_root(), "sf0.01")
    s = read_store(spark, d)
    con = duckdb.connect()
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(f"""
        SELECT CAST(round_even(p.lat*1000,0) AS BIGINT), CAST(round_even(p.lon*1000,0) AS BIGINT),
               count(DISTINCT a.user_id)
        FROM '{d}/geo_points.parquet' p LEFT JOIN '{d}/geo_activities.parquet' a
          ON a.id = p.activity_id GROUP BY 1, 2""").fetchall())
    got = {(r[0], r[1]): r[3] for r in AP.approx_distinct_users_per_cell(s.activities, s.points).collect()}
    assert set(got) == set(exact)
    off = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(off) <= 0.2 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)
    top = rows(AP.approx_top_cells(s.points, 10))
    assert len(top) == 10 and top == sorted(top, key=lambda r: (-r[2], r[0], r[1]))


def test_speed_quantiles_rank_error(spark):
    from trackflow.sources.tables import read_store
    d = os.path.join(data_root(), "sf0.01")
    s = read_store(spark, d)
    got = {r["mode"]: r for r in AP.speed_quantiles_by_mode(s.activities, s.points).collect()}
    speeds = duckdb.connect().execute(f"""
        WITH o AS (SELECT p.*, lower(a.transportation_mode) AS mode,
                          row_number() OVER (PARTITION BY p.activity_id ORDER BY p.id) AS k
                   FROM '{d}/geo_points.parquet' p JOIN '{d}/geo_activities.parquet' a
                     ON a.id = p.activity_id WHERE a.transportation_mode IS NOT NULL)
        SELECT b.mode, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
                 / date_diff('second', a.date_time, b.date_time)
        FROM o b JOIN o a ON a.activity_id = b.activity_id AND a.k = b.k - 1
        WHERE date_diff('second', a.date_time, b.date_time) > 0""").fetchall()
    by_mode: dict[str, list[float]] = {}
    for m, v in speeds:
        by_mode.setdefault(m, []).append(v)
    assert set(got) == set(by_mode)
    for m, values in by_mode.items():
        arr = np.sort(np.array(values))
        assert got[m]["pair_count"] == len(arr)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = np.searchsorted(arr, got[m][col], side="right") / len(arr)
            assert abs(share - q) <= 0.01 + 1.0 / len(arr)


def test_connected_components_match_recursive_sql(spark):
    rng = np.random.default_rng(3)
    nodes = [f"u{i:02d}" for i in range(30)]
    edges = sorted({tuple(sorted(rng.choice(nodes, 2, replace=False))) for _ in range(25)})
    got = sorted(rows(connected_components(
        spark.createDataFrame(edges, "src string, dst string"))))
    con = duckdb.connect()
    con.execute("CREATE TABLE pairs AS SELECT * FROM (VALUES " +
                ", ".join(f"('{a}', '{b}')" for a, b in edges) + ") t(user_a, user_b)")
    sql = PL.COLOCATION_COMPONENTS_SQL.split("edges AS", 1)[1]
    expected = sorted(con.execute("WITH RECURSIVE edges AS" + sql).fetchall())
    assert got == expected


def test_stay_points_match_recursive_sql(spark):
    rng = np.random.default_rng(11)
    pts, pid = [], 1
    for aid in range(1, 5):
        lat, lon, t = 39.9, 116.4, 0.0
        for step in range(150):
            # made-up tracks: half-hour pauses between drives, so default stays exist
            moving = (step // 40) % 2 == 1
            lat += rng.normal(0, 0.004 if moving else 0.0002)
            lon += rng.normal(0, 0.004 if moving else 0.0002)
            t += float(rng.integers(20, 70))
            pts.append((pid, aid, round(float(lat), 6), round(float(lon), 6), ts(t / 60)))
            pid += 1
    p = spark.createDataFrame([(i, a, la, lo, 0, 0.0, t) for i, a, la, lo, t in pts],
                              POINTS_SCHEMA)
    a = spark.createDataFrame([(i, f"u{i}", None, ts(0), ts(1)) for i in range(1, 5)],
                              ACTIVITIES_SCHEMA)
    got = rows(PL.stay_points(a, p))
    con = duckdb.connect()
    con.register("geo_points", p.toPandas())
    con.register("geo_activities", a.toPandas())
    expected = con.execute(PL.STAY_POINTS_SQL).fetchall()

    def norm(found):
        return sorted((r[0], r[1], r[2], r[3], r[4], round(r[5], 9), round(r[6], 9), r[7], r[8])
                      for r in found)

    assert norm(got) == norm(expected) and len(expected) >= 4


def test_speed_profile_by_hour_rank_error(spark):
    from trackflow.sources.tables import read_store
    d = os.path.join(data_root(), "sf0.01")
    s = read_store(spark, d)
    got = {(r["mode"], r["hour"]): r for r in AP.speed_profile_by_hour(s.activities, s.points).collect()}
    speeds = duckdb.connect().execute(f"""
        WITH o AS (SELECT p.*, lower(a.transportation_mode) AS mode,
                          row_number() OVER (PARTITION BY p.activity_id ORDER BY p.id) AS k
                   FROM '{d}/geo_points.parquet' p JOIN '{d}/geo_activities.parquet' a
                     ON a.id = p.activity_id WHERE a.transportation_mode IS NOT NULL)
        SELECT b.mode, hour(b.date_time),
               2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
                 / date_diff('second', a.date_time, b.date_time)
        FROM o b JOIN o a ON a.activity_id = b.activity_id AND a.k = b.k - 1
        WHERE date_diff('second', a.date_time, b.date_time) > 0""").fetchall()
    groups: dict = {}
    for m, h, v in speeds:
        groups.setdefault((m, h), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        arr = np.sort(np.array(values))
        assert got[key]["pair_count"] == len(arr)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            share = np.searchsorted(arr, got[key][col], side="right") / len(arr)
            assert abs(share - q) <= 0.01 + 1.0 / len(arr)
