"""Properties: render then parse is the identity; layout of the input changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root, rows
from trackflow.operators import ingest as I
from trackflow.sources.tables import FILE_LINES_SCHEMA, read_landing

EPOCH = dt.datetime(1899, 12, 30)

fixes = st.tuples(
    st.integers(-90_000_000, 90_000_000),       # latitude in millionths
    st.integers(-180_000_000, 180_000_000),     # longitude in millionths
    st.one_of(st.integers(-2000, 30000), st.just(-777)),
    st.integers(0, 9),                           # tenths of a foot
    st.integers(0, 86400 * 3),                   # seconds after the file's start
)
tracks = st.lists(st.tuples(st.sampled_from(["000", "010", "112", "1234"]),
                            st.lists(fixes, min_size=1, max_size=12)),
                  min_size=1, max_size=4)


def render(user: str, k: int, points) -> tuple[list, list]:
    start = dt.datetime(2008, 1, 1) + dt.timedelta(days=37 * k, seconds=k)
    stem = start.strftime("%Y%m%d%H%M%S")
    path = f"Data/{user}/Trajectory/{stem}.plt"
    lines, expected = [f"header {i}" for i in range(6)], []
    for seq, (lat, lon, alt, tenth, offset) in enumerate(points, start=1):
        when = start + dt.timedelta(seconds=offset)
        alt_text = str(alt) if alt == -777 or tenth == 0 else f"{alt}.{tenth}"
        days = (when - EPOCH).total_seconds() / 86400
        lines.append(f"{lat / 1e6:.6f},{lon / 1e6:.6f},0,{alt_text},{days:.10f},"
                     f"{when:%Y-%m-%d},{when:%H:%M:%S}")
        expected.append((int(user + stem), seq, round(lat / 1e6, 6), round(lon / 1e6, 6),
                         int(float(alt_text)), round(float(f"{days:.10f}"), 10), when))
    stamp = dt.datetime(2013, 1, 1)
    return [(path, user, i + 1, text, stamp) for i, text in enumerate(lines)], expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(tracks)
def test_render_then_parse_is_identity(spark, generated):
    all_rows, expected = [], []
    for k, (user, points) in enumerate(generated):
        r, e = render(user, k, points)
        all_rows += r
        expected += e
    plt = spark.createDataFrame(all_rows, FILE_LINES_SCHEMA)
    got = [(a, s, la, lo, al, round(d, 10), t) for a, s, la, lo, al, d, t in
           rows(I.build_trackpoints(plt))]
    assert sorted(got) == sorted(expected)


def test_layout_of_input_changes_nothing(spark):
    lines = read_landing(spark, os.path.join(data_root(), "odd")).plt_lines
    base = sorted(rows(I.build_trackpoints(lines)))
    shuffled = lines.repartition(7).orderBy(F.rand(seed=3))
    assert sorted(rows(I.build_trackpoints(shuffled))) == base
    doubled = lines.unionByName(lines.sample(fraction=0.3, seed=1))  # extra repeated rows
    assert sorted(rows(I.build_trackpoints(doubled))) == base
