"""Streams: final results equal the batch answers, across batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, duck, normalise, rows
from trackflow.operators import ingest as I
from trackflow.sources.tables import ACTIVITIES_SCHEMA, POINTS_SCHEMA, read_landing, read_store
from trackflow.streaming import jobs as SJ


def fresh() -> str:
    return tempfile.mkdtemp(prefix="trackflow-stream-")


def land(df, folder: str, name: str) -> None:
    """Drop one Parquet file of rows into a landing folder (written elsewhere, then moved in)."""
    staging = fresh()
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")][0]
    os.replace(os.path.join(staging, "out", part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_activity_counts_over_restarts_and_replays(spark, odd_dir):
    acts = read_store(spark, odd_dir).activities
    landing, work = fresh(), fresh()
    chunks = acts.randomSplit([1.0, 1.0, 1.0], seed=3)
    for k, chunk in enumerate(chunks):
        land(chunk, landing, f"part{k}")
        # a new query over the same checkpoint each time: a restart
        stream = spark.readStream.schema(ACTIVITIES_SCHEMA).parquet(landing)
        got = SJ.stream_user_activity_counts(spark, stream, f"{work}/sink", f"{work}/ckpt")
    expected = rows(acts.groupBy("user_id").count())
    assert normalise(rows(got)) == normalise(expected)
    # replaying a committed batch rewrites its folder instead of adding to it
    kept = spark.read.parquet(f"{work}/sink/batch_id=0").drop("batch_id").collect()
    SJ.write_batch(spark.createDataFrame(kept, SJ.COUNTS_SCHEMA), f"{work}/sink", 0)
    again = SJ.latest_per_key(SJ.read_sink(spark, f"{work}/sink", SJ.COUNTS_SCHEMA), ["user_id"])
    assert normalise(rows(again)) == normalise(expected)


def test_hourly_points_count_late_rows(spark, odd_dir):
    pts = read_store(spark, odd_dir).points
    landing, work = fresh(), fresh()
    # newest hours land first, the oldest last: every row is late after the first file
    ordered = pts.withColumn("k", F.when(F.year("date_time") >= 2010, 0)
                             .when(F.year("date_time") >= 2008, 1).otherwise(2))
    for k in range(3):
        land(ordered.filter(F.col("k") == k).drop("k"), landing, f"part{k}")
        stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        got = SJ.stream_hourly_points(spark, stream, f"{work}/sink", f"{work}/ckpt")
    expected = duck(odd_dir).execute(SJ.STREAM_HOURLY_POINTS_SQL).fetchall()
    assert normalise(rows(got)) == normalise(expected)


def test_sessions_do_not_depend_on_arrival_order(spark, odd_dir):
    store = read_store(spark, odd_dir)
    landing, work = fresh(), fresh()
    parts = store.points.randomSplit([1.0] * 4, seed=11)
    for k, part in enumerate(parts):
        land(part, landing, f"part{k}")
    stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    got = SJ.stream_user_sessions(spark, stream, store.activities, f"{work}/sink", f"{work}/ckpt")
    expected = duck(odd_dir).execute(SJ.STREAM_USER_SESSIONS_SQL).fetchall()
    assert normalise(rows(got)) == normalise(expected)


def test_merge_sessions_on_built_pieces(spark):
    t0 = dt.datetime(2009, 1, 1)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    pieces = [("u", at(0), at(0), 1), ("u", at(299), at(299), 1), ("u", at(598), at(598), 1),
              ("u", at(897), at(897), 2), ("u", at(1197), at(1300), 3),  # 300 s after 897
              ("u", at(100), at(100), 1),  # a late piece inside the first session
              ("v", at(0), at(0), 1), ("v", at(0), at(0), 1)]
    df = spark.createDataFrame(pieces, SJ.SESSION_SCHEMA)
    got = sorted(rows(SJ.merge_sessions(df)))
    assert got == [("u", at(0), at(897), 6), ("u", at(1197), at(1300), 3), ("v", at(0), at(0), 2)]


def _land_files(spark, lines, landing):
    """Land track files in modified order, two files per landed Parquet file, one repeated."""
    paths = [r["path"] for r in lines.select("path", "modified").distinct()
             .orderBy("modified", "path").collect()]
    groups = [paths[i:i + 2] for i in range(0, len(paths), 2)]
    groups.append(groups[0])  # a repeated delivery arrives later
    for k, group in enumerate(groups):
        land(lines.filter(F.col("path").isin(group)), landing, f"batch{k:03d}")
    return len(groups)


def test_track_ingest_and_gap_alerts_survive_restarts(spark, odd_dir):
    lines = read_landing(spark, odd_dir).plt_lines
    landing, work_p, work_a = fresh(), fresh(), fresh()
    n = _land_files(spark, lines, landing)
    assert n > 3
    for _ in range(2):  # the second run restarts from the saved progress and adds nothing
        points = SJ.stream_ingest_tracks(
            spark, SJ.file_lines_stream(spark, landing, max_files_per_trigger=3),
            f"{work_p}/sink", f"{work_p}/ckpt")
        alerts = SJ.stream_gap_alerts(
            spark, SJ.file_lines_stream(spark, landing, max_files_per_trigger=5),
            f"{work_a}/sink", f"{work_a}/ckpt")
    assert sorted(rows(points)) == sorted(rows(I.build_trackpoints(lines)))
    expected = duck(odd_dir).execute(SJ.STREAM_GAP_ALERTS_SQL).fetchall()
    assert normalise(rows(alerts)) == normalise(expected) and len(expected) > 0


def test_running_stream_picks_up_new_files(spark, odd_dir):
    acts = read_store(spark, odd_dir).activities
    landing, work = fresh(), fresh()
    first, second = acts.randomSplit([1.0, 1.0], seed=5)
    land(first, landing, "part0")
    stream = spark.readStream.schema(ACTIVITIES_SCHEMA).parquet(landing)
    SJ.stream_user_activity_counts(spark, stream, f"{work}/sink", f"{work}/ckpt",
                                   trigger={"processingTime": "1 second"})
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        land(second, landing, "part1")
        query.processAllAvailable()
    finally:
        query.stop()
    got = SJ.user_activity_counts_result(spark, f"{work}/sink")
    assert normalise(rows(got)) == normalise(rows(acts.groupBy("user_id").count()))
