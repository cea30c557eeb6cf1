"""Cleaning, thinning, reconciling and reporting on small hand-made tracks and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import rows
from trackflow import jobs
from trackflow.operators import cleaning as CL
from trackflow.operators import profiles as P
from trackflow.plans import load as LD
from trackflow.plans.versions import read_version
from trackflow.sources.tables import (ACTIVITIES_SCHEMA, POINTS_SCHEMA, Store, read_landing,
                                      read_store)

NOON = dt.datetime(2009, 3, 1, 12)


def track(spark, fixes, activity_id=1):
    """Points from (lat, lon, seconds after noon), numbered from 1."""
    return spark.createDataFrame(
        [(i, activity_id, float(lat), float(lon), -777, 0.0, NOON + dt.timedelta(seconds=s))
         for i, (lat, lon, s) in enumerate(fixes, 1)], POINTS_SCHEMA)


def test_each_reason_to_drop_a_point(spark):
    points = track(spark, [(0, 0, 0), (91, 5, 1), (float("nan"), 5, 2), (40, 116, 10), (40, 116, 10),
                           (41, 116, 20), (40.001, 116, 30), (40.002, 116, 25)])
    got = {r["id"]: r["drop_reason"] for r in CL.judge_points(points).collect()}
    assert got == {1: "zero_fix", 2: "out_of_range", 3: "out_of_range", 4: None, 5: "not_later",
                   6: "too_fast", 7: None, 8: "not_later"}


def test_cleaning_again_drops_nothing_and_times_follow_kept_points(spark, sf001):
    store, target = read_store(spark, sf001), tempfile.mkdtemp(prefix="trackflow-clean-")
    kept = LD.clean_tracks(spark, store, target)
    dropped = spark.read.parquet(f"{target}/dropped_points")
    assert kept.count() + dropped.count() == store.points.count() and dropped.count() > 0
    assert CL.judge_points(kept).filter("drop_reason is not null").count() == 0
    activities = spark.read.parquet(f"{target}/activities")
    assert activities.count() == store.activities.count()
    spans = activities.select(F.col("id").alias("activity_id"), "start_date_time", "end_date_time")
    late = kept.join(spans, "activity_id")
    assert late.filter("date_time < start_date_time or date_time > end_date_time").count() == 0


def test_simplified_track_keeps_corners_only(spark):
    corner = [(0, 0, 0), (0, 0.001, 1), (0, 0.002, 2), (0.001, 0.002, 3), (0.002, 0.002, 4)]
    assert sorted(r["id"] for r in CL.simplify_tracks(track(spark, corner)).collect()) == [1, 3, 5]
    loop = [(0, 0, 0), (0, 0.00001, 1), (0, 0, 2)]
    assert sorted(r["id"] for r in CL.simplify_tracks(track(spark, loop)).collect()) == [1, 3]
    assert CL.simplify_tracks(track(spark, loop[:1])).count() == 1


def test_mode_transitions_pass_over_unlabelled_activities(spark):
    def at(minutes):
        return NOON + dt.timedelta(minutes=minutes)
    legs = spark.createDataFrame([(1, "u", "Bus", at(0), at(10)), (2, "u", None, at(10), at(20)),
                                  (3, "u", "walk", at(30), at(40)), (4, "u", "bus", at(39), at(50)),
                                  (5, "v", "bus", at(0), at(1))], ACTIVITIES_SCHEMA)
    assert sorted(rows(P.mode_transitions(legs))) == [("u", "bus", "walk", 1, 1200.0),
                                                      ("u", "walk", "bus", 1, -60.0)]


def test_all_answers_in_one_table(spark, sf001):
    answers = jobs.answer_questions(spark, sf001)
    assert answers.columns == ["question", "subject", "value", "mode"]
    modes = {(r["subject"], r["value"]) for r in answers.filter("question = 'mode_counts'").collect()}
    assert modes == {(m, float(n)) for m, n in rows(jobs.mode_counts(spark, sf001))}
    assert answers.filter("question = 'dataset_counts'").count() == 3


def test_merging_a_delivery_again_changes_nothing(spark, odd):
    landing, folder = read_landing(spark, odd), tempfile.mkdtemp(prefix="trackflow-merge-")
    LD.incremental_load(spark, read_store(spark, odd), landing, os.path.join(folder, "one"))

    def tables(name):
        stored = read_version(spark, os.path.join(folder, name))
        return [stored[table] for table in ("users", "activities", "trackpoints")]
    LD.incremental_load(spark, Store(*tables("one")), landing, os.path.join(folder, "two"))
    for one, two in zip(tables("one"), tables("two")):
        assert sorted(rows(one), key=repr) == sorted(rows(two), key=repr)
