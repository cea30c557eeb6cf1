"""Plans that write tables: full load, merge, relabelling, catalog tables and JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, duck, normalise, rows
from trackflow.operators.labels import LABEL_STORE_ACTIVITIES_SQL
from trackflow.plans import load as LD
from trackflow.plans.versions import read_version
from trackflow.sources.tables import (FILE_LINES_SCHEMA, LABELED_IDS_SCHEMA, USER_DIRS_SCHEMA,
                                      Landing, read_landing, read_store)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="trackflow-test-")


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def table_rows(spark, store_dir, name):
    return sorted(rows(read_version(spark, store_dir)[name]), key=repr)


def test_load_dataset_matches_sql_and_is_repeatable(spark, odd_dir):
    landing = read_landing(spark, odd_dir)
    target = fresh_dir()
    got = rows(LD.load_dataset(spark, landing, target))
    expected = duck(odd_dir).execute(LD.LOAD_DATASET_SQL).fetchall()
    assert normalise(got) == normalise(expected)
    first = {t: table_rows(spark, target, t) for t in ("users", "activities", "trackpoints")}
    LD.load_dataset(spark, landing, target)
    second = {t: table_rows(spark, target, t) for t in ("users", "activities", "trackpoints")}
    assert first == second
    ids = sorted(r[0] for r in first["trackpoints"])
    assert ids == list(range(1, len(ids) + 1))
    checks = dict(table_rows(spark, target, "integrity"))
    assert set(checks.values()) == {0} and len(checks) == 7


def landing_of(spark, files, dirs, listed=(), labels=()):
    """A tiny landing tree; ``files`` maps path to data lines (six header lines are added)."""
    stamp = dt.datetime(2012, 1, 1)
    lines = []
    for path, data in files.items():
        user = path.split("/")[1]
        body = ["h"] * 6 + list(data)
        lines += [(path, user, i + 1, text, stamp) for i, text in enumerate(body)]
    label_rows = [(p, p.split("/")[1], i, t, stamp) for p, i, t in labels]
    return Landing(
        user_dirs=spark.createDataFrame([(d,) for d in dirs], USER_DIRS_SCHEMA),
        labeled_ids=spark.createDataFrame([(x,) for x in listed], LABELED_IDS_SCHEMA),
        plt_lines=spark.createDataFrame(lines, FILE_LINES_SCHEMA),
        label_lines=spark.createDataFrame(label_rows, FILE_LINES_SCHEMA))


def test_duplicate_activity_ids_fail_before_writing(spark):
    fix = "39.9,116.3,0,10,39000.5,2008-01-01,10:00:00"
    landing = landing_of(spark, {"Data/1/Trajectory/23.plt": [fix],
                               "Data/12/Trajectory/3.plt": [fix]}, ["1", "12"])
    target = fresh_dir()
    with pytest.raises(LD.DuplicateActivityError):
        LD.load_dataset(spark, landing, target)
    assert os.listdir(target) == []


def test_load_applies_first_exact_label_of_listed_users(spark):
    a = ["40.0,116.0,0,10,39000.5,2008-01-01,10:00:00", "40.0,116.0,0,10,39000.5,2008-01-01,10:30:00"]
    landing = landing_of(
        spark, {"Data/010/Trajectory/20080101100000.plt": a,
                "Data/020/Trajectory/20080101100000.plt": a},
        ["010", "020", "030"], listed=["010", "020 "],
        labels=[("Data/010/labels.txt", 1, "Start\tEnd\tMode"),
                ("Data/010/labels.txt", 2, "2008/01/01 10:00:00\t2008/01/01 10:30:00\tTaxi\r"),
                ("Data/010/labels.txt", 3, "2008/01/01 10:00:00\t2008/01/01 10:30:00\tbus"),
                ("Data/020/labels.txt", 1, "Start\tEnd\tMode"),
                ("Data/020/labels.txt", 2, "2008/01/01 10:00:00\t2008/01/01 10:30:00\twalk")])
    target = fresh_dir()
    got = {r["user_id"]: r["transportation_mode"] for r in LD.load_dataset(spark, landing, target).collect()}
    # '020 ' is not '020', so user 020 is not labelled
    assert got == {"010": "Taxi", "020": None}
    users = dict(table_rows(spark, target, "users"))
    assert users == {"010": True, "020": False, "030": False}
    coverage = table_rows(spark, target, "label_coverage")
    assert coverage == []


def test_incremental_load_replaces_and_numbers_above_store(spark, odd_dir):
    store, landing = read_store(spark, odd_dir), read_landing(spark, odd_dir)
    target = fresh_dir()
    got = rows(LD.incremental_load(spark, store, landing, target))
    expected = duck(odd_dir).execute(LD.INCREMENTAL_LOAD_SQL).fetchall()
    assert normalise(got) == normalise(expected)
    pts = read_version(spark, target)["trackpoints"]
    top = store.points.agg(F.max("id")).collect()[0][0]
    replaced = read_version(spark, target)["activities"].join(
        store.activities.select("id"), "id", "left_semi").count()
    assert replaced > 0
    new_ids = sorted(r[0] for r in pts.filter(F.col("id") > top).select("id").collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    assert pts.select("id").distinct().count() == pts.count()
    before = {t: table_rows(spark, target, t) for t in ("users", "activities", "trackpoints")}
    LD.incremental_load(spark, store, landing, target)
    after = {t: table_rows(spark, target, t) for t in ("users", "activities", "trackpoints")}
    assert before == after


def test_label_store_activities_writes_new_table(spark, odd_dir):
    store, landing = read_store(spark, odd_dir), read_landing(spark, odd_dir)
    target = fresh_dir()
    got = LD.label_store_activities(spark, store, landing, target)
    expected = duck(odd_dir).execute(LABEL_STORE_ACTIVITIES_SQL).fetchall()
    assert normalise(rows(got)) == normalise(expected)
    from trackflow.sources.tables import Store
    again = LD.label_store_activities(spark, Store(store.users, got, store.points), landing,
                                      fresh_dir())
    assert normalise(rows(again)) == normalise(expected)
