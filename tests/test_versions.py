"""Loads, merges and erasures that stop at any write leave one whole version of the store."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import rows
from trackflow.plans import erase, load
from trackflow.plans import versions as VS
from trackflow.sources.tables import Landing, Store, read_landing, read_store

STORED = ("users", "activities", "trackpoints")


class Stopped(Exception):
    """Stands for a job that is killed."""


def contents(spark, folder, version=None):
    return {name: sorted(rows(table), key=repr)
            for name, table in VS.read_version(spark, folder, version).items()}


def stored(spark, folder):
    tables = VS.read_version(spark, folder)
    return Store(*(tables[name] for name in STORED))


def stop_at_each_write(monkeypatch, spark, folder, job):
    """Stop ``job`` before its first write, then before its second, and so on, until it ends.

    After every stop the store must be as it was.
    """
    before, whole, stops = contents(spark, folder), VS.NewVersion.write, 0
    publish = VS.NewVersion.publish
    while True:
        left = [stops]

        def step(action):
            def act(self, *args):
                if not left[0]:
                    raise Stopped
                left[0] -= 1
                return action(self, *args)
            return act

        with monkeypatch.context() as patch:
            patch.setattr(VS.NewVersion, "write", step(whole))
            patch.setattr(VS.NewVersion, "publish", step(publish))
            try:
                job()
                return stops
            except Stopped:
                stops += 1
        assert contents(spark, folder) == before


def test_a_merge_into_its_own_store_survives_stops_and_can_be_taken_back(spark, odd, monkeypatch):
    source, landing = read_store(spark, odd), read_landing(spark, odd)
    folder = tempfile.mkdtemp(prefix="trackflow-store-")
    first = VS.NewVersion(spark, folder)
    for name, table in zip(STORED, (source.users, source.activities, source.points)):
        first.write(name, table)
    assert first.publish() == 1
    original = contents(spark, folder)

    stops = stop_at_each_write(monkeypatch, spark, folder, lambda: load.incremental_load(
        spark, stored(spark, folder), landing, folder))
    assert stops == 5 and VS.newest_version(spark, folder) == 2
    merged = contents(spark, folder)
    clean = tempfile.mkdtemp(prefix="trackflow-store-")
    load.incremental_load(spark, source, landing, clean)
    assert merged == contents(spark, clean)

    with pytest.raises(VS.UnknownVersionError):
        VS.restore_version(spark, folder, 7)
    assert VS.restore_version(spark, folder, 1) == 3
    assert contents(spark, folder) == original and contents(spark, folder, 2) == merged
    counts = {(r["version"], r["table_name"]): r["row_count"] for r in VS.versions(spark, folder).collect()}
    assert counts[3, "trackpoints"] == counts[1, "trackpoints"] == source.points.count()


def test_an_erasure_from_its_own_store_survives_stops(spark, odd, monkeypatch):
    source, files = read_store(spark, odd), read_landing(spark, odd)
    folder = tempfile.mkdtemp(prefix="trackflow-store-")
    erase.erase_user(spark, files, source, "nobody", folder)  # writes all tables

    def tables():
        now = VS.read_version(spark, folder)
        return (Landing(*(now[n] for n in ("user_dirs", "labeled_ids", "plt_lines", "label_lines"))),
                Store(*(now[n] for n in ("geo_users", "geo_activities", "geo_points"))))

    stop_at_each_write(monkeypatch, spark, folder, lambda: erase.erase_user(spark, *tables(), "068", folder))
    land, store = tables()
    assert store.activities.filter("user_id = '068'").count() == 0 == land.plt_lines.filter(
        "user_dir = '068'").count()
    kept = source.points.join(source.activities.filter("user_id = '068'").select("id").withColumnRenamed(
        "id", "activity_id"), "activity_id", "left_anti")
    assert 0 < store.points.count() == kept.count() < source.points.count()
