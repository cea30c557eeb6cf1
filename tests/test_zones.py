"""Zone visits: any arrival order, batch size and restart gives the visits of the finished tracks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, normalise, rows
from tests.test_streaming import fresh, land
from trackflow import jobs
from trackflow.sources.tables import POINTS_SCHEMA, read_store
from trackflow.streaming import zones as SZ


def by_hand(points, owner):
    """Visits of points (id, activity, inside), by walking each track."""
    visits = []
    for activity in sorted({p[1] for p in points}):
        run = []
        for point in sorted(p for p in points if p[1] == activity) + [(None, activity, False)]:
            if point[2]:
                run.append(point[0])
            elif run:
                visits.append((activity, owner[activity], run[0], run[-1], len(run)))
                run = []
    return sorted(v for v in visits if v[1])


@pytest.mark.parametrize("merge_every", [1, 3, 100])
def test_visits_do_not_depend_on_arrival(spark, merge_every):
    # ids with holes; activity 3 is not stored
    inside = {1: "1101100010111", 2: "0000", 3: "111", 4: "1"}
    points = [(100 * a + at + (5 if at > 6 else 0), a, flag == "1")
              for a, flags in inside.items() for at, flag in enumerate(flags)]
    table = spark.createDataFrame(
        [(i, a, 10.0 if near else 11.0, 20.0, 0, 0.0, i) for i, a, near in points],
        "id bigint, activity_id bigint, lat double, lon double, altitude int, date_days double, s bigint"
    ).withColumn("date_time", F.timestamp_seconds("s").cast("timestamp_ntz")).drop("s")
    activities = spark.createDataFrame([(1, "a"), (2, "a"), (4, "b")], "id bigint, user_id string")
    landing, work = fresh(), fresh()
    for k in range(5):  # every fifth point, so that each file leaves holes that later ones fill
        land(table.filter(F.pmod(F.hash("id"), F.lit(5)) == k), landing, f"part{k}")
        if k in (1, 4):  # two runs over the same progress: a restart
            stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
            found = SZ.stream_zone_visits(spark, stream, activities, f"{work}/sink", f"{work}/ckpt",
                                          10.0, 20.0, 500.0, merge_every)
    got = rows(found.select("activity_id", "user_id", "first_point_id", "last_point_id", "point_count"))
    assert sorted(got) == by_hand(points, {1: "a", 2: "a", 3: None, 4: "b"})
    late = activities.union(spark.createDataFrame([(3, "c")], activities.schema))
    assert SZ.zone_visits_result(spark, late, f"{work}/sink").filter("activity_id = 3").count() == 1


def test_visits_equal_sql_and_a_second_run_adds_nothing(spark, odd):
    work = fresh()
    expected = normalise(duck(odd).execute(SZ.STREAM_ZONE_VISITS_SQL).fetchall())
    for _ in range(2):
        assert normalise(rows(jobs.stream_zone_visits(spark, odd, work_dir=work))) == expected
    assert read_store(spark, odd).points.count() > 0 and expected
