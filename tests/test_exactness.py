"""Results that must not depend on size, path length, time zone or shared ids."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_plans import landing_of
from trackflow.functions.graph import connected_components
from trackflow.functions.numeric import ratio_half_up
from trackflow.operators import ingest, places
from trackflow.plans import load
from trackflow.plans.versions import newest_version, read_version


def test_components_of_a_chain_longer_than_a_thousand(spark):
    chain = spark.range(1500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(9000, 8000)], chain.schema)))
    assert {tuple(row) for row in found.collect()} == {(i, 0) for i in range(1501)} | {(8000, 8000), (9000, 8000)}


def test_ratio_is_exact_for_large_sums(spark):
    values = [3, 125, 10 ** 11 + 7, 6 * 10 ** 13 + 11, -(4 * 10 ** 14 + 1), 2 ** 62]
    table = spark.createDataFrame([(v,) for v in values], "v bigint")
    found = [row[0] for row in table.select(ratio_half_up(F.col("v"), 10000, 2)).collect()]
    assert found == [float((Decimal(v) / 10000).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v in values]


def test_point_ids_when_two_users_share_an_activity_id(spark):
    points = spark.createDataFrame([("1", 123, 1), ("1", 123, 2), ("12", 123, 1), ("12", 123, 2)],
                                   "user_id string, activity_id bigint, seq int")
    found = sorted(tuple(row) for row in
                   ingest.assign_point_ids(points).select("user_id", "seq", "id").collect())
    assert found == [("1", 1, 1), ("1", 2, 2), ("12", 1, 3), ("12", 2, 4)]


def test_colocation_ignores_clock_changes_of_the_session_zone(spark):
    activities = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, user_id string")
    # one of these hours does not exist in New York
    times = [(1, datetime(2009, 3, 8, 2, 10)), (2, datetime(2009, 3, 8, 3, 10)), (3, datetime(2009, 3, 8, 2, 50))]
    points = spark.createDataFrame([(a, 40.0, 116.0, t) for a, t in times],
                                   "activity_id bigint, lat double, lon double, date_time timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [tuple(row) for row in places.user_colocation(activities, points).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [("a", "c", 1)]


def test_failed_check_leaves_the_earlier_tables(spark, tmp_path):
    target = str(tmp_path / "store")
    fix = "39.9,116.3,0,10,39000.5,2008-01-01,10:00:00"
    load.load_dataset(spark, landing_of(spark, {"Data/1/Trajectory/20080101100000.plt": [fix]}, ["1"]), target)
    with pytest.raises(load.IntegrityError, match="activities_user_missing: 1"):
        load.load_dataset(
            spark, landing_of(spark, {"Data/2/Trajectory/20080101100000.plt": [fix]}, ["1"]), target)
    assert newest_version(spark, target) == 1
    stored = read_version(spark, target)
    assert [row["user_id"] for row in stored["activities"].collect()] == ["1"]
    assert stored["users"].count() == stored["trackpoints"].count() == 1
