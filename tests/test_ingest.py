"""Track-file and label-file rules on a small hand-built landing tree."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from trackflow.operators import ingest as I
from trackflow.sources import landing as L
from trackflow.sources.tables import FILE_LINES_SCHEMA, LABELED_IDS_SCHEMA, USER_DIRS_SCHEMA

LANDED = dt.datetime(2012, 9, 1)


def fix(t: str, lat: str = "39.9", lon: str = "116.3", alt: str = "10", day: str = "2008-10-23",
        extra: str = "") -> str:
    return f"{lat},{lon},0,{alt},39744.1,{day},{t}{extra}"


def plt_rows(path: str, data: list[str], eol: str = "", header: int = 6,
             landed: dt.datetime = LANDED):
    body = [f"head{i}" for i in range(header)] + data
    user = path.split("/")[1]
    return [(path, user, i + 1, text + eol, landed) for i, text in enumerate(body)]


@pytest.fixture(scope="module")
def tree(spark):
    files = {
        "Data/010/Trajectory/20081023025304.plt": [fix("02:53:04"), "39.9,116.3,0,10,39744.1,2008-10-23",
                                                  fix("02:53:10", extra=",junk"), ""],
        "Data/010/Trajectory/20081023030000.plt": [fix("03:00:00"), fix("03:00:05", day="2008-02-30"),
                                                  fix("03:00:09")],
        "Data/010/Trajectory/20081023040000.plt": [fix("04:00:00", lat="abc"), fix("04:00:07")],
        "Data/020/Trajectory/20081023050000.plt": [fix("05:10:00"), fix("05:00:00"),
                                                  fix("05:00:01", alt="-12.7", day="2008-10-2")],
        "Data/020/Trajectory/20081023060000.PLT": [fix("06:00:00")],
        "Data/020/Trajectory/track.plt": [fix("07:00:00")],
        "Data/020/Trajectory/20081023080000.plt": [],
        "Data/030/Trajectory/20081023090000.plt": [fix(f"09:{m:02d}:{s:02d}")
                                                  for m in range(42) for s in range(0, 60)][:2500],
        "Data/030/Trajectory/20081023100000.plt": [fix("10:00:00")] * 2500 + [""],
        "Data/1/Trajectory/23.plt": [fix("11:00:00")],
        "Data/12/Trajectory/3.plt": [fix("12:00:00")],
    }
    lines = []
    for path, data in files.items():
        lines += plt_rows(path, data, eol="\r" if "0300" in path else "")
    lines += plt_rows("Data/010/Trajectory/20081023030000.plt",
                      files["Data/010/Trajectory/20081023030000.plt"], eol="\r")  # delivered twice
    plt = spark.createDataFrame(lines, FILE_LINES_SCHEMA)
    labels = [("Data/010/labels.txt", "Start\tEnd\tMode"),
              ("Data/010/labels.txt", "2008/10/23 02:53:04\t2008/10/23 02:53:10\tTaxi\r"),
              ("Data/010/labels.txt", "2008/10/23 02:53:04\t2008/10/23 02:53:10\tbus"),
              ("Data/010/labels.txt", "2008/10/23 03:00:00\t2008/10/23 03:00:09"),
              ("Data/010/labels.txt", "2008/02/30 03:00:00\t2008/10/23 03:00:09\twalk"),
              ("Data/010/labels.txt", "2008/10/23 03:00:00\t2008/10/23 03:00:09\twalk\tnote"),
              ("Data/010/labels.txt", "2008/10/23 4:0:0\t2008/10/23 04:00:07\tbike  "),
              ("Data/020/labels.txt", "Start\tEnd\tMode"),
              ("Data/030/labels.txt", "Start\tEnd\tMode"),
              ("Data/030/labels.txt", "2008/10/23 09:00:00\t2008/10/23 09:41:39\tcar")]
    # line numbers restart in every file
    label_df = spark.createDataFrame(
        [(p, p.split("/")[1], k, t, LANDED)
         for p in sorted({p for p, _ in labels})
         for k, t in enumerate([t for q, t in labels if q == p], start=1)], FILE_LINES_SCHEMA)
    listed = spark.createDataFrame([("010",), ("020",), ("020",), ("030 ",), ("999",), ("",)],
                                   LABELED_IDS_SCHEMA)
    dirs = spark.createDataFrame([("010",), ("020",), ("030",), ("1",), ("12",), ("040",)],
                                 USER_DIRS_SCHEMA)
    return plt, label_df, listed, dirs


def test_activities_follow_file_rules(tree):
    plt, *_ = tree
    built = I.build_activities(plt).collect()
    got = {r["id"]: (r["start_date_time"], r["end_date_time"]) for r in built}

    def t(clock: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"2008-10-23 {clock}")

    assert got[1020081023025304] == (t("02:53:04"), t("02:53:10"))   # 6-field line skipped
    assert got[1020081023030000] == (t("03:00:00"), t("03:00:09"))   # bad date skipped
    assert got[1020081023040000] == (t("04:00:00"), t("04:00:07"))   # abc still sets the start
    # the last line has an unpadded date and an end before the start; both are kept
    assert got[2020081023050000] == (t("05:10:00"), dt.datetime(2008, 10, 2, 5, 0, 1))
    assert 3020081023090000 in got                                   # exactly 2500 lines
    assert 3020081023100000 not in got                               # 2501 counting the blank
    assert 2020081023080000 not in got                               # header only
    # 1/23.plt and 12/3.plt both give id 123; the load refuses such a tree
    assert sorted(r["start_date_time"] for r in built if r["id"] == 123) == [t("11:00:00"),
                                                                             t("12:00:00")]
    assert len(built) == 7


def test_points_drop_whole_files_on_a_failed_line(tree):
    plt, *_ = tree
    pts = I.build_trackpoints(plt)
    per = dict(rows(pts.groupBy("activity_id").count()))
    assert per == {1020081023025304: 2, 2020081023050000: 3, 3020081023090000: 2500,
                   123: 2}  # 1/23.plt and 12/3.plt share id 123
    first = pts.filter("activity_id = 1020081023025304").orderBy("seq").collect()
    assert [r["seq"] for r in first] == [1, 2]
    alt = pts.filter("activity_id = 2020081023050000 AND seq = 3").collect()[0]
    assert alt["altitude"] == -12 and alt["date_time"] == dt.datetime(2008, 10, 2, 5, 0, 1)


def test_rejects_report_each_finding(tree):
    plt, labels, listed, _ = tree
    got = [(r["path"].split("/")[-1], r["line_no"], r["reason"])
           for r in I.ingest_rejects(plt, labels, listed).collect()]
    assert ("20081023025304.plt", 8, "short_line") in got
    assert ("20081023025304.plt", 10, "short_line") in got            # the final empty line
    assert ("20081023030000.plt", 8, "bad_timestamp") in got
    assert ("20081023030000.plt", None, "points_dropped") in got
    assert ("20081023040000.plt", None, "points_dropped") in got
    assert ("track.plt", None, "bad_activity_id") in got
    assert ("20081023080000.plt", None, "no_timestamps") in got
    assert ("20081023100000.plt", None, "too_many_points") in got
    assert ("labels.txt", 5, "bad_label") in got
    assert not any(name.endswith(".PLT") for name, _, _ in got)
    assert sum(1 for g in got if g[0] == "20081023030000.plt" and g[2] == "bad_timestamp") == 1


def test_duplicate_ids_are_found(tree):
    plt, *_ = tree
    dup = rows(I.duplicate_activity_ids(I.build_activities(plt)))
    assert dup == [(123, 2)]


def test_oversized_and_late(spark, tree):
    plt, *_ = tree
    assert rows(I.oversized_files(plt)) == [("Data/030/Trajectory/20081023100000.plt", "030", 2501)]
    late = rows(I.late_files(plt, max_delay_days=30))
    assert len(late) == 7 and all(r[5] > 30 * 86400 for r in late)


def test_scan_trajectories_keeps_order_and_text(tree):
    plt, *_ = tree
    got = {r["path"]: r["lines"] for r in L.scan_trajectories(plt).collect()}
    assert got["Data/010/Trajectory/20081023030000.plt"][0] == fix("03:00:00")  # \r removed
    assert got["Data/010/Trajectory/20081023025304.plt"][-1] == ""
    assert got["Data/020/Trajectory/20081023080000.plt"] == []
    assert "Data/020/Trajectory/20081023060000.PLT" not in got


def test_labels_and_users(tree):
    plt, labels, listed, dirs = tree
    users = dict(rows(I.build_users(dirs, listed)))
    assert users == {"010": True, "020": True, "030": False, "1": False, "12": False, "040": False}
    parsed = rows(L.scan_mode_labels(labels, listed).orderBy("user_id", "line_no"))
    assert [(u, n, m) for u, n, _, _, m in parsed] == [("010", 2, "Taxi"), ("010", 3, "bus"),
                                                      ("010", 7, "bike")]
    assert rows(L.scan_labeled_ids(listed).filter(F.col("user_id") == "")) == [("",)]


def test_point_ids_of_two_files_with_one_activity_id(spark):
    lines = plt_rows("Data/000/Trajectory/5.plt", [fix("10:00:00"), fix("10:00:05")])
    lines += plt_rows("Data/000/Trajectory/05.plt", [fix("11:00:00"), fix("11:00:05"), fix("11:00:09")])
    points = I.track_points(spark.createDataFrame(lines, FILE_LINES_SCHEMA))
    assert sorted(row["id"] for row in I.assign_point_ids(points).collect()) == [1, 2, 3, 4, 5]


def test_integrity_counts_each_kind_of_violation(spark):
    users = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    activities = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "gone"), (None, "a"), (None, None)], "id bigint, user_id string")
    points = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (3, None)], "id bigint, activity_id bigint")
    assert dict(rows(I.check_integrity(users, activities, points))) == {
        "users_id_repeated": 2, "users_id_null": 1, "activities_id_repeated": 3, "activities_id_null": 2,
        "activities_user_missing": 2, "points_id_repeated": 2, "points_activity_missing": 2}
