"""Full and incremental loads of the landing tree, and relabelling of the store.

Full and incremental loads publish their tables together as a new version of the
target folder (see ``versions``).  Each table is written once.  A load that fails
or is stopped leaves the version before it, also when the merged store lies in
the target folder itself; running it again gives the same tables.  Parsed lines
are staged under the session's checkpoint folder, which cuts lineage and lets
later steps survive the loss of executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.operators import ingest as I
from trackflow.operators import labels as LB
from trackflow.operators.cleaning import corrected_times, judge_points
from trackflow.operators.reconcile import POINT_VALUES, compare_points
from trackflow.plans.versions import NewVersion
from trackflow.session import new_work_dir
from trackflow.sources.landing import scan_mode_labels
from trackflow.sources.tables import Landing, Store

POINT_COLUMNS = ["id", "activity_id", "lat", "lon", "altitude", "date_days", "date_time"]
ACTIVITY_COLUMNS = ["id", "user_id", "transportation_mode", "start_date_time", "end_date_time"]


class DuplicateActivityError(RuntimeError):
    """Two accepted track files give the same activity id."""


class IntegrityError(RuntimeError):
    """A written table breaks a key or reference rule."""


@dataclass(frozen=True)
class Built:
    """What the landing tree yields: activities, points with user, rejects."""

    activities: DataFrame
    points: DataFrame
    rejects: DataFrame


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_from_landing(spark: SparkSession, landing: Landing, stage_dir: str,
                       max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> Built:
    """Parse every track file once and stage what the load needs.

    The annotated lines (one shuffle by path) are written once; activities,
    points and rejects are then cheap reads of that staged table.
    """
    staged = _write(I.annotated_track_lines(landing.plt_lines, max_points), f"{stage_dir}/track_lines")
    files = _write(I.summarised_files(staged), f"{stage_dir}/track_files")
    oversized = I.oversized_files(landing.plt_lines, max_points)
    return Built(activities=I.activities_of(files), points=I.points_of(staged).drop("path"),
                 rejects=I.rejects_of(files, oversized, landing.label_lines, landing.labeled_ids))


def _fail_on_duplicates(activities: DataFrame) -> None:
    dup = I.duplicate_activity_ids(activities).limit(5).collect()
    if dup:
        ids = ", ".join(str(r["id"]) for r in dup)
        raise DuplicateActivityError(f"several track files give activity id(s) {ids}")


def _check(new: NewVersion, users: DataFrame, activities: DataFrame, points: DataFrame) -> None:
    checks = new.write("integrity", I.check_integrity(users, activities, points))
    bad = checks.filter(F.col("violations") > 0).collect()
    if bad:
        raise IntegrityError("; ".join(f"{r['check']}: {r['violations']}" for r in bad))


def load_dataset(spark: SparkSession, landing: Landing, target_dir: str,
                 max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Full refresh: publish all tables of the landing tree as a new version of ``target_dir``.

    Steps: parse and stage the track files; fail before writing anything if
    two accepted files share an activity id; apply the exactly matching labels
    of labelled users; number the points; write users, activities, trackpoints
    and ingest_rejects; check keys and references (integrity); report
    label_coverage and mode_audit; publish.  Returns the written activities.
    """
    stage = new_work_dir(spark, "load-stage")
    built = build_from_landing(spark, landing, stage, max_points)
    _fail_on_duplicates(built.activities)

    users = I.build_users(landing.user_dirs, landing.labeled_ids)
    labels = scan_mode_labels(landing.label_lines, landing.labeled_ids)
    activities = LB.apply_labels(users, built.activities, labels, landing.label_lines,
                                 landing.labeled_ids)
    points = I.assign_point_ids(built.points).select(*POINT_COLUMNS)

    new = NewVersion(spark, target_dir)
    users_w = new.write("users", users)
    activities_w = new.write("activities", activities.select(*ACTIVITY_COLUMNS))
    points_w = new.write("trackpoints", points.sortWithinPartitions("activity_id", "id"))
    _check(new, users_w, activities_w, points_w)
    new.write("ingest_rejects", built.rejects)
    new.write("label_coverage", LB.label_coverage(users_w, activities_w, labels, landing.label_lines,
                                                  landing.labeled_ids))
    new.write("mode_audit", LB.verify_modes(users_w, activities_w, labels, landing.label_lines,
                                            landing.labeled_ids))
    new.publish()
    return activities_w


def label_store_activities(spark: SparkSession, store: Store, landing: Landing,
                           target_dir: str) -> DataFrame:
    """Relabel the stored activities from the label files into a new table.

    The stored activities are read, never overwritten: the result goes to
    ``target_dir/activities``, with a coverage report beside it.
    """
    labels = scan_mode_labels(landing.label_lines, landing.labeled_ids)
    relabelled = LB.apply_labels(store.users, store.activities, labels, landing.label_lines,
                                 landing.labeled_ids)
    _write(relabelled.select(*ACTIVITY_COLUMNS), f"{target_dir}/activities")
    _write(LB.label_coverage(store.users, store.activities, labels, landing.label_lines,
                             landing.labeled_ids), f"{target_dir}/label_coverage")
    return spark.read.parquet(f"{target_dir}/activities")


def incremental_load(spark: SparkSession, store: Store, landing: Landing, target_dir: str,
                     max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Merge newly landed track files into the store and publish the merged tables as a new version.

    Built activities replace stored ones of the same id (mode NULL) and their
    points replace all stored points of that id; new points get ids above the
    stored maximum, consecutive in (user, activity, seq) order; new user
    folders are added.  An activity whose stored points equal the landed ones
    keeps them with their ids, so merging a delivery again changes nothing.
    Outputs depend only on the inputs, so a rerun after a stop at any point
    writes the same tables.  Returns the merged activities.
    """
    stage = new_work_dir(spark, "merge-stage")
    built = build_from_landing(spark, landing, stage, max_points)
    _fail_on_duplicates(built.activities)
    built_ids = built.activities.select("id")

    kept = store.activities.join(built_ids, "id", "left_anti")
    activities = kept.select(*ACTIVITY_COLUMNS).unionByName(
        built.activities.select(*ACTIVITY_COLUMNS))

    top = store.points.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    redelivered = store.points.join(built_ids, F.col("activity_id") == built_ids["id"], "left_semi")
    compared = _write(compare_points(built.points, redelivered, (*POINT_VALUES, "date_days")),
                      f"{stage}/compared")
    unchanged = compared.filter("first_difference is null").select("activity_id")
    new_points = (I.assign_point_ids(built.points.join(unchanged, "activity_id", "left_anti"))
                  .withColumn("id", F.col("id") + F.lit(int(top)))
                  .select(*POINT_COLUMNS))
    replaced = (built_ids.withColumnRenamed("id", "activity_id")
                .join(unchanged, "activity_id", "left_anti"))
    kept_points = store.points.join(replaced, "activity_id", "left_anti").select(*POINT_COLUMNS)
    points = kept_points.unionByName(new_points)

    new_users = (I.build_users(landing.user_dirs, landing.labeled_ids)
                 .join(store.users.select("id"), "id", "left_anti"))
    users = store.users.select("id", "has_labels").unionByName(new_users)

    new = NewVersion(spark, target_dir)
    new.write("users", users)
    written = new.write("activities", activities)
    new.write("trackpoints", points.sortWithinPartitions("activity_id", "id"))
    new.write("ingest_rejects", built.rejects)
    new.publish()
    return written


def clean_tracks(spark: SparkSession, store: Store, target_dir: str,
                 max_mps: float = 300.0) -> DataFrame:
    """Write cleaned trackpoints, activities with corrected times, and the dropped points.

    The dropped points keep their columns and gain drop_reason.  Returns the
    kept points.
    """
    judged = _write(judge_points(store.points, max_mps), f"{new_work_dir(spark, 'clean-stage')}/judged")
    kept = _write(judged.filter("drop_reason is null").drop("drop_reason"), f"{target_dir}/trackpoints")
    _write(judged.filter("drop_reason is not null"), f"{target_dir}/dropped_points")
    _write(corrected_times(store.activities, kept), f"{target_dir}/activities")
    return kept


# Reference SQL (DuckDB) for the returned activities, over views named like the tables.
def _load_sql(body: str) -> str:
    return f"""
WITH {I.TRACK_FILES_CTE}, {I.LABEL_FILES_CTE},
    labels AS (SELECT user_id, line_no, start_date_time, end_date_time, mode FROM lp
               WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL),
    files AS (SELECT DISTINCT user_id FROM lr WHERE user_id IN (SELECT line FROM labeled_ids)),
    firsts AS (SELECT user_id, start_date_time, end_date_time,
                      arg_min(mode, line_no) AS label_mode
               FROM labels GROUP BY 1, 2, 3)
{body}"""


LOAD_DATASET_SQL = _load_sql("""
SELECT acc.activity_id AS id, acc.user_id,
       CASE WHEN acc.user_id IN (SELECT dir_name FROM user_dirs
                                 WHERE dir_name IN (SELECT line FROM labeled_ids))
             AND acc.user_id IN (SELECT user_id FROM files) THEN f.label_mode END
           AS transportation_mode,
       acc.start_ts AS start_date_time, acc.end_ts AS end_date_time
FROM acc LEFT JOIN firsts f ON f.user_id = acc.user_id AND f.start_date_time = acc.start_ts
     AND f.end_date_time = acc.end_ts
""")

INCREMENTAL_LOAD_SQL = _load_sql("""
SELECT id, user_id, transportation_mode, start_date_time, end_date_time FROM geo_activities
WHERE id NOT IN (SELECT activity_id FROM acc)
UNION ALL
SELECT activity_id, user_id, CAST(NULL AS VARCHAR), start_ts, end_ts FROM acc
""")
