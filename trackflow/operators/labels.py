"""Transport-mode labels: matching, relabelling, audit and interval joins.

A label matches an activity only when it belongs to the same user and its
start and end equal the activity's exactly.  Duplicate intervals are reduced
to their first line before any join, so a repeated label can never multiply
activity rows.  Interval joins (a point inside a label, an activity
overlapping a label) are bucketed by day, so each user's rows are spread over
many join keys instead of one hot key per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.tracks import pair_distance, track_order
from trackflow.operators.ingest import LABEL_FILES_CTE

from trackflow.sources.landing import label_files


def users_with_labels(users: DataFrame) -> DataFrame:
    """Stored users flagged as having labels (NULL counts as not)."""
    return users.filter(F.col("has_labels")).select("id")


def user_activities(users: DataFrame, activities: DataFrame,
                    user_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Stored activities of the given users (default: the users flagged as labelled)."""
    if user_ids is None:
        wanted = users_with_labels(users).select(F.col("id").alias("user_id"))
    elif isinstance(user_ids, DataFrame):
        wanted = user_ids
    else:
        spark = activities.sparkSession
        wanted = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return (activities.join(wanted.distinct(), "user_id", "left_semi")
            .select("user_id", "id", "start_date_time", "end_date_time", "transportation_mode"))


def labelled_users(users: DataFrame, label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Users flagged as labelled that also have a label file of a listed user."""
    flagged = users_with_labels(users).select(F.col("id").alias("user_id"))
    return flagged.join(label_files(label_lines, labeled_ids), "user_id", "left_semi")


def first_label_per_interval(labels: DataFrame) -> DataFrame:
    """One label per (user, start, end): the one on the lowest line."""
    return (labels.groupBy("user_id", "start_date_time", "end_date_time")
            .agg(F.min_by("mode", "line_no").alias("label_mode")))


def match_labels(users: DataFrame, activities: DataFrame, labels: DataFrame,
                 label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """For each activity of a labelled user, the label with exactly its interval.

    The equi-join is on (user, start, end), so a user with very many
    activities still spreads over many join keys; only the matches, at most
    one per label interval, are then restricted to labelled users.
    """
    owners = labelled_users(users, label_lines, labeled_ids)
    acts = activities.select(F.col("id").alias("activity_id"), "user_id", "start_date_time",
                             "end_date_time")
    return (acts.join(first_label_per_interval(labels),
                      ["user_id", "start_date_time", "end_date_time"])
            .join(owners, "user_id", "left_semi")
            .select("activity_id", "user_id", "label_mode"))


def label_coverage(users: DataFrame, activities: DataFrame, labels: DataFrame,
                   label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Flagged users whose label file is missing or matches none of their activities."""
    flagged = users_with_labels(users).select(F.col("id").alias("user_id")).distinct()
    with_file = label_files(label_lines, labeled_ids).withColumn("has_file", F.lit(True))
    matched = (match_labels(users, activities, labels, label_lines, labeled_ids)
               .select("user_id").distinct().withColumn("has_match", F.lit(True)))
    problem = (F.when(F.col("has_file").isNull(), "no_label_file")
               .when(F.col("has_match").isNull(), "no_match"))
    return (flagged.join(with_file, "user_id", "left").join(matched, "user_id", "left")
            .select("user_id", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def verify_modes(users: DataFrame, activities: DataFrame, labels: DataFrame,
                 label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """One row: activities of labelled users whose stored mode equals the match, and all.

    ``total`` counts activities per user with partial aggregation before the
    per-user rows meet the labelled users; ``correct`` only touches matches.
    """
    owners = labelled_users(users, label_lines, labeled_ids)
    per_user = (activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                .join(owners, "user_id", "left_semi")
                .select("n", F.lit(0).alias("ok")))
    matches = match_labels(users, activities, labels, label_lines, labeled_ids)
    stored = activities.select(F.col("id").alias("activity_id"), "transportation_mode")
    judged = (matches.join(stored, "activity_id")
              .select(F.lit(0).cast("long").alias("n"),
                      F.when(F.col("label_mode") == F.col("transportation_mode"), 1)
                      .otherwise(0).alias("ok")))
    return per_user.unionByName(judged).agg(
        F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))


def mode_mismatches(users: DataFrame, activities: DataFrame, labels: DataFrame,
                    label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Matched activities whose stored mode differs from the label (NULL differs)."""
    matches = match_labels(users, activities, labels, label_lines, labeled_ids)
    stored = activities.select(F.col("id").alias("activity_id"),
                               F.col("transportation_mode").alias("db_mode"))
    return (matches.join(stored, "activity_id")
            .filter(~F.col("label_mode").eqNullSafe(F.col("db_mode")))
            .select("user_id", "activity_id", "db_mode", "label_mode"))


def apply_labels(users: DataFrame, activities: DataFrame, labels: DataFrame,
                 label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Activities with the matching label's mode set; every other value kept."""
    matches = match_labels(users, activities, labels, label_lines, labeled_ids)
    return (activities.join(matches.select(F.col("activity_id").alias("id"), "label_mode"),
                            "id", "left")
            .select("id", "user_id",
                    F.coalesce("label_mode", "transportation_mode").alias("transportation_mode"),
                    "start_date_time", "end_date_time"))


def _days(start: str, end: str) -> F.Column:
    """Each calendar day an interval touches."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY")))


def label_points_by_interval(activities: DataFrame, points: DataFrame,
                             labels: DataFrame) -> DataFrame:
    """Each point with the mode of the lowest-line label of its user covering its time.

    Labels are expanded to the days they span.  Candidate labels are found
    per (activity, day) from the small set of days each activity touches; the
    points then meet those candidates once, on (activity, day), and the winner
    is picked per (activity, day, point), which keeps that partitioning.  A
    point sits in one day, so each (point, label) pair meets once.
    """
    label_days = (labels.filter(F.col("end_date_time") >= F.col("start_date_time"))
                  .select("user_id", "line_no", "mode", "start_date_time", "end_date_time",
                          _days("start_date_time", "end_date_time").alias("day")))
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    dated = points.select(F.col("id").alias("point_id"), "activity_id", "date_time",
                          F.to_date("date_time").alias("day"))
    activity_days = dated.select("activity_id", "day").distinct()
    candidates = (activity_days.join(owners, "activity_id")
                  .join(label_days, ["user_id", "day"])
                  .select("activity_id", "day", "line_no", "mode", "start_date_time",
                          "end_date_time"))
    covered = (dated.join(candidates, ["activity_id", "day"])
               .filter(F.col("date_time").between(F.col("start_date_time"),
                                                  F.col("end_date_time"))))
    return (covered.groupBy("activity_id", "day", "point_id")
            .agg(F.min_by(F.struct("mode", "line_no"), "line_no").alias("w"))
            .select("point_id", "activity_id", F.col("w.mode").alias("mode"),
                    F.col("w.line_no").alias("line_no")))


def activity_label_overlaps(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Every (activity, label) of one user whose intervals overlap, with the overlap.

    Both sides are expanded to the days they span and joined on (user, day);
    a pair is kept only on the day its overlap begins, so it appears once.
    """
    acts = (activities.filter(F.col("end_date_time") >= F.col("start_date_time"))
            .select(F.col("id").alias("activity_id"), "user_id",
                    F.col("start_date_time").alias("a_start"),
                    F.col("end_date_time").alias("a_end"),
                    _days("start_date_time", "end_date_time").alias("day")))
    labs = (labels.filter(F.col("end_date_time") >= F.col("start_date_time"))
            .select("user_id", "line_no", "mode",
                    F.col("start_date_time").alias("l_start"),
                    F.col("end_date_time").alias("l_end"),
                    _days("start_date_time", "end_date_time").alias("day")))
    begin = F.greatest("a_start", "l_start")
    finish = F.least("a_end", "l_end")
    overlap = F.timestamp_diff("SECOND", begin, finish)
    return (acts.join(labs, ["user_id", "day"])
            .filter((F.col("day") == F.to_date(begin)) & (overlap > 0))
            .select("activity_id", "user_id", "line_no", "mode",
                    overlap.alias("overlap_seconds")))


# Reference SQL (DuckDB) over views named like the tables.  Label parsing
# reuses the label CTE of the ingest SQL.
def _with_labels(body: str) -> str:
    return f"""
WITH {LABEL_FILES_CTE},
    labels AS (SELECT user_id, line_no, start_date_time, end_date_time, mode FROM lp
               WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL),
    files AS (SELECT DISTINCT user_id FROM lr WHERE user_id IN (SELECT line FROM labeled_ids)),
    owners AS (SELECT id AS user_id FROM geo_users WHERE has_labels
               AND id IN (SELECT user_id FROM files)),
    firsts AS (SELECT user_id, start_date_time, end_date_time,
                      arg_min(mode, line_no) AS label_mode
               FROM labels GROUP BY 1, 2, 3),
    matches AS (
        SELECT a.id AS activity_id, a.user_id, f.label_mode
        FROM geo_activities a JOIN firsts f ON f.user_id = a.user_id
          AND f.start_date_time = a.start_date_time AND f.end_date_time = a.end_date_time
        WHERE a.user_id IN (SELECT user_id FROM owners))
{body}"""


USERS_WITH_LABELS_SQL = "SELECT id FROM geo_users WHERE has_labels"

USER_ACTIVITIES_SQL = """
SELECT user_id, id, start_date_time, end_date_time, transportation_mode FROM geo_activities
WHERE user_id IN (SELECT id FROM geo_users WHERE has_labels)
"""

MATCH_LABELS_SQL = _with_labels("SELECT activity_id, user_id, label_mode FROM matches")

LABEL_COVERAGE_SQL = _with_labels("""
SELECT DISTINCT u.id AS user_id,
       CASE WHEN u.id NOT IN (SELECT user_id FROM files) THEN 'no_label_file' ELSE 'no_match' END
           AS problem
FROM geo_users u WHERE u.has_labels
  AND (u.id NOT IN (SELECT user_id FROM files) OR u.id NOT IN (SELECT user_id FROM matches))
""")

VERIFY_MODES_SQL = _with_labels("""
SELECT count(*) FILTER (WHERE m.label_mode = a.transportation_mode) AS correct, count(*) AS total
FROM geo_activities a LEFT JOIN matches m ON m.activity_id = a.id
WHERE a.user_id IN (SELECT user_id FROM owners)
""")

MODE_MISMATCHES_SQL = _with_labels("""
SELECT m.user_id, m.activity_id, a.transportation_mode AS db_mode, m.label_mode
FROM matches m JOIN geo_activities a ON a.id = m.activity_id
WHERE a.transportation_mode IS DISTINCT FROM m.label_mode
""")

LABEL_STORE_ACTIVITIES_SQL = _with_labels("""
SELECT a.id, a.user_id, coalesce(m.label_mode, a.transportation_mode) AS transportation_mode,
       a.start_date_time, a.end_date_time
FROM geo_activities a LEFT JOIN matches m ON m.activity_id = a.id
""")

LABEL_POINTS_BY_INTERVAL_SQL = _with_labels("""
SELECT p.id AS point_id, p.activity_id, arg_min(l.mode, l.line_no) AS mode,
       CAST(min(l.line_no) AS INTEGER) AS line_no
FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id
JOIN labels l ON l.user_id = a.user_id
  AND p.date_time BETWEEN l.start_date_time AND l.end_date_time
GROUP BY p.id, p.activity_id
""")

ACTIVITY_LABEL_OVERLAPS_SQL = _with_labels("""
SELECT a.id AS activity_id, a.user_id, l.line_no, l.mode,
       date_diff('second', greatest(a.start_date_time, l.start_date_time),
                 least(a.end_date_time, l.end_date_time)) AS overlap_seconds
FROM geo_activities a JOIN labels l ON l.user_id = a.user_id
WHERE a.end_date_time >= a.start_date_time AND l.end_date_time >= l.start_date_time
  AND date_diff('second', greatest(a.start_date_time, l.start_date_time),
                least(a.end_date_time, l.end_date_time)) > 0
""")


def label_segments(activities: DataFrame, points: DataFrame, labels: DataFrame) -> DataFrame:
    """Cut each activity into runs of consecutive points covered by the same label line.

    A point's label is the one ``label_points_by_interval`` gives it (NULL when
    no label covers it).  A piece is a maximal run of consecutive points (track
    order) with the same label line; its distance sums the pairs inside it.
    Columns: activity_id, piece_no, line_no, mode, first_point_id,
    last_point_id, point_count, start_time, end_time, distance_km.
    """
    cover = label_points_by_interval(activities, points, labels)
    stored = activities.select(F.col("id").alias("activity_id"))
    located = (points.select("id", "activity_id", "lat", "lon", "date_time")
               .join(stored, "activity_id", "left_semi")
               .join(cover.select(F.col("point_id").alias("id"), "activity_id", "mode", "line_no"),
                     ["activity_id", "id"], "left"))
    order = track_order()
    marked = located.select(
        "*", F.lag("line_no").over(order).alias("prev_line_no"),
        F.lag("id").over(order).alias("prev_id"),
        F.lag("lat").over(order).alias("prev_lat"), F.lag("lon").over(order).alias("prev_lon"))
    opens = F.col("prev_id").isNull() | ~F.col("line_no").eqNullSafe(F.col("prev_line_no"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (marked.withColumn("opens", opens)
              .withColumn("piece_no", F.sum(F.col("opens").cast("int")).over(running))
              .withColumn("km", F.when(~F.col("opens"), pair_distance())))
    return (pieces.groupBy("activity_id", "piece_no")
            .agg(F.first("line_no").alias("line_no"), F.first("mode").alias("mode"),
                 F.min("id").alias("first_point_id"), F.max("id").alias("last_point_id"),
                 F.count(F.lit(1)).alias("point_count"),
                 F.min_by("date_time", "id").alias("start_time"),
                 F.max_by("date_time", "id").alias("end_time"),
                 F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))
            .select("activity_id", F.col("piece_no").cast("int"), F.col("line_no").cast("int"),
                    "mode", "first_point_id", "last_point_id", "point_count", "start_time",
                    "end_time", "distance_km"))


LABEL_SEGMENTS_SQL = _with_labels("""
, cover AS (
    SELECT p.id, arg_min(l.mode, l.line_no) AS mode, CAST(min(l.line_no) AS INTEGER) AS line_no
    FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id
    JOIN labels l ON l.user_id = a.user_id
      AND p.date_time BETWEEN l.start_date_time AND l.end_date_time
    GROUP BY p.id),
o AS (
    SELECT p.*, c.mode, c.line_no,
           lag(c.line_no) OVER w AS prev_line_no, lag(p.id) OVER w AS prev_id,
           lag(p.lat) OVER w AS prev_lat, lag(p.lon) OVER w AS prev_lon
    FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id
    LEFT JOIN cover c ON c.id = p.id
    WINDOW w AS (PARTITION BY p.activity_id ORDER BY p.id)),
f AS (
    SELECT *, prev_id IS NULL OR line_no IS DISTINCT FROM prev_line_no AS opens FROM o),
n AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY activity_id ORDER BY id
                                                          ROWS UNBOUNDED PRECEDING) AS piece_no,
           CASE WHEN NOT opens THEN 2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin(radians(lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))))
           END AS km
    FROM f)
SELECT activity_id, CAST(piece_no AS INTEGER) AS piece_no, any_value(line_no) AS line_no,
       any_value(mode) AS mode, min(id) AS first_point_id, max(id) AS last_point_id,
       count(*) AS point_count, arg_min(date_time, id) AS start_time,
       arg_max(date_time, id) AS end_time, coalesce(sum(km), 0.0) AS distance_km
FROM n GROUP BY activity_id, piece_no
""")
