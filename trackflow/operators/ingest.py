"""Loading track files into users, activities and trackpoints.

The raw lines of all track files are parsed where they are read, shuffled
once by file path, freed of repeated rows and annotated per file by a window,
so that activities, points and rejects all come out of a single exchange.  Files
over the line cap are found by counting and left out before that shuffle, so
every window partition stays small however long a file is, and the hot user's
files spread over all tasks because the key is the file, not the user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.session import checkpoint_root
from trackflow.functions.parse import (finite_or_null, number_or_null, plt_date_parts,
                                       plt_time_parts, strip, timestamp_from_parts,
                                       truncated_int)
from trackflow.sources.landing import (parsed_label_lines, scan_labeled_ids, track_file_rows,
                                       with_track_names)


def activity_id_of(user_id: Column, stem: Column) -> Column:
    """The integer written by the user id followed by the stem; NULL if not one.

    Cast straight from text to bigint, so ids above 2^53 stay exact.
    """
    digits = F.concat(user_id, stem)
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long"))


def oversized_files(plt_lines: DataFrame,
                    max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Track files with more data lines than the cap; the load drops them whole.

    Lines are counted before the shuffle.  Only files with too many rows are then
    checked for repeated deliveries, spread by line.
    """
    data = (track_file_rows(plt_lines).filter(F.col("line_no") > C.PLT_HEADER_LINES)
            .select("path", "line_no"))
    many = data.groupBy("path").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > max_points)
    files = (data.join(many, "path", "left_semi").distinct()
             .groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("data_lines"))
             .filter(F.col("data_lines") > max_points))
    return with_track_names(files).select("path", "user_id", "data_lines")


def distinct_track_rows(plt_lines: DataFrame) -> DataFrame:
    """Raw rows of the track files, shuffled by path, one per (path, line_no).

    Repeated deliveries of a row are dropped by comparing each row with the
    previous one in (path, line_no) order; that ordering is the same one the
    per-file windows use, so the sort is done once.
    """
    rows = (track_file_rows(plt_lines)
            .select("path", "modified", "line_no", "line")
            .repartition("path"))
    previous = F.lag("line_no").over(Window.partitionBy("path").orderBy("line_no"))
    distinct = (rows.withColumn("prev_line_no", previous)
                .filter(F.col("prev_line_no").isNull()
                        | (F.col("prev_line_no") != F.col("line_no")))
                .drop("prev_line_no"))
    return with_track_names(distinct)


def parse_track_rows(rows: DataFrame) -> DataFrame:
    """Typed fix values of raw track rows.

    Adds is_data, short, full, date_time, lat, lon, altitude, date_days and
    fail (a full line whose numbers or time do not read).  Each step is its own
    projection so every regular expression runs once per row.
    """
    keep = [c for c in rows.columns if c != "line"]
    split = rows.select(*keep, F.split(strip(F.col("line")), ",", -1).alias("f"))
    is_data = F.col("line_no") > C.PLT_HEADER_LINES
    fields = split.select(
        *keep,
        is_data.alias("is_data"),
        (is_data & (F.size("f") < 7)).alias("short"),
        (is_data & (F.size("f") >= 7)).alias("full"),
        F.get("f", 0).alias("lat_text"), F.get("f", 1).alias("lon_text"),
        F.get("f", 3).alias("alt_text"), F.get("f", 4).alias("days_text"),
        F.get("f", 5).alias("date_text"), F.get("f", 6).alias("time_text"))
    full = F.col("full")
    flags = ["is_data", "short", "full"]
    numbers = fields.select(
        *keep, *flags,
        F.when(full, plt_date_parts(F.col("date_text"))).alias("dparts"),
        F.when(full, plt_time_parts(F.col("time_text"))).alias("tparts"),
        F.when(full, number_or_null(F.col("lat_text"))).alias("lat_raw"),
        F.when(full, number_or_null(F.col("lon_text"))).alias("lon_raw"),
        F.when(full, number_or_null(F.col("alt_text"))).alias("alt_raw"),
        F.when(full, number_or_null(F.col("days_text"))).alias("days_raw"))
    typed = numbers.select(
        *keep, *flags,
        timestamp_from_parts(F.col("dparts"), F.col("tparts")).alias("date_time"),
        finite_or_null(F.col("lat_raw")).alias("lat"),
        finite_or_null(F.col("lon_raw")).alias("lon"),
        finite_or_null(F.col("alt_raw")).alias("alt_finite"),
        finite_or_null(F.col("days_raw")).alias("date_days"))
    fail = F.col("full") & (F.col("date_time").isNull() | F.col("lat").isNull()
                            | F.col("lon").isNull() | F.col("altitude").isNull()
                            | F.col("date_days").isNull())
    return (typed.withColumn("altitude", truncated_int(F.col("alt_finite")))
            .drop("alt_finite")
            .withColumn("fail", fail))


def track_lines(plt_lines: DataFrame,
                max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """One parsed row per distinct (path, line_no) of the track files within the line cap.

    The raw lines are shuffled once by path and parsed after the shuffle, so
    the parse runs in parallel whatever the layout of the input files; the
    result is hash-partitioned and sorted by (path, line_no).
    """
    bounded = plt_lines.join(oversized_files(plt_lines, max_points).select("path"), "path", "left_anti")
    return parse_track_rows(distinct_track_rows(bounded))


def _file_window(frame_to_current: bool = False) -> Window:
    w = Window.partitionBy("path").orderBy("line_no")
    if frame_to_current:
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def annotated_track_lines(plt_lines: DataFrame,
                          max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Track lines with their file's verdict and their point position.

    Adds activity_id, points_ok (the id and a time are readable and no line
    failed) and seq (the 1-based position among the file's full lines).  All
    window columns share one partitioning and one ordering, so this is one sort
    after the shuffle.
    """
    whole, upto = _file_window(), _file_window(True)
    annotated = track_lines(plt_lines, max_points).select(
        "*",
        activity_id_of(F.col("user_id"), F.col("stem")).alias("activity_id"),
        F.count_if("fail").over(whole).alias("failed_lines"),
        F.count_if(F.col("date_time").isNotNull()).over(whole).alias("timed_lines"),
        F.count_if("full").over(upto).cast("int").alias("seq"))
    return annotated.withColumn("points_ok", F.col("activity_id").isNotNull() & (F.col("timed_lines") > 0)
                                & (F.col("failed_lines") == 0)).drop("failed_lines", "timed_lines")


def summarised_files(lines: DataFrame) -> DataFrame:
    """One row per file of ``track_lines`` with its first and last readable time.

    Columns: path, user_id, stem, modified, activity_id, failed_lines,
    start_date_time and end_date_time (first and last readable time in line
    order), and bad_lines (number and reason of each line that gives no point or
    no time, at most as many as the line cap).  Aggregates over the
    path-partitioned lines, so no second exchange.
    """
    timed_no = F.when(F.col("date_time").isNotNull(), F.col("line_no"))
    reason = (F.when(F.col("short"), "short_line")
              .when(F.col("full") & F.col("date_time").isNull(), "bad_timestamp"))
    bad = F.when(reason.isNotNull(), F.struct(F.col("line_no").cast("int").alias("line_no"),
                                              reason.alias("reason")))
    return (lines.groupBy("path")
            .agg(F.first("user_id").alias("user_id"), F.first("stem").alias("stem"),
                 F.max("modified").alias("modified"),
                 F.count_if("fail").alias("failed_lines"),
                 F.min_by("date_time", timed_no).alias("start_date_time"),
                 F.max_by("date_time", timed_no).alias("end_date_time"),
                 F.collect_list(bad).alias("bad_lines"))
            .withColumn("activity_id", activity_id_of(F.col("user_id"), F.col("stem"))))


def derive_activity_ids(plt_lines: DataFrame) -> DataFrame:
    """Each track file's activity id, NULL when user and stem are not one integer."""
    files = with_track_names(track_file_rows(plt_lines).select("path").distinct())
    return files.select("path", "user_id", "stem",
                        activity_id_of(F.col("user_id"), F.col("stem")).alias("activity_id"))


def accepted_files(files: DataFrame) -> DataFrame:
    """Those of the summarised files that become activities."""
    return files.filter(F.col("activity_id").isNotNull() & F.col("start_date_time").isNotNull())


def activities_of(files: DataFrame) -> DataFrame:
    """One activity per accepted file, mode NULL, times in line order."""
    return accepted_files(files).select(
        F.col("activity_id").alias("id"), "user_id",
        F.lit(None).cast("string").alias("transportation_mode"),
        "start_date_time", "end_date_time")


def build_activities(plt_lines: DataFrame,
                     max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """One activity per accepted track file, mode NULL, times in line order."""
    return activities_of(summarised_files(track_lines(plt_lines, max_points)))


def points_of(lines: DataFrame) -> DataFrame:
    """Points of annotated lines, with their user and path; files with a failed line give none."""
    return (lines.filter(F.col("points_ok") & F.col("full"))
            .select("path", "user_id", "activity_id", "seq", "lat", "lon", "altitude",
                    "date_days", "date_time"))


def track_points(plt_lines: DataFrame,
                 max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Points of accepted files without a failed line, with their user and path."""
    return points_of(annotated_track_lines(plt_lines, max_points))


def build_trackpoints(plt_lines: DataFrame,
                      max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Typed GPS points in file order; a file with any failed line gives none."""
    return track_points(plt_lines, max_points).drop("path", "user_id")


def assign_point_ids(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense 64-bit ids 1..N in (user_id, activity_id, path, seq) order.

    ``points`` needs user_id, activity_id and seq, and path if several files can
    give one activity id.  A distributed prefix sum:
    per-activity counts are range-partitioned by (user_id, activity_id, path) and
    checkpointed so partition numbers are fixed; per-partition totals (one row
    per partition) give each partition's offset; a window inside each range
    partition gives each activity's offset; ids are offset + seq.  No step
    gathers the activities into one task.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [name for name in ("user_id", "activity_id", "path") if name in points.columns]
    counts = (points.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n")))
    ranged = (counts.repartitionByRange(n_parts, *keys)
              .withColumn("part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("part").agg(F.sum("n").alias("part_n"))
    before_part = (F.sum("part_n").over(Window.orderBy("part")) - F.col("part_n"))
    part_offsets = totals.select("part", before_part.alias("part_offset"))
    in_part = Window.partitionBy("part").orderBy(*keys)
    offsets = (ranged.join(F.broadcast(part_offsets), "part")
               .select(*keys,
                       (F.col("part_offset") + F.sum("n").over(in_part) - F.col("n"))
                       .alias("offset")))
    return (points.join(offsets, keys)
            .withColumn("id", (F.col("offset") + F.col("seq")).cast("long"))
            .drop("offset"))


def build_users(user_dirs: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """One user per directory; has_labels when a list line equals the name exactly."""
    listed = scan_labeled_ids(labeled_ids).withColumn("listed", F.lit(True))
    return (user_dirs.join(listed, user_dirs["dir_name"] == listed["user_id"], "left")
            .select(F.col("dir_name").alias("id"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("has_labels")))


def rejects_of(files: DataFrame, oversized: DataFrame, label_lines: DataFrame,
               labeled_ids: DataFrame) -> DataFrame:
    """Every rejected file, skipped line and bad label line.

    Per track file the first applicable of bad_activity_id and
    too_many_points; otherwise one short_line or bad_timestamp per line, then
    no_timestamps when no time reads, else points_dropped when a line fails.
    """
    no_line = F.lit(None).cast("int")
    readable = F.col("activity_id").isNotNull()
    file_reason = (F.when(~readable, "bad_activity_id")
                   .when(F.col("start_date_time").isNull(), "no_timestamps")
                   .when(F.col("failed_lines") > 0, "points_dropped"))
    of_file = F.when(file_reason.isNotNull(), F.array(F.struct(no_line.alias("line_no"),
                                                               file_reason.alias("reason"))))
    of_lines = F.when(readable, F.col("bad_lines"))
    nothing = F.array().cast("array<struct<line_no:int,reason:string>>")
    file_rejects = files.select("path", "user_id", "stem", F.inline(
        F.concat(F.coalesce(of_lines, nothing), F.coalesce(of_file, nothing))))
    named = with_track_names(oversized)
    long_rejects = named.select("path", "user_id", "stem", no_line.alias("line_no"), F.when(
        activity_id_of(F.col("user_id"), F.col("stem")).isNull(), "bad_activity_id")
        .otherwise("too_many_points").alias("reason"))
    label_rejects = (parsed_label_lines(label_lines, labeled_ids)
                     .filter(F.col("start_date_time").isNull() | F.col("end_date_time").isNull())
                     .select("path", "user_id", F.lit(None).cast("string").alias("stem"),
                             F.col("line_no").cast("int"), F.lit("bad_label").alias("reason")))
    return file_rejects.unionByName(long_rejects).unionByName(label_rejects)


def ingest_rejects(plt_lines: DataFrame, label_lines: DataFrame, labeled_ids: DataFrame,
                   max_points: int = C.MAX_POINTS_PER_ACTIVITY) -> DataFrame:
    """Every rejected file, skipped line and bad label line of a load; see ``rejects_of``."""
    return rejects_of(summarised_files(track_lines(plt_lines, max_points)),
                      oversized_files(plt_lines, max_points), label_lines, labeled_ids)


def late_files(plt_lines: DataFrame, max_delay_days: float = 30) -> DataFrame:
    """Activities whose file landed more than ``max_delay_days`` after it ended."""
    delay = F.timestamp_diff("SECOND", F.col("end_date_time"), F.col("modified"))
    return (accepted_files(summarised_files(track_lines(plt_lines)))
            .withColumn("delay_seconds", delay)
            .filter(F.col("delay_seconds") > F.lit(max_delay_days * 86400))
            .select("path", "user_id", "activity_id", "end_date_time", "modified",
                    "delay_seconds"))


def check_integrity(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Seven rows: primary-key, not-null and foreign-key violations, counted in rows."""
    def repeated(df: DataFrame, key: str) -> DataFrame:
        return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("bigint").alias("violations")))

    def nulls(df: DataFrame, key: str) -> DataFrame:
        return df.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("violations"))

    def missing(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
        keys = parent.select(F.col("id").alias(fk)).filter(F.col(fk).isNotNull()).distinct()
        return (child.select(fk).join(keys, fk, "left_anti")
                .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))

    checks = [
        ("users_id_repeated", repeated(users, "id")),
        ("users_id_null", nulls(users, "id")),
        ("activities_id_repeated", repeated(activities, "id")),
        ("activities_id_null", nulls(activities, "id")),
        ("activities_user_missing", missing(activities, "user_id", users)),
        ("points_id_repeated", repeated(points, "id")),
        ("points_activity_missing", missing(points, "activity_id", activities)),
    ]
    out = None
    for name, frame in checks:
        row = frame.select(F.lit(name).alias("check"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_activity_ids(activities: DataFrame) -> DataFrame:
    """Activity ids given by more than one accepted file."""
    return (activities.groupBy("id").agg(F.count(F.lit(1)).alias("files"))
            .filter(F.col("files") > 1))



# Reference SQL (DuckDB) over views named like the landing tables.  It parses
# with strptime and casts instead of the column expressions above.
TRACK_FILES_CTE = r"""
    r AS (
        SELECT DISTINCT ON (path, line_no) path, line_no, line, modified,
            regexp_extract(path, '^Data/([^/]+)/Trajectory/([^/]+)\.plt$', 1) AS user_id,
            regexp_extract(path, '^Data/([^/]+)/Trajectory/([^/]+)\.plt$', 2) AS stem
        FROM plt_lines WHERE regexp_matches(path, '^Data/([^/]+)/Trajectory/([^/]+)\.plt$')),
    s AS (SELECT *, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f FROM r),
    q AS (
        SELECT path, user_id, stem, line_no, modified, line_no > 6 AS is_data,
            line_no > 6 AND len(f) < 7 AS short, line_no > 6 AND len(f) >= 7 AS full_line,
            CASE WHEN line_no > 6 AND len(f) >= 7 AND regexp_matches(f[6], '^[0-9]{4}-')
                 THEN try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') END AS ts,
            CASE WHEN line_no > 6 AND len(f) >= 7 THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS lat,
            CASE WHEN line_no > 6 AND len(f) >= 7 THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS lon,
            CASE WHEN line_no > 6 AND len(f) >= 7
                 THEN TRY_CAST(trunc(TRY_CAST(trim(f[4]) AS DOUBLE)) AS INTEGER) END AS altitude,
            CASE WHEN line_no > 6 AND len(f) >= 7 THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS date_days
        FROM s),
    p AS (
        SELECT *, full_line AND (ts IS NULL OR lat IS NULL OR NOT isfinite(lat) OR lon IS NULL
            OR NOT isfinite(lon) OR altitude IS NULL OR date_days IS NULL
            OR NOT isfinite(date_days)) AS failed
        FROM q),
    f AS (
        SELECT path, any_value(user_id) AS user_id, any_value(stem) AS stem,
            max(modified) AS modified,
            count(*) FILTER (WHERE is_data) AS data_lines,
            count(*) FILTER (WHERE failed) AS failed_lines,
            arg_min(ts, line_no) FILTER (WHERE ts IS NOT NULL) AS start_ts,
            arg_max(ts, line_no) FILTER (WHERE ts IS NOT NULL) AS end_ts,
            CASE WHEN regexp_matches(any_value(user_id) || any_value(stem), '^[0-9]+$')
                 THEN TRY_CAST(any_value(user_id) || any_value(stem) AS BIGINT) END AS activity_id
        FROM p GROUP BY path),
    acc AS (SELECT * FROM f WHERE activity_id IS NOT NULL AND data_lines <= 2500
            AND start_ts IS NOT NULL),
    pts AS (
        SELECT acc.user_id, acc.activity_id, acc.path, p.line_no,
            CAST(row_number() OVER (PARTITION BY p.path ORDER BY p.line_no) AS INTEGER) AS seq,
            p.lat, p.lon, p.altitude, p.date_days, p.ts AS date_time
        FROM p JOIN acc ON acc.path = p.path
        WHERE acc.failed_lines = 0 AND p.full_line)
"""

SCAN_TRAJECTORIES_SQL = rf"""
WITH {TRACK_FILES_CTE}
SELECT any_value(user_id) AS user_id, any_value(stem) AS stem, path,
       coalesce(list(regexp_replace(line, '\r$', '') ORDER BY line_no)
                FILTER (WHERE line_no > 6), []) AS lines
FROM r GROUP BY path
"""

DERIVE_ACTIVITY_IDS_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT path, user_id, stem, activity_id FROM f
"""

OVERSIZED_FILES_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT path, user_id, CAST(data_lines AS INTEGER) AS data_lines FROM f WHERE data_lines > 2500
"""

BUILD_ACTIVITIES_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id AS id, user_id, CAST(NULL AS VARCHAR) AS transportation_mode,
       start_ts AS start_date_time, end_ts AS end_date_time
FROM acc
"""

BUILD_TRACKPOINTS_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id, seq, lat, lon, altitude, date_days, date_time FROM pts
"""

ASSIGN_POINT_IDS_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT row_number() OVER (ORDER BY user_id, activity_id, seq) AS id, activity_id, seq FROM pts
"""

LATE_FILES_SQL = f"""
WITH {TRACK_FILES_CTE}
SELECT path, user_id, activity_id, end_ts AS end_date_time, modified,
       date_diff('second', end_ts, modified) AS delay_seconds
FROM acc WHERE date_diff('second', end_ts, modified) > 30 * 86400
"""

BUILD_USERS_SQL = """
SELECT dir_name AS id, dir_name IN (SELECT line FROM labeled_ids) AS has_labels FROM user_dirs
"""

SCAN_LABELED_IDS_SQL = """
SELECT DISTINCT line AS user_id FROM labeled_ids
"""

LABEL_FILES_CTE = r"""
    lr AS (
        SELECT DISTINCT ON (path, line_no) path, line_no, line,
            regexp_extract(path, '^Data/([^/]+)/labels\.txt$', 1) AS user_id
        FROM label_lines WHERE regexp_matches(path, '^Data/([^/]+)/labels\.txt$')),
    ll AS (
        SELECT path, user_id, line_no,
            string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS f
        FROM lr WHERE line_no > 1 AND user_id IN (SELECT line FROM labeled_ids)),
    lp AS (
        SELECT path, user_id, line_no,
            CASE WHEN regexp_matches(f[1], '^[0-9]{4}/')
                 THEN try_strptime(f[1], '%Y/%m/%d %H:%M:%S') END AS start_date_time,
            CASE WHEN regexp_matches(f[2], '^[0-9]{4}/')
                 THEN try_strptime(f[2], '%Y/%m/%d %H:%M:%S') END AS end_date_time,
            f[3] AS mode
        FROM ll WHERE len(f) = 3)
"""

SCAN_MODE_LABELS_SQL = f"""
WITH {LABEL_FILES_CTE}
SELECT user_id, CAST(line_no AS INTEGER) AS line_no, start_date_time, end_date_time, mode
FROM lp WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL
"""

INGEST_REJECTS_SQL = f"""
WITH {TRACK_FILES_CTE}, {LABEL_FILES_CTE}
SELECT p.path, p.user_id, p.stem, CAST(p.line_no AS INTEGER) AS line_no,
       CASE WHEN p.short THEN 'short_line' ELSE 'bad_timestamp' END AS reason
FROM p JOIN f ON f.path = p.path
WHERE f.activity_id IS NOT NULL AND f.data_lines <= 2500
  AND (p.short OR (p.full_line AND p.ts IS NULL))
UNION ALL
SELECT path, user_id, stem, CAST(NULL AS INTEGER),
       CASE WHEN activity_id IS NULL THEN 'bad_activity_id'
            WHEN data_lines > 2500 THEN 'too_many_points'
            WHEN start_ts IS NULL THEN 'no_timestamps'
            ELSE 'points_dropped' END
FROM f WHERE activity_id IS NULL OR data_lines > 2500 OR start_ts IS NULL OR failed_lines > 0
UNION ALL
SELECT path, user_id, CAST(NULL AS VARCHAR), CAST(line_no AS INTEGER), 'bad_label'
FROM lp WHERE start_date_time IS NULL OR end_date_time IS NULL
"""

CHECK_INTEGRITY_SQL = """
SELECT 'users_id_repeated' AS "check",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_users WHERE id IS NOT NULL
        GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'users_id_null', (SELECT count(*) FROM geo_users WHERE id IS NULL)
UNION ALL SELECT 'activities_id_repeated',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_activities
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'activities_id_null', (SELECT count(*) FROM geo_activities WHERE id IS NULL)
UNION ALL SELECT 'activities_user_missing',
       (SELECT count(*) FROM geo_activities a
        WHERE a.user_id IS NULL OR a.user_id NOT IN (SELECT id FROM geo_users WHERE id IS NOT NULL))
UNION ALL SELECT 'points_id_repeated',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_points
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'points_activity_missing',
       (SELECT count(*) FROM geo_points p WHERE p.activity_id IS NULL
        OR p.activity_id NOT IN (SELECT id FROM geo_activities WHERE id IS NOT NULL))
"""
