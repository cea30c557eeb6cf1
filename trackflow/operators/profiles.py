"""Per-activity, per-user and per-period trajectory profiles.

``activity_metrics`` walks every track once (one window over each activity in
id order) and reduces it to one row per activity right away; every profile
then works on those small rows instead of on the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.tracks import pair_distance, pair_gain_feet, step_seconds, with_previous
from trackflow.operators.questions import most_used_mode_per_user


def activity_metrics(points: DataFrame) -> DataFrame:
    """One row per activity present in the points: count, distance, climb, largest step."""
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "altitude", "date_time"),
                          "lat", "lon", "altitude", "date_time")
    return (pairs
            .withColumn("km", pair_distance())
            .withColumn("gain_ft", pair_gain_feet())
            .withColumn("step", step_seconds())
            .groupBy("activity_id")
            .agg(F.count(F.lit(1)).alias("point_count"),
                 F.sum("km").alias("distance_km"),
                 F.sum("gain_ft").alias("gain_ft"),
                 F.max("step").alias("max_step_seconds")))


def activity_stats(activities: DataFrame, points: DataFrame,
                   gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Per stored activity: points, signed duration, km, metres climbed, largest gap."""
    metrics = activity_metrics(points)
    acts = activities.select(F.col("id").alias("activity_id"), "user_id",
                             "start_date_time", "end_date_time")
    return (acts.join(metrics, "activity_id", "left")
            .select("activity_id", "user_id",
                    F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count"),
                    F.timestamp_diff("SECOND", F.col("start_date_time"), F.col("end_date_time"))
                    .alias("duration_seconds"),
                    F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
                    (F.col("gain_ft") * F.lit(C.FEET_TO_METRES)).alias("gain_m"),
                    F.col("max_step_seconds").cast("bigint").alias("max_step_seconds"),
                    F.coalesce(F.col("max_step_seconds") >= gap_seconds, F.lit(False))
                    .alias("invalid")))


def user_summary(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """One profile row per stored user."""
    stats = activity_stats(activities, points)
    per_user = stats.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activity_count"),
        (F.sum("duration_seconds") / F.lit(3600.0)).alias("total_hours"),
        F.sum("distance_km").alias("total_km"),
        F.sum(F.coalesce("gain_m", F.lit(0.0))).alias("total_gain_m"),
        F.count_if("invalid").alias("invalid_activity_count"))
    top = most_used_mode_per_user(activities).withColumnRenamed(
        "most_used_transportation_mode", "top_mode")
    return (users.select(F.col("id").alias("user_id"))
            .join(per_user, "user_id", "left")
            .join(top, "user_id", "left")
            .select("user_id",
                    F.coalesce("activity_count", F.lit(0)).cast("bigint").alias("activity_count"),
                    F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"),
                    F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
                    F.coalesce("total_gain_m", F.lit(0.0)).alias("total_gain_m"),
                    F.coalesce("invalid_activity_count", F.lit(0)).cast("bigint")
                    .alias("invalid_activity_count"),
                    "top_mode"))


def yearly_mode_distance(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Per start year and lower-cased mode: activities and kilometres (2 decimals)."""
    labelled = (activities.filter(F.col("transportation_mode").isNotNull())
                .select(F.col("id").alias("activity_id"),
                        F.year("start_date_time").alias("year"),
                        F.lower("transportation_mode").alias("mode")))
    km = (with_previous(points.select("id", "activity_id", "lat", "lon"), "lat", "lon")
          .join(labelled.select("activity_id"), "activity_id", "left_semi")
          .groupBy("activity_id").agg(F.sum(pair_distance()).alias("km")))
    return (labelled.join(km, "activity_id", "left")
            .groupBy("year", "mode")
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.coalesce(F.round(F.sum("km"), 2), F.lit(0.0)).alias("total_km")))


def monthly_user_activity(activities: DataFrame) -> DataFrame:
    """Per user and start month: activities started and signed hours recorded."""
    seconds = F.timestamp_diff("SECOND", F.col("start_date_time"), F.col("end_date_time"))
    return (activities.filter(F.col("start_date_time").isNotNull())
            .groupBy("user_id", F.trunc(F.to_date("start_date_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 (F.sum(seconds) / F.lit(3600.0)).alias("total_hours")))


def hourly_profile(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Per hour of day: points, distinct activities and distinct users.

    Points are first reduced to (hour, activity) counts by partial aggregation,
    so only those small rows meet the activities table.
    """
    per_hour_activity = (points.groupBy(F.hour("date_time").alias("hour"), "activity_id")
                         .agg(F.count(F.lit(1)).alias("n")))
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (per_hour_activity.join(owners, "activity_id", "left")
            .groupBy("hour")
            .agg(F.sum("n").cast("bigint").alias("point_count"),
                 F.count_distinct("activity_id").alias("activity_count"),
                 F.count_distinct("user_id").alias("user_count")))


def mode_transitions(activities: DataFrame) -> DataFrame:
    """Per user, how often one mode follows another, and the mean seconds between them.

    Compares consecutive activities with a mode, by start and id.  The gap is
    negative where the next activity starts before the earlier one ends.
    """
    order = Window.partitionBy("user_id").orderBy("start_date_time", "id")
    moves = (activities.filter(F.col("transportation_mode").isNotNull())
             .select("user_id", F.lower("transportation_mode").alias("from_mode"),
                     F.lead(F.lower("transportation_mode")).over(order).alias("to_mode"),
                     F.timestamp_diff("SECOND", F.col("end_date_time"),
                                      F.lead("start_date_time").over(order)).alias("gap")))
    return (moves.filter(F.col("to_mode").isNotNull()).groupBy("user_id", "from_mode", "to_mode")
            .agg(F.count(F.lit(1)).alias("transition_count"), F.avg("gap").alias("mean_gap_seconds")))


# Reference SQL (DuckDB) over views named like the stored tables.
_METRICS_SQL = """
    WITH o AS (
        SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k FROM geo_points),
    p AS (
        SELECT b.activity_id, b.lat, b.lon, b.altitude, b.date_time,
               a.lat AS plat, a.lon AS plon, a.altitude AS palt, a.date_time AS pt
        FROM o b JOIN o a ON a.activity_id = b.activity_id AND a.k = b.k - 1),
    m AS (
        SELECT activity_id,
            sum(2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(lat - plat) / 2), 2)
                + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))))
                AS km,
            sum(CASE WHEN altitude <> -777 AND palt <> -777 THEN greatest(altitude - palt, 0) END)
                AS gain_ft,
            max(date_diff('second', pt, date_time)) AS max_step
        FROM p GROUP BY activity_id),
    c AS (SELECT activity_id, count(*) AS n FROM geo_points GROUP BY activity_id)
"""

ACTIVITY_STATS_SQL = f"""
{_METRICS_SQL}
SELECT a.id AS activity_id, a.user_id, coalesce(c.n, 0) AS point_count,
       date_diff('second', a.start_date_time, a.end_date_time) AS duration_seconds,
       coalesce(m.km, 0.0) AS distance_km, (m.gain_ft * 0.3048)::DOUBLE AS gain_m,
       m.max_step AS max_step_seconds, coalesce(m.max_step >= 300, false) AS invalid
FROM geo_activities a LEFT JOIN c ON c.activity_id = a.id LEFT JOIN m ON m.activity_id = a.id
"""

USER_SUMMARY_SQL = f"""
{_METRICS_SQL},
s AS (
    SELECT a.user_id, count(*) AS activity_count,
           sum(date_diff('second', a.start_date_time, a.end_date_time)) / 3600.0 AS total_hours,
           sum(coalesce(m.km, 0.0)) AS total_km,
           sum(coalesce((m.gain_ft * 0.3048)::DOUBLE, 0.0)) AS total_gain_m,
           count(*) FILTER (WHERE m.max_step >= 300) AS invalid_activity_count
    FROM geo_activities a LEFT JOIN m ON m.activity_id = a.id GROUP BY a.user_id),
mc AS (
    SELECT user_id, lower(transportation_mode) AS mode, count(*) AS n
    FROM geo_activities WHERE transportation_mode IS NOT NULL GROUP BY 1, 2),
top AS (
    SELECT user_id, mode FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mode) AS r FROM mc)
    WHERE r = 1)
SELECT u.id AS user_id, coalesce(s.activity_count, 0) AS activity_count,
       coalesce(s.total_hours, 0.0) AS total_hours, coalesce(s.total_km, 0.0) AS total_km,
       coalesce(s.total_gain_m, 0.0) AS total_gain_m,
       coalesce(s.invalid_activity_count, 0) AS invalid_activity_count, top.mode AS top_mode
FROM geo_users u LEFT JOIN s ON s.user_id = u.id LEFT JOIN top ON top.user_id = u.id
"""

YEARLY_MODE_DISTANCE_SQL = f"""
{_METRICS_SQL}
SELECT CAST(year(a.start_date_time) AS INTEGER) AS year, lower(a.transportation_mode) AS mode,
       count(*) AS activity_count, coalesce(round(sum(m.km), 2), 0.0) AS total_km
FROM geo_activities a LEFT JOIN m ON m.activity_id = a.id
WHERE a.transportation_mode IS NOT NULL GROUP BY 1, 2
"""

MODE_TRANSITIONS_SQL = """
WITH a AS (SELECT *, lower(transportation_mode) AS mode,
                  row_number() OVER (PARTITION BY user_id ORDER BY start_date_time, id) AS n
           FROM trip_activities WHERE transportation_mode IS NOT NULL)
SELECT x.user_id, x.mode AS from_mode, y.mode AS to_mode, count(*) AS transition_count,
       avg(date_diff('second', x.end_date_time, y.start_date_time)) AS mean_gap_seconds
FROM a x JOIN a y ON y.user_id = x.user_id AND y.n = x.n + 1 GROUP BY 1, 2, 3
"""

MONTHLY_USER_ACTIVITY_SQL = """
SELECT user_id, CAST(date_trunc('month', start_date_time) AS DATE) AS month,
       count(*) AS activity_count,
       sum(date_diff('second', start_date_time, end_date_time)) / 3600.0 AS total_hours
FROM geo_activities WHERE start_date_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(p.date_time) AS INTEGER) AS hour, count(*) AS point_count,
       count(DISTINCT p.activity_id) AS activity_count, count(DISTINCT a.user_id) AS user_count
FROM geo_points p LEFT JOIN geo_activities a ON a.id = p.activity_id GROUP BY 1
"""


def daily_user_distance(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Per user and calendar day: kilometres travelled, points and activities.

    A pair's distance counts on the day of its later point; points count on
    their own day.  Pairs are reduced per (activity, day) right after the
    window, so only those rows meet the activities table.
    """
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "date_time"),
                          "lat", "lon")
    per_activity_day = (pairs.groupBy("activity_id", F.to_date("date_time").alias("day"))
                        .agg(F.coalesce(F.sum(pair_distance()), F.lit(0.0)).alias("km"),
                             F.count(F.lit(1)).alias("points")))
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (per_activity_day.join(owners, "activity_id")
            .groupBy("user_id", "day")
            .agg(F.sum("km").alias("total_km"),
                 F.sum("points").cast("bigint").alias("point_count"),
                 F.count(F.lit(1)).alias("activity_count")))


DAILY_USER_DISTANCE_SQL = """
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k FROM geo_points),
p AS (
    SELECT b.activity_id, CAST(b.date_time AS DATE) AS day,
        CASE WHEN a.id IS NOT NULL THEN
        2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
        END AS km
    FROM o b LEFT JOIN o a ON a.activity_id = b.activity_id AND a.k = b.k - 1),
d AS (SELECT activity_id, day, coalesce(sum(km), 0.0) AS km, count(*) AS n FROM p GROUP BY 1, 2)
SELECT ac.user_id, d.day, sum(d.km) AS total_km, sum(d.n)::BIGINT AS point_count,
       count(*) AS activity_count
FROM d JOIN geo_activities ac ON ac.id = d.activity_id GROUP BY 1, 2
"""
