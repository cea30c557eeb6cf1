"""Track-quality jobs over the stored points: gaps, repeats, jumps and bounds.

All pair-based jobs share one window over each activity's points in id order
(see ``trackflow.functions.tracks``): one shuffle by activity, bounded window
partitions, everything else row-local or a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.tracks import (pair_distance, step_seconds, track_order,
                                        with_previous)


def recording_gaps(points: DataFrame, gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Every consecutive pair whose forward time step is at least ``gap_seconds``."""
    pairs = with_previous(points.select("id", "activity_id", "date_time"), "id", "date_time")
    return (pairs.withColumn("gap_seconds", step_seconds())
            .filter(F.col("gap_seconds") >= gap_seconds)
            .select("activity_id", F.col("prev_id").alias("from_point_id"),
                    F.col("id").alias("to_point_id"), "gap_seconds"))


def split_at_gaps(points: DataFrame, gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Cut each activity into segments at forward gaps of at least ``gap_seconds``.

    A running sum of "new segment" flags over track order numbers the
    segments; both windows share the activity partitioning.
    """
    pairs = with_previous(points.select("id", "activity_id", "date_time"), "date_time")
    flagged = pairs.withColumn(
        "cut", F.when(F.col("prev_date_time").isNull() | (step_seconds() >= gap_seconds), 1)
        .otherwise(0))
    running = track_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = flagged.withColumn("segment_no", F.sum("cut").over(running).cast("int"))
    return (seg.groupBy("activity_id", "segment_no")
            .agg(F.min("id").alias("first_point_id"), F.max("id").alias("last_point_id"),
                 F.count(F.lit(1)).alias("point_count"),
                 F.min_by("date_time", "id").alias("start_time"),
                 F.max_by("date_time", "id").alias("end_time")))


def backward_time_steps(points: DataFrame) -> DataFrame:
    """Points recorded earlier than their predecessor in track order."""
    pairs = with_previous(points.select("id", "activity_id", "date_time"), "date_time")
    return (pairs.withColumn("step_seconds", step_seconds())
            .filter(F.col("step_seconds") < 0)
            .select(F.col("id").alias("point_id"), "activity_id", "step_seconds"))


def repeated_fixes(points: DataFrame) -> DataFrame:
    """Points repeating the previous point's position and time exactly."""
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "date_time"),
                          "id", "lat", "lon", "date_time")
    same = ((F.col("lat") == F.col("prev_lat")) & (F.col("lon") == F.col("prev_lon"))
            & (F.col("date_time") == F.col("prev_date_time")))
    return pairs.filter(same).select(F.col("id").alias("point_id"), "activity_id",
                                     F.col("prev_id").alias("prev_point_id"))


def speed_outliers(points: DataFrame, max_mps: float = 100.0) -> DataFrame:
    """Points reached from their predecessor faster than ``max_mps`` metres/second."""
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "date_time"),
                          "id", "lat", "lon", "date_time")
    step = step_seconds()
    speed = F.try_divide(pair_distance(C.EARTH_RADIUS_M), step)
    return (pairs.filter(step > 0)
            .withColumn("speed_mps", speed)
            .filter(F.col("speed_mps") > max_mps)
            .select(F.col("id").alias("point_id"), "activity_id",
                    F.col("prev_id").alias("prev_point_id"), "speed_mps"))


def coordinate_quality(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Per activity: points, 0,0 fixes, out-of-range coordinates, unknown altitudes."""
    per_activity = points.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.count_if((F.col("lat") == 0) & (F.col("lon") == 0)).alias("zero_fix_count"),
        F.count_if((F.abs("lat") > 90) | (F.abs("lon") > 180)).alias("out_of_range_count"),
        F.count_if(F.col("altitude") == C.UNKNOWN_ALTITUDE).alias("unknown_altitude_count"))
    counts = ["point_count", "zero_fix_count", "out_of_range_count", "unknown_altitude_count"]
    return (activities.select(F.col("id").alias("activity_id"))
            .join(per_activity, "activity_id", "left")
            .select("activity_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def activity_bounds(points: DataFrame) -> DataFrame:
    """Bounding box, least and greatest time and point count per activity."""
    return points.groupBy("activity_id").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time"),
        F.count(F.lit(1)).alias("point_count"))


# Reference SQL (DuckDB) over views named like the stored tables.
_PAIRS_SQL = """
    WITH ordered AS (
        SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k
        FROM geo_points)
    SELECT b.*, a.id AS prev_id, a.lat AS prev_lat, a.lon AS prev_lon,
           a.altitude AS prev_altitude, a.date_time AS prev_date_time
    FROM ordered b JOIN ordered a ON a.activity_id = b.activity_id AND a.k = b.k - 1
"""

RECORDING_GAPS_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT activity_id, prev_id AS from_point_id, id AS to_point_id,
       date_diff('second', prev_date_time, date_time) AS gap_seconds
FROM p WHERE date_diff('second', prev_date_time, date_time) >= 300
"""

SPLIT_AT_GAPS_SQL = """
WITH o AS (
    SELECT *, lag(date_time) OVER (PARTITION BY activity_id ORDER BY id) AS pt FROM geo_points),
f AS (
    SELECT *, sum(CASE WHEN pt IS NULL OR date_diff('second', pt, date_time) >= 300 THEN 1 ELSE 0 END)
              OVER (PARTITION BY activity_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS seg
    FROM o)
SELECT activity_id, CAST(seg AS INTEGER) AS segment_no, min(id) AS first_point_id,
       max(id) AS last_point_id, count(*) AS point_count,
       arg_min(date_time, id) AS start_time, arg_max(date_time, id) AS end_time
FROM f GROUP BY activity_id, seg
"""

BACKWARD_TIME_STEPS_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT id AS point_id, activity_id, date_diff('second', prev_date_time, date_time) AS step_seconds
FROM p WHERE date_time < prev_date_time
"""

REPEATED_FIXES_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT id AS point_id, activity_id, prev_id AS prev_point_id
FROM p WHERE lat = prev_lat AND lon = prev_lon AND date_time = prev_date_time
"""

SPEED_OUTLIERS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
s AS (
    SELECT id, activity_id, prev_id,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))))
        / date_diff('second', prev_date_time, date_time) AS speed_mps
    FROM p WHERE date_diff('second', prev_date_time, date_time) > 0)
SELECT id AS point_id, activity_id, prev_id AS prev_point_id, speed_mps FROM s WHERE speed_mps > 100
"""

COORDINATE_QUALITY_SQL = """
SELECT a.id AS activity_id, count(p.id) AS point_count,
       count(*) FILTER (WHERE p.lat = 0 AND p.lon = 0) AS zero_fix_count,
       count(*) FILTER (WHERE abs(p.lat) > 90 OR abs(p.lon) > 180) AS out_of_range_count,
       count(*) FILTER (WHERE p.altitude = -777) AS unknown_altitude_count
FROM geo_activities a LEFT JOIN geo_points p ON p.activity_id = a.id
GROUP BY a.id
"""

ACTIVITY_BOUNDS_SQL = """
SELECT activity_id, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon,
       max(lon) AS max_lon, min(date_time) AS first_time, max(date_time) AS last_time,
       count(*) AS point_count
FROM geo_points GROUP BY activity_id
"""
