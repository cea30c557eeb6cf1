"""The standard questions over the stored users, activities and trackpoints.

Each function takes the stored DataFrames and returns a lazy DataFrame; the
hard-coded values of the classic report are parameters with those defaults.
Ties are broken by ascending key so every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.geo import cell_bounds, grid_cell
from trackflow.functions.numeric import ratio_half_up
from trackflow.functions.tracks import (pair_distance, pair_gain_feet, step_seconds,
                                        with_previous)


def dataset_counts(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """One row with the row counts of users, activities and trackpoints.

    The three scans are tagged and unioned into one global aggregate, so each
    table is counted by partial aggregation without any join.
    """
    tagged = (users.select(F.lit(0).alias("t"))
              .unionByName(activities.select(F.lit(1).alias("t")))
              .unionByName(points.select(F.lit(2).alias("t"))))
    return tagged.agg(
        F.count_if(F.col("t") == 0).cast("bigint").alias("user_count"),
        F.count_if(F.col("t") == 1).cast("bigint").alias("activity_count"),
        F.count_if(F.col("t") == 2).cast("bigint").alias("trackpoint_count"),
    )


def avg_activities_per_user(activities: DataFrame) -> DataFrame:
    """Mean activities per user over users with at least one, 4 decimals half up."""
    per_user = activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.when(F.count(F.lit(1)) > 0,
               ratio_half_up(F.sum("n"), F.count(F.lit(1)), 4)).alias("avg_activities"))


def top_users_by_activity_count(activities: DataFrame, n: int = 20) -> DataFrame:
    """Users ranked by activity count, descending; ties by user id."""
    return (activities.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("activity_count"))
            .orderBy(F.desc("activity_count"), F.asc("user_id"))
            .limit(n))


def users_by_mode(activities: DataFrame, mode: str = "taxi") -> DataFrame:
    """Distinct users with an activity of ``mode``, compared case-insensitively."""
    return (activities
            .filter(F.lower(F.col("transportation_mode")) == F.lower(F.lit(mode)))
            .select("user_id").distinct()
            .orderBy("user_id"))


def mode_counts(activities: DataFrame) -> DataFrame:
    """Activities per lower-cased transport mode; NULL modes left out."""
    return (activities.filter(F.col("transportation_mode").isNotNull())
            .groupBy(F.lower("transportation_mode").alias("transportation_mode"))
            .agg(F.count(F.lit(1)).alias("activity_count"))
            .orderBy(F.desc("activity_count"), F.asc("transportation_mode")))


def _per_year(activities: DataFrame) -> DataFrame:
    """Per start year: activity count, summed signed seconds and rounded hours."""
    seconds = F.timestamp_diff("SECOND", F.col("start_date_time"), F.col("end_date_time"))
    return (activities.filter(F.col("start_date_time").isNotNull())
            .groupBy(F.year("start_date_time").alias("year"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.sum(seconds).alias("seconds"))
            .withColumn("total_hours", ratio_half_up(F.col("seconds"), 3600, 2)))


def _peak_years(activities: DataFrame) -> DataFrame:
    """One row: the peak year by activities and by rounded hours, with their values.

    The per-year table is tiny; a single global aggregate picks both peaks with
    ``min_by`` over (-metric, year), so the earliest year wins a tie.
    """
    years = _per_year(activities)
    by_count = F.struct(-F.col("activity_count"), F.col("year"))
    by_hours = F.struct(-F.col("total_hours"), F.col("year"))
    return years.agg(
        F.min_by("year", by_count).alias("activities_year"),
        F.min_by("activity_count", by_count).alias("activity_count"),
        F.min_by("year", by_hours).alias("hours_year"),
        F.min_by("total_hours", by_hours).alias("total_hours"),
    )


def year_most_activities(activities: DataFrame) -> DataFrame:
    """The start year with the most activities; earliest on a tie; no row if empty."""
    return (_peak_years(activities)
            .filter(F.col("activities_year").isNotNull())
            .select(F.col("activities_year").cast("int").alias("year"),
                    F.col("activity_count").cast("bigint")))


def year_most_hours(activities: DataFrame) -> DataFrame:
    """The start year with the most recorded hours (2 decimals, half up)."""
    return (_peak_years(activities)
            .filter(F.col("hours_year").isNotNull())
            .select(F.col("hours_year").cast("int").alias("year"), "total_hours"))


def compare_peak_years(activities: DataFrame) -> DataFrame:
    """Whether the peak-activity year is the peak-hours year (NULLs equal)."""
    peaks = _peak_years(activities)
    return peaks.select(
        F.col("activities_year").cast("int").alias("activities_year"),
        F.col("hours_year").cast("int").alias("hours_year"),
        F.col("activities_year").eqNullSafe(F.col("hours_year")).alias("same_year"))


def total_distance(activities: DataFrame, points: DataFrame, user_id: str = "112",
                   year: int = 2008, mode: str = "walk") -> DataFrame:
    """Haversine kilometres over consecutive pairs of one user's activities.

    The activities are selected first (user and start-year range reach the
    Parquet scan) and the points are semi-joined to them before the window,
    so only the selected tracks are shuffled and ordered.
    """
    chosen = (activities
              .filter((F.col("user_id") == F.lit(user_id))
                      & (F.col("start_date_time") >= F.make_timestamp_ntz(
                          F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
                      & (F.col("start_date_time") < F.make_timestamp_ntz(
                          F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
                      & (F.lower(F.col("transportation_mode")) == F.lower(F.lit(mode))))
              .select(F.col("id").alias("activity_id")))
    track = points.join(chosen, "activity_id", "left_semi")
    pairs = with_previous(track.select("id", "activity_id", "lat", "lon"), "lat", "lon")
    return pairs.agg(
        F.coalesce(F.round(F.sum(pair_distance()), 2), F.lit(0.0)).alias("total_km"))


def top_users_by_altitude_gain(activities: DataFrame, points: DataFrame,
                               n: int = 20) -> DataFrame:
    """Users ranked by metres climbed over valid consecutive pairs.

    Pairs touching an unknown altitude are void.  Gains are summed per
    activity right after the window (same partitioning, no new exchange),
    and only the per-activity sums meet the activities table.
    """
    pairs = with_previous(points.select("id", "activity_id", "altitude"), "altitude")
    per_activity = (pairs.withColumn("gain", pair_gain_feet())
                    .groupBy("activity_id")
                    .agg(F.sum("gain").alias("feet"), F.count("gain").alias("valid_pairs")))
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    per_user = (per_activity.join(owners, "activity_id")
                .groupBy("user_id")
                .agg(F.sum("feet").alias("feet"), F.sum("valid_pairs").alias("valid_pairs"))
                .filter(F.col("valid_pairs") > 0))
    return (per_user
            .select("user_id",
                    ratio_half_up(F.col("feet") * F.lit(3048), 10000, 2)
                    .alias("total_meters_gained"))
            .orderBy(F.desc("total_meters_gained"), F.asc("user_id"))
            .limit(n))


def invalid_activities_per_user(activities: DataFrame, points: DataFrame,
                                gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Per user, activities with a forward time step of at least ``gap_seconds``."""
    pairs = with_previous(points.select("id", "activity_id", "date_time"), "date_time")
    invalid = (pairs.filter(step_seconds() >= gap_seconds)
               .select("activity_id").distinct())
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (invalid.join(owners, "activity_id")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("invalid_activity_count"))
            .orderBy(F.desc("invalid_activity_count"), F.asc("user_id")))


def users_at_location(activities: DataFrame, points: DataFrame, lat: float = 39.91,
                      lon: float = 116.397, decimals: int = 3) -> DataFrame:
    """Distinct users with a point in the grid cell of (lat, lon).

    A slightly wider coordinate range is filtered first so Parquet can skip
    row groups; the exact test compares half-to-even rounded grid indices.
    """
    lat_lo, lat_hi = cell_bounds(lat, decimals)
    lon_lo, lon_hi = cell_bounds(lon, decimals)
    scale = 10.0 ** decimals
    hits = (points
            .filter(F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi))
            .filter((grid_cell(F.col("lat"), decimals) == F.rint(F.lit(lat) * F.lit(scale)).cast("bigint"))
                    & (grid_cell(F.col("lon"), decimals) == F.rint(F.lit(lon) * F.lit(scale)).cast("bigint")))
            .select("activity_id").distinct())
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return hits.join(owners, "activity_id").select("user_id").distinct().orderBy("user_id")


def most_used_mode_per_user(activities: DataFrame) -> DataFrame:
    """Each user's most frequent lower-cased mode; smallest mode on a tie."""
    counts = (activities.filter(F.col("transportation_mode").isNotNull())
              .groupBy("user_id", F.lower("transportation_mode").alias("mode"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("user_id").orderBy(F.desc("n"), F.asc("mode"))
    return (counts.withColumn("r", F.row_number().over(best))
            .filter(F.col("r") == 1)
            .select("user_id", F.col("mode").alias("most_used_transportation_mode"))
            .orderBy("user_id"))


# Reference SQL (DuckDB dialect) for each question, over views named like the
# stored tables.  Track order uses self-joins on the previous id, so these check
# the window logic independently.
_PAIRS_SQL = """
    WITH ordered AS (
        SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k
        FROM geo_points)
    SELECT b.*, a.id AS prev_id, a.lat AS prev_lat, a.lon AS prev_lon,
           a.altitude AS prev_altitude, a.date_time AS prev_date_time
    FROM ordered b JOIN ordered a ON a.activity_id = b.activity_id AND a.k = b.k - 1
"""

DATASET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM geo_users) AS user_count,
       (SELECT count(*) FROM geo_activities) AS activity_count,
       (SELECT count(*) FROM geo_points) AS trackpoint_count
"""

AVG_ACTIVITIES_PER_USER_SQL = """
SELECT round(CAST(sum(n) AS DECIMAL(38, 12)) / count(*), 4)::DOUBLE AS avg_activities
FROM (SELECT user_id, count(*) AS n FROM geo_activities GROUP BY user_id)
"""

TOP_USERS_BY_ACTIVITY_COUNT_SQL = """
SELECT user_id, count(*) AS activity_count FROM geo_activities
GROUP BY user_id ORDER BY activity_count DESC, user_id LIMIT 20
"""

USERS_BY_MODE_SQL = """
SELECT DISTINCT user_id FROM geo_activities
WHERE lower(transportation_mode) = 'taxi' ORDER BY user_id
"""

MODE_COUNTS_SQL = """
SELECT lower(transportation_mode) AS transportation_mode, count(*) AS activity_count
FROM geo_activities WHERE transportation_mode IS NOT NULL
GROUP BY 1 ORDER BY activity_count DESC, transportation_mode
"""

YEAR_MOST_ACTIVITIES_SQL = """
SELECT CAST(year(start_date_time) AS INTEGER) AS year, count(*) AS activity_count
FROM geo_activities WHERE start_date_time IS NOT NULL
GROUP BY 1 ORDER BY activity_count DESC, year LIMIT 1
"""

YEAR_MOST_HOURS_SQL = """
WITH y AS (
    SELECT CAST(year(start_date_time) AS INTEGER) AS year,
           sum(date_diff('second', start_date_time, end_date_time)) AS s
    FROM geo_activities WHERE start_date_time IS NOT NULL GROUP BY 1)
SELECT year, round(CAST(s AS DECIMAL(38, 6)) / 3600, 2)::DOUBLE AS total_hours
FROM y ORDER BY total_hours DESC, year LIMIT 1
"""

COMPARE_PEAK_YEARS_SQL = f"""
WITH a AS ({YEAR_MOST_ACTIVITIES_SQL}), h AS ({YEAR_MOST_HOURS_SQL})
SELECT (SELECT year FROM a) AS activities_year, (SELECT year FROM h) AS hours_year,
       (SELECT year FROM a) IS NOT DISTINCT FROM (SELECT year FROM h) AS same_year
"""

TOTAL_DISTANCE_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
sel AS (SELECT id FROM geo_activities WHERE user_id = '112'
        AND year(start_date_time) = 2008 AND lower(transportation_mode) = 'walk')
SELECT coalesce(round(sum(2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin(radians(lat - prev_lat) / 2), 2)
    + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))))), 2), 0.0)
    AS total_km
FROM p WHERE activity_id IN (SELECT id FROM sel)
"""

TOP_USERS_BY_ALTITUDE_GAIN_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT a.user_id,
       round(CAST(sum(greatest(p.altitude - p.prev_altitude, 0)) AS DECIMAL(38, 0)) * 0.3048, 2)::DOUBLE
           AS total_meters_gained
FROM p JOIN geo_activities a ON a.id = p.activity_id
WHERE p.altitude <> -777 AND p.prev_altitude <> -777
GROUP BY a.user_id ORDER BY total_meters_gained DESC, a.user_id LIMIT 20
"""

INVALID_ACTIVITIES_PER_USER_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT a.user_id, count(DISTINCT p.activity_id) AS invalid_activity_count
FROM p JOIN geo_activities a ON a.id = p.activity_id
WHERE date_diff('second', p.prev_date_time, p.date_time) >= 300
GROUP BY a.user_id ORDER BY invalid_activity_count DESC, a.user_id
"""

USERS_AT_LOCATION_SQL = """
SELECT DISTINCT a.user_id FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id
WHERE round_even(p.lat * 1000, 0) = round_even(39.91 * 1000, 0)
  AND round_even(p.lon * 1000, 0) = round_even(116.397 * 1000, 0)
ORDER BY a.user_id
"""

MOST_USED_MODE_PER_USER_SQL = """
WITH c AS (
    SELECT user_id, lower(transportation_mode) AS mode, count(*) AS n
    FROM geo_activities WHERE transportation_mode IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mode) AS k FROM c)
SELECT user_id, mode AS most_used_transportation_mode FROM r WHERE k = 1 ORDER BY user_id
"""
