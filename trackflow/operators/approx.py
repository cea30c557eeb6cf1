"""Approximate aggregates for very large point sets.

Sketches keep the per-group state small and mergeable, so each task sends a
fixed-size summary instead of its rows: HyperLogLog++ for distinct users and
the Greenwald-Khanna style quantile summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.tracks import pair_distance, step_seconds, with_previous
from trackflow.operators.places import with_cells


def approx_distinct_users_per_cell(activities: DataFrame, points: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Per visited cell: exact point count and a HyperLogLog++ estimate of its users."""
    per_activity = (with_cells(points.select("activity_id", "lat", "lon"))
                    .groupBy("cell_lat", "cell_lon", "activity_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (per_activity.join(owners, "activity_id", "left")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.sum("n").cast("bigint").alias("point_count"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_user_count")))


def _mode_speeds(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Point-to-point speeds (m/s) of pairs with a positive step, with mode and time."""
    modes = (activities.filter(F.col("transportation_mode").isNotNull())
             .select(F.col("id").alias("activity_id"),
                     F.lower("transportation_mode").alias("mode")))
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "date_time")
                          .join(modes.select("activity_id"), "activity_id", "left_semi"),
                          "lat", "lon", "date_time")
    step = step_seconds()
    speeds = (pairs.filter(step > 0)
              .select("activity_id", "date_time",
                      F.try_divide(pair_distance(C.EARTH_RADIUS_M), step).alias("speed")))
    return speeds.join(modes, "activity_id")


def speed_quantiles_by_mode(activities: DataFrame, points: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Per lower-cased mode: pair count and approximate p50, p90 and p99 speed (m/s).

    The relative rank error of ``percentile_approx`` is 1/accuracy.
    """
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (_mode_speeds(activities, points)
            .groupBy("mode")
            .agg(F.count(F.lit(1)).alias("pair_count"), q.alias("q"))
            .select("mode", "pair_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def speed_profile_by_hour(activities: DataFrame, points: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Per lower-cased mode and hour of day (of the later point): pairs, p50 and p90 speed."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (_mode_speeds(activities, points)
            .groupBy("mode", F.hour("date_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pair_count"), q.alias("q"))
            .select("mode", "hour", "pair_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def approx_top_cells(points: DataFrame, k: int = 100) -> DataFrame:
    """The k most visited cells by point count.

    Counts are exact: partial aggregation leaves at most one row per cell per
    task, and the top k is taken with a bounded heap, so no sketch is needed.
    """
    return (with_cells(points.select("lat", "lon"))
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("approx_point_count"))
            .orderBy(F.desc("approx_point_count"), "cell_lat", "cell_lon")
            .limit(k))


# Reference SQL (DuckDB): the exact top 100 cells, ties by cell.
APPROX_TOP_CELLS_SQL = """
SELECT CAST(round_even(lat * 1000, 0) AS BIGINT) AS cell_lat,
       CAST(round_even(lon * 1000, 0) AS BIGINT) AS cell_lon, count(*) AS approx_point_count
FROM geo_points GROUP BY 1, 2 ORDER BY approx_point_count DESC, cell_lat, cell_lon LIMIT 100
"""
