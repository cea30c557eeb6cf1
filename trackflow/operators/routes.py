"""Routes that many people travel, as unbroken sequences of map cells.

Comparing all stretches of all trips by their cells would be far too much, so
stretches get short names first.  A name is the first place where a stretch occurs,
and a stretch of twice the length is named by the names of its halves.  Only
stretches that enough people travelled keep a name, so the lengths stop doubling
soon.  A stretch of any length between is then told by the names of its beginning
and its end, which overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import grid_cell
from trackflow.operators.cleaning import judge_points
from trackflow.session import checkpoint_root

_STRETCH = ["cell_count", "head", "tail"]  # equal for stretches of the same cells


def trip_cells(activities: DataFrame, points: DataFrame, decimals: int = 2) -> DataFrame:
    """The cells that each trip passes: trip, user_id, pos from 0, cell_lat and cell_lon.

    Trips are activities with a mode.  Only points that cleaning keeps count, and a
    cell that repeats the one just before it is left out.
    """
    trips = (activities.filter(F.col("transportation_mode").isNotNull())
             .select(F.col("id").alias("activity_id"), "user_id"))
    kept = judge_points(points.select("id", "activity_id", "lat", "lon", "date_time")
                        .join(trips, "activity_id", "left_semi")).filter(F.col("drop_reason").isNull())
    order = Window.partitionBy("activity_id").orderBy("id")
    cell = F.struct(grid_cell(F.col("lat"), decimals).alias("lat"), grid_cell(F.col("lon"), decimals).alias("lon"))
    entered = (kept.select("activity_id", "id", cell.alias("cell"))
               .withColumn("before", F.lag("cell").over(order))
               .filter(F.col("before").isNull() | (F.col("before") != F.col("cell")))
               .withColumn("pos", F.row_number().over(order) - 1))
    return entered.join(trips, "activity_id").select(
        F.col("activity_id").alias("trip"), "user_id", "pos",
        F.col("cell.lat").alias("cell_lat"), F.col("cell.lon").alias("cell_lon"))


def _named(stretches: DataFrame, key: list[str], min_users: int) -> DataFrame:
    """Name stretches with an equal key alike; those of fewer than ``min_users`` people go."""
    names = (stretches.groupBy(*key)
             .agg(F.min(F.struct("trip", "pos")).alias("name"), F.count_distinct("user_id").alias("users"))
             .filter(F.col("users") >= min_users).drop("users"))
    return stretches.join(names, key).select("trip", "user_id", "pos", "name").checkpoint()


def _stretches(names: DataFrame, length: int, shortest: int) -> DataFrame:
    """Stretches of ``length`` to twice that length less one cell, by the names of their two ends."""
    head = names.select("trip", "user_id", "pos", F.col("name").alias("head"), F.explode(
        F.sequence(F.lit(max(length, shortest)), F.lit(2 * length - 1))).alias("cell_count"))
    tail = names.select("trip", F.col("pos").alias("end"), F.col("name").alias("tail"))
    return (head.withColumn("end", F.col("pos") + F.col("cell_count") - length).join(tail, ["trip", "end"])
            .select("trip", "user_id", "pos", *_STRETCH))


def frequent_routes(activities: DataFrame, points: DataFrame, min_users: int = 3,
                    min_cells: int = 3) -> DataFrame:
    """Routes of at least ``min_cells`` cells that at least ``min_users`` people travelled.

    A route that is part of a longer one with as many people is left out.  Routes have
    no greatest length.  Where enough people share n cells in a row, each of their trips
    gives about n * n / 2 stretches to count.
    """
    checkpoint_root(activities.sparkSession)
    cells = trip_cells(activities, points).checkpoint()
    names, length, found, more = _named(cells, ["cell_lat", "cell_lon"], min_users), 1, [], True
    while more:
        more = not names.isEmpty()
        if 2 * length > min_cells or not more:
            found.append(_stretches(names, length, min_cells))
        halves = (names.withColumnRenamed("name", "head")
                  .join(names.select("trip", (F.col("pos") - length).alias("pos"), F.col("name").alias("tail")),
                        ["trip", "pos"]))
        if more:
            names, length = _named(halves, ["head", "tail"], min_users), 2 * length
    stretches = reduce(DataFrame.unionByName, found).checkpoint()

    routes = (stretches.groupBy(*_STRETCH, "trip", "user_id").agg(F.min("pos").alias("pos"))
              .groupBy(*_STRETCH)
              .agg(F.count_distinct("user_id").alias("user_count"), F.count(F.lit(1)).alias("trip_count"),
                   F.min(F.struct("trip", "pos")).alias("first"))
              .filter(F.col("user_count") >= min_users).checkpoint())
    # a route has as many people as a longer one only if it has as many as one that is a cell longer
    parts = routes.select(F.col("first.trip").alias("trip"), (F.col("cell_count") - 1).alias("cell_count"),
                          F.explode(F.array(F.col("first.pos"), F.col("first.pos") + 1)).alias("pos"), "user_count")
    covered = (parts.join(stretches.drop("user_id"), ["trip", "pos", "cell_count"])
               .select(*_STRETCH, "user_count").distinct())
    cell = F.concat_ws(":", "cell_lat", "cell_lon")
    passed = cells.groupBy("trip").agg(F.array_sort(F.collect_list(F.struct("pos", cell.alias("cell")))).alias("cells"))
    return (routes.join(covered, [*_STRETCH, "user_count"], "left_anti")
            .withColumn("trip", F.col("first.trip")).join(passed, "trip")
            .select(F.array_join(F.slice(F.col("cells.cell"), F.col("first.pos") + 1, F.col("cell_count")), " ")
                    .alias("route"),
                    F.col("cell_count").cast("bigint").alias("cell_count"), "user_count", "trip_count"))
