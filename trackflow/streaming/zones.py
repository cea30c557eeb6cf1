"""Visits to a zone, from GPS points that arrive in any order.

A visit is an unbroken run of points inside the zone.  Which points follow each
other is known only once all have arrived, so runs can't be cut for good while
they do.  Yet nothing can come between two points with successive ids.  Such
points of one kind, inside or outside, are kept as one piece, and pieces merge
whenever the points between them arrive.  The state thus shrinks to the visits
and the stretches between them, whatever order the points came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow import constants as C
from trackflow.functions.geo import haversine
from trackflow.streaming.jobs import BATCH, read_sink, run_stream

PIECES = T.StructType([
    T.StructField("activity_id", T.LongType()), T.StructField("inside", T.BooleanType()),
    T.StructField("first_point_id", T.LongType()), T.StructField("last_point_id", T.LongType()),
    T.StructField("enter_time", T.TimestampNTZType()), T.StructField("leave_time", T.TimestampNTZType()),
    T.StructField("point_count", T.LongType()), T.StructField("whole", T.BooleanType())])


def _join_runs(pieces: DataFrame, opens) -> DataFrame:
    """Merge pieces of an activity up to each one that ``opens`` a new run."""
    order = Window.partitionBy("activity_id").orderBy("first_point_id")
    return (pieces.withColumn("run", F.sum(F.when(opens(order), 1).otherwise(0)).over(order))
            .groupBy("activity_id", "inside", "run")
            .agg(F.min_by("enter_time", "first_point_id").alias("enter_time"),
                 F.max_by("leave_time", "last_point_id").alias("leave_time"),
                 F.min("first_point_id").alias("first_point_id"),
                 F.max("last_point_id").alias("last_point_id"),
                 F.sum("point_count").alias("point_count")).drop("run"))


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """Merge pieces of one kind between which no further point can come."""
    def opens(order):
        follows = ((F.lag("last_point_id").over(order) + 1 == F.col("first_point_id"))
                   & (F.lag("inside").over(order) == F.col("inside")))
        return ~F.coalesce(follows, F.lit(False))

    return _join_runs(pieces, opens)


def _pieces_so_far(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The last merged state and the pieces of all later batches."""
    stored = read_sink(spark, sink, PIECES)
    if before is not None:
        stored = stored.filter(F.col(BATCH) < before)
    last = stored.filter("whole").agg(F.max(BATCH)).first()[0]
    if last is not None:
        stored = stored.filter(F.col(BATCH) >= last)
    return stored.drop(BATCH, "whole")


def stream_zone_visits(spark: SparkSession, points: DataFrame, activities: DataFrame, sink: str,
                       checkpoint: str, lat: float, lon: float, radius_m: float,
                       merge_every: int = 20, trigger: dict | None = None) -> DataFrame:
    """Visits to the zone within ``radius_m`` metres of a position, from a stream of points.

    Each batch writes its pieces to a folder of its own, which a repeated batch
    replaces.  Every ``merge_every`` batches all pieces so far are merged into
    one state, so reading and restarting stay quick.  Every point arrives once.
    Returns the visits known so far, as ``zone_visits_result`` does.
    """
    metres = haversine(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon"), C.EARTH_RADIUS_M)
    seen = points.select(
        "activity_id", F.coalesce(metres <= radius_m, F.lit(False)).alias("inside"),
        F.col("id").alias("first_point_id"), F.col("id").alias("last_point_id"),
        F.col("date_time").alias("enter_time"), F.col("date_time").alias("leave_time"),
        F.lit(1).cast("bigint").alias("point_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces = merge_pieces(batch)
        whole = batch_id % merge_every == merge_every - 1
        if whole:
            pieces = merge_pieces(_pieces_so_far(batch.sparkSession, sink, batch_id).unionByName(pieces))
        (pieces.withColumn("whole", F.lit(whole)).write.mode("overwrite")
         .parquet(f"{sink.rstrip('/')}/{BATCH}={int(batch_id)}"))

    run_stream(seen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), trigger)
    return zone_visits_result(spark, activities, sink)


def zone_visits_result(spark: SparkSession, activities: DataFrame, sink: str) -> DataFrame:
    """One row per visit so far: who, from which to which point, when, and how many points.

    Users come from the activities stored now; points without one give nothing.
    """
    pieces = merge_pieces(_pieces_so_far(spark, sink))
    visits = _join_runs(pieces, lambda order: ~F.col("inside")).filter("inside")
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    return visits.join(owners, "activity_id").select(
        "activity_id", "user_id", "first_point_id", "last_point_id", "enter_time", "leave_time",
        "point_count")


# Reference SQL (DuckDB) for the default zone, over views named like the tables.
STREAM_ZONE_VISITS_SQL = """
WITH p AS (
    SELECT *, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(lat - 39.91) / 2), 2)
           + cos(radians(39.91)) * cos(radians(lat)) * pow(sin(radians(lon - 116.397) / 2), 2)))) <= 1000
           AS inside,
           row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k FROM geo_points),
r AS (SELECT *, k - row_number() OVER (PARTITION BY activity_id ORDER BY id) AS run FROM p WHERE inside)
SELECT r.activity_id, any_value(a.user_id) AS user_id, min(r.id) AS first_point_id,
       max(r.id) AS last_point_id, arg_min(r.date_time, r.id) AS enter_time,
       arg_max(r.date_time, r.id) AS leave_time, count(*) AS point_count
FROM r JOIN geo_activities a ON a.id = r.activity_id GROUP BY r.activity_id, r.run
"""
