"""Travel times learnt from past trips.

The logarithm of a trip's duration is regressed on its mode of transport, the
distance between its ends and the hour of departure.  People who are slower or
faster than that on their past trips get a correction, the smaller the fewer
trips they have.  Only what is known at departure enters a prediction.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.geo import haversine
from trackflow.session import checkpoint_root

CAUTION = 3  # past trips that count as being neither slower nor faster
SPREAD = 1.35  # errors beyond so many deviations pull on the fit no more than linearly


def trips(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Trips with what is known at departure, and their duration in seconds.

    A trip is an activity with a mode, two points or more and an end after its
    start.  metres is the distance between its first and last point, and null if
    one of them is the fix 0, 0 of a device without reception.
    """
    ends = (points.groupBy(F.col("activity_id").alias("of"))
            .agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("lat", "lon"), "id").alias("a"),
                 F.max_by(F.struct("lat", "lon"), "id").alias("b")).filter("n >= 2"))
    lost = ((F.col("a.lat") == 0) & (F.col("a.lon") == 0)) | ((F.col("b.lat") == 0) & (F.col("b.lon") == 0))
    metres = haversine(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"), C.EARTH_RADIUS_M)
    return (activities.filter("transportation_mode is not null and end_date_time > start_date_time")
            .join(ends, F.col("id") == F.col("of"))
            .select(F.col("id").alias("activity_id"), "user_id", F.lower("transportation_mode").alias("mode"),
                    F.hour("start_date_time").alias("hour"), F.when(~lost, metres).alias("metres"),
                    F.timestamp_diff("SECOND", F.col("start_date_time"), F.col("end_date_time"))
                    .cast("double").alias("seconds")))


def _regression() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="mode", outputCol="mode_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="mode_number", outputCol="mode_flags"),
        VectorAssembler(inputCols=["log_metres"], outputCol="distance"),
        Interaction(inputCols=["mode_flags", "distance"], outputCol="mode_distance"),
        VectorAssembler(inputCols=["mode_flags", "distance", "mode_distance", "morning", "noon"],
                        outputCol="features"),
        LinearRegression(labelCol="log_seconds", featuresCol="features", loss="huber", epsilon=SPREAD,
                         regParam=1e-3, maxIter=200)])


def predict_trip_times(known: DataFrame, learn_from: Column) -> DataFrame:
    """Predicted seconds of each trip, learnt from the trips that ``learn_from`` selects.

    ``known`` is what ``trips`` returns.  Trips without a usable distance get the
    median duration of their mode, or of all trips if the mode is new.
    """
    checkpoint_root(known.sparkSession)
    turn = F.col("hour") * (2 * math.pi / 24)
    rows = (known.withColumn("learns", learn_from)
            .withColumn("log_metres", F.ln(F.greatest("metres", F.lit(10.0))))
            .withColumn("log_seconds", F.when(F.col("learns"), F.ln("seconds")))
            .withColumn("morning", F.sin(turn)).withColumn("noon", -F.cos(turn))
            .drop("seconds", "metres", "hour").checkpoint())
    past = rows.filter("learns")
    medians = past.groupBy("mode").agg(F.percentile_approx("log_seconds", 0.5).alias("usual"))
    overall = past.agg(F.percentile_approx("log_seconds", 0.5), F.count("log_metres")).first()
    if overall[0] is None:
        raise ValueError("there is no past trip to learn from")
    usual = rows.join(medians, "mode", "left").withColumn("usual", F.coalesce("usual", F.lit(overall[0])))
    if not overall[1]:
        return usual.select("activity_id", F.exp("usual").alias("predicted_seconds"))
    fitted = _regression().fit(past.filter("log_metres is not null"))
    scored = fitted.transform(rows.filter("log_metres is not null")).select(
        "activity_id", "user_id", "mode", "log_seconds", "prediction")
    habits = (scored.filter("log_seconds is not null").groupBy("user_id", "mode")
              .agg((F.sum(F.col("log_seconds") - F.col("prediction")) / (F.count(F.lit(1)) + CAUTION))
                   .alias("habit")))
    by_distance = (scored.join(habits, ["user_id", "mode"], "left")
                   .select("activity_id", F.exp(F.col("prediction") + F.coalesce("habit", F.lit(0.0)))
                           .alias("predicted_seconds")))
    return by_distance.unionByName(usual.filter("log_metres is null").select(
        "activity_id", F.exp("usual").alias("predicted_seconds")))


def trip_time_model(activities: DataFrame, points: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Predicted seconds of every trip; trips whose id ``holdout_divisor`` divides are not learnt from."""
    return predict_trip_times(trips(activities, points),
                              F.pmod("activity_id", F.lit(holdout_divisor)) != 0)
