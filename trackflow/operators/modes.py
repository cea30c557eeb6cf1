"""Learning the transport mode from how a trajectory moves.

Motion features are computed per activity with the shared track-order
window (speed, acceleration, turning, stops, climb), then a Spark ML random
forest learns the labelled modes.  Everything runs in the JVM; the features
are one small row per activity, so training data grows with activities, not
with points.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.geo import haversine
from trackflow.functions.tracks import pair_distance, step_seconds, with_previous

FEATURES = ["point_count", "duration_s", "distance_m", "mean_step_s", "mean_speed",
            "p50_speed", "p90_speed", "max_speed", "std_speed", "mean_abs_accel",
            "p90_abs_accel", "stop_share", "mean_turn", "climb_rate", "mean_altitude",
            "straightness", "start_hour"]


def _bearing() -> F.Column:
    """Initial bearing of a pair, in radians."""
    phi1, phi2 = F.radians("prev_lat"), F.radians("lat")
    dlmb = F.radians(F.col("lon") - F.col("prev_lon"))
    return F.atan2(F.sin(dlmb) * F.cos(phi2),
                   F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlmb))


def motion_features(points: DataFrame) -> DataFrame:
    """One row of motion statistics per activity with at least two points."""
    pairs = with_previous(points.select("id", "activity_id", "lat", "lon", "altitude", "date_time"),
                          "lat", "lon", "altitude", "date_time")
    step = step_seconds()
    moves = (pairs.filter(F.col("prev_date_time").isNotNull())
             .withColumn("step", step)
             .withColumn("dist", pair_distance(C.EARTH_RADIUS_M))
             .withColumn("speed", F.when(F.col("step") > 0, F.col("dist") / F.col("step")))
             .withColumn("heading", _bearing())
             .withColumn("climb", F.when((F.col("altitude") != C.UNKNOWN_ALTITUDE)
                                         & (F.col("prev_altitude") != C.UNKNOWN_ALTITUDE),
                                         (F.col("altitude") - F.col("prev_altitude")) * C.FEET_TO_METRES)))
    order = Window.partitionBy("activity_id").orderBy("id")
    turning = F.abs(F.col("heading") - F.lag("heading").over(order))
    moves = (moves.withColumn("accel", F.when(F.col("step") > 0,
                                              (F.col("speed") - F.lag("speed").over(order))
                                              / F.col("step")))
             .withColumn("turn", F.least(turning, F.lit(2 * 3.141592653589793) - turning)))
    per_activity = moves.groupBy("activity_id").agg(
        (F.count(F.lit(1)) + 1).alias("point_count"),
        F.sum("step").alias("duration_s"),
        F.sum("dist").alias("distance_m"),
        F.avg("step").alias("mean_step_s"),
        F.avg("speed").alias("mean_speed"),
        F.percentile_approx("speed", 0.5, 1000).alias("p50_speed"),
        F.percentile_approx("speed", 0.9, 1000).alias("p90_speed"),
        F.max("speed").alias("max_speed"),
        F.stddev("speed").alias("std_speed"),
        F.avg(F.abs("accel")).alias("mean_abs_accel"),
        F.percentile_approx(F.abs("accel"), 0.9, 1000).alias("p90_abs_accel"),
        F.avg(F.when(F.col("speed") < 0.5, 1.0).otherwise(0.0)).alias("stop_share"),
        F.avg("turn").alias("mean_turn"),
        (F.sum(F.greatest(F.col("climb"), F.lit(0.0))) / F.greatest(F.sum("dist"), F.lit(1.0)))
        .alias("climb_rate"),
        F.avg(F.when(F.col("altitude") != C.UNKNOWN_ALTITUDE, F.col("altitude"))).alias("mean_altitude"),
        F.min_by(F.struct("prev_lat", "prev_lon"), "id").alias("first"),
        F.max_by(F.struct("lat", "lon"), "id").alias("last"),
        F.hour(F.min_by("prev_date_time", "id")).alias("start_hour"))
    direct = haversine(F.col("first.prev_lat"), F.col("first.prev_lon"), F.col("last.lat"),
                       F.col("last.lon"), C.EARTH_RADIUS_M)
    return (per_activity
            .withColumn("straightness", direct / F.greatest(F.col("distance_m"), F.lit(1.0)))
            .drop("first", "last")
            .fillna(0.0, subset=FEATURES))


def mode_classifier(activities: DataFrame, points: DataFrame, num_trees: int = 200,
                    max_depth: int = 10, seed: int = 7, holdout_divisor: int = 5) -> DataFrame:
    """Predicted transport mode of every activity with at least two points.

    Trains a random forest on labelled activities (lower-cased mode) whose id
    is not divisible by ``holdout_divisor``; those divisible by it are held
    out for evaluation.  Returns activity_id and predicted_mode, always one of
    the training modes; no rows when there is nothing to learn from.
    """
    stored = activities.select(F.col("id").alias("activity_id"))
    features = motion_features(points.join(stored, "activity_id", "left_semi"))
    labels = (activities.filter(F.col("transportation_mode").isNotNull())
              .select(F.col("id").alias("activity_id"),
                      F.lower("transportation_mode").alias("mode")))
    data = features.join(labels, "activity_id", "left").checkpoint()
    train = data.filter(F.col("mode").isNotNull()
                        & (F.pmod(F.col("activity_id"), F.lit(holdout_divisor)) != 0))
    if train.limit(1).count() == 0:
        return data.limit(0).select("activity_id", F.col("mode").alias("predicted_mode"))
    indexer = StringIndexer(inputCol="mode", outputCol="label").fit(train)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label",
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             indexer, forest]).fit(train)
    to_mode = IndexToString(inputCol="prediction", outputCol="predicted_mode",
                            labels=indexer.labels)
    scored = model.stages[2].transform(model.stages[0].transform(data))
    return to_mode.transform(scored).select("activity_id", "predicted_mode")
