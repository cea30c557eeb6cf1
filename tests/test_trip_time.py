"""Travel times: accuracy on held-out trips, and trips with faulty or missing positions."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trackflow.operators.trip_time import predict_trip_times, trip_time_model, trips
from trackflow.sources.tables import read_table


def test_held_out_trips_beat_the_median_of_their_mode(spark):
    folder = os.path.join(data_root(), "sf0.1")
    activities, points = (read_table(spark, folder, name) for name in ("trip_activities", "trip_points"))
    known = trips(activities, points)
    held_out = F.col("activity_id") % 5 == 0
    medians = (known.filter(~held_out).groupBy("mode")
               .agg(F.percentile("seconds", 0.5).alias("median")))
    predicted = trip_time_model(activities, points)
    good, usual, total, everything = (known.join(predicted, "activity_id").join(medians, "mode", "left").agg(
        F.count_if(held_out & (F.abs(F.col("predicted_seconds") / F.col("seconds") - 1) <= 0.25)),
        F.count_if(held_out & (F.abs(F.col("median") / F.col("seconds") - 1) <= 0.25)),
        F.count_if(held_out), F.count(F.lit(1))).first())
    assert everything == known.count() == predicted.count()
    assert total >= 30 and good >= 0.6 * total and good > usual


def test_odd_trips_get_a_finite_time(spark):
    schema = ("activity_id bigint, user_id string, mode string, hour int, metres double, seconds double")
    past = [(i, f"u{i % 3}", "bus", 8 + i % 9, 500.0 * (1 + i % 7), 100.0 * (1 + i % 7)) for i in range(60)]
    odd = [(100, "u1", "bus", 8, None, 1.0), (101, "new", "boat", 8, 900.0, 1.0), (102, None, "boat", 8, None, 1.0),
           (103, "u2", "bus", 3, 0.0, 1.0), (104, "u2", "bus", 3, 2e7, 1.0), (105, "u0", "bus", 9, 2000.0, 1.0)]
    known = spark.createDataFrame(past + odd, schema)
    found = dict(map(tuple, predict_trip_times(known, F.col("activity_id") < 100).collect()))
    assert len(found) == 66 and all(math.isfinite(s) and s > 0 for s in found.values())
    assert found[105] == pytest.approx(400, rel=0.15)
    with pytest.raises(ValueError):
        predict_trip_times(known, F.lit(False))
