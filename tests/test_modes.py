"""The mode classifier learns modes that move differently, and beats the majority guess."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from trackflow.operators import modes as MD
from trackflow.sources.tables import ACTIVITIES_SCHEMA, POINTS_SCHEMA


def test_classifier_on_generated_tracks(spark):
    # made-up tracks: each mode has its own typical speed, sampling and jitter
    speeds = {"walk": (1.3, 0.3), "bike": (4.5, 1.0), "car": (13.0, 4.0), "train": (30.0, 3.0)}
    weights = {"walk": 0.4, "bike": 0.2, "car": 0.25, "train": 0.15}
    rng = np.random.default_rng(5)
    acts, pts, pid = [], [], 1
    t0 = dt.datetime(2009, 6, 1, 8)
    modes = rng.choice(list(weights), size=400, p=list(weights.values()))
    for k, mode in enumerate(modes):
        aid = 1000 + k
        mean, sd = speeds[mode]
        lat, lon, t = 39.9, 116.4, t0 + dt.timedelta(hours=k)
        start = t
        for _ in range(int(rng.integers(30, 80))):
            step = int(rng.integers(2, 6))
            v = max(0.0, rng.normal(mean, sd))
            heading = rng.normal(0.6, 0.3 if mode == "walk" else 0.05)
            lat += v * step * np.cos(heading) / 111_000
            lon += v * step * np.sin(heading) / 85_000
            t += dt.timedelta(seconds=step)
            pts.append((pid, aid, round(float(lat), 6), round(float(lon), 6), 100, 0.0, t))
            pid += 1
        acts.append((aid, f"u{k % 20}", str(mode) if k % 3 else str(mode).upper(), start, t))
    a = spark.createDataFrame(acts, ACTIVITIES_SCHEMA)
    p = spark.createDataFrame(pts, POINTS_SCHEMA)
    pred = MD.mode_classifier(a, p, num_trees=50)
    truth = a.select(F.col("id").alias("activity_id"), F.lower("transportation_mode").alias("mode"))
    joined = pred.join(truth, "activity_id")
    assert pred.count() == 400
    held = joined.filter(F.pmod("activity_id", F.lit(5)) == 0)
    n = held.count()
    right = held.filter(F.col("mode") == F.col("predicted_mode")).count()
    majority = held.filter(F.col("mode") == "walk").count()
    assert n >= 30 and right / n >= 0.6 and right > majority
    assert {r[0] for r in pred.select("predicted_mode").distinct().collect()} <= set(speeds)
