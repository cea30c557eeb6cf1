"""Cleaning and thinning of recorded tracks.

Whether a point stays depends on the points kept before it, so each activity is
scanned in order inside a task.  An activity holds at most a few thousand points,
and activities are spread over all tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow import constants as C

METRES_PER_DEGREE = 111_320


def _metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    phi1, phi2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((phi2 - phi1) / 2) ** 2
         + math.cos(phi1) * math.cos(phi2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * C.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def drop_reasons(lats: list, lons: list, micros: list, max_mps: float) -> list[str | None]:
    """Why each point of a track goes, in track order; None for those that stay."""
    reasons: list[str | None] = []
    last = None
    for lat, lon, at in zip(lats, lons, micros):
        reason = None
        if lat == 0 and lon == 0:
            reason = "zero_fix"
        elif lat is None or lon is None or not (abs(lat) <= 90 and abs(lon) <= 180):
            reason = "out_of_range"
        elif at is None or (last and at <= last[2]):
            reason = "not_later"
        elif last and _metres(last[0], last[1], lat, lon) > max_mps * (at - last[2]) / 1e6:
            reason = "too_fast"
        else:
            last = lat, lon, at
        reasons.append(reason)
    return reasons


def judge_points(points: DataFrame, max_mps: float = 300.0) -> DataFrame:
    """The points with drop_reason: zero_fix, out_of_range, not_later, too_fast or NULL.

    The last two compare a point with its activity's last kept point.
    """
    def judge(track: pa.Table) -> pa.Table:
        track = track.sort_by("id")
        reasons = drop_reasons(track["lat"].to_pylist(), track["lon"].to_pylist(),
                               track["date_time"].cast(pa.int64()).to_pylist(), max_mps)
        return track.append_column("drop_reason", pa.array(reasons, pa.string()))

    schema = T.StructType([*points.schema.fields, T.StructField("drop_reason", T.StringType())])
    return points.groupBy("activity_id").applyInArrow(judge, schema)


def corrected_times(activities: DataFrame, kept: DataFrame) -> DataFrame:
    """The activities, from their first to their last kept point; as they were without any."""
    times = (kept.groupBy(F.col("activity_id").alias("of"))
             .agg(F.min_by("date_time", "id").alias("first_time"),
                  F.max_by("date_time", "id").alias("last_time")))
    return (activities.join(times, F.col("id") == F.col("of"), "left")
            .withColumn("start_date_time", F.coalesce("first_time", "start_date_time"))
            .withColumn("end_date_time", F.coalesce("last_time", "end_date_time"))
            .select(*activities.columns))


def outline(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Mask of the points that keep a line's shape within the tolerance (Douglas-Peucker)."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    stretches = [(0, len(x) - 1)]
    while stretches:
        start, end = stretches.pop()
        if end - start < 2:
            continue
        dx, dy = x[end] - x[start], y[end] - y[start]
        px, py = x[start + 1:end] - x[start], y[start + 1:end] - y[start]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length > 0 else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        furthest = int(away.argmax())
        if away[furthest] > tolerance:
            middle = start + 1 + furthest
            keep[middle] = True
            stretches += [(start, middle), (middle, end)]
    return keep


def simplify_tracks(points: DataFrame, tolerance_m: float = 10.0) -> DataFrame:
    """The points that keep each track's shape within ``tolerance_m`` metres.

    Distances are measured on a plane that touches the track at the latitude of
    its first point.
    """
    def thin(track: pa.Table) -> pa.Table:
        track = track.sort_by("id")
        lat, lon = track["lat"].to_numpy(), track["lon"].to_numpy()
        x = METRES_PER_DEGREE * math.cos(math.radians(lat[0])) * lon
        return track.filter(pa.array(outline(x, METRES_PER_DEGREE * lat, tolerance_m)))

    return points.groupBy("activity_id").applyInArrow(thin, points.schema)
