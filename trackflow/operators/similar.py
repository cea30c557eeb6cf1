"""Trips that follow nearly the same path, by the Fréchet distance between them.

Two such trips start near each other and end near each other, so only trips that share
a small cell at both ends are compared.  Their outer bounds must agree too.  What is
left is checked exactly, on the lines between the points and not just on the points, for
many pairs of trips at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators.cleaning import METRES_PER_DEGREE, judge_points
from trackflow.session import checkpoint_root

_CELL = 4  # side of a cell, in greatest distances
_BLOCK = 1 << 16  # points of the pairs that are checked at once


def _free(spot: np.ndarray, start: np.ndarray, end: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """From where to where each stretch, from start to end, is within reach of its spot.

    All are complex numbers.  Both results are shares of the stretch's length; from is
    above to where nothing is.
    """
    step, away = end - start, start - spot
    near_start, near_end = np.abs(away) <= reach, np.abs(end - spot) <= reach
    a, b = step.real ** 2 + step.imag ** 2, away.real * step.real + away.imag * step.imag
    root = b * b - a * (away.real ** 2 + away.imag ** 2 - reach * reach)
    with np.errstate(divide="ignore", invalid="ignore"):
        half = np.sqrt(root)
        low, high = (-b - half) / a, (-b + half) / a
    crossed = (root >= 0) & (a > 0) & (low <= 1) & (high >= 0)
    low = np.where(near_start, 0.0, np.where(crossed, np.clip(low, 0, 1), np.where(near_end, 1.0, 2.0)))
    high = np.where(near_end, 1.0, np.where(crossed, np.clip(high, 0, 1), np.where(near_start, 0.0, -1.0)))
    return low, high


def _while_waiting(spot: np.ndarray, line: np.ndarray, reach: float) -> np.ndarray:
    """0 for each stretch of a line that can be reached from its start within reach of the spot, else infinity."""
    low, high = _free(spot[:, None], line[:, :-1], line[:, 1:], reach)
    passed = np.logical_and.accumulate((low == 0) & (high == 1), axis=1)
    reached = low == 0
    reached[:, 1:] &= passed[:, :-1]
    return np.where(reached, 0.0, np.inf)


def _all_within(p: np.ndarray, p_size: np.ndarray, q: np.ndarray, q_size: np.ndarray, reach: float) -> np.ndarray:
    """The decision of ``within_frechet`` for each row of p and q, lines of complex numbers filled up at the end."""
    rows, height, width = np.arange(len(p)), p.shape[1] - 1, q.shape[1] - 1
    first_row, first_column = _while_waiting(p[:, 0], q, reach), _while_waiting(q[:, 0], p, reach)
    # on_q[i]: the earliest spot on stretch j of q that can be reached while at point i of p; on_p[i]: that on
    # stretch i of p while at point j of q.  All stretches with the same i + j are taken at once.
    on_q, on_p = np.full((len(p), height + 1), np.inf), np.full((len(p), height), np.inf)
    within = np.zeros(len(p), bool)
    for both in range(height + width - 1):
        if both < width:
            on_q[:, 0] = first_row[:, both]
        if both < height:
            on_p[:, both] = first_column[:, both]
        i = np.arange(max(0, both - width + 1), min(height, both + 1))
        j = both - i
        left, below = on_q[:, i], on_p[:, i]
        low, high = _free(p[:, i + 1], q[:, j], q[:, j + 1], reach)
        spot = np.where(below < np.inf, low, np.maximum(low, left))
        on_q[:, i + 1] = np.where(spot <= high, spot, np.inf)
        low, high = _free(q[:, j + 1], p[:, i], p[:, i + 1], reach)
        spot = np.where(left < np.inf, low, np.maximum(low, below))
        on_p[:, i] = np.where(spot <= high, spot, np.inf)
        ended = rows[p_size + q_size - 4 == both]
        within[ended] = on_q[ended, p_size[ended] - 1] < np.inf
    ends = np.abs(p[rows, p_size - 1] - q[rows, q_size - 1])
    return within & (np.abs(p[:, 0] - q[:, 0]) <= reach) & (ends <= reach)


def within_frechet(p: np.ndarray, q: np.ndarray, reach: float) -> bool:
    """Whether one can go along both lines, never backwards, and never be further apart than reach."""
    if max(np.hypot(*(p[0] - q[0])), np.hypot(*(p[-1] - q[-1]))) > reach:
        return False
    p, q = (line[None, :, 0] + 1j * line[None, :, 1] for line in (p, q))
    return bool(_all_within(p, np.array([p.shape[1]]), q, np.array([q.shape[1]]), reach)[0])


def _filled(lats: pd.Series, lons: pd.Series, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths in metres as rows of complex numbers, filled up with zeros, and their numbers of points."""
    sizes = lats.map(len).to_numpy()
    used = np.arange(sizes.max()) < sizes[:, None]
    lines = np.zeros(used.shape, complex)
    lines[used] = (np.concatenate(lons.to_numpy()) * np.repeat(METRES_PER_DEGREE * across, sizes)
                   + 1j * METRES_PER_DEGREE * np.concatenate(lats.to_numpy()))
    return lines, sizes


def same_paths(a_lats: pd.Series, a_lons: pd.Series, b_lats: pd.Series, b_lons: pd.Series, max_m: float) -> pd.Series:
    """Whether the two paths of each row are at most ``max_m`` metres apart."""
    longest = np.maximum(a_lats.map(len).to_numpy(), b_lats.map(len).to_numpy())
    order, found, at = np.argsort(-longest, kind="stable"), np.zeros(len(a_lats), bool), 0
    while at < len(order):  # paths of like length together, so that little is filled up
        block = order[at:at + max(1, _BLOCK // int(longest[order[at]]))]
        at += len(block)
        across = np.cos(np.radians([lats[0] for lats in a_lats.iloc[block]]))
        found[block] = _all_within(*_filled(a_lats.iloc[block], a_lons.iloc[block], across),
                                   *_filled(b_lats.iloc[block], b_lons.iloc[block], across), max_m)
    return pd.Series(found)


def trip_paths(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Path of each trip (an activity with a mode) through the points that cleaning keeps, if at least 2."""
    trips = activities.filter(F.col("transportation_mode").isNotNull()).select(F.col("id").alias("activity_id"))
    kept = judge_points(points.select("id", "activity_id", "lat", "lon", "date_time")
                        .join(trips, "activity_id", "left_semi")).filter(F.col("drop_reason").isNull())
    path = F.array_sort(F.collect_list(F.struct("id", "lat", "lon")))
    return (kept.groupBy("activity_id").agg(path.alias("path"), *[
                edge(name).alias(f"{side}_{name}") for name in ("lat", "lon")
                for side, edge in (("min", F.min), ("max", F.max))])
            .filter(F.size("path") >= 2)
            .withColumn("lats", F.col("path.lat")).withColumn("lons", F.col("path.lon")).drop("path"))


def nearby_pairs(paths: DataFrame, max_m: float) -> DataFrame:
    """Pairs of trips (a_activity_id < b_activity_id) that share a cell at both ends and agree in their bounds."""
    degrees = max_m / METRES_PER_DEGREE * (1 + 1e-9)
    side = _CELL * degrees

    def cell(value: Column) -> Column:
        return F.floor(value / side)

    def reached(value: Column, around: Column | float) -> Column:
        return F.sequence(cell(F.greatest(value - around, F.lit(-180.0))), cell(F.least(value + around, F.lit(180.0))))

    bounds = [f"{edge}_{name}" for edge in ("min", "max") for name in ("lat", "lon")]
    ends = {"from": 1, "to": -1}
    spots = paths.select("activity_id", *bounds, *[F.element_at(f"{name}s", at).alias(f"{end}_{name}")
                                                   for end, at in ends.items() for name in ("lat", "lon")])
    a, b = (spots.select(*[F.col(name).alias(f"{trip}_{name}") for name in spots.columns]) for trip in "ab")
    arounds = {"lat": F.lit(degrees), "lon": degrees / F.cos(F.radians("a_from_lat"))}
    near = F.col("a_activity_id") < F.col("b_activity_id")
    for name, around in arounds.items():
        for edge in ("min", "max", *ends):
            near &= F.abs(F.col(f"a_{edge}_{name}") - F.col(f"b_{edge}_{name}")) <= around
        for end in ends:
            a = a.withColumn(f"{end}_{name}", F.explode(reached(F.col(f"a_{end}_{name}"), around)))
            b = b.withColumn(f"{end}_{name}", cell(F.col(f"b_{end}_{name}")))
    # sizes are judged before the cells are listed, so neither side may be gathered for looking small
    return (a.hint("merge").join(b, [f"{end}_{name}" for end in ends for name in arounds]).filter(near)
            .select("a_activity_id", "b_activity_id"))


def similar_trips(activities: DataFrame, points: DataFrame, max_m: float = 50.0) -> DataFrame:
    """Pairs of trips (activity_a < activity_b) whose paths are at most ``max_m`` metres apart.

    Distances are measured on a plane that touches the globe at the latitude where
    activity_a starts.  Opposite directions differ; time and mode play no part.
    """
    checkpoint_root(points.sparkSession)
    paths = trip_paths(activities, points).checkpoint()
    pairs = nearby_pairs(paths, max_m)
    for trip in "ab":  # pairs are dealt out by trip, so those of a crowded place are checked by many tasks
        path = paths.select(*[F.col(name).alias(f"{trip}_{name}") for name in ("activity_id", "lats", "lons")])
        pairs = pairs.join(path.hint("merge"), f"{trip}_activity_id")

    @F.pandas_udf("boolean")
    def same_path(a_lats: pd.Series, a_lons: pd.Series, b_lats: pd.Series, b_lons: pd.Series) -> pd.Series:
        return same_paths(a_lats, a_lons, b_lats, b_lons, max_m)

    return (pairs.filter(same_path("a_lats", "a_lons", "b_lats", "b_lons"))
            .select(F.col("a_activity_id").alias("activity_a"), F.col("b_activity_id").alias("activity_b")))
