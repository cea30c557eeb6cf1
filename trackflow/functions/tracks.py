"""Track order: an activity's points by ascending id, and consecutive pairs.

A pair is two points of one activity that are adjacent in track order; pairs
never cross activities.  Pairs come from ``lag`` over a window partitioned by
activity, so the points are shuffled once by ``activity_id`` and every window
partition is one activity (at most a few thousand points by the load cap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.geo import haversine


def track_order() -> Window:
    """Window over one activity's points in ascending id order."""
    return Window.partitionBy("activity_id").orderBy("id")


def with_previous(points: DataFrame, *cols: str) -> DataFrame:
    """Add ``prev_<col>`` for each named column: the value at the previous point."""
    prev = [F.lag(c).over(track_order()).alias(f"prev_{c}") for c in cols]
    return points.select("*", *prev)


def step_seconds(prev_time: str = "prev_date_time", time: str = "date_time") -> Column:
    """Signed seconds from the previous fix to this one."""
    return F.timestamp_diff("SECOND", F.col(prev_time), F.col(time))


def pair_distance(radius: float = C.EARTH_RADIUS_KM) -> Column:
    """Haversine distance of a pair, in the unit of ``radius``."""
    return haversine(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"), radius)


def pair_gain_feet() -> Column:
    """Climb of a pair in feet; NULL when either altitude is unknown."""
    valid = ((F.col("prev_altitude") != C.UNKNOWN_ALTITUDE)
             & (F.col("altitude") != C.UNKNOWN_ALTITUDE))
    return F.when(valid, F.greatest(F.col("altitude").cast("long") - F.col("prev_altitude").cast("long"),
                                       F.lit(0).cast("long")))
