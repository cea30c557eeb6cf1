"""Geometry as Spark column expressions (they stay inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow import constants as C


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              radius: float = C.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance 2R*asin(sqrt(h)) between two points in degrees.

    ``h`` is capped at 1 so rounding noise near antipodes cannot leave asin's
    domain.  The result is in the unit of ``radius``.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2))
    # least() would skip a NULL h, so cap with when() to keep NULL inputs NULL
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius) * F.asin(F.sqrt(capped))


def grid_cell(coord: Column, decimals: int = C.CELL_DECIMALS) -> Column:
    """Integer grid index: coord * 10^decimals rounded half to even, as bigint."""
    return F.rint(coord * F.lit(10.0 ** decimals)).cast("bigint")


def cell_bounds(value: float, decimals: int = C.CELL_DECIMALS) -> tuple[float, float]:
    """A coordinate range that holds every value falling in ``value``'s cell.

    The range is slightly wider than the cell; it is used as an extra filter
    that Parquet can push down, while the exact test stays ``grid_cell``.
    """
    scale = 10.0 ** decimals
    cell = round(value * scale)
    slack = 1e-6 / scale
    return (cell - 0.5) / scale - slack, (cell + 0.5) / scale + slack
