"""Places that matter: stays at nearly the same spot, joined over all people.

Stays within a given distance are linked, and a place is everything that links
connect.  A crowded stop has far too many links to list them, so stays are first
gathered in grid cells small enough that all stays of a cell are linked.  Cells
are then linked through one stay each.  Only neighbouring cells that this
leaves in different places are compared stay by stay, until one link is found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.geo import haversine
from trackflow.functions.graph import connected_components
from trackflow.operators.places import stay_points

_REACH = 3  # rows of cells that a link can span, on either side


class _Grid:
    """Cells on the globe whose stays are all within half of ``link_m`` of each other.

    Latitudes are cut into bands of equal height.  Each band is cut into as many
    columns as keep them no wider than high, so cells are alike up to the poles.
    """

    def __init__(self, link_m: float):
        self.link = link_m / C.EARTH_RADIUS_M
        self.height = math.degrees(self.link / (2 * math.sqrt(2)) * (1 - 1e-9))

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def _cosines(self, band: Column) -> tuple[Column, Column]:
        """Smallest and largest cosine of the latitudes in a band."""
        edges = [F.cos(F.radians(F.greatest(F.lit(-90.0), F.least(F.lit(90.0), edge * self.height - 90))))
                 for edge in (band, band + 1)]
        crosses = (band * self.height <= 90) & ((band + 1) * self.height >= 90)
        return (F.greatest(F.lit(0.0), F.least(*edges)),
                F.when(crosses, F.lit(1.0)).otherwise(F.greatest(*edges)))

    def columns(self, band: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(self._cosines(band)[1] * 360 / self.height))

    def column(self, lon: Column, band: Column) -> Column:
        return F.floor((lon + 180) * self.columns(band) / 360)

    def neighbours(self, cells: DataFrame) -> DataFrame:
        """Pairs of cells (low, high) between which a link is possible; cells has cell and spot."""
        own, other = F.col("cell.band"), F.col("other")
        near = cells.select("cell", F.explode(F.sequence(own - _REACH - 1, own + _REACH + 1)).alias("other"))
        width, many = F.lit(360.0) / self.columns(own), self.columns(other)
        # the widest difference in longitude that a link between the two bands can have
        narrow = F.sqrt(self._cosines(own)[0] * self._cosines(other)[0])
        sine = math.sin(self.link / 2) / F.greatest(narrow, F.lit(1e-12))
        wide = F.when(sine < 1, F.degrees(2 * F.asin(F.least(sine, F.lit(1.0))))).otherwise(F.lit(360.0))
        first = F.floor((F.col("cell.column") * width - wide) * many / 360) - 1
        last = F.floor(((F.col("cell.column") + 1) * width + wide) * many / 360) + 1
        reached = near.select("cell", "other", many.alias("many"), F.explode(
            F.sequence(first, F.least(last, first + many - 1))).alias("column"))
        listed = reached.select(F.col("cell").alias("low"), F.struct(
            F.col("other").alias("band"), F.pmod("column", "many").alias("column")).alias("high"))
        return (listed.filter(F.col("low") < F.col("high"))
                .join(cells.select(F.col("cell").alias("high")), "high"))


def _touch(link_m: float):
    """A pandas function telling whether any stay of one cell is linked with any of another."""
    radius = C.EARTH_RADIUS_M

    def touch(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = False
        if len(here) and len(there):
            lat, lon = np.radians(there["lat"].to_numpy()), np.radians(there["lon"].to_numpy())
            rows = max(1, 2_000_000 // len(there))
            for at in range(0, len(here), rows):
                part = here.iloc[at:at + rows]
                phi, lmb = (np.radians(part[name].to_numpy())[:, None] for name in ("lat", "lon"))
                h = np.sin((lat - phi) / 2) ** 2 + np.cos(phi) * np.cos(lat) * np.sin((lon - lmb) / 2) ** 2
                if (2 * radius * np.arcsin(np.sqrt(np.minimum(h, 1))) <= link_m).any():
                    found = True
                    break
        rows = (here if len(here) else there).head(1 if found else 0)
        return pd.DataFrame({"src": rows["place_low"], "dst": rows["place_high"]})

    return touch


def linked_places(stays: DataFrame, link_m: float) -> DataFrame:
    """Add place to stays (lat, lon and any other columns): equal for stays that links connect.

    Two stays are linked when they are at most ``link_m`` metres apart.
    """
    grid = _Grid(link_m)
    band = grid.band(F.col("lat"))
    located = stays.withColumn("cell", F.struct(
        band.alias("band"), F.pmod(grid.column(F.col("lon"), band), grid.columns(band)).alias("column")))
    cells = located.groupBy("cell").agg(F.min(F.struct("lat", "lon")).alias("spot")).checkpoint()
    pairs = (grid.neighbours(cells).join(cells.select(F.col("cell").alias("low"), F.col("spot").alias("a")), "low")
             .join(cells.select(F.col("cell").alias("high"), F.col("spot").alias("b")), "high")
             .select("low", "high", (haversine(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"),
                                               C.EARTH_RADIUS_M) <= link_m).alias("linked")).checkpoint())
    joined = connected_components(pairs.filter("linked").select(F.col("low").alias("src"),
                                                                F.col("high").alias("dst")))
    named = (cells.select("cell").join(joined.withColumnRenamed("node", "cell"), "cell", "left")
             .select("cell", F.coalesce("component", "cell").alias("place")).checkpoint())

    open_pairs = (pairs.filter("not linked")
                  .join(named.select(F.col("cell").alias("low"), F.col("place").alias("place_low")), "low")
                  .join(named.select(F.col("cell").alias("high"), F.col("place").alias("place_high")), "high")
                  .filter("place_low != place_high"))
    spots = located.select("cell", "lat", "lon").distinct()
    # columns named anew, as both sides come from the same tables
    columns = [F.col(name).alias(name) for name in ("low", "high", "place_low", "place_high", "lat", "lon")]
    sides = [open_pairs.join(spots.withColumnRenamed("cell", side), side).select(*columns).groupBy("low", "high")
             for side in ("low", "high")]
    place = named.schema["place"].dataType.simpleString()
    touching = sides[0].cogroup(sides[1]).applyInPandas(_touch(link_m), f"src {place}, dst {place}")
    merged = connected_components(touching)
    final = (named.join(merged.withColumnRenamed("node", "place"), "place", "left")
             .select("cell", F.coalesce("component", "place").alias("place")))
    return located.join(final, "cell").drop("cell")


def significant_places(activities: DataFrame, points: DataFrame, link_m: float = 100.0) -> DataFrame:
    """Places where people stayed, with visits, visitors and seconds spent.

    Stays come from ``stay_points``.  place_id is the smallest first_point_id of a
    place's stays, lat and lon their mean position.
    """
    stays = stay_points(activities, points).checkpoint()
    return (linked_places(stays, link_m).groupBy("place")
            .agg(F.min("first_point_id").alias("place_id"), F.avg("lat").alias("lat"),
                 F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("stay_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.sum(F.timestamp_diff("SECOND", F.col("arrive"), F.col("leave"))).alias("total_seconds"))
            .drop("place"))
