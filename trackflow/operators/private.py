"""Visit counts that can be published without giving any single person away.

Somebody who visits many cells would show in many counts, so each person counts in
a limited number of them.  Every count then gets random noise, wide enough to hide
whether a person with all their cells is in the data.  Cells without visitors get
noise too, or their zero would tell that nobody was there.
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import cell_bounds, grid_cell

DECIMALS = 2  # cells of a hundredth of a degree


def _noise(scale: float, secret: str) -> Column:
    """Whole random numbers, each ``exp(1 / scale)`` times rarer than its neighbour nearer to 0.

    They are drawn from a hash of the cell and a secret of this run.  A task that runs
    again after a lost executor therefore repeats its noise, as a second draw for the
    same count would reveal part of it.  Whole numbers leave no trace of the count in
    the last digits of a fraction.
    """
    def draw(part: str) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), F.lit(part), "cell_lat", "cell_lon"), 256)
        uniform = (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / 2.0 ** 52
        return F.floor(F.log(uniform) * F.lit(-scale)).cast("double")

    return draw("above") - draw("below")


def private_cell_counts(activities: DataFrame, points: DataFrame, epsilon: float = 1.0, max_cells: int = 10,
                        lat_cells: tuple[int, int] = (3980, 4000),
                        lon_cells: tuple[int, int] = (11630, 11650)) -> DataFrame:
    """Noisy number of visitors of every cell of an area, ends included.

    Leaving out one person changes the probability of any result by a factor of at most
    ``exp(epsilon)``.  That holds for one run: two published runs add up their epsilons.
    A person with more than ``max_cells`` cells counts in some of them, picked by a hash
    of person and cell, so nobody else's data has a say in it.  Counts may be negative.
    The secret behind the noise is part of the query plan: publish the counts, not the plan.
    """
    if not (epsilon > 0 and math.isfinite(epsilon)) or max_cells < 1:
        raise ValueError("epsilon must be positive and finite, and max_cells at least 1")
    secret = secrets.token_hex(32)
    inside = F.lit(True)
    for name, (first, last) in (("lat", lat_cells), ("lon", lon_cells)):
        low, high = (cell_bounds(edge / 10 ** DECIMALS, DECIMALS) for edge in (first, last))
        inside &= F.col(name).between(low[0], high[1]) & grid_cell(F.col(name), DECIMALS).between(first, last)
    visits = (points.filter(inside)
              .select("activity_id", grid_cell(F.col("lat"), DECIMALS).alias("cell_lat"),
                      grid_cell(F.col("lon"), DECIMALS).alias("cell_lon")).distinct()
              .join(activities.select(F.col("id").alias("activity_id"), "user_id"), "activity_id")
              .filter(F.col("user_id").isNotNull())
              .select("user_id", "cell_lat", "cell_lon").distinct())
    pick = Window.partitionBy("user_id").orderBy(F.xxhash64("user_id", "cell_lat", "cell_lon"), "cell_lat", "cell_lon")
    counted = (visits.withColumn("nth", F.row_number().over(pick)).filter(F.col("nth") <= max_cells)
               .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("people")))
    area = (points.sparkSession.range(lat_cells[0], lat_cells[1] + 1).withColumnRenamed("id", "cell_lat")
            .select("cell_lat", F.explode(F.sequence(F.lit(lon_cells[0]).cast("long"),
                                                     F.lit(lon_cells[1]).cast("long"))).alias("cell_lon")))
    return (area.join(counted, ["cell_lat", "cell_lon"], "left")
            .select("cell_lat", "cell_lon", (F.coalesce("people", F.lit(0)) + _noise(max_cells / epsilon, secret))
                    .alias("visitors")))
