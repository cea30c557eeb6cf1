"""Comparison of landed track files with the stored activities and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.operators import ingest as I

POINT_VALUES = ("lat", "lon", "altitude", "date_time")


def compare_points(landed: DataFrame, stored: DataFrame,
                   values: tuple[str, ...] = POINT_VALUES) -> DataFrame:
    """Per activity: landed_points, stored_points and first_difference.

    ``landed`` points are numbered by seq, ``stored`` ones by ascending id.
    first_difference is the first position whose values disagree or that only
    one side has; NULL if there is none.
    """
    order = Window.partitionBy("activity_id").orderBy("id")
    sides = (landed.select("activity_id", "seq", F.lit(1).alias("landed"), *values)
             .unionByName(stored.select("activity_id", F.row_number().over(order).alias("seq"),
                                        F.lit(0).alias("landed"), *values)))
    spread = [bound(name).alias(f"{label}_{name}") for name in values
              for label, bound in (("low", F.min), ("high", F.max))]
    places = (sides.groupBy("activity_id", "seq")
              .agg(F.sum("landed").alias("landed"), F.count_if(F.col("landed") == 0).alias("stored"),
                   *spread))
    agrees = (F.col("landed") > 0) & (F.col("stored") > 0)
    for name in values:
        agrees &= F.col(f"low_{name}").eqNullSafe(F.col(f"high_{name}"))
    return (places.groupBy("activity_id")
            .agg(F.sum("landed").alias("landed_points"), F.sum("stored").alias("stored_points"),
                 F.min(F.when(~agrees, F.col("seq"))).cast("bigint").alias("first_difference")))


def reconcile_store(plt_lines: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Status of every landed or stored activity: conflict, new, missing, same or changed.

    Several landed files with one activity id are a conflict.  An activity is
    the same if its user, times and whole point sequence agree.
    """
    landed = (I.build_activities(plt_lines).groupBy(F.col("id").alias("landed_id"))
              .agg(F.count(F.lit(1)).alias("files"), F.min("user_id").alias("landed_user"),
                   F.min("start_date_time").alias("landed_start"),
                   F.min("end_date_time").alias("landed_end")))
    compared = compare_points(I.build_trackpoints(plt_lines), points)
    equal = (F.col("user_id").eqNullSafe(F.col("landed_user"))
             & F.col("start_date_time").eqNullSafe(F.col("landed_start"))
             & F.col("end_date_time").eqNullSafe(F.col("landed_end"))
             & F.col("first_difference").isNull())
    status = (F.when(F.col("files") > 1, "conflict").when(F.col("id").isNull(), "new")
              .when(F.col("files").isNull(), "missing").when(equal, "same").otherwise("changed"))
    return (activities.join(landed, F.col("id") == F.col("landed_id"), "full")
            .withColumn("either_id", F.coalesce("id", "landed_id"))
            .join(compared, F.col("either_id") == F.col("activity_id"), "left")
            .withColumn("status", status)
            .select(F.col("either_id").alias("activity_id"), "status",
                    F.coalesce("landed_points", F.lit(0)).alias("landed_points"),
                    F.coalesce("stored_points", F.lit(0)).alias("stored_points"),
                    F.when(F.col("status") == "changed", F.col("first_difference"))
                    .alias("first_difference")))


# Reference SQL (DuckDB) over views named like the tables.
RECONCILE_STORE_SQL = f"""
WITH la AS ({I.BUILD_ACTIVITIES_SQL}), lp AS ({I.BUILD_TRACKPOINTS_SQL}),
sp AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS seq FROM geo_points),
files AS (SELECT id, count(*) AS n, any_value(user_id) AS user_id,
                 any_value(start_date_time) AS s, any_value(end_date_time) AS e FROM la GROUP BY id),
diff AS (SELECT coalesce(l.activity_id, p.activity_id) AS activity_id,
                min(coalesce(l.seq, p.seq)) AS position
         FROM lp l FULL JOIN sp p ON p.activity_id = l.activity_id AND p.seq = l.seq
         WHERE l.seq IS NULL OR p.seq IS NULL OR l.lat <> p.lat OR l.lon <> p.lon
               OR l.altitude <> p.altitude OR l.date_time <> p.date_time
         GROUP BY 1),
ln AS (SELECT activity_id, count(*) AS n FROM lp GROUP BY 1),
sn AS (SELECT activity_id, count(*) AS n FROM geo_points GROUP BY 1),
judged AS (
    SELECT coalesce(a.id, f.id) AS activity_id, d.position,
           CASE WHEN f.n > 1 THEN 'conflict' WHEN a.id IS NULL THEN 'new'
                WHEN f.id IS NULL THEN 'missing'
                WHEN a.user_id = f.user_id AND a.start_date_time = f.s AND a.end_date_time = f.e
                     AND d.position IS NULL THEN 'same' ELSE 'changed' END AS status
    FROM geo_activities a FULL JOIN files f ON f.id = a.id
         LEFT JOIN diff d ON d.activity_id = coalesce(a.id, f.id))
SELECT j.activity_id, status, coalesce(ln.n, 0) AS landed_points, coalesce(sn.n, 0) AS stored_points,
       CASE WHEN status = 'changed' THEN position END AS first_difference
FROM judged j LEFT JOIN ln USING (activity_id) LEFT JOIN sn USING (activity_id)
"""
