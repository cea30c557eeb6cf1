"""Erasure of one person's data from the landing files and the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.parse import strip
from trackflow.plans.versions import NewVersion
from trackflow.sources.tables import Landing, Store


def erase_user(spark: SparkSession, landing: Landing, store: Store, user_id: str,
               target_dir: str) -> DataFrame:
    """Publish all tables without the person's rows, and count removed and kept rows per table.

    The id is compared exactly; only lines of the labelled-id list are stripped
    first.  The tables become a new version of ``target_dir`` (see ``versions``),
    so a run that was stopped leaves all tables as they were and can be repeated,
    also when the given tables lie in that folder.  The given tables and earlier
    versions still hold the person's rows until their files are deleted.
    """
    owned = (store.activities.filter(F.col("user_id") == user_id)
             .select(F.col("id").alias("owned_id")).distinct())
    points = store.points.join(owned, F.col("activity_id") == F.col("owned_id"), "left")
    tables = [
        (C.STORE_POINTS, points, F.col("owned_id").isNotNull(), store.points.columns),
        (C.STORE_ACTIVITIES, store.activities, F.col("user_id") == user_id, store.activities.columns),
        (C.STORE_USERS, store.users, F.col("id") == user_id, store.users.columns),
        (C.PLT_LINES, landing.plt_lines, F.col("user_dir") == user_id, landing.plt_lines.columns),
        (C.LABEL_LINES, landing.label_lines, F.col("user_dir") == user_id, landing.label_lines.columns),
        (C.LABELED_IDS, landing.labeled_ids, strip(F.col("line")) == user_id,
         landing.labeled_ids.columns),
        (C.USER_DIRS, landing.user_dirs, F.col("dir_name") == user_id, landing.user_dirs.columns),
    ]
    new, counts = NewVersion(spark, target_dir), []
    for name, rows, theirs, columns in tables:
        theirs = F.coalesce(theirs, F.lit(False))
        new.write(name, rows.filter(~theirs).select(*columns))
        counts.append(rows.agg(F.count_if(theirs).alias("removed_rows"),
                               F.count_if(~theirs).alias("kept_rows"))
                      .select(F.lit(name).alias("table_name"), "removed_rows", "kept_rows"))
    report = new.write("erasure_report", reduce(DataFrame.unionByName, counts))
    new.publish()
    return report


# Reference SQL (DuckDB) over views named like the tables, for user 010.
ERASE_USER_SQL = """
WITH flags AS (
    SELECT 'user_dirs' AS t, dir_name = '010' AS gone FROM user_dirs
    UNION ALL SELECT 'labeled_ids', regexp_full_match(line, '\\s*010\\s*') FROM labeled_ids
    UNION ALL SELECT 'plt_lines', user_dir = '010' FROM plt_lines
    UNION ALL SELECT 'label_lines', user_dir = '010' FROM label_lines
    UNION ALL SELECT 'geo_users', id = '010' FROM geo_users
    UNION ALL SELECT 'geo_activities', user_id = '010' FROM geo_activities
    UNION ALL SELECT 'geo_points',
                     activity_id IN (SELECT id FROM geo_activities WHERE user_id = '010') FROM geo_points)
SELECT t AS table_name, count(*) FILTER (gone) AS removed_rows,
       count(*) FILTER (gone IS NOT TRUE) AS kept_rows FROM flags GROUP BY t
"""
