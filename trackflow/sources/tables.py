"""Typed readers for trackflow's Parquet tables.

A tables folder holds one Parquet table per name: the stored tables
(``geo_users``, ``geo_activities``, ``geo_points``) and the landing tree read
line by line (``user_dirs``, ``labeled_ids``, ``plt_lines``, ``label_lines``).
Readers declare the schema, so a scan never infers it and column pruning and
filter pushdown reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackflow import constants as C

USERS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("has_labels", T.BooleanType()),
])

ACTIVITIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("transportation_mode", T.StringType()),
    T.StructField("start_date_time", T.TimestampNTZType()),
    T.StructField("end_date_time", T.TimestampNTZType()),
])

POINTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("date_days", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType()),
])

USER_DIRS_SCHEMA = T.StructType([T.StructField("dir_name", T.StringType())])

LABELED_IDS_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("user_dir", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
])

SCHEMAS = {
    C.STORE_USERS: USERS_SCHEMA,
    C.STORE_ACTIVITIES: ACTIVITIES_SCHEMA,
    C.STORE_POINTS: POINTS_SCHEMA,
    C.TRIP_ACTIVITIES: ACTIVITIES_SCHEMA,
    C.TRIP_POINTS: POINTS_SCHEMA,
    C.USER_DIRS: USER_DIRS_SCHEMA,
    C.LABELED_IDS: LABELED_IDS_SCHEMA,
    C.PLT_LINES: FILE_LINES_SCHEMA,
    C.LABEL_LINES: FILE_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one named table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Store:
    """The stored users, activities and trackpoints."""

    users: DataFrame
    activities: DataFrame
    points: DataFrame


@dataclass(frozen=True)
class Landing:
    """The landing tree: directory listing, labelled-id list and file lines."""

    user_dirs: DataFrame
    labeled_ids: DataFrame
    plt_lines: DataFrame
    label_lines: DataFrame


def read_store(spark: SparkSession, tables_dir: str) -> Store:
    return Store(
        users=read_table(spark, tables_dir, C.STORE_USERS),
        activities=read_table(spark, tables_dir, C.STORE_ACTIVITIES),
        points=read_table(spark, tables_dir, C.STORE_POINTS),
    )


def read_landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing(
        user_dirs=read_table(spark, tables_dir, C.USER_DIRS),
        labeled_ids=read_table(spark, tables_dir, C.LABELED_IDS),
        plt_lines=read_table(spark, tables_dir, C.PLT_LINES),
        label_lines=read_table(spark, tables_dir, C.LABEL_LINES),
    )
