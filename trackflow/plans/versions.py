"""A store folder whose tables change together, one whole version at a time.

Each version's tables are written to a folder of their own.  The version exists
once its lines are added to the folder's list of versions, as a single file.
Until then readers find the version before, and what a stopped job has written is
in nobody's way.  Earlier versions stay readable, so returning to one only adds
lines that name its tables again.

A store has one writer at a time; readers need not care.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()), T.StructField("table_name", T.StringType()),
    T.StructField("folder", T.StringType()), T.StructField("row_count", T.LongType())])


class UnknownVersionError(ValueError):
    """The store has no such version."""


def versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """All versions: version (from 1), table_name, folder (within the store) and row_count."""
    try:
        return spark.read.schema(LIST_SCHEMA).parquet(f"{store_dir}/versions")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LIST_SCHEMA)


def newest_version(spark: SparkSession, store_dir: str) -> int:
    """Number of the newest version; 0 if there is none."""
    return versions(spark, store_dir).agg(F.max("version")).first()[0] or 0


def _tables_of(spark: SparkSession, store_dir: str, version: int | None) -> list[tuple]:
    number = newest_version(spark, store_dir) if version is None else version
    found = versions(spark, store_dir).filter(F.col("version") == number).collect()
    if not found:
        raise UnknownVersionError(f"{store_dir} has no version {number}")
    return [(row["table_name"], row["folder"], row["row_count"]) for row in found]


def _add(spark: SparkSession, store_dir: str, tables: list[tuple]) -> int:
    """Make these tables the newest version."""
    number = newest_version(spark, store_dir) + 1
    (spark.createDataFrame([(number, *table) for table in tables], LIST_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{store_dir}/versions"))
    return number


def read_version(spark: SparkSession, store_dir: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of a version by name, by default of the newest."""
    return {name: spark.read.parquet(f"{store_dir}/{folder}")
            for name, folder, _ in _tables_of(spark, store_dir, version)}


def restore_version(spark: SparkSession, store_dir: str, version: int) -> int:
    """Make the tables of an earlier version the newest one; returns its number.

    Nothing is copied.  An unknown version raises an error and changes nothing.
    """
    return _add(spark, store_dir, _tables_of(spark, store_dir, version))


class NewVersion:
    """The next version of a store in the making, unseen until ``publish``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark, self._store_dir = spark, store_dir.rstrip("/")
        self._folder = f"tables/{uuid.uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table of the version and return it as stored."""
        path = f"{self._store_dir}/{self._folder}/{name}"
        rows.write.parquet(path)
        self._tables[name] = self._spark.read.parquet(path)
        return self._tables[name]

    def publish(self) -> int:
        """Let all readers see the written tables from now on; returns the version's number."""
        return _add(self._spark, self._store_dir, [
            (name, f"{self._folder}/{name}", table.count()) for name, table in self._tables.items()])
