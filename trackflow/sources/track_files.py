"""Track files as typed rows, straight from a device-export folder.

Unlike the load, which drops faulty files and lines, this keeps a row for every data
line, so it also serves to look into an export that won't load.  The same rows come
as a table or as a stream.  Spark reads each file as one value, so a single file can't
be larger than 2 GB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trackflow import constants as C
from trackflow.functions.parse import (finite_or_null, number_or_null, plt_date_parts, plt_time_parts,
                                       strip, timestamp_from_parts, truncated_int)
from trackflow.sources.landing import track_file_rows, with_track_names
from trackflow.sources.tree import file_lines


def _typed_lines(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """The data lines of all track files; a field that is missing or doesn't read is NULL."""
    lines = with_track_names(track_file_rows(file_lines(reader, f"{root.rstrip('/')}/Data/*/Trajectory/*.plt")))
    place = ["path", "user_id", "line_no"]
    split = (lines.filter(F.col("line_no") > C.PLT_HEADER_LINES)
             .select(*place, F.split(strip(F.col("line")), ",", -1).alias("f")))
    numbers = split.select(
        *place, *[number_or_null(F.get("f", at)).alias(name) for name, at in
                  (("lat", 0), ("lon", 1), ("altitude", 3), ("date_days", 4))],
        plt_date_parts(F.get("f", 5)).alias("date"), plt_time_parts(F.get("f", 6)).alias("time"))
    return numbers.select(
        *place, finite_or_null(F.col("lat")).alias("lat"), finite_or_null(F.col("lon")).alias("lon"),
        truncated_int(finite_or_null(F.col("altitude"))).alias("altitude"),
        finite_or_null(F.col("date_days")).alias("date_days"),
        timestamp_from_parts(F.col("date"), F.col("time")).alias("date_time"))


def read_track_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line: path, user_id, line_no (from 1, headers included) and its fields."""
    return _typed_lines(spark.read, root)


def stream_track_files(spark: SparkSession, root: str) -> DataFrame:
    """The same rows as a stream that picks up files, also in new folders, as they land.

    Files must land whole, for example by a rename.  The query's checkpoint records every
    file read.  Files count however old they are.
    """
    return _typed_lines(spark.readStream.option("maxFileAge", C.MAX_FILE_AGE), root)
