"""Reading a landing tree straight from storage.

A device export is a folder::

    <root>/labeled_ids.txt                     one user id per line
    <root>/Data/<user>/Trajectory/<stem>.plt   six header lines, then fixes
    <root>/Data/<user>/labels.txt              a header, then tab-separated intervals

``read_landing_tree`` turns it into the four tables the loaders take
(``user_dirs``, ``labeled_ids``, ``plt_lines``, ``label_lines``).  Files are
read whole by Spark (one row per file, so line order is kept) and split into
numbered lines on the executors.  Only the list of user folders, one name per
user, is gathered on the driver: empty folders hold no file that a Spark file
source could see.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trackflow.sources.tables import (FILE_LINES_SCHEMA, LABELED_IDS_SCHEMA, USER_DIRS_SCHEMA,
                                      Landing)


def _tree_path(file_path: Column) -> Column:
    """The part of a file URI from ``Data/`` on, with percent escapes decoded.

    Spark reports file paths as URIs (a space becomes %20, a plus sign stays);
    the plus sign is escaped first so decoding does not turn it into a space.
    """
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    return F.regexp_extract(decoded, r"/(Data/[^/]+/[^/]+(/[^/]+)?)$", 1)


def file_lines(reader: DataFrameReader | DataStreamReader, pattern: str) -> DataFrame:
    """One row per raw line of every file matching ``pattern``, as a table or a stream.

    Columns path (below the root), user_dir, line_no, line and modified.  Lines
    are split on ``\\n`` only, so a CRLF file keeps its ``\\r``; one final line
    ending does not make an extra empty line, a second one does.
    """
    files = reader.text(pattern, wholetext=True).select(
        _tree_path(F.col("_metadata.file_path")).alias("path"),
        F.date_trunc("second", F.col("_metadata.file_modification_time"))
        .cast("timestamp_ntz").alias("modified"),
        F.col("value"))
    body = F.regexp_replace("value", "\n\\z", "")
    pieces = F.when(F.length("value") == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(body, "\n", -1))
    lines = files.select("path", "modified", F.posexplode(pieces).alias("pos", "line"))
    return lines.select(
        "path", F.regexp_extract("path", r"^Data/([^/]+)/", 1).alias("user_dir"),
        (F.col("pos") + 1).cast("int").alias("line_no"), "line", "modified")


def list_user_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Names of the folders under ``<root>/Data``, empty ones included."""
    from pyarrow import fs

    parsed = urlparse(root)
    if parsed.scheme in ("", "file"):
        filesystem, base = fs.LocalFileSystem(), parsed.path or root
    else:
        filesystem, base = fs.FileSystem.from_uri(root)
    infos = filesystem.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/Data"))
    names = sorted(i.base_name for i in infos if i.type == fs.FileType.Directory)
    return spark.createDataFrame([(n,) for n in names], USER_DIRS_SCHEMA)


def read_landing_tree(spark: SparkSession, root: str) -> Landing:
    """The landing tables of the device export under ``root``."""
    base = root.rstrip("/")
    labeled = (spark.read.schema("value string").text(f"{base}/labeled_ids.txt", lineSep="\n")
               .select(F.col("value").alias("line")))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FILE_LINES_SCHEMA.fields]
    return Landing(
        user_dirs=list_user_dirs(spark, root),
        labeled_ids=labeled.select(*[F.col(f.name) for f in LABELED_IDS_SCHEMA.fields]),
        plt_lines=file_lines(spark.read, f"{base}/Data/*/Trajectory/*").select(*typed),
        label_lines=file_lines(spark.read, f"{base}/Data/*/labels.txt").select(*typed))
