"""Scans of the landing tree: track files, the labelled-id list and label files.

The landing tree arrives as tables of raw lines (one row per line of each
file, with its path and 1-based line number), so a file's lines can be spread
over many input splits.  Track files are brought together by one shuffle on
their path; label files are small and are parsed row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow import constants as C
from trackflow.functions.parse import (drop_trailing_cr, label_time_parts,
                                       label_timestamp_from_parts, strip)

# Layout of the landing tree.
TRACK_PATH = r"^Data/([^/]+)/Trajectory/([^/]+)\.plt$"
LABEL_PATH = r"^Data/([^/]+)/labels\.txt$"


def track_file_rows(plt_lines: DataFrame) -> DataFrame:
    """Rows of track files: lower-case .plt files under a Trajectory folder."""
    return plt_lines.filter(F.col("path").rlike(TRACK_PATH))


def with_track_names(rows: DataFrame) -> DataFrame:
    """Add user_id (the user folder) and stem (file name without .plt) from path."""
    return (rows.withColumn("user_id", F.regexp_extract("path", TRACK_PATH, 1))
            .withColumn("stem", F.regexp_extract("path", TRACK_PATH, 2)))


def scan_trajectories(plt_lines: DataFrame) -> DataFrame:
    """One row per track file: user, stem, path and its data lines in order.

    Data lines follow the six header lines; each keeps its text minus one
    trailing carriage return.  Repeated rows of a file count once.
    """
    rows = (track_file_rows(plt_lines)
            .select("path", "line_no", "line")
            .repartition("path")
            .dropDuplicates(["path", "line_no"]))
    data = F.when(F.col("line_no") > C.PLT_HEADER_LINES,
                  F.struct("line_no", drop_trailing_cr(F.col("line")).alias("text")))
    files = (rows.groupBy("path")
             .agg(F.array_sort(F.collect_list(data)).alias("ordered")))
    return (with_track_names(files)
            .select("user_id", "stem", "path",
                    F.transform("ordered", lambda x: x["text"]).alias("lines")))


def scan_labeled_ids(labeled_ids: DataFrame) -> DataFrame:
    """Distinct lines of the labelled-id list, verbatim (no trimming)."""
    return labeled_ids.select(F.col("line").alias("user_id")).distinct()


def label_file_rows(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Rows of the label files of listed users; repeated rows count once."""
    listed = scan_labeled_ids(labeled_ids)
    return (label_lines.filter(F.col("path").rlike(LABEL_PATH))
            .withColumn("user_id", F.regexp_extract("path", LABEL_PATH, 1))
            .dropDuplicates(["path", "line_no"])
            .join(listed, "user_id", "left_semi"))


def label_files(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Listed users that have a label file (possibly header-only)."""
    return label_file_rows(label_lines, labeled_ids).select("user_id").distinct()


def parsed_label_lines(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Label lines after the header that split into exactly three tab fields.

    Adds ``start_date_time`` and ``end_date_time`` (NULL when unreadable) and
    ``mode``, the third field verbatim.
    """
    rows = label_file_rows(label_lines, labeled_ids).filter(F.col("line_no") > 1)
    fields = (rows.select("path", "user_id", "line_no",
                          F.split(strip(F.col("line")), "\t", -1).alias("fields"))
              .filter(F.size("fields") == 3))
    parts = fields.select("path", "user_id", "line_no",
                          label_time_parts(F.col("fields")[0]).alias("start_parts"),
                          label_time_parts(F.col("fields")[1]).alias("end_parts"),
                          F.col("fields")[2].alias("mode"))
    return parts.select("path", "user_id", "line_no",
                        label_timestamp_from_parts(F.col("start_parts")).alias("start_date_time"),
                        label_timestamp_from_parts(F.col("end_parts")).alias("end_date_time"),
                        "mode")


def scan_mode_labels(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Typed transport-mode intervals of listed users, one per readable label line."""
    return (parsed_label_lines(label_lines, labeled_ids)
            .filter(F.col("start_date_time").isNotNull() & F.col("end_date_time").isNotNull())
            .select("user_id", F.col("line_no").cast("int"), "start_date_time",
                    "end_date_time", "mode"))
