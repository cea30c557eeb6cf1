"""Streaming jobs: running counts, hourly counts, sessions, gap alerts and track ingest.

Every job reads a file source as a stream and writes each micro-batch with
``foreachBatch`` into its own ``batch_id=N`` folder, replacing that folder if
the batch is replayed.  Together with the query's checkpoint (progress and
aggregation state) this makes a restart neither lose nor repeat rows: a batch
that ran but was not committed is replayed with the same id and the same
input, and overwrites its own output.

Results are read back from the sink: the newest row per key for running
aggregates, the union of batches for appended rows, and an exact merge of
per-batch partial sessions for sessions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow import constants as C
from trackflow.operators import ingest as I
from trackflow.sources.tables import FILE_LINES_SCHEMA

BATCH = "batch_id"


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a sink with their batch_id; empty if none was written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(sink)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key (running aggregates in update mode)."""
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return (df.withColumn("_r", F.row_number().over(newest))
            .filter(F.col("_r") == 1).drop("_r", BATCH))


def run_stream(query_writer, trigger: dict | None = None):
    """Start a stream writer.

    Without ``trigger`` the query processes everything available and the call
    waits for it to finish; with one (for example ``{"processingTime": "1
    minute"}``) the query keeps running and the call returns at once.
    """
    if trigger is None:
        query = query_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return query_writer.trigger(**trigger).start()


def stream_rows(spark: SparkSession, rows: DataFrame, sink: str, checkpoint: str,
                trigger: dict | None = None) -> DataFrame:
    """Keep the rows of a stream as they are, each once, and return all kept so far."""
    run_stream(rows.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id)), trigger)
    return read_sink(spark, sink, rows.schema).drop(BATCH)


# -- running count of activities per user -------------------------------------------

COUNTS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                              T.StructField("activity_count", T.LongType())])


def stream_user_activity_counts(spark: SparkSession, activities: DataFrame, sink: str,
                                checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Running activity count per user over a stream of activity rows.

    ``activities`` is a streaming DataFrame.  The count is Spark's stateful
    aggregation in update mode; each batch writes the users it changed.
    """
    counts = activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_count"))
    run_stream(counts.writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(lambda df, bid: write_batch(df, sink, bid)), trigger)
    return user_activity_counts_result(spark, sink)


def user_activity_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current running counts from the sink of ``stream_user_activity_counts``."""
    return latest_per_key(read_sink(spark, sink, COUNTS_SCHEMA), ["user_id"])


# -- points per event-time hour -------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("point_count", T.LongType())])


def stream_hourly_points(spark: SparkSession, points: DataFrame, sink: str,
                         checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Points per event-time hour, however late a point arrives.

    A tumbling event-time window of one hour.  No watermark is set, so no late
    row is ever dropped; the state holds one counter per hour that has points,
    which grows with the time span covered, not with the number of points.
    """
    hourly = (points.groupBy(F.window("date_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("point_count"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      "point_count"))
    run_stream(hourly.writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(lambda df, bid: write_batch(df, sink, bid)), trigger)
    return hourly_points_result(spark, sink)


def hourly_points_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts from the sink of ``stream_hourly_points``."""
    return latest_per_key(read_sink(spark, sink, HOURLY_SCHEMA), ["window_start"])


# -- user sessions ------------------------------------------------------------------

SESSION_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                               T.StructField("session_start", T.TimestampNTZType()),
                               T.StructField("session_end", T.TimestampNTZType()),
                               T.StructField("point_count", T.LongType())])


def _merge_within(parts: DataFrame, keys: list, gap_seconds: int) -> DataFrame:
    """Merge session pieces that fall in the same group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = parts.withColumn("reach", F.max("session_end").over(before))
    opens = F.when(F.col("reach").isNull()
                   | (F.timestamp_diff("SECOND", F.col("reach"), F.col("session_start"))
                      >= gap_seconds), 1).otherwise(0)
    numbered = (flagged.withColumn("opens", opens)
                .withColumn("session_no", F.sum("opens").over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*keys, "session_no")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"),
                 F.sum("point_count").cast("bigint").alias("point_count"))
            .select("user_id", "session_start", "session_end", "point_count"))


def merge_sessions(parts: DataFrame, gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Merge session pieces: a new session starts where the gap to every earlier piece is >= gap.

    Pieces (user_id, session_start, session_end, point_count) are sorted by
    start per user; a piece opens a new session when its start is at least
    ``gap_seconds`` after the latest end seen before it.  Points are pieces of
    one instant, and pieces of a session are internally connected, so merging
    pieces gives exactly the sessions of their points.

    Merging first within (user, day of start) spreads a user with very many
    points over many tasks; the pieces left are at most a few per day, and a
    second pass per user joins sessions that cross midnight.
    """
    daily = _merge_within(parts.withColumn("day", F.to_date("session_start")),
                          ["user_id", "day"], gap_seconds)
    return _merge_within(daily, ["user_id"], gap_seconds)


def stream_user_sessions(spark: SparkSession, points: DataFrame, activities: DataFrame,
                         sink: str, checkpoint: str, gap_seconds: int = C.GAP_SECONDS,
                         trigger: dict | None = None) -> DataFrame:
    """Sessions of each user's points split by silences of at least ``gap_seconds``.

    ``points`` is a stream; the user comes from a join with the static
    activities.  Each micro-batch first collapses its points to one piece per
    (user, second) and merges them into partial sessions, which it appends;
    reading the result merges the partial sessions of all batches exactly,
    whatever order the points arrived in.
    """
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    located = points.select("activity_id", "date_time").join(owners, "activity_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces = (batch.groupBy("user_id", "date_time")
                  .agg(F.count(F.lit(1)).alias("point_count"))
                  .select("user_id", F.col("date_time").alias("session_start"),
                          F.col("date_time").alias("session_end"), "point_count"))
        write_batch(merge_sessions(pieces, gap_seconds), sink, batch_id)

    run_stream(located.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle),
               trigger)
    return user_sessions_result(spark, sink, gap_seconds)


def user_sessions_result(spark: SparkSession, sink: str,
                         gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Current sessions: the partial sessions of all committed batches, merged."""
    return merge_sessions(read_sink(spark, sink, SESSION_SCHEMA).drop(BATCH), gap_seconds)


# -- landed track files: points and gap alerts -----------------------------------------

FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                            T.StructField("bucket", T.IntegerType())])

# Recorded file paths are spread over this many hash buckets, stored bucket
# first (bucket=K/batch_id=N), so a batch lists and reads only the buckets its
# own files fall in, and writes at most this many small files.
FILE_BUCKETS = 64


def _bucket(path: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(path), F.lit(FILE_BUCKETS)).cast("int")


POINTS_OUT_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()), T.StructField("seq", T.IntegerType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()), T.StructField("date_days", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()), T.StructField("from_seq", T.IntegerType()),
    T.StructField("to_seq", T.IntegerType()), T.StructField("gap_seconds", T.LongType())])


def _new_files_of_batch(batch: DataFrame, files_sink: str, batch_id: int) -> DataFrame:
    """Rows of track files not recorded by an earlier batch (a replay sees the same set).

    Only the hash buckets of this batch's paths are read from the record, so
    the lookup grows with the batch, not with every file ever landed.
    """
    spark = batch.sparkSession
    buckets = [r[0] for r in batch.select(_bucket(F.col("path"))).distinct().collect()]
    if not buckets:
        return batch
    seen = (read_sink(spark, files_sink, FILES_SCHEMA)
            .filter(F.col("bucket").isin(buckets) & (F.col(BATCH) < batch_id))
            .select("path"))
    return batch.join(seen, "path", "left_anti")


def _file_stream_sink(spark: SparkSession, lines: DataFrame, out_sink: str, checkpoint: str,
                      make_rows, trigger: dict | None = None) -> None:
    """Run a stream of landed file lines, writing ``make_rows`` of each batch's new files."""
    files_sink = f"{out_sink.rstrip('/')}/_files"
    rows_sink = f"{out_sink.rstrip('/')}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.persist()
        try:
            fresh = _new_files_of_batch(landed, files_sink, batch_id)
            write_batch(make_rows(fresh), rows_sink, batch_id)
            record = (fresh.select("path").distinct()
                      .select("path", _bucket(F.col("path")).alias("bucket"),
                              F.lit(int(batch_id)).cast("long").alias(BATCH)))
            (record.repartition("bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", BATCH).parquet(files_sink))
        finally:
            landed.unpersist()

    run_stream(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle),
               trigger)


def stream_ingest_tracks(spark: SparkSession, lines: DataFrame, sink: str,
                         checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append the points of every newly landed track file; each file counts once.

    ``lines`` streams raw track-file rows where every file arrives whole in
    one batch.  A file re-delivered in a later batch is skipped because its
    path was recorded by the earlier batch.
    """
    _file_stream_sink(spark, lines, sink, checkpoint,
                      lambda fresh: I.build_trackpoints(fresh), trigger)
    return read_sink(spark, f"{sink.rstrip('/')}/rows", POINTS_OUT_SCHEMA).drop(BATCH)


def gap_alerts(points: DataFrame, gap_seconds: int = C.GAP_SECONDS) -> DataFrame:
    """Consecutive points (by seq) of an activity at least ``gap_seconds`` apart."""
    order = Window.partitionBy("activity_id").orderBy("seq")
    prev = points.select("activity_id", "seq", "date_time",
                         F.lag("seq").over(order).alias("from_seq"),
                         F.lag("date_time").over(order).alias("prev_time"))
    step = F.timestamp_diff("SECOND", F.col("prev_time"), F.col("date_time"))
    return (prev.filter(step >= gap_seconds)
            .select("activity_id", F.col("from_seq").cast("int"),
                    F.col("seq").cast("int").alias("to_seq"), step.alias("gap_seconds")))


def stream_gap_alerts(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                      gap_seconds: int = C.GAP_SECONDS,
                      trigger: dict | None = None) -> DataFrame:
    """Alert on every recording gap in track files as they land; each alert once."""
    _file_stream_sink(spark, lines, sink, checkpoint,
                      lambda fresh: gap_alerts(I.build_trackpoints(fresh), gap_seconds), trigger)
    return read_sink(spark, f"{sink.rstrip('/')}/rows", ALERT_SCHEMA).drop(BATCH)


def file_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """Raw landed-file rows as a stream from Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(FILE_LINES_SCHEMA).option("maxFileAge", C.MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# Reference SQL (DuckDB) for the final results, over views named like the tables.
STREAM_USER_ACTIVITY_COUNTS_SQL = """
SELECT user_id, count(*) AS activity_count FROM geo_activities GROUP BY user_id
"""

STREAM_HOURLY_POINTS_SQL = """
SELECT date_trunc('hour', date_time) AS window_start, count(*) AS point_count
FROM geo_points GROUP BY 1
"""

STREAM_USER_SESSIONS_SQL = """
WITH p AS (
    SELECT a.user_id, p.date_time FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id),
f AS (
    SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                     OR date_diff('second', lag(date_time) OVER w, date_time) >= 300
                   THEN 1 ELSE 0 END AS opens
    FROM p WINDOW w AS (PARTITION BY user_id ORDER BY date_time)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY date_time
                                 ROWS UNBOUNDED PRECEDING) AS s FROM f)
SELECT user_id, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS point_count
FROM n GROUP BY user_id, s
"""


def _stream_track_sql(body: str) -> str:
    return f"WITH {I.TRACK_FILES_CTE}\n{body}"


STREAM_INGEST_TRACKS_SQL = _stream_track_sql("""
SELECT activity_id, seq, lat, lon, altitude, date_days, date_time FROM pts
""")

STREAM_GAP_ALERTS_SQL = _stream_track_sql("""
    , g AS (SELECT activity_id, lag(seq) OVER w AS from_seq, seq AS to_seq,
                   date_diff('second', lag(date_time) OVER w, date_time) AS gap_seconds
            FROM pts WINDOW w AS (PARTITION BY activity_id ORDER BY seq))
SELECT activity_id, CAST(from_seq AS INTEGER) AS from_seq, to_seq, gap_seconds
FROM g WHERE gap_seconds >= 300
""")
