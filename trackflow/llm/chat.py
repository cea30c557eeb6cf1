"""Chat transcripts: collapse logged snapshots of growing conversations, then render the rest.

A service that logs a conversation after every answer stores each beginning of
it as a conversation of its own.  Every turn gets a hash of the conversation up
to it, a running sum over position, role and text.  A conversation whose last
hash occurs inside a longer one is a beginning of that one and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

ROLE_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Rolling hashes: conv_id, position (from 1), hash and whether the turn is the last.

    Turns are ordered by turn (null first), role and text; a row repeated in
    full counts once.  Two independent 64-bit hashes are summed, exactly, so
    different beginnings hardly ever agree.
    """
    turns = conversations.select("conv_id", "turn", F.xxhash64("role", "text").alias("said"),
                                 F.xxhash64("text", "role", F.lit(1)).alias("said_too")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "said", "said_too")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = "decimal(38,0)"
    return (turns.withColumn("position", F.row_number().over(order))
            .withColumn("hash", F.struct(
                F.sum(F.xxhash64("position", "said").cast(exact)).over(so_far),
                F.sum(F.xxhash64("said_too", "position").cast(exact)).over(so_far)))
            .withColumn("is_last", F.lead("position").over(order).isNull())
            .select("conv_id", "position", "hash", "is_last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id and n_turns of conversations that are no beginning of another one.

    Of equal conversations the smallest conv_id stays.  Rows without a conv_id
    form one conversation.
    """
    checkpoint_root(conversations.sparkSession)
    hashes = prefix_hashes(conversations).checkpoint()
    distinct = (hashes.filter("is_last").groupBy("position", "hash")
                .agg(F.min("conv_id").alias("conv_id")))
    inner = hashes.filter("not is_last").select("position", "hash").distinct()
    return (distinct.join(inner, ["position", "hash"], "left_anti")
            .select("conv_id", F.col("position").alias("n_turns")))


def render_chats(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns and text.

    Each turn is written as its role marker, its text and an end marker; a null
    role reads ``unknown`` and a null text is empty.
    """
    kept = maximal_conversations(conversations).withColumnRenamed("conv_id", "kept_id")
    role = F.coalesce("role", F.lit("unknown"))
    start, end = ROLE_START.split("{role}")
    line = F.concat(F.lit(start), role, F.lit(end), F.coalesce("text", F.lit("")), F.lit(TURN_END))
    turn = F.struct("turn", F.xxhash64("role", "text").alias("said"),
                    F.xxhash64("text", "role", F.lit(1)).alias("said_too"), line.alias("line"))
    return (conversations.select("conv_id", turn.alias("said"))
            .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set("said")).alias("said"))
            .select("conv_id", "n_turns", F.concat_ws("", F.col("said.line")).alias("text")))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all logged conversations, without snapshots and copies."""
    return render_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
