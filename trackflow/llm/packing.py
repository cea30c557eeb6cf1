"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Documents are cut into pieces of at most one sequence.  Only the histogram of
piece lengths, one row per length, reaches the driver.  Best fit decreasing
runs over those counts, and gives for each length which of its pieces (by
rank) go where.  Pieces then take their places by a join on length and rank.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.tokens import default_tokenizer, slices, text_encoder
from trackflow.session import checkpoint_root

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN = ("length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, "
        "per_sequence bigint, first_offset bigint")


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Token ids of each document and the end id, cut into pieces of ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit integers).  Null texts count as empty, so
    every document has at least one piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        dtype = f"<u{encoder.id_bytes}"
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            encoded = encoder.encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids = np.frombuffer(ids, dtype).astype("<u4").tobytes() + end
                for start in range(0, len(ids) // 4, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start // capacity, start, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
            .mapInArrow(cut, PIECES))


def plan_best_fit(histogram: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Best fit decreasing over counts of lengths.

    Each piece, longest first, goes into the fullest sequence that has room for
    it, else into a new one.  Sequences in the same state are handled together
    as a range of numbers, so the work depends on the number of different
    lengths and not on that of the pieces.  Returns rows for ``PLAN`` and the
    number of sequences.
    """
    plan: list[tuple] = []
    open_ranges: list[tuple[int, int, int]] = []  # (room, first sequence, how many), by room
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(open_ranges, (length,))
            if at < len(open_ranges):
                room, first, many = open_ranges.pop(at)
            else:
                room, first = capacity, sequences
                many = math.ceil(left / (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, capacity - room))
                rank, left = rank + full * each, left - full * each
                if room - each * length:
                    bisect.insort(open_ranges, (room - each * length, first, full))
            if full < many and left and left < each:
                plan.append((length, rank, rank + left - 1, first + full, left, capacity - room))
                if room - left * length:
                    bisect.insort(open_ranges, (room - left * length, first + full, 1))
                full, left = full + 1, 0
            if full < many:
                bisect.insort(open_ranges, (room, first + full, many - full))
    return plan, sequences


def _with_ranks(pieces: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length into one task.

    Pieces of a length are dealt into buckets by a hash of their document.
    They are numbered within their bucket, after the sizes of the buckets before it.
    """
    buckets = max(1, math.ceil(pieces.count() / rows_per_bucket))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("many"))
               .select("length", "bucket",
                       F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return (dealt.withColumn("inside", F.row_number().over(inside))
            .join(offsets, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("inside") - 1)
            .drop("bucket", "inside", "before"))


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as best fit finds.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); its other
    columns stay.  Adds sequence_id and offset; pieces fill a sequence without
    gaps from offset 0.  Reruns give the same places.  No rows give no rows.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan, _ = plan_best_fit(counts, capacity)
    # its size depends on the number of different lengths, which the capacity bounds
    slots = F.broadcast(spark.createDataFrame(plan, PLAN).withColumnRenamed("length", "slot_length"))
    place = F.col("rank") - F.col("first_rank")
    return (_with_ranks(pieces, rows_per_bucket)
            .join(slots, (F.col("length") == F.col("slot_length"))
                  & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence")
                        + F.floor(place / F.col("per_sequence")).cast("bigint"))
            .withColumn("offset", F.col("first_offset")
                        + F.pmod(place, F.col("per_sequence")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = (token_pieces(documents, tokenizer, capacity, end_id)
              .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, each document ended by id 0."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          default_tokenizer())
