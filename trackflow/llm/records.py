"""Token ids in binary record files, with an offset index for shuffled reads.

A record file is a run of records, each made of

    length of the body    unsigned 64-bit
    masked checksum of the 8 length bytes    unsigned 32-bit
    body: document id (signed 64-bit), then its token ids (unsigned 16-bit, or
        32-bit for vocabularies over 65,536)
    masked checksum of the body    unsigned 32-bit
    a line feed

All numbers are little-endian.  Checksums are CRC-32, masked by a rotation and
an added constant, so that a checksum of data that holds checksums stays
useful.  Files are written by Spark's own writer: its commit protocol keeps
the output whole if tasks are retried, and any file system that Spark knows will do.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.tokens import default_tokenizer, slices, text_encoder
from trackflow.session import new_work_dir

_HEAD, _SUM, _DOC = "<QI", "<I", "<q"
_HEAD_BYTES = 12
_FRAME_BYTES = _HEAD_BYTES + 4 + 1
_NO_ID = -(1 << 63)  # stands for a document without an id


def masked_checksum(data: bytes) -> int:
    """CRC-32 of the data, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """A record without its final line feed."""
    length = struct.pack("<Q", len(body))
    return (length + struct.pack(_SUM, masked_checksum(length)) + body
            + struct.pack(_SUM, masked_checksum(body)))


def unframe(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and body of each record; raises ValueError where a checksum does not fit."""
    at = 0
    while at < len(content):
        length, check = struct.unpack_from(_HEAD, content, at)
        if check != masked_checksum(content[at:at + 8]):
            raise ValueError(f"damaged record length at byte {at}")
        body = content[at + _HEAD_BYTES:at + _HEAD_BYTES + length]
        if struct.unpack_from(_SUM, content, at + _HEAD_BYTES + length)[0] != masked_checksum(body):
            raise ValueError(f"damaged record at byte {at}")
        yield at, body
        at += length + _FRAME_BYTES


def write_token_records(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                        text_bytes_per_file: int = 32 << 20) -> None:
    """Encode documents (doc_id, text) into record files under ``path``/data.

    Files and the records in them are in ascending doc_id order, documents
    without an id first.  Each document's ids end with ``end_id``; a null text
    counts as empty.  Then the files are read back once, which verifies them, to
    write ``path``/index: doc_id, file, offset, length (of the whole record),
    file_start (ids before it in its file), n_tokens and ids_crc32 (of the ids as
    unsigned 32-bit integers).
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint") + 8)).first()[0] or 0
    files = max(1, math.ceil(size / text_bytes_per_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = end_id.to_bytes(encoder.id_bytes, "little")
        for batch in (part for whole in batches for part in slices(whole)):
            encoded = encoder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(
                [frame(struct.pack(_DOC, _NO_ID if doc_id is None else doc_id) + ids + end)
                 for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True)],
                pa.binary())], names=["record"])

    (docs.repartitionByRange(files, "doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").text(f"{path}/data"))
    _scan(documents.sparkSession, path, text_encoder(tokenizer).id_bytes).write.parquet(f"{path}/index")


def _scan(spark: SparkSession, path: str, id_bytes: int) -> DataFrame:
    """Read all record files and describe every record."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "file", "offset", "length", "file_start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                file, rows, tokens = batch.column(0)[at].as_py(), [], 0
                for offset, body in unframe(batch.column(1)[at].as_py()):
                    doc_id, ids = read_body(body, id_bytes)
                    rows.append((doc_id, file, offset, len(body) + _FRAME_BYTES, tokens,
                                 len(ids) // 4, zlib.crc32(ids)))
                    tokens += len(ids) // 4
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data")
            .select("path", "content")
            .mapInArrow(read, "doc_id bigint, file string, offset bigint, length bigint, "
                              "file_start bigint, n_tokens bigint, ids_crc32 bigint"))


def read_body(body: bytes, id_bytes: int) -> tuple[int | None, bytes]:
    """Document id and token ids, as unsigned 32-bit integers, of a record's body."""
    doc_id = struct.unpack_from(_DOC, body)[0]
    ids = np.frombuffer(body, f"<u{id_bytes}", offset=8).astype("<u4").tobytes()
    return None if doc_id == _NO_ID else doc_id, ids


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of ids of all documents before, over all files."""
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("bigint")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{path}/index")
    # one row per file
    totals = (index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
              .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return (index.join(totals, "file")
            .withColumn("start", F.col("before") + F.col("file_start")).drop("before", "file_start"))


def read_chosen_records(spark: SparkSession, path: str, chosen: DataFrame,
                        id_bytes: int = 2) -> DataFrame:
    """Read only the documents in ``chosen`` (doc_id), by the offsets in the index.

    Returns doc_id and ids, one row per stored document that is chosen.  Files
    without a chosen document are not handed to Python.
    """
    places = (spark.read.parquet(f"{path}/index").join(chosen.select("doc_id").distinct(), "doc_id")
              .groupBy(F.col("file").alias("path"))
              .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                content = batch.column(0)[at].as_py()
                bodies = [next(unframe(content[p["offset"]:p["offset"] + p["length"]]))[1]
                          for p in batch.column(1)[at].as_py()]
                found = [read_body(body, id_bytes) for body in bodies]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id for doc_id, _ in found], pa.int64()),
                     pa.array([ids for _, ids in found], pa.binary())], names=["doc_id", "ids"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(f"{path}/data").select("path", "content"))
    return (files.join(places, "path").select("content", "places")
            .mapInArrow(cut, "doc_id bigint, ids binary"))


def token_record_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and describe each document.

    Returns doc_id, start, n_tokens and the checksum of its ids.
    """
    path = new_work_dir(spark, "token-records")
    write_token_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                        default_tokenizer(), end_id=2)
    return read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
