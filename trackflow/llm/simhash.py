"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is embedded as the number of one-bits in each of its 16 segments
of four bits.  Flipping a bit changes one count by one, so the Manhattan
distance of two embeddings never exceeds the number of differing bits.  Two
fingerprints at most two bits apart therefore meet in a grid cell at most one
step away from either.  Cells with a single fingerprint are dropped.  In the
others, members are compared exactly: fingerprints at most two bits apart share
a value that is at most one bit from each.  Grouping by that value links them
without listing pairs, so a large group of copies costs no more than its size.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.graph import connected_components
from trackflow.llm.tokens import unencoded_slices
from trackflow.session import checkpoint_root

SEGMENTS, SEGMENT_BITS = 16, 4


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingles' hashes.

    A-Z become lower case; words are runs without ASCII white space.  Repeated
    shingles count each time.  A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([digest(shingle, seed) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id, text_key (a hash of the text) and fingerprint (signed 64-bit) of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unencoded_slices(batches):
            values = [fingerprint(text, shingle_words, seed) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(values, pa.int64())],
                names=["doc_id", "text_key", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text"))
            .mapInArrow(read, "doc_id bigint, text_key bigint, fingerprint bigint"))


def _segment_counts(bits: Column) -> Column:
    """One-bits of each segment of four, kept in that segment's place."""
    one_of_four = F.lit(0x1111111111111111)
    return reduce(operator.add, (F.shiftrightunsigned(bits, i).bitwiseAND(one_of_four)
                                 for i in range(SEGMENT_BITS)))


def _cells(counts: Column) -> Column:
    """The cell of an embedding and those one step away; null where a count would leave its range."""
    near = [counts]
    for segment in range(SEGMENTS):
        step = F.lit(1 << SEGMENT_BITS * segment)
        count = F.shiftrightunsigned(counts, SEGMENT_BITS * segment).bitwiseAND(F.lit(15))
        near += [F.when(count < SEGMENT_BITS, counts + step), F.when(count > 0, counts - step)]
    return F.array(*near)


def _witnesses(bits: Column, counts: Column, cell: Column) -> Column:
    """Values in the cell at most one bit from the fingerprint; null where there is none."""
    lowest = F.abs(cell - counts)  # lowest bit of the segment in which the cell differs
    free = F.when(cell > counts, F.bitwise_not(bits)).otherwise(bits)
    masks = [F.shiftleft(lowest, i) for i in range(SEGMENT_BITS)]
    flipped = [F.when(free.bitwiseAND(mask) != 0, bits.bitwiseXOR(mask)) for mask in masks]
    return F.when(cell == counts, F.array(bits)).otherwise(F.array(*flipped))


def crowded_points(heads: DataFrame) -> DataFrame:
    """Each fingerprint with its head, counts and every cell in reach that another one reaches too."""
    points = (heads.withColumn("counts", _segment_counts(F.col("fingerprint")))
              .withColumn("cell", F.explode(_cells(F.col("counts"))))
              .filter(F.col("cell").isNotNull()))
    crowded = (points.groupBy("cell")
               .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
               .filter(F.col("low") != F.col("high")).select("cell"))
    # sizes are judged before the cells are listed, up to 33 for each fingerprint, so neither side
    # may be gathered on the driver for looking small
    return points.hint("merge").join(crowded, "cell")


def link_fingerprints(heads: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints at most ``max_bits`` (1 or 2) apart, enough to connect them.

    ``heads`` has distinct fingerprints, each with a head that names it; returns
    src and dst, both heads.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    near = (crowded_points(heads)
            .select("head", "fingerprint", F.explode(_witnesses(
                F.col("fingerprint"), F.col("counts"), F.col("cell"))).alias("witness"))
            .filter(F.col("witness").isNotNull()).checkpoint())
    # with one bit allowed, only a witness that is itself a fingerprint links
    hub = (F.min("head") if max_bits == 2
           else F.min(F.when(F.col("witness") == F.col("fingerprint"), F.col("head"))))
    hubs = near.groupBy("witness").agg(hub.alias("hub"), F.count(F.lit(1)).alias("many"))
    return (near.join(hubs.filter("many > 1"), "witness").filter(F.col("hub") != F.col("head"))
            .select(F.col("head").alias("src"), F.col("hub").alias("dst")))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    seed: int = 42) -> DataFrame:
    """doc_id, text_key, fingerprint, component_id and group_key of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's
    own if it has none.  Null and empty texts have fingerprint 0 and link like
    others.  Documents without an id take part but name no component, so theirs
    is null if no linked document has an id.  group_key, a fingerprint of the
    group, tells groups apart in any case.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle_words, seed).checkpoint()
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # fingerprints are the nodes, so documents without an id or with a shared one are told apart
    links = link_fingerprints(heads.select("fingerprint", F.col("fingerprint").alias("head")), max_bits)
    grouped = (heads.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id",
                       F.coalesce("component", "fingerprint").alias("group_key")).checkpoint())
    named = (grouped.join(grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id")),
                          "group_key").drop("first_id"))
    return (prints.join(named, "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "component_id", "group_key"))


def first_of_each_group(documents: DataFrame, **settings) -> DataFrame:
    """The documents without near duplicates: one row of each group, that with the smallest doc_id.

    Rows that share a doc_id but not a text are different documents, and a
    repeated row stays once.  Documents without an id give way to those with one.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = (near_duplicates(documents, **settings).groupBy("group_key")
             .agg(F.min(order).alias("first"))
             .select(F.struct("first.doc_id", "first.text_key").alias("first_key")))
    keyed = documents.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"),
                                      F.xxhash64("text").alias("text_key")).alias("row_key"),
                             F.struct("*").alias("row"))
    return (keyed.join(first, F.col("row_key") == F.col("first_key"), "left_semi")
            .dropDuplicates(["row_key"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    return (near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
