"""Line deduplication by log templates.

Lines are parsed by a tree of fixed depth: the first level is a line's number
of words, the next ones its leading words.  Words that hold a digit are
variable fields from the start.  Where the lines of a leaf disagree, each
position keeps the word that over half of them share, and the others become
variable fields too; lines that agree with most of this template belong to it.
A leaf can hold further templates: each line left over is one of its own, unless
it agrees with most of a line left over from an earlier document.
A template that occurs in several documents stays in the first of them and is
dropped from the others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.llm.tokens import unencoded_slices
from trackflow.session import new_work_dir

FIELD = "<*>"
_DIGIT = re.compile(r"\d")


def line_words(line: str) -> list[str]:
    """A line's words, with those that hold a digit masked."""
    words = line.split()
    if _DIGIT.search(line):
        words = [FIELD if _DIGIT.search(word) else word for word in words]
    return words


def template_hash(words: list[str]) -> int:
    """Signed 64-bit hash of a sequence of words."""
    value = xxhash.xxh64_intdigest(" ".join(words).encode())
    return value - (1 << 64) if value >> 63 else value


def word_marks(words: list[str]) -> list[int]:
    """One 32-bit checksum per word, so that different words hardly ever count as equal."""
    return [zlib.crc32(word.encode()) for word in words]


def _document_lines(documents: DataFrame, min_words: int, leading_words: int) -> DataFrame:
    """Distinct templates of each document: doc_id, template, leaf and a mark per word.

    Lines under ``min_words`` words belong to no leaf and have no marks; those
    without a constant word are left out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unencoded_slices(batches):
            rows, marks, ends = [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = set()
                for line in text.split("\n"):
                    words = line_words(line)
                    template = template_hash(words)
                    if template in seen:
                        continue
                    seen.add(template)
                    leaf = None
                    if len(words) >= min_words:
                        leaf = template_hash([str(len(words)), *words[:leading_words]])
                        marks += word_marks(words)
                    elif all(word == FIELD for word in words):
                        continue
                    rows.append((doc_id, template, leaf))
                    ends.append(len(marks))
            if rows:
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.array(marks, np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, pa.int64()) for column in zip(*rows)), lists],
                    names=["doc_id", "template", "leaf", "marks"])

    return (documents.filter("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(read, "doc_id bigint, template bigint, leaf bigint, marks array<int>"))


def _shared_parts(leading_words: int, min_similarity: float) -> Column:
    """Hashes of parts of a line, at least one of which any similar line of its leaf has too.

    Similar lines differ in a limited number of words.  With one part more than
    that, some part has no difference.
    """
    size = F.size("marks")
    parts = size - F.ceil(size * F.lit(min_similarity)).cast("int") + 1
    free = F.greatest(size - leading_words, F.lit(0))

    def part(number: Column) -> Column:
        start, end = (F.floor(at * free / parts).cast("int") for at in (number, number + 1))
        return F.xxhash64("leaf", number, F.slice("marks", start + leading_words + 1, end - start))

    return F.transform(F.sequence(F.lit(0), parts - 1), part)


def _similar_to_earlier(lines: DataFrame, leading_words: int, min_similarity: float) -> DataFrame:
    """Lines that agree with one of an earlier document: template and that first_doc.

    Lines are compared with those that share a part, in the order of their
    documents, and only with lines that had no such predecessor themselves.
    """
    parts = lines.select("template", "first_doc", F.explode(
        _shared_parts(leading_words, min_similarity)).alias("part"))
    shared = (parts.groupBy("part").agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("high"))
              .filter("low < high").select("part"))
    compared = (parts.join(shared, "part").select("part", "template")
                .join(lines.select("template", "first_doc", "marks"), "template")
                .select("part", "first_doc", "template", "marks")
                .repartition("part").sortWithinPartitions("part", "first_doc", "template"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, many = None, 0
        kept, docs = np.empty((0, 0), np.int32), np.empty(0, np.int64)
        for batch in batches:
            found = []
            values = batch.column(3).flatten().to_numpy()
            ends = np.cumsum(batch.column(3).value_lengths().to_numpy())
            for part, doc, template, end, size in zip(
                    *(batch.column(i).to_pylist() for i in range(3)), ends.tolist(),
                    np.diff(ends, prepend=0).tolist()):
                marks = values[end - size:end]
                if part != current:
                    current, many = part, 0
                    kept, docs = np.empty((4, size), np.int32), np.empty(4, np.int64)
                alike = (kept[:many] == marks).sum(axis=1) >= size * min_similarity
                first = np.flatnonzero(alike & (docs[:many] < doc))
                if len(first):
                    found.append((template, int(docs[first[0]])))
                    continue
                if many == len(docs):
                    kept, docs = np.concatenate([kept, kept]), np.concatenate([docs, docs])
                kept[many], docs[many] = marks, doc
                many += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)],
                                                 names=["template", "first_doc"])

    return compared.mapInArrow(compare, "template bigint, first_doc bigint")


def recurring_templates(lines: DataFrame, leading_words: int, min_similarity: float) -> DataFrame:
    """Templates found in several documents, with the first of these: template, first_doc."""
    reach = (F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    templates = lines.groupBy("template", "leaf").agg(*reach).checkpoint()
    same = templates.filter("first_doc < last_doc").select("template", "first_doc")
    # leaves with several templates, a small part of all; the others have no field left to generalise
    leaves = (templates.filter("leaf is not null").groupBy("leaf")
              .agg(F.count(F.lit(1)).alias("many"), F.min("first_doc").alias("low"),
                   F.max("last_doc").alias("high"))
              .filter("many > 1 and low < high").select("leaf", "many"))
    # the marks follow from the template; as a key they need no sorting aggregate
    varied = (lines.join(leaves, "leaf").groupBy("leaf", "many", "template", "marks").agg(*reach)
              .checkpoint())
    # at most one word a position has over half the votes, so a list is no longer than a line
    constants = (varied.select("leaf", "many", F.posexplode("marks").alias("position", "mark"))
                 .groupBy("leaf", "many", "position", "mark").agg(F.count(F.lit(1)).alias("votes"))
                 .filter(F.col("votes") * 2 > F.col("many"))
                 .groupBy(F.col("leaf").alias("of"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("position", "mark")))
                      .alias("constants")))
    agreeing = F.size(F.filter("marks", lambda mark, at: F.coalesce(
        F.try_element_at("constants", at) == mark, F.lit(False))))
    general = (varied.join(constants, F.col("leaf") == F.col("of"))
               .filter(agreeing >= F.size("marks") * F.lit(min_similarity))
               .select("leaf", "template", "first_doc", "last_doc"))
    groups = (general.groupBy("leaf").agg(F.min("first_doc").alias("start"),
                                          F.max("last_doc").alias("end"))
              .filter("start < end").select("leaf", "start"))
    similar = general.join(groups, "leaf").checkpoint()
    left = varied.join(similar.filter("first_doc > start").select("template"), "template", "left_anti")
    return (same.unionByName(similar.select("template", F.col("start").alias("first_doc")))
            .unionByName(_similar_to_earlier(left, leading_words, min_similarity)).groupBy("template")
            .agg(F.min("first_doc").alias("first_doc")))


def drop_recurring_lines(documents: DataFrame, min_words: int = 5, leading_words: int = 3,
                         min_similarity: float = 0.8) -> DataFrame:
    """The documents, without lines whose template occurs in a document with a smaller doc_id.

    All columns stay; ``text`` loses the dropped lines and ``lines_dropped``
    counts them.  Lines under ``min_words`` words have to be equal except for words
    with a digit, and stay if they have no other words.  Lines repeated within a
    single document stay too.  Documents without a doc_id or text stay as they are.
    Rows that share a doc_id count as one document.
    """
    path = new_work_dir(documents.sparkSession, "line-templates")  # also readies checkpoints
    _document_lines(documents, min_words, leading_words).write.parquet(path)
    lines = documents.sparkSession.read.parquet(path)
    dropped = (lines.select("doc_id", "template")
               .join(recurring_templates(lines, leading_words, min_similarity), "template")
               .filter(F.col("doc_id") > F.col("first_doc"))
               .groupBy(F.col("doc_id").alias("of_doc"))
               .agg(F.collect_set("template").alias("templates")))

    at = documents.columns.index("text")

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unencoded_slices(batches):
            texts, counts = [], []
            for text, gone in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist()):
                old = new = text.split("\n") if gone and text is not None else None
                if old:
                    gone = set(gone)
                    new = [line for line in old if template_hash(line_words(line)) not in gone]
                    text = "\n".join(new)
                texts.append(text)
                counts.append(len(old) - len(new) if old else 0)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())],
                                             names=[*batch.schema.names[:-1], "lines_dropped"])

    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("own"))
    schema = T.StructType([*documents.schema.fields, T.StructField("lines_dropped", T.IntegerType())])
    return (rows.join(dropped, F.col("own") == F.col("of_doc"), "left").select("row.*", "templates")
            .mapInArrow(without, schema))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document has too."""
    return (drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "text", "lines_dropped"))
