"""Language identification with a string kernel.

Two texts are compared by the n-grams of two and three bytes that occur in
both, however often.  The kernel is the number of common n-grams, over the
geometric mean of the numbers in each.  A sample of labelled texts supplies the
landmarks of a Nyström approximation, on which one ridge regression per
language is fitted.  Kernel and regression are linear in a text's n-gram
presence, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.llm.tokens import unencoded_slices

BINS = 1 << 15  # n-grams are hashed into so many bins
UNKNOWN = "und"
# ASCII characters other than letters separate words
_LETTERS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def presence(text: str) -> np.ndarray:
    """Bins of the n-grams in a text, with repeats."""
    octets = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS), np.uint8)
    octets = octets.astype(np.uint32)
    pairs = octets[:-1] << 8 | octets[1:]
    triples = pairs[:-1] << 8 | octets[2:]
    grams = np.concatenate([pairs, triples | np.uint32(1 << 24)])
    return grams * np.uint32(2654435761) >> np.uint32(17)


def presence_matrix(texts: list[str]) -> np.ndarray:
    """One row per text with 1 in the bins of its n-grams."""
    matrix = np.zeros((len(texts), BINS), np.float32)
    for row, text in zip(matrix, texts):
        row[presence(text)] = 1
    return matrix


@dataclasses.dataclass
class LanguageModel:
    """Languages and, for each, a weight per bin."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; texts without a letter are unknown, score 0."""
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            found = presence_matrix([texts[i] for i in known])
            values = found @ self.weights / np.sqrt(found.sum(axis=1, keepdims=True))
            for i, row in zip(known, values):
                best = int(row.argmax())
                names[i], scores[i] = self.languages[best], float(np.clip((row[best] + 1) / 2, 0, 1))
        return names, scores


def _unpacked(found: list[bytes]) -> np.ndarray:
    """Presence of n-grams in texts from packed bits, each text's row of length 1."""
    rows = np.unpackbits(np.frombuffer(b"".join(found), np.uint8)).reshape(len(found), BINS)
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True, dtype=np.float32))


def fit(found: list[bytes], languages: list[str], landmarks_per_language: int, ridge: float,
        max_landmarks: int = 600) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on the texts' n-grams, packed to a bit each.

    Only the landmarks, ``max_landmarks`` or one for each language, are unpacked at the same time.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BINS, 0), np.float32))
    given = np.array(languages)
    each = max(1, min(landmarks_per_language, max_landmarks // len(names)))
    landmarks = _unpacked([found[i] for name in names for i in np.flatnonzero(given == name)[:each]])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = np.concatenate([_unpacked(found[at:at + 64]) @ landmarks.T
                               for at in range(0, len(found), 64)]) @ whiten
    wanted = np.where(given[:, None] == np.array(names), 1.0, -1.0)
    # every language counts the same, however many texts it has in the sample
    share = np.array([1 / (given == name).sum() for name in given])[:, None]
    gram = features.T @ (features * share) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (wanted * share))
    return LanguageModel(names, landmarks.T @ (whiten @ solved).astype(np.float32))


def train(documents: DataFrame, learn_from: Column, texts_per_language: int = 300,
          landmarks_per_language: int = 60, ridge: float = 1e-3,
          max_texts: int = 10_000) -> LanguageModel:
    """Fit on at most ``texts_per_language`` labelled texts of each language, ``max_texts`` in all.

    ``learn_from`` tells which rows may be learnt from.  The sample holds the
    rows with the smallest hashes of their doc_id, taken from all languages in
    turn.  Only their n-gram presence reaches the driver, 4 KB a text.  Without any labelled text the model knows
    no language.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = documents.filter(learn_from & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sample = (labelled.select("doc_id", "lang").withColumn("rank", F.row_number().over(first))
              .filter(F.col("rank") <= texts_per_language)
              .orderBy("rank", F.xxhash64("lang")).limit(max_texts))
    ids = [row["doc_id"] for row in sample.select("doc_id").collect()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unencoded_slices(batches):
            rows = np.packbits(presence_matrix(batch.column(2).to_pylist()) > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(bytes, rows), pa.binary())],
                names=["doc_id", "lang", "found"])

    rows = (labelled.filter(F.col("doc_id").isin(ids) & F.col("text").isNotNull())
            .select("doc_id", "lang", "text")
            .mapInArrow(pack, "doc_id bigint, lang string, found binary").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["lang"], bytes(row["found"])))
    return fit([bytes(row["found"]) for row in rows], [row["lang"] for row in rows], landmarks_per_language, ridge)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with lang_pred and lang_score; all their other columns stay.

    Null, empty and letterless texts are ``und`` with score 0.  Columns that already have these
    names are replaced.
    """
    documents = documents.drop("lang_pred", "lang_score")
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unencoded_slices(batches, 1 << 18):
            names, scores = broadcast.value.predict(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    return documents.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them.

    Documents whose doc_id has checksum remainder 2 modulo 4 are held out, so
    their given language measures how good the predictions are.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents, ~held_out)
    return (identify(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred",
                    F.col("lang_score").alias("score")))
