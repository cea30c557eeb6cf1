"""Quality scores learnt from preferences between documents (Bradley-Terry).

Each pair of a good and a bad labelled document says that the first is to be
preferred.  The chance of that is the logistic function of the difference of
their scores, and a score is a weighted sum of text features, so the weights
follow from logistic loss on feature differences.  The threshold between good
and bad is a quantile of the learnt scores.
"""

from __future__ import annotations

import dataclasses
import math
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tokens import slices
from trackflow.session import checkpoint_root

FEATURES = ("log_words", "word_length", "lower", "upper", "digits", "marks", "beyond_ascii",
            "distinct_words", "repeated_next", "distinct_lines", "lone_marks", "marked_words",
            "line_words")
_CLASSES = np.zeros((256, 5))
for _i in range(256):
    _c = chr(_i)
    _CLASSES[_i] = (_i < 128 and _c.islower(), _i < 128 and _c.isupper(), _i < 128 and _c.isdigit(),
                    _i < 128 and _c.isprintable() and not _c.isalnum() and _c != " ", _i > 127)


def text_features(text: str | None) -> list[float]:
    """Features of a whole text, in the order of ``FEATURES``; all 0 without a word."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    octets = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    total, many = int(octets.sum()), len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = sum(map(operator.eq, words, words[1:]))
    distinct = set(words)
    lone = sum(1 for word in words if len(word) < 3 and not word[0].isalnum())
    # words that end in a mark other than those of ordinary sentences
    marked = sum(1 for word in words if word[-1] in "!#$%&*|+=~^<>@")
    return [math.log1p(many), total / many, *(octets @ _CLASSES / total).tolist(),
            math.log(len(distinct)) / math.log(many) if many > 1 else 1.0, repeated / many,
            len(set(lines)) / len(lines), lone / many, marked / many,
            math.log1p(many / len(lines))]


@dataclasses.dataclass
class QualityModel:
    """Weights on standardised features; a score's logit is 0 at the threshold, shifted by ``bias``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    bias: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        flat = np.clip((features - self.mean) / self.scale, -8, 8)
        return _expand(flat) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1."""
        away = np.clip(self.raw(features) - self.threshold + self.bias, -500, 500)
        return 1 / (1 + np.exp(-away))


def _expand(flat: np.ndarray) -> np.ndarray:
    """Features and their squares, as too much can be as bad as too little."""
    return np.hstack([flat, flat * flat])


def fit(features: np.ndarray, good: np.ndarray, cut: float = 0.3, pairs_per_document: int = 20,
        penalty: float = 1e-3, steps: int = 25, seed: int = 5) -> QualityModel:
    """Fit the weights by Newton's method on random pairs of a good and a bad document.

    The threshold is the quantile of the scores at the share of bad documents;
    a document there scores ``cut``.  Without both kinds, all score alike.
    """
    mean = features.mean(axis=0) if len(features) else np.zeros(len(FEATURES))
    scale = features.std(axis=0) + 1e-6 if len(features) else np.ones(len(FEATURES))
    bias = math.log(cut / (1 - cut))
    model = QualityModel(mean, scale, np.zeros(2 * len(FEATURES)), 0.0, bias)
    if not good.any() or good.all():
        return dataclasses.replace(model, bias=6.0 if good.any() or not len(good) else -6.0)
    flat = _expand(np.clip((features - mean) / scale, -8, 8))
    draw = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    many = pairs_per_document * max(len(better), len(worse))
    apart = flat[draw.choice(better, many)] - flat[draw.choice(worse, many)]
    weights = model.weights
    for _ in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(apart @ weights, -500, 500)))
        slope = apart.T @ doubt / many - penalty * weights
        curve = (apart.T * (doubt * (1 - doubt))) @ apart / many
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    scores = flat @ weights
    return QualityModel(mean, scale, weights, float(np.quantile(scores, 1 - good.mean())), bias)


def _threshold(documents: DataFrame, labels: DataFrame, model: QualityModel) -> float:
    """Quantile of the scores of all labelled documents at the share of bad ones."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.array([text_features(text) for text in texts])
                                   .reshape(len(texts), len(FEATURES))))

    checkpoint_root(documents.sparkSession)
    # rated before the join, so that no text is shuffled
    rated = (documents.select("doc_id", rate("text").alias("raw"))
             .join(labels, F.col("doc_id") == F.col("labelled")).select("raw", "quality")
             .checkpoint())
    many, good = rated.agg(F.count(F.lit(1)), F.avg((F.col("quality") == 1).cast("int"))).first()
    if not many:
        return model.threshold
    place = (1 - good) * (many - 1)
    at = math.floor(place)
    near = [row["raw"] for row, number in rated.select("raw").orderBy("raw").rdd.zipWithIndex()
            .filter(lambda pair: at <= pair[1] <= at + 1).collect()]
    return near[0] + (place - at) * (near[-1] - near[0])


def train(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000,
          cut: float = 0.3) -> QualityModel:
    """Fit on at most ``max_labels`` labelled documents, those with the smallest id hashes.

    ``labels`` has doc_id and quality (1 good, 0 bad; null rows are ignored).
    Only the features of these documents reach the driver.  The threshold
    comes from the scores of all labelled documents.
    """
    learnable = (labels.filter("doc_id is not null and quality is not null")
                 .select(F.col("doc_id").cast("bigint").alias("labelled"), "quality"))
    chosen = (learnable.orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(max_labels))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([text_features(text) for text in batch.column(2).to_pylist()],
                          pa.list_(pa.float64()))], names=["doc_id", "quality", "features"])

    rows = (documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
            .select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")
            .mapInArrow(read, "doc_id bigint, quality int, features array<double>").collect())
    rows.sort()
    features = np.array([row["features"] for row in rows]).reshape(len(rows), len(FEATURES))
    model = fit(features, np.array([row["quality"] == 1 for row in rows], bool), cut)
    if model.weights.any() and learnable.count() > max_labels:
        model.threshold = _threshold(documents, learnable, model)
    return model


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with quality_score (0 to 1); all their columns stay."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(text) for text in texts])
                                     .reshape(len(texts), len(FEATURES))))

    return documents.select("*", rate("text").alias("quality_score"))


def document_quality(spark: SparkSession, tables_dir: str, cut: float = 0.3) -> DataFrame:
    """Score all documents, learning from four fifths of the labels.

    Documents whose doc_id has checksum remainder 0 modulo 5 are held out.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out),
                  cut=cut)
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= cut).cast("int").alias("predicted")))
