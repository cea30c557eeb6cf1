"""Mining hard negatives with packed products.

An anchor's positives are the rows of its own label that are most like it.  Hard
negatives are rows of other labels that come close, but not too close, to a
positive.  All inner products are exact: components are shifted to be no less
than 0, and those of several candidates are written side by side into one wide
integer.  One multiplication per anchor component then serves all of them, and
their scores are cut out of the sum.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.vectors import common_length, is_complete
from trackflow.session import checkpoint_root

_WIDTH = 53  # bits of a whole number that a double holds exactly


def packed_scores(anchors: np.ndarray, rows: np.ndarray, low: int, high: int) -> np.ndarray:
    """Inner products of all anchors with all rows, whose components lie from ``low`` to ``high``.

    Wide integers are kept in doubles, as matrix products are fastest on them.
    Components so large that one score alone needs more than 53 bits are
    multiplied as integers of any length.
    """
    length = rows.shape[1]
    bits = max(1, (length * (high - low) ** 2).bit_length())
    fields = max(1, _WIDTH // bits)
    kind = float if bits <= _WIDTH else object
    shifted = np.zeros((-len(rows) % fields + len(rows), length), np.int64)
    shifted[:len(rows)] = rows - low
    wide = sum(shifted[field::fields].astype(kind) * (1 << bits * field) for field in range(fields))
    others = (anchors - low).astype(kind)
    products = others @ wide.T
    if kind is float:
        products = products.astype(np.int64)
    scores = np.empty((len(anchors), len(shifted)), products.dtype)
    for field in range(fields):
        scores[:, field::fields] = products >> bits * field & (1 << bits) - 1
    # what the shift added to each product
    added = low * (others.sum(axis=1)[:, None] + shifted.astype(kind).sum(axis=1)) + length * low * low
    return (scores + added.astype(scores.dtype))[:, :len(rows)]


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores, of equal ones the first."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, rows_per_block: int = 32_768,
                   anchors_per_block: int = 2048) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and vector (whole numbers).  A row's score is its
    inner product with the anchor.  The positives are the ``positives`` highest
    rows of the anchor's label, without itself.  For each, the ``negatives``
    highest rows of other labels are returned whose score is from
    ``low_percent`` to ``high_percent`` of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Equal scores go by the smaller vec_id.  An anchor with fewer such rows gets
    all of them, and one without any has none in the result.

    Rows without vec_id or label, incomplete vectors and vectors of another
    length than most take no part.  Of rows that share a vec_id, the one with the
    smallest label and vector counts.  Anchors meet all rows, block by block.
    """
    checkpoint_root(vectors.sparkSession)
    length = common_length(vectors, "vector")
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & is_complete("vector") & (F.size("vector") == length))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), is_anchor.alias("anchor"),
                    F.struct(F.col("label").cast("bigint").alias("label"),
                             F.col("vector").cast("array<bigint>").alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
            .select("vec_id", "row.label", "row.vector", "anchor").checkpoint())
    stats = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.min(F.array_min("vector")),
                     F.max(F.array_max("vector"))).first()
    count, anchor_count, low, high = (value or 0 for value in stats)
    blocks = max(1, math.ceil(count / rows_per_block))
    anchor_blocks = max(1, math.ceil(anchor_count / anchors_per_block))

    def dealt(table: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        """Give each row a block of its own kind, and a copy for every block of the other kind."""
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    stored = dealt(rows.drop("anchor"), "block", blocks, "anchor_block", anchor_blocks)

    def search(anchors: DataFrame, find, result: str) -> DataFrame:
        """Results of ``find``(anchor, scores, ids, labels) for all anchors in all blocks."""
        def pair(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(block) and len(asking):
                block = block.sort_values("vec_id")
                ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
                values = np.stack(block["vector"].to_numpy())
                for at in range(0, len(asking), 128):
                    part = asking.iloc[at:at + 128]
                    scores = packed_scores(np.stack(part["vector"].to_numpy()), values, low, high)
                    for anchor, own in zip(part.itertuples(), scores):
                        found += find(anchor, own, ids, labels)
            names = [field.split()[0] for field in result.split(", ")]
            return pd.DataFrame(found, columns=names)

        asked = dealt(anchors, "anchor_block", anchor_blocks, "block", blocks)
        # columns named anew, as both sides come from the same table
        asked = asked.select(*[F.col(name).alias(name) for name in asked.columns])
        return (stored.groupBy("anchor_block", "block").cogroup(asked.groupBy("anchor_block", "block"))
                .applyInPandas(pair, result))

    def find_positives(anchor, scores, ids, labels) -> list[tuple]:
        alike = (labels == anchor.label) & (ids != anchor.vec_id)
        return [(anchor.vec_id, int(ids[i]), int(scores[i])) for i in _first(scores, alike, positives)]

    def find_negatives(anchor, scores, ids, labels) -> list[tuple]:
        found, other = [], labels != anchor.label
        for positive_id, score in zip(anchor.positive_ids, anchor.positive_scores):
            near = (other & (100 * scores >= low_percent * score)
                    & (100 * scores <= high_percent * score))
            found += [(anchor.vec_id, positive_id, int(ids[i]), score, int(scores[i]))
                      for i in _first(scores, near, negatives)]
        return found

    anchors = rows.filter("anchor").drop("anchor")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (search(anchors, find_positives, "anchor_id bigint, positive_id bigint, score bigint")
              .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list("positive_id").alias("positive_ids"),
                   F.collect_list("score").alias("positive_scores")))
    nearest = (Window.partitionBy("anchor_id", "positive_id")
               .orderBy(F.desc("negative_score"), "negative_id"))
    return (search(anchors.join(chosen, "vec_id").checkpoint(), find_negatives,
                   "anchor_id bigint, positive_id bigint, negative_id bigint, "
                   "positive_score bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
