"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackflow.llm.negatives import hard_negatives, packed_scores

SCHEMA = "vec_id bigint, label int, vector array<double>, anchor string"


@pytest.mark.parametrize("low, high", [(-3, 2), (0, 0), (-256, 255), (-40_000, 7), (-10**8, 10**8)])
def test_packed_scores_are_exact(low, high):
    draw = np.random.default_rng(5)
    anchors, rows = draw.integers(low, high + 1, (3, 64)), draw.integers(low, high + 1, (11, 64))
    anchors[0], rows[0], rows[1] = low, low, high
    assert packed_scores(anchors, rows, low, high).tolist() == (anchors @ rows.T).tolist()


def by_hand(rows, is_anchor, positives, negatives):
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(np.dot(vector, other)), other_id, of) for other_id, of, other in rows
                        if other_id != anchor)
        for minus, positive_id, _ in [row for row in scores if row[2] == label][:positives]:
            near = [row for row in scores
                    if row[2] != label and -30 * minus <= -100 * row[0] <= -90 * minus][:negatives]
            found += [(anchor, positive_id, rank, other_id, -minus, -score)
                      for rank, (score, other_id, _) in enumerate(near, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(i, int(draw.integers(0, 3)), draw.integers(-6, 9, 5).tolist()) for i in range(150)]
    rows += [(i, 1, rows[3][2]) for i in range(150, 170)]  # many equal scores
    rows += [(170, 9, rows[0][2]), (175, 0, [0] * 5)]  # a label of its own, and no direction
    odd = [(180, None, rows[0][2]), (185, 1, None), (190, 1, [None, 1, 2, 3, 4]), (195, 1, [1, 2]),
           (200, 1, [float("nan"), 1, 2, 3, 4]), (205, 1, [float("inf"), 1, 2, 3, 4]), (None, 1, rows[0][2])]
    table = spark.createDataFrame(
        [(i, label, vector and [None if x is None else float(x) for x in vector], "x")
         for i, label, vector in rows + odd + [rows[5]]], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4,
                           rows_per_block=40, anchors_per_block=15)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, lambda i: i % 5 == 0, 3, 4)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
