"""Near-duplicate and search operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import DOCUMENTS
from trackflow.llm import metric_join, mtree, simhash


def smallest_reachable(ids, linked):
    """Component of each row by repeated relaxation."""
    component = list(ids)
    for _ in ids:
        component = [min([component[i]] + [component[j] for j in range(len(ids)) if linked(i, j)])
                     for i in range(len(ids))]
    return component


@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_links_equal_brute_force(spark, max_bits):
    draw = np.random.default_rng(max_bits)
    values = [0, -1, 1 << 62, -(1 << 63)]
    for value in draw.integers(-(1 << 63), (1 << 63) - 1, 12).tolist():
        near = value
        for _ in range(4):  # chains whose members are one to three bits apart
            for bit in draw.choice(63, draw.integers(1, 4), replace=False).tolist():
                near ^= 1 << bit
            values.append(near)
    values = sorted(set(values))
    heads = spark.createDataFrame(list(enumerate(values)), "head bigint, fingerprint bigint")
    links = simhash.link_fingerprints(heads, max_bits)
    found = dict(simhash.connected_components(links).collect())

    def linked(i, j):
        return i != j and ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= max_bits

    ids = range(len(values))
    assert [found.get(i, i) for i in ids] == smallest_reachable(ids, linked)


def test_fingerprints_are_never_gathered_with_their_cells(spark):
    values = spark.range(2000).select(F.col("id").alias("head"), F.xxhash64("id").alias("fingerprint"))
    points = simhash.crowded_points(values)
    points.collect()  # joins are chosen anew while the query runs
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_with_odd_rows(documents, no_documents):
    found = {}
    for row in simhash.near_duplicates(documents).collect():
        found.setdefault(row["doc_id"], []).append((row["fingerprint"], row["component_id"]))
    assert sum(map(len, found.values())) == len(DOCUMENTS)
    assert {found[i][0][1] for i in (1, 2, 3)} == {1}  # case and kind of white space do not count
    assert {found[i][0] for i in (5, 6, 7)} == {(0, 5)}
    assert [c for _, c in found[12]] == [12, 12] and found[None][0][1] is None
    assert found[4][0][1] == 4
    assert simhash.near_duplicates(no_documents).collect() == []


def vectors(length=8):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(15, length))
    rows = [(centres[i % 15] + 0.12 * draw.normal(size=length)).tolist() for i in range(240)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[1]], [0.0] * length, None, [1.0] * (length - 1), []]
    rows += [[float("nan")] + rows[2][1:], [float("inf")] + rows[2][1:], [None] + rows[2][1:]]
    return list(enumerate(rows))


def usable(row, length=8):
    return row is not None and len(row) == length and None not in row and np.isfinite(row).all()


def test_metric_join_equals_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) and any(v) else None for _, v in rows]

    def linked(i, j):
        return i != j and unit[i] is not None and unit[j] is not None and unit[i] @ unit[j] >= 0.95

    ids = range(len(rows))
    expected = list(zip(ids, [sum(linked(i, j) for j in ids) for i in ids],
                        smallest_reachable(ids, linked)))
    assert 0 < sum(n for _, n, _ in expected) < len(rows) ** 2 / 2
    # small cells and blocks, so that links cross both
    found = metric_join.near_duplicates(table, 0.95, rows_per_cell=20, rows_per_block=7)
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert metric_join.near_duplicates(table.limit(0)).collect() == []
    assert [tuple(r) for r in metric_join.near_duplicates(table.filter("vec_id = 247")).collect()] == [(247, 0, 247)]


@pytest.mark.parametrize("page_rows", [4, 512])
def test_tree_search_equals_brute_force(page_rows, monkeypatch):
    monkeypatch.setattr(mtree, "PAGE_ROWS", page_rows)
    draw = np.random.default_rng(page_rows)
    values = np.vstack([draw.integers(-9, 9, (150, 5)), np.zeros((20, 5)), np.full((30, 5), 3)]).astype(float)
    ids = draw.permutation(len(values)).astype("<i8")
    tree = mtree.Tree(mtree.build_tree(0, ids, values), 5)
    for i in range(0, len(values), 7):
        expected = sorted(((float(values[i] @ values[j]), -int(ids[j])) for j in range(len(values))
                           if j != i), reverse=True)[:5]
        assert tree.search(int(ids[i]), values[i], 5) == expected


def test_top_k_over_several_trees(spark):
    rows = [(i, [float(round(10 * x)) for x in v] if usable(v) else v) for i, v in vectors()]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    good = [(i, np.array(v)) for i, v in rows if usable(v)]
    expected = []
    for i, v in good[::10]:
        best = sorted((-int(v @ w), j) for j, w in good if j != i)[:5]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    asked = table.join(spark.createDataFrame([(i,) for i, _ in good[::10]], "vec_id bigint"), "vec_id")
    found = mtree.top_k(table, asked, 5, rows_per_tree=60, queries_per_block=9)
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)
    assert mtree.top_k(table.limit(0), asked).collect() == []


def test_repeated_ids_are_found_once(spark):
    draw = np.random.default_rng(4)
    rows = [(i % 40, draw.integers(-9, 9, 4).astype(float).tolist()) for i in range(100)]
    rows += rows[:30] + [rows[0]] * 20
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    scores = {}
    for i, v in rows:
        for j, w in rows:
            if i != j:
                scores[i, j] = max(scores.get((i, j), -999), int(np.dot(v, w)))
    expected = []
    for i in range(40):
        best = sorted((-score, j) for (of, j), score in scores.items() if of == i)[:5]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    found = mtree.top_k(table, table, 5, rows_per_tree=60, queries_per_block=50)
    assert sorted(tuple(row) for row in found.collect()) == expected


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(4, text), (2, text), (2, text), (2, "quite another text with this id"), (None, text),
            (None, "a text without any id"), (None, "a text without any id"), (9, None), (8, "")]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)],
                                 "doc_id long, text string, row int")
    left = simhash.first_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(((row.doc_id, row.text) for row in left.collect()), key=str) == sorted(
        [(2, text), (2, "quite another text with this id"), (None, "a text without any id"), (8, "")],
        key=str)
