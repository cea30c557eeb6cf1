"""The Merkle manifest against trees built by hand; all texts are made up."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from trackflow.llm.manifest import verify, write_manifest
from trackflow.session import new_work_dir

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string"


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (*row[:4], text)]
    return hashed(*values)


def tree(nodes):
    """Root, and for each node the runs that it passes on its way up, as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            run, place = nodes[at[i] // 3 * 3:at[i] // 3 * 3 + 3], at[i] % 3
            way.append((run[:place], run[place + 1:]))
            at[i] //= 3
        nodes = [hashed(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def by_hand(rows, changed):
    sources = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    members = [sorted((row for row in rows if row[1] == name), key=lambda row: row[0]) for name in sources]
    trees = [tree([leaf(row, row[4]) for row in group]) for group in members]
    root, tops = tree([subroot for subroot, _ in trees])
    expected = []
    for group, (subroot, ways), top in zip(members, trees, tops):
        for row, way in zip(group, ways):
            folded = leaf(row, changed(row))
            for before, after in way + top:
                folded = hashed(*before, folded, *after)
            siblings = [node for before, after in way + top for node in before + after]
            expected.append((row[0], leaf(row, row[4]), subroot, root, hashed(*siblings), folded,
                             folded == root))
    return sorted(expected)


@pytest.mark.parametrize("levels_per_row", [1, 2, 8])
def test_proofs_equal_trees_built_by_hand(spark, levels_per_row):
    # one large source, sources of 1 to 4 documents, a null one, one that looks like it, and umlauts
    names = ["big"] * 40 + ["b"] * 4 + ["a"] * 3 + ["ä"] * 2 + ["-", "", None, None]
    texts = ["one\ntwo", "", None, "no line feed", "größer\n\n", "long " * 5000 + "\n"]
    rows = [(7 * i, name, None if i % 5 == 0 else "en", None if i % 4 == 0 else i, texts[i % 6], "x")
            for i, name in enumerate(names)]
    documents = spark.createDataFrame(rows, SCHEMA)
    path = new_work_dir(spark, "manifest-test")
    write_manifest(documents, path, levels_per_row)
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    now = documents.withColumn("text", F.when(even, F.translate("text", "\n", "")).otherwise(F.col("text")))

    def changed(row):
        even_one = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
        return row[4].replace("\n", "") if even_one else row[4]

    assert sorted(map(tuple, verify(now, path).collect())) == by_hand(rows, changed)


def test_repeated_ids_new_documents_and_no_documents(spark):
    rows = [(1, "a", "en", 3, "one", "x")] * 2 + [(None, None, None, None, None, None), (2, "a", "en", 3, "two", "x")]
    documents = spark.createDataFrame(rows, SCHEMA)
    path = new_work_dir(spark, "manifest-test")
    write_manifest(documents, path)
    assert [row["verified"] for row in verify(documents, path).collect()] == [True] * 4
    added = documents.unionByName(spark.createDataFrame([(3, "a", "en", 3, "new", "x")], SCHEMA))
    found = {row["doc_id"]: row for row in verify(added, path).collect()}
    assert not found[3]["verified"] and found[3]["leaf"] is None and found[2]["verified"]

    empty = new_work_dir(spark, "manifest-test")
    write_manifest(documents.limit(0), empty)
    assert verify(documents.limit(0), empty).collect() == []
    assert [row["verified"] for row in verify(documents, empty).collect()] == [False] * 4
