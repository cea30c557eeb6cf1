"""A Merkle manifest of a document set, and proofs that documents are unchanged.

Every document is a leaf: the SHA-256 of its fields.  Within a source, leaves
ascend by doc_id, and each run of three nodes is hashed into a parent until one
node, the source's subroot, is left.  The subroots, in the order of their
sources, are joined in the same way into the root.

The manifest is stored as node rows.  Each is linked to an ancestor several
levels up and holds the siblings on the way there.  A recursive query climbs from
each document along these links to the root: it folds the document's current
hash with the stored siblings, so one changed byte gives another root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.session import checkpoint_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_RUN = 3  # nodes with one parent
_SUBROOT = "subroot:"
_WAY = "way array<struct<before: binary, after: binary>>, top binary"


def _hashed(hex_text: Column) -> Column:
    return F.unhex(F.sha2(hex_text, 256))


def leaves(documents: DataFrame) -> DataFrame:
    """The leaf of each document: doc_id, copy, tree and digest.

    A field is written as its length in UTF-8 bytes, a colon and its value, or as
    ``-`` if it is null.  ``copy`` numbers rows that share a doc_id.  ``tree``
    tells the source; it is empty for null, so that null comes first.
    """
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    same_id = Window.partitionBy("doc_id").orderBy("tree", "digest")
    return (documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        _hashed(F.concat(*map(field, FIELDS))).alias("digest"))
        .withColumn("copy", F.row_number().over(same_id)))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add pos, the place of each row in its tree (from 0), and nodes, the size of the tree.

    Rows are dealt to tasks by ranges, so that a large tree is spread; one row
    per tree and task carries the counts.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.repartitionByRange(parts, "tree", *order)
             .withColumn("part", F.spark_partition_id()).checkpoint())
    tree = Window.partitionBy("tree")
    counts = (dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("here"))
              .select("tree", "part", F.sum("here").over(tree).alias("nodes"),
                      (F.sum("here").over(tree.orderBy("part")) - F.col("here")).alias("earlier")))
    within = Window.partitionBy("tree", "part").orderBy(*order)
    return (dealt.join(counts, ["tree", "part"])
            .withColumn("pos", F.col("earlier") + F.row_number().over(within) - 1)
            .drop("part", "earlier"))


def fold(digests: list[bytes], levels: int) -> tuple[list[list[tuple[bytes, bytes]]], bytes]:
    """Hash runs of nodes into parents, ``levels`` times.

    Returns for each node the siblings before and after it on every level of its
    way up, and the last node left.
    """
    ways: list[list[tuple[bytes, bytes]]] = [[] for _ in digests]
    level, span = digests, 1  # span: first nodes below one of this level
    for _ in range(levels):
        runs = [level[at:at + _RUN] for at in range(0, len(level), _RUN)]
        for number, run in enumerate(runs):
            for place in range(len(run)):
                step = b"".join(run[:place]), b"".join(run[place + 1:])
                at = (number * _RUN + place) * span
                for way in ways[at:at + span]:
                    way.append(step)
        level = [hashlib.sha256("".join(map(bytes.hex, run)).encode()).digest() for run in runs]
        span *= _RUN
    return ways, level[0]


def _fold_blocks(rows: DataFrame, levels_per_row: int) -> DataFrame:
    """Add to each node its way up, at most ``levels_per_row`` levels, and the digest at its end."""
    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        nodes, levels = table["nodes"][0].as_py(), 0
        while levels < levels_per_row and _RUN ** levels < nodes:
            levels += 1
        ways, top = fold(table["digest"].to_pylist(), levels)
        steps = pa.StructArray.from_arrays(
            [pa.array([step[side] for way in ways for step in way], pa.binary()) for side in (0, 1)],
            names=["before", "after"])
        ends = pa.array([levels * number for number in range(len(ways) + 1)], pa.int32())
        return (table.append_column("way", pa.ListArray.from_arrays(ends, steps))
                .append_column("top", pa.array([top] * len(ways), pa.binary())))

    added = T.StructType.fromDDL(f"block bigint, {_WAY}")
    return (rows.withColumn("block", F.floor(F.col("pos") / _RUN ** levels_per_row))
            .groupBy("tree", "block")
            .applyInArrow(block, T.StructType([*rows.schema.fields, *added.fields])))


def _build(rows: DataFrame, path: str, name: str, finished: Column, levels_per_row: int) -> DataFrame:
    """Build trees from numbered nodes, write their rows, and return the last node of each tree.

    ``finished`` is the link of nodes whose way ends at the top of their tree.
    Every pass shrinks all trees by a factor of 3 to the power of ``levels_per_row``.
    """
    spark, width = rows.sparkSession, _RUN ** levels_per_row
    tops, step = None, 0
    while True:
        above = F.concat_ws(":", F.lit(name), F.lit(step + 1), "block", "tree")
        target = f"{path}/{'leaves' if 'doc_id' in rows.columns else 'nodes'}/{name}-{step}"
        (_fold_blocks(rows, levels_per_row)
         .withColumn("parent", F.when(F.col("nodes") <= width, finished).otherwise(above))
         .write.parquet(target))
        written = spark.read.parquet(target)
        firsts = written.filter(F.col("pos") % width == 0)
        done = firsts.filter(F.col("nodes") <= width).select("tree", F.col("top").alias("digest"))
        tops = done if tops is None else tops.unionByName(done)
        left = firsts.filter(F.col("nodes") > width)
        if left.isEmpty():
            return tops
        step += 1
        rows = left.select("tree", F.col("top").alias("digest"), F.col("parent").alias("node"),
                           F.col("block").alias("pos"),
                           F.ceil(F.col("nodes") / width).alias("nodes"))


def write_manifest(documents: DataFrame, path: str, levels_per_row: int = 8) -> None:
    """Write the manifest of documents (doc_id, source, lang, n_chars, text) under a new folder.

    ``path``/leaves has a row per document, ``path``/nodes the nodes above them
    and ``path``/root one row with the root's digest; its digest is null if there
    is no document.  Rows that share a doc_id are leaves of their own, in the
    order of their digests.  Further columns are not covered.
    """
    checkpoint_root(documents.sparkSession)
    subroots = _build(_numbered(leaves(documents), "doc_id", "digest"), path, "source",
                      F.concat(F.lit(_SUBROOT), "tree"), levels_per_row)
    sources = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source"),
                              F.concat(F.lit(_SUBROOT), "tree").alias("node"))
    root = _build(_numbered(sources, "source").drop("source"), path, "root",
                  F.lit(None).cast("string"), levels_per_row)
    root.agg(F.max("digest").alias("digest")).write.parquet(f"{path}/root")


# Each row of climb is a document at a node of the manifest: digest is its current hash folded so
# far, proof the siblings met.  The climb ends at the root, which has no parent.
_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT doc_id, leaf, CAST(NULL AS BINARY) AS subroot, parent,
           {folded} AS digest, {siblings} AS proof
    FROM (SELECT *, digest_now AS digest, CAST('' AS BINARY) AS proof FROM {leaves})
    UNION ALL
    SELECT doc_id, leaf, coalesce(subroot, if(startswith(node, '{subroot}'), stored, NULL)), up,
           {folded}, {siblings}
    FROM climb JOIN {nodes} ON node = parent)
SELECT doc_id, leaf, subroot, digest, proof FROM climb WHERE parent IS NULL LIMIT ALL
""".format(
    folded="aggregate(way, digest, (low, step) -> unhex(sha2(concat("
           "lower(hex(step.before)), lower(hex(low)), lower(hex(step.after))), 256)))",
    siblings="aggregate(way, proof, (met, step) -> concat(met, step.before, step.after))",
    subroot=_SUBROOT, leaves="{leaves}", nodes="{nodes}")


def verify(documents: DataFrame, path: str) -> DataFrame:
    """Check the documents as they are now against a manifest.

    Returns a row per document: doc_id; leaf, subroot, root and proof_sha256 (the
    hash of all siblings on the way up) as stored; folded_root, the root that the
    document's current content gives; and verified, whether that is the stored
    one.  A document that the manifest does not know is not verified, and its
    other columns but root are null.  Rows that share a doc_id are matched in the
    order of their digests, so if one of them changed, at least one fails.
    """
    spark = documents.sparkSession
    root = spark.read.parquet(f"{path}/root").first()["digest"]
    stored = (spark.read.parquet(f"{path}/leaves/*")
              .select(F.col("doc_id").alias("of"), F.col("copy").alias("number"),
                      F.col("digest").alias("leaf"), "way", "parent"))
    here = (leaves(documents).select("doc_id", "copy", F.col("digest").alias("digest_now"))
            .join(stored, F.col("doc_id").eqNullSafe(F.col("of"))
                  & (F.col("copy") == F.col("number")), "left"))
    nodes = (spark.read.parquet(f"{path}/nodes/*")
             .select("node", F.col("digest").alias("stored"), "way", F.col("parent").alias("up")))
    climbed = spark.sql(_CLIMB, leaves=here, nodes=nodes)

    def shown(digest: Column) -> Column:
        return F.when(F.col("leaf").isNotNull(), F.lower(F.hex(digest)))

    root_text = F.lit(root.hex() if root else None).cast("string")
    return climbed.select(
        "doc_id", shown(F.col("leaf")).alias("leaf"), shown(F.col("subroot")).alias("subroot"),
        root_text.alias("root"), F.sha2(shown(F.col("proof")), 256).alias("proof_sha256"),
        shown(F.col("digest")).alias("folded_root"),
        F.coalesce(shown(F.col("digest")) == root_text, F.lit(False)).alias("verified"))
