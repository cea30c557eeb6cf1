"""Near-duplicate embeddings by an exact range join in metric space.

Vectors of length one at a cosine of at least c are at most r = sqrt(2 - 2c)
apart.  Pivots, vectors chosen by hash, cut the space: each vector is at home
with its nearest pivot.  By the triangle inequality, two vectors within r that
are at home with p and q are each at most 2r nearer to their own pivot than to
the other's, so only such vectors are copied to the pair (p, q).  Cells are
dealt into blocks of bounded size, and each pair of blocks is joined by
itself, as a product of two matrices.

How much the pivots save depends on the data.  Where distances hardly differ,
as between independent directions in many dimensions, nearly all pairs of
blocks must be compared, and work grows with the square of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.graph import connected_components
from trackflow.llm.vectors import common_length, is_complete, matrix
from trackflow.session import checkpoint_root

_SLACK = 1e-5  # single precision is never this far off for vectors of length one
_ROWS = 256  # rows of a block that are compared at a time


def _unit(values: np.ndarray) -> np.ndarray:
    # the largest component first, so that squares neither overflow nor vanish
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hits(left: np.ndarray, right: np.ndarray, cosine: float,
          same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at or above the cosine; within one block each pair once.

    Single precision decides clear cases, double precision those near the bound.
    """
    left32, right32 = left.astype(np.float32), right.astype(np.float32)
    for at in range(0, len(left), _ROWS):
        near = left32[at:at + _ROWS] @ right32.T
        rows, cols = np.nonzero(near >= cosine - _SLACK)
        close = near[rows, cols] < cosine + _SLACK
        rows += at
        if same:
            later = rows < cols
            rows, cols, close = rows[later], cols[later], close[later]
        if close.any():
            exact = np.einsum("ij,ij->i", left[rows[close]], right[cols[close]])
            sure = ~close
            sure[np.flatnonzero(close)[exact >= cosine]] = True
            rows, cols = rows[sure], cols[sure]
        if len(rows):
            yield rows, cols


def join_blocks(rows: pd.DataFrame, length: int, cosine: float) -> pd.DataFrame:
    """Links within a pair of blocks, summed per vector: head, n_links and root.

    Root is the smallest vector that it reaches inside the pair.
    """
    first = rows["own"].to_numpy() == rows["low"].to_numpy()
    same = rows["low"].iat[0] == rows["high"].iat[0]
    heads, copies = rows["head"].to_numpy(), rows["copies"].to_numpy()
    unit = _unit(matrix(rows["vector"], length))
    here = np.flatnonzero(first)
    there = here if same else np.flatnonzero(~first)
    links = np.zeros(len(rows), np.int64)
    group = np.arange(len(rows))
    for at, to in _hits(unit[here], unit[there], cosine, same):
        at, to = here[at], there[to]
        np.add.at(links, at, copies[to])
        np.add.at(links, to, copies[at])
        for i, end in zip(*np.unique(at, return_index=True)):
            members = to[end:end + np.searchsorted(at[end:], i, side="right")]
            others = np.unique(group[members])
            others = others[others != group[i]]
            if len(others):
                group[np.isin(group, others)] = group[i]
    found = np.flatnonzero(links)
    result = pd.DataFrame({"head": heads[found], "n_links": links[found], "group": group[found]})
    result["root"] = result.groupby("group")["head"].transform("min")
    return result[["head", "n_links", "root"]]


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.95, rows_per_cell: int = 4096,
                    rows_per_block: int = 4096, max_pivots: int = 1024) -> DataFrame:
    """Links at ``min_cosine`` or more between vectors (vec_id, embedding).

    Returns vec_id, n_links (other vectors linked with it) and component_id
    (the smallest vec_id that links reach, its own if there is none).  Cosines
    are exact in double precision.  Equal vectors are compared once and counted
    as often as they occur.  Vectors that are null, zero, incomplete, or of
    another length than most link with nothing.  vec_id names a row: rows that
    share one count as equal vectors if they are, else as different ones.
    """
    checkpoint_root(vectors.sparkSession)
    length = common_length(vectors, "embedding")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (is_complete("embedding") & (F.size("embedding") == length)
              & F.exists("embedding", lambda x: x != 0))
    keyed = rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    heads = (keyed.filter("embedding is not null and vec_id is not null").groupBy("embedding")
             .agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies")).checkpoint())
    pivots = math.ceil(heads.count() / rows_per_cell)
    chosen = [row["embedding"] for row in
              heads.orderBy(F.xxhash64("embedding"), "head").limit(min(pivots, max_pivots)).collect()]
    if not chosen:
        return keyed.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                            F.col("vec_id").alias("component_id"))
    centres, reach = _unit(np.array(chosen)), math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(-1, length)
            away = np.sqrt(np.maximum(0, 2 - 2 * (_unit(values) @ centres.T)))
            home = away.argmin(axis=1)
            near = away <= away.min(axis=1, keepdims=True) + 2 * reach + _SLACK
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([row.tobytes() for row in values], pa.binary()), pa.array(home, pa.int32()),
                 pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int32()))],
                names=["head", "copies", "vector", "home", "near"])

    homes = (heads.select("head", "copies", "embedding")
             .mapInArrow(settle, "head bigint, copies bigint, vector binary, home int, "
                                 "near array<int>").checkpoint())
    sizes = {row["home"]: row["count"] for row in homes.groupBy("home").count().collect()}
    blocks = [max(1, math.ceil(sizes.get(i, 0) / rows_per_block)) for i in range(len(chosen))]
    starts = np.cumsum([0, *blocks]).tolist()
    start, many = F.array(*map(F.lit, starts)), F.array(*map(F.lit, blocks))
    own = start[F.col("home")] + F.pmod(F.xxhash64("head"), many[F.col("home")]).cast("int")
    others = F.flatten(F.transform("near", lambda cell: F.sequence(start[cell], start[cell + 1] - 1)))
    pairs = (homes.select("head", "copies", "vector", own.alias("own"), others.alias("others"))
             .select("head", "copies", "vector", "own", F.explode("others").alias("other"))
             .select("head", "copies", "vector", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    found = (pairs.groupBy("low", "high")
             .applyInPandas(lambda pdf: join_blocks(pdf, length, min_cosine),
                            "head bigint, n_links bigint, root bigint").checkpoint())
    components = connected_components(found.select(F.col("head").alias("src"),
                                                   F.col("root").alias("dst")))
    counts = found.groupBy("head").agg(F.sum("n_links").alias("n_links"))
    named = (heads.join(counts, "head", "left")
             .join(components.withColumnRenamed("node", "head"), "head", "left")
             .select(F.col("embedding").alias("of"), F.coalesce("component", "head").alias("root"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (keyed.join(named, F.col("embedding") == F.col("of"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id"))
                    .alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest vec_id of each group is kept."""
    return (near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
