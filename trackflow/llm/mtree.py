"""Exact top-k search by inner product, best first through M-trees.

Vectors are dealt to trees of bounded size.  A node is a page with a routing
vector, a covering radius and its distance from the parent's routing vector; a
leaf also stores each member's distance from the routing vector.  A query
visits pages in the order of the highest score they could hold.  Stored
distances and the triangle inequality tell how near a page or vector can be to
the query at best, so many are ruled out before their distance is computed.
"""

from __future__ import annotations

import dataclasses
import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.vectors import common_length, is_complete, matrix
from trackflow.session import checkpoint_root

PAGE_ROWS, FAN_OUT = 512, 16
PAGES = ("tree int, page int, parent int, is_leaf boolean, router binary, radius double, "
         "parent_distance double, longest double, ids binary, vectors binary, distances binary")
_SLACK = 1e-9  # relative rounding error allowed for in bounds


def _apart(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(values - centre, axis=1)


def build_tree(tree: int, ids: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """Pages of one tree over vectors, the root first."""
    pages: list[tuple] = []
    draw = np.random.default_rng(tree)
    todo = [(np.arange(len(ids)), 0, -1, None)]
    while todo:
        members, router, parent, above = todo.pop()
        centre, page = values[router], len(pages)
        away = _apart(values[members], centre)
        up = 0.0 if above is None else float(np.linalg.norm(centre - above))
        longest = float(np.linalg.norm(values[members], axis=1).max())
        leaf = len(members) <= PAGE_ROWS
        held = ((ids[members].tobytes(), values[members].tobytes(), away.tobytes()) if leaf
                else (b"", b"", b""))
        pages.append((tree, page, parent, leaf, centre.tobytes(), float(away.max()), up, longest,
                      *held))
        if leaf:
            continue
        many = min(FAN_OUT, math.ceil(len(members) / PAGE_ROWS))
        routers = draw.choice(members, many, replace=False)
        gaps = np.stack([_apart(values[members], values[i]) for i in routers])
        nearest = gaps.argmin(axis=0)
        if (nearest == nearest[0]).all():  # equal vectors are dealt out evenly
            nearest = np.arange(len(members)) % many
        todo += [(members[nearest == i], routers[i], page, centre)
                 for i in range(many) if (nearest == i).any()]
    return pd.DataFrame(pages, columns=[part.split()[0] for part in PAGES.split(", ")])


@dataclasses.dataclass
class _Page:
    """A page read back, with what its children need for their bounds."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    longest: float
    children: list[int]
    repeats: bool  # whether an id occurs more than once
    routers: np.ndarray | None = None
    radii: np.ndarray | None = None
    ups: np.ndarray | None = None
    heights: np.ndarray | None = None


class Tree:
    """Best-first search in the pages of one tree."""

    def __init__(self, pages: pd.DataFrame, length: int):
        pages = pages.sort_values("page", ignore_index=True)
        routers = matrix(pages["router"], length)
        children: dict[int, list[int]] = {}
        for page, parent in enumerate(pages["parent"]):
            children.setdefault(parent, []).append(page)
        self.root = routers[0]
        self.pages = []
        for page, row in enumerate(pages.itertuples()):
            below = children.get(page, [])
            ids = np.frombuffer(row.ids, "<i8")
            node = _Page(ids, matrix([row.vectors], length), np.frombuffer(row.distances, "<f8"),
                         row.longest, below, len(np.unique(ids)) < len(ids))
            if below:
                part = pages.loc[below]
                node.routers, node.radii = routers[below], part["radius"].to_numpy()
                node.ups, node.heights = part["parent_distance"].to_numpy(), part["longest"].to_numpy()
            self.pages.append(node)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The k best (score, -id) other than the query's own id, ties to smaller ids.

        An id with several vectors is found once, with its highest score.
        """
        size = float(np.linalg.norm(query))
        best: list[tuple[float, int]] = []  # a heap, the worst first
        held: dict[int, float] = {}  # score by -id of those in the heap

        def limit(nearest, longest):
            """Highest inner product with a vector no nearer than that and no longer than that."""
            by_distance = (size ** 2 + longest ** 2 - np.maximum(0, nearest) ** 2) / 2
            return np.minimum(by_distance, size * longest) + _SLACK * (size + longest) ** 2

        queue = [(-math.inf, 0, float(np.linalg.norm(query - self.root)))]
        while queue:
            bound, number, away = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                break
            page = self.pages[number]
            worst = best[0][0] if len(best) == k else -math.inf
            if page.children:
                # first what the distances to the parent's router rule out
                at = np.flatnonzero(limit(np.abs(away - page.ups) - page.radii, page.heights) >= worst)
                gaps = _apart(page.routers[at], query)
                bounds = limit(gaps - page.radii[at], page.heights[at])
                for i, bound, gap in zip(at.tolist(), bounds.tolist(), gaps.tolist()):
                    if bound >= worst:
                        heapq.heappush(queue, (-bound, page.children[i], gap))
                continue
            at = np.flatnonzero(limit(np.abs(away - page.distances), page.longest) >= worst)
            scores = page.vectors[at] @ query
            if len(at) > k and not page.repeats:
                cut = np.partition(scores, -k - 1)[-k - 1]  # one more, as the query may be among them
                at, scores = at[scores >= cut], scores[scores >= cut]
            for found in zip(scores.tolist(), (-page.ids[at]).tolist()):
                if found[1] == -own_id:
                    continue
                if found[1] in held:
                    if found[0] <= held[found[1]]:
                        continue
                    best.remove((held[found[1]], found[1]))
                    best.append(found)
                    heapq.heapify(best)
                elif len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    del held[heapq.heapreplace(best, found)[1]]
                else:
                    continue
                held[found[1]] = found[0]
        return sorted(best, reverse=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_tree: int = 32_768,
          queries_per_block: int = 8192) -> DataFrame:
    """The k vectors of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector (numbers).  Results are exact for whole
    numbers whose products stay below 2^53.  Ties go to the smaller vec_id, a
    query never finds its own vec_id, and one with fewer candidates gets them
    all.  A vec_id with several vectors counts as one, in either table, and scores
    the highest product of any of them.  Rows without a vec_id, incomplete vectors and vectors of another
    length than most take no part.
    """
    checkpoint_root(vectors.sparkSession)
    length = common_length(vectors, "vector")

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("vec_id").isNotNull() & is_complete("vector")
                            & (F.size("vector") == length))
                .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                        F.col("vector").cast("array<double>").alias("vector")))

    stored, asked = usable(vectors), usable(queries).distinct()
    trees = max(1, math.ceil(stored.count() / rows_per_tree))
    blocks = max(1, math.ceil(asked.count() / queries_per_block))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        return build_tree(int(rows["tree"].iat[0]), rows["vec_id"].to_numpy("<i8"),
                          np.stack(rows["vector"].to_numpy()).astype("<f8"))

    def search(pages: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pages) and len(block):
            tree = Tree(pages, length)
            for query_id, query in zip(block["vec_id"].tolist(), block["vector"]):
                found += [(query_id, -minus_id, int(score)) for score, minus_id in
                          tree.search(query_id, np.asarray(query, float), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pages = (stored.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int"))
             .groupBy("tree").applyInPandas(build, PAGES).checkpoint())
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    dealt = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("tree", every_tree))
    found = (pages.withColumn("block", every_block).groupBy("tree", "block")
             .cogroup(dealt.groupBy("tree", "block"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding, on components scaled by 256 and floored."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    scaled = rows.filter(is_complete("embedding")).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(scaled, scaled.filter(F.col("vec_id") % 50 == 0))
