"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target size, hence a number of times that each of its
documents is wanted on average.  The whole part of that number is taken as it
is.  The fraction is an inclusion probability, which the flight phase moves to
0 or 1, three documents at a time, along the direction that changes neither
the expected number of documents nor that of words.  Flights run in blocks of
documents.  Each leaves some documents undecided, with more words than its longest
one has, and these meet in fewer blocks until one per source is left.  There, long
documents are settled against shorter ones, and the small remainder by trying all
choices.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
HELD_BACK = 12  # fewest documents of a block that its flight leaves undecided
_MERGED = 50  # blocks whose undecided documents meet in one
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Target size of each source: source, source_size, target.

    ``sizes`` has source and size per document.  Sources in code point order,
    null last, take the weights in turn and share the total size by weight.  No
    target exceeds ``max_repeats`` times its source's size; what is above is
    shared again by weight, until none is above.

    That ends at targets min(limit, weight * level) with one level for all.
    Sources reach their limit in the order of limit / weight, so the level
    follows from running sums in that order.  One row per source is sorted.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    filling = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
            .withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            # the first source below its limit sets the level; it is the highest of those that follow
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
                    .alias("target")))


def fly(sizes: list[float], chances: list[float], draw: random.Random) -> list[float]:
    """Flight phase: all but two chances at most become 0 or 1.

    The sum of the chances and that of chance times size stay as they are.
    """
    chances = list(chances)
    active: list[int] = []
    for at, chance in enumerate(chances):
        if not _EDGE < chance < 1 - _EDGE:
            chances[at] = float(round(chance))
            continue
        active.append(at)
        while len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            way = (b - c, c - a, a - b)
            if not any(way):
                way = (1.0, -1.0, 0.0)
            ahead = min((1 - chances[i] if w > 0 else chances[i]) / abs(w)
                        for i, w in zip(active, way) if w)
            back = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w)
                       for i, w in zip(active, way) if w)
            move = ahead if draw.random() * (ahead + back) < back else -back
            for i, w in zip(active, way):
                chances[i] += move * w
                if not _EDGE < chances[i] < 1 - _EDGE:
                    chances[i] = float(round(chances[i]))
            active = [i for i in active if 0 < chances[i] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Of all choices for a few documents, the one whose size is nearest to the expected one.

    Between equally near ones the number of documents decides.
    """
    choices = np.array(list(itertools.product((0.0, 1.0), repeat=len(sizes))))
    miss = np.abs(choices @ sizes - chances @ sizes)
    return choices[np.lexsort((np.abs(choices.sum(1) - chances.sum()), miss))[0]]


def even_out(sizes: np.ndarray, chances: np.ndarray, draw: random.Random) -> np.ndarray:
    """All but one chance at most become 0 or 1; only the sum of chance times size stays as it is."""
    chances, waiting = chances.copy(), None
    for at in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        if waiting is None:
            waiting = at
            continue
        pair = [waiting, at]
        (a, b), (chance_a, chance_b) = sizes[pair], chances[pair]
        ahead, back = min((1 - chance_a) * a, chance_b * b), min(chance_a * a, (1 - chance_b) * b)
        words = ahead if draw.random() * (ahead + back) < back else -back
        chances[pair] += words / a, -words / b
        near = np.abs(chances[pair] - np.round(chances[pair])) < _EDGE
        chances[pair] = np.where(near, np.round(chances[pair]), chances[pair])
        left = [i for i in pair if 0 < chances[i] < 1]
        waiting = left[0] if left else None
    return chances


def make_up(sizes: np.ndarray, chances: np.ndarray, missing: float) -> np.ndarray:
    """Change choices, the largest that fits first, until hardly any of the missing words are left.

    That is needed where a document is too long for the others to take its share.
    """
    chances = chances.copy()
    for at in np.argsort(-sizes, kind="stable").tolist():
        change = sizes[at] if chances[at] == 0 else -sizes[at]
        if change * missing > 0 and abs(change) <= abs(missing):
            chances[at] = 1 - chances[at]
            missing -= change
    return chances


def _settle(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Fly one block; the last block of a source also lands."""
    rows = rows.sort_values(["size", "doc_id", "text_key", "chance"], ignore_index=True)
    draw = random.Random(f"{seed}/{rows['source'].iat[0]}/{rows['block'].iat[0]}/{last}")
    order = list(range(len(rows)))
    draw.shuffle(order)
    sizes, chances = rows["size"].to_numpy(float), rows["chance"].to_numpy(float, copy=True)
    enough = int(np.searchsorted(np.cumsum(sizes[order]), 3 * sizes.max())) + 1
    held_back = max(HELD_BACK, min(enough, len(rows) // 2))
    flown, held = order[held_back:], order[:held_back]
    flown.sort(reverse=True)  # the largest first, while others of their size are left
    expected = chances @ sizes
    chances[flown] = fly(sizes[flown].tolist(), chances[flown].tolist(), draw)
    if last:
        open_ones = np.array(sorted(held + [i for i in flown if 0 < chances[i] < 1], reverse=True), int)
        long_ones = open_ones[:-HELD_BACK]
        chances[long_ones] = even_out(sizes[long_ones], chances[long_ones], draw)
        open_ones = open_ones[(chances[open_ones] > 0) & (chances[open_ones] < 1)]
        chances[open_ones] = land(sizes[open_ones], chances[open_ones])
        chances = make_up(sizes, chances, expected - chances @ sizes)
    rows["chance"] = chances
    return rows


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
        seed: int = 7, rows_per_block: int = 10_000) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    Returns doc_id, text_key (a hash of the text), source, size (words; 0 for
    null), source_size, target and repeats (0 to ``max_repeats``).  Documents
    without words are taken no time.  The same rows and settings give the same
    result in every run.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sizes = (documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
        .checkpoint())
    blocks = max(1, math.ceil(sizes.count() / rows_per_block))
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(wanted + F.lit(_EDGE))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("repeats", whole.cast("int"))
            .withColumn("chance", F.greatest(F.lit(0.0), wanted - whole))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(blocks)).cast("int")))
    open_rows = rows.filter(F.col("chance") > _EDGE)
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled = rows.filter(F.col("chance") <= _EDGE).withColumn("chance", F.lit(0.0))
    while blocks > 1:
        flown = (open_rows.groupBy("source", "block")
                 .applyInPandas(lambda pdf: _settle(pdf, seed, last=False), rows.schema).checkpoint())
        settled = settled.unionByName(flown.filter(~undecided))
        blocks = math.ceil(blocks / _MERGED)
        open_rows = flown.filter(undecided).withColumn("block", (F.col("block") % blocks).cast("int"))
    landed = (open_rows.groupBy("source")
              .applyInPandas(lambda pdf: _settle(pdf, seed, last=True), rows.schema))
    return (settled.unionByName(landed)
            .select("doc_id", "text_key", "source", "size", "source_size", "target",
                    (F.col("repeats") + F.col("chance").cast("int")).alias("repeats")))


def mixed_rows(documents: DataFrame, **settings) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it."""
    taken = (mix(documents, **settings).filter("repeats > 0").groupBy("doc_id", "text_key")
             .agg(F.sum("repeats").cast("int").alias("repeats"))
             .select(F.struct("doc_id", "text_key").alias("taken_key"), "repeats"))
    keyed = documents.select(
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"),
                 F.xxhash64("text").alias("text_key")).alias("row_key"),
        F.struct("*").alias("row"))
    # rows repeated in the input have one key; their repeats are summed, so one row stands for them
    return (keyed.dropDuplicates(["row_key"]).join(taken, F.col("row_key") == F.col("taken_key"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
            .select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents; ``taken`` is the number of words taken from each."""
    return (mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"))
