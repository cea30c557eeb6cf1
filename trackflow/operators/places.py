"""Places: grid cells, co-location of users, communities, cell ranks and stays.

A point's cell is (rint(lat * 1000), rint(lon * 1000)), half to even.  Points
are reduced to (cell, activity) or (slot, user) rows by partial aggregation
before they meet the activities table, so joins move small rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow import constants as C
from trackflow.functions.geo import grid_cell
from trackflow.functions.graph import connected_components
from trackflow.functions.tracks import with_previous


def with_cells(points: DataFrame) -> DataFrame:
    """Add cell_lat and cell_lon to points."""
    return (points.withColumn("cell_lat", grid_cell(F.col("lat")))
            .withColumn("cell_lon", grid_cell(F.col("lon"))))


def _owners(activities: DataFrame) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"), "user_id")


def grid_cell_visits(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Per visited cell: points, distinct activities and distinct users."""
    per_activity = (with_cells(points.select("activity_id", "lat", "lon"))
                    .groupBy("cell_lat", "cell_lon", "activity_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_activity.join(_owners(activities), "activity_id", "left")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.sum("n").cast("bigint").alias("point_count"),
                 F.count_distinct("activity_id").alias("activity_count"),
                 F.count_distinct("user_id").alias("user_count")))


def user_cell_counts(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Points per (user, cell), through per-(activity, cell) partial counts."""
    per_activity = (with_cells(points.select("activity_id", "lat", "lon"))
                    .groupBy("activity_id", "cell_lat", "cell_lon")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_activity.join(_owners(activities), "activity_id")
            .groupBy("user_id", "cell_lat", "cell_lon")
            .agg(F.sum("n").cast("bigint").alias("point_count")))


def top_cells_per_user(activities: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k most visited cells (ties by cell_lat, then cell_lon).

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so even a user with very many cells sends at most k rows per task.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("point_count"), "cell_lat", "cell_lon")
    return (user_cell_counts(activities, points)
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "cell_lat", "cell_lon",
                    "point_count"))


def user_slots(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct (cell, clock hour, user) slots at which users recorded points."""
    per_activity = (with_cells(points.select("activity_id", "lat", "lon", "date_time"))
                    .select("activity_id", "cell_lat", "cell_lon",
                            # day and hour as written, whatever clock changes the session's zone has
                            F.struct(F.to_date("date_time").alias("day"),
                                     F.hour("date_time").alias("of_day")).alias("hour"))
                    .distinct())
    return (per_activity.join(_owners(activities), "activity_id")
            .select("cell_lat", "cell_lon", "hour", "user_id").distinct())


def user_colocation(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs of users sharing at least one (cell, hour) slot, with the slot count.

    The slot table is joined with itself on the slot (an equi-join); the pair
    counts are summed with partial aggregation.  A crowded slot is split across
    tasks by adaptive skew-join handling.
    """
    slots = user_slots(activities, points)
    a = slots.select("cell_lat", "cell_lon", "hour", F.col("user_id").alias("user_a"))
    b = slots.select("cell_lat", "cell_lon", "hour", F.col("user_id").alias("user_b"))
    return (a.join(b, ["cell_lat", "cell_lon", "hour"])
            .filter(F.col("user_a") < F.col("user_b"))
            .groupBy("user_a", "user_b")
            .agg(F.count(F.lit(1)).alias("shared_slots")))


def colocation_components(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Communities of co-located users: each user with the smallest user reachable."""
    pairs = user_colocation(activities, points)
    edges = pairs.select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
    return (connected_components(edges)
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id")))


def cell_transitions(points: DataFrame) -> DataFrame:
    """Weighted directed moves between different cells of consecutive points."""
    cells = with_cells(points.select("id", "activity_id", "lat", "lon"))
    pairs = with_previous(cells, "cell_lat", "cell_lon")
    moved = (F.col("prev_cell_lat").isNotNull()
             & ((F.col("prev_cell_lat") != F.col("cell_lat"))
                | (F.col("prev_cell_lon") != F.col("cell_lon"))))
    return (pairs.filter(moved)
            .groupBy(F.col("prev_cell_lat").alias("src_lat"), F.col("prev_cell_lon").alias("src_lon"),
                     F.col("cell_lat").alias("dst_lat"), F.col("cell_lon").alias("dst_lon"))
            .agg(F.count(F.lit(1)).alias("weight")))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              rounds_per_job: int = 20) -> DataFrame:
    """PageRank of a weighted directed graph with uniform teleport and dangling mass.

    ``edges``: src, dst (any comparable node key) and weight.  Returns the
    fixed point of r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), D
    being the rank held by nodes without out-links, with ranks summing to 1.

    Teleport and dangling mass add the same amount to every node, so the
    fixed point is proportional to the solution of z = d*M*z + (1-d)/N, which
    needs no global sum per round.  That lets ``rounds_per_job`` rounds run as
    one Spark job; each round reads the previous ranks once (every node row
    meets its out-links and a link to itself that carries the old rank).  After each job the ranks are checkpointed and one number, the
    change over the job's last round, reaches the driver; the ranks are
    normalised to sum 1 at the end.
    """
    edges = edges.select("src", "dst", "weight").checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    # the links are partitioned once by node, so each round moves only the ranks
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct().checkpoint())
    links = (edges.join(out_weight, "src")
             .select(F.col("src").alias("node"), "dst",
                     (F.col("weight") / F.col("out_w")).alias("share"), F.lit(False).alias("own"))
             .unionByName(nodes.select("node", F.col("node").alias("dst"), F.lit(0.0).alias("share"),
                                       F.lit(True).alias("own")))
             .repartition(parts, "node")
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        rows = (ranks.join(links, "node")
                .select(F.col("dst").alias("to"), F.when(F.col("own"), F.col("z")).alias("old"),
                        (F.col("z") * F.col("share")).alias("c")))
        return (rows.groupBy(F.col("to").alias("node"))
                .agg(F.max("old").alias("old"), F.sum("c").alias("inflow"))
                .select("node", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("z"),
                        "old"))

    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1, or ranks never settle")
    ranks = nodes.withColumn("z", F.lit(1.0 / n))
    while True:  # each round shrinks the change by the damping factor, so this ends
        for _ in range(rounds_per_job - 1):
            ranks = step(ranks).drop("old")
        ranks = step(ranks).checkpoint()
        change = ranks.agg(F.sum(F.abs(F.col("z") - F.col("old")))).collect()[0][0]
        ranks = ranks.drop("old")
        if change < tolerance:
            break
    total = ranks.agg(F.sum("z")).collect()[0][0]
    return ranks.select("node", (F.col("z") / F.lit(total)).alias("rank"))


def place_transition_rank(points: DataFrame) -> DataFrame:
    """PageRank of grid cells in the graph of moves between consecutive points."""
    moves = cell_transitions(points)
    edges = moves.select(F.struct(F.col("src_lat").alias("cell_lat"),
                                  F.col("src_lon").alias("cell_lon")).alias("src"),
                         F.struct(F.col("dst_lat").alias("cell_lat"),
                                  F.col("dst_lon").alias("cell_lon")).alias("dst"),
                         "weight")
    return page_rank(edges).select("node.cell_lat", "node.cell_lon", "rank")


STAY_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("first_point_id", T.LongType()),
    T.StructField("last_point_id", T.LongType()),
    T.StructField("point_count", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("arrive", T.TimestampNTZType()),
    T.StructField("leave", T.TimestampNTZType()),
])


def _stay_finder(dist_m: float, min_seconds: float, radius_m: float):
    """A pandas function finding the stays of one activity's points.

    Built as a closure over plain numbers so that it is shipped to the Python
    workers by value and needs nothing but numpy and pandas there.
    """
    def stays(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("id")
        ids = track["id"].to_numpy()
        lat_deg = track["lat"].to_numpy(dtype=float)
        lon_deg = track["lon"].to_numpy(dtype=float)
        lat, lon = np.radians(lat_deg), np.radians(lon_deg)
        times = track["date_time"].to_numpy()
        secs = times.astype("datetime64[s]").astype("int64")
        n = len(ids)
        cos_lat = np.cos(lat)

        def last_within(i: int) -> int:
            """Index of the last point j such that points i..j are all within dist_m of i."""
            start, width = i + 1, 16
            while start < n:
                stop = min(n, start + width)
                dphi = lat[start:stop] - lat[i]
                dlmb = lon[start:stop] - lon[i]
                h = (np.sin(dphi / 2) ** 2
                     + cos_lat[i] * cos_lat[start:stop] * np.sin(dlmb / 2) ** 2)
                dist = 2 * radius_m * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
                beyond = np.flatnonzero(dist > dist_m)
                if beyond.size:
                    return start + int(beyond[0]) - 1
                start, width = stop, width * 2
            return n - 1

        rows = []
        i = 0
        while i < n:
            j = last_within(i)
            if secs[j] - secs[i] >= min_seconds:
                rows.append((int(ids[i]), int(ids[j]), j - i + 1,
                             float(lat_deg[i:j + 1].mean()), float(lon_deg[i:j + 1].mean()),
                             times[i], times[j]))
                i = j + 1
            else:
                i += 1
        out = pd.DataFrame(rows, columns=["first_point_id", "last_point_id", "point_count",
                                          "lat", "lon", "arrive", "leave"])
        out.insert(0, "user_id", track["user_id"].iloc[0] if n else None)
        out.insert(0, "activity_id", track["activity_id"].iloc[0] if n else None)
        return out

    return stays


def stay_points(activities: DataFrame, points: DataFrame, dist_m: float = 200.0,
                min_seconds: float = 1200.0) -> DataFrame:
    """Stretches of an activity that stay within ``dist_m`` of their first point.

    The scan is sequential within an activity (each stay starts where the last
    one ended), so it runs per activity in pandas through ``applyInPandas``;
    an activity holds at most a few thousand points, and activities are spread
    over all tasks.
    """
    track = (points.select("id", "activity_id", "lat", "lon", "date_time")
             .join(_owners(activities), "activity_id"))
    finder = _stay_finder(float(dist_m), float(min_seconds), C.EARTH_RADIUS_M)
    return track.groupBy("activity_id").applyInPandas(finder, STAY_SCHEMA)


# Reference SQL (DuckDB) over views named like the stored tables.
GRID_CELL_VISITS_SQL = """
SELECT CAST(round_even(p.lat * 1000, 0) AS BIGINT) AS cell_lat,
       CAST(round_even(p.lon * 1000, 0) AS BIGINT) AS cell_lon,
       count(*) AS point_count, count(DISTINCT p.activity_id) AS activity_count,
       count(DISTINCT a.user_id) AS user_count
FROM geo_points p LEFT JOIN geo_activities a ON a.id = p.activity_id
GROUP BY 1, 2
"""

TOP_CELLS_PER_USER_SQL = """
WITH c AS (
    SELECT a.user_id, CAST(round_even(p.lat * 1000, 0) AS BIGINT) AS cell_lat,
           CAST(round_even(p.lon * 1000, 0) AS BIGINT) AS cell_lon, count(*) AS point_count
    FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY point_count DESC, cell_lat, cell_lon) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, point_count FROM r WHERE rank <= 5
"""

USER_COLOCATION_SQL = """
WITH s AS (
    SELECT DISTINCT round_even(p.lat * 1000, 0) AS a, round_even(p.lon * 1000, 0) AS b,
           date_trunc('hour', p.date_time) AS h, ac.user_id
    FROM geo_points p JOIN geo_activities ac ON ac.id = p.activity_id)
SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS shared_slots
FROM s x JOIN s y ON x.a = y.a AND x.b = y.b AND x.h = y.h AND x.user_id < y.user_id
GROUP BY 1, 2
"""


def od_flows(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Origin-destination flows: activities per (first cell, last cell) of their tracks.

    First and last points in track order come from ``min_by`` / ``max_by`` on
    the point id, a partial aggregate per activity with no window.
    """
    ends = (points.groupBy("activity_id")
            .agg(F.min_by(F.struct("lat", "lon"), "id").alias("o"),
                 F.max_by(F.struct("lat", "lon"), "id").alias("d")))
    cells = ends.select("activity_id",
                        grid_cell(F.col("o.lat")).alias("origin_lat"),
                        grid_cell(F.col("o.lon")).alias("origin_lon"),
                        grid_cell(F.col("d.lat")).alias("dest_lat"),
                        grid_cell(F.col("d.lon")).alias("dest_lon"))
    return (cells.join(_owners(activities), "activity_id")
            .groupBy("origin_lat", "origin_lon", "dest_lat", "dest_lon")
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.count_distinct("user_id").alias("user_count")))


OD_FLOWS_SQL = """
WITH e AS (
    SELECT activity_id, arg_min(lat, id) AS olat, arg_min(lon, id) AS olon,
           arg_max(lat, id) AS dlat, arg_max(lon, id) AS dlon
    FROM geo_points GROUP BY activity_id)
SELECT CAST(round_even(olat * 1000, 0) AS BIGINT) AS origin_lat,
       CAST(round_even(olon * 1000, 0) AS BIGINT) AS origin_lon,
       CAST(round_even(dlat * 1000, 0) AS BIGINT) AS dest_lat,
       CAST(round_even(dlon * 1000, 0) AS BIGINT) AS dest_lon,
       count(*) AS activity_count, count(DISTINCT a.user_id) AS user_count
FROM e JOIN geo_activities a ON a.id = e.activity_id GROUP BY 1, 2, 3, 4
"""


def user_home_cell(activities: DataFrame, points: DataFrame, night_end_hour: int = 6) -> DataFrame:
    """Each user's most frequent cell between midnight and ``night_end_hour``.

    Ties go to the smaller cell_lat, then cell_lon.  share is the cell's part
    of the user's night points.  The choice is a ``max_by`` inside one
    group-by, so a user with very many cells is reduced by partial
    aggregation rather than sorted in one window.
    """
    night = points.filter(F.hour("date_time") < night_end_hour)
    counts = user_cell_counts(activities, night)
    rank_key = F.struct(F.col("point_count"), -F.col("cell_lat"), -F.col("cell_lon"))
    best = (counts.groupBy("user_id")
            .agg(F.max_by(F.struct("cell_lat", "cell_lon", "point_count"), rank_key).alias("b"),
                 F.sum("point_count").alias("night_points")))
    return best.select("user_id", F.col("b.cell_lat").alias("cell_lat"),
                       F.col("b.cell_lon").alias("cell_lon"),
                       F.col("b.point_count").alias("point_count"),
                       F.col("night_points").cast("bigint").alias("night_points"),
                       (F.col("b.point_count") / F.col("night_points")).alias("share"))


def dwell_time_per_cell(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Seconds spent per cell: forward time steps of consecutive points in the same cell.

    Steps are summed per (activity, cell) right after the window; only those
    rows meet the activities table for the user counts.
    """
    cells = with_cells(points.select("id", "activity_id", "lat", "lon", "date_time"))
    pairs = with_previous(cells, "cell_lat", "cell_lon", "date_time")
    step = F.timestamp_diff("SECOND", F.col("prev_date_time"), F.col("date_time"))
    stayed = (pairs.filter((F.col("prev_cell_lat") == F.col("cell_lat"))
                           & (F.col("prev_cell_lon") == F.col("cell_lon")) & (step > 0))
              .groupBy("activity_id", "cell_lat", "cell_lon")
              .agg(F.sum(step).alias("seconds")))
    return (stayed.join(_owners(activities), "activity_id", "left")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.sum("seconds").cast("bigint").alias("dwell_seconds"),
                 F.count_distinct("activity_id").alias("activity_count"),
                 F.count_distinct("user_id").alias("user_count")))


USER_HOME_CELL_SQL = """
WITH c AS (
    SELECT a.user_id, CAST(round_even(p.lat * 1000, 0) AS BIGINT) AS cell_lat,
           CAST(round_even(p.lon * 1000, 0) AS BIGINT) AS cell_lon, count(*) AS point_count
    FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id
    WHERE hour(p.date_time) < 6 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY point_count DESC, cell_lat, cell_lon) AS k,
             sum(point_count) OVER (PARTITION BY user_id) AS night_points FROM c)
SELECT user_id, cell_lat, cell_lon, point_count, night_points::BIGINT AS night_points,
       point_count / night_points AS share
FROM r WHERE k = 1
"""

DWELL_TIME_PER_CELL_SQL = """
WITH o AS (
    SELECT *, CAST(round_even(lat * 1000, 0) AS BIGINT) AS cl,
           CAST(round_even(lon * 1000, 0) AS BIGINT) AS cn,
           row_number() OVER (PARTITION BY activity_id ORDER BY id) AS k FROM geo_points),
s AS (
    SELECT b.activity_id, b.cl, b.cn, date_diff('second', a.date_time, b.date_time) AS step
    FROM o b JOIN o a ON a.activity_id = b.activity_id AND a.k = b.k - 1
    WHERE a.cl = b.cl AND a.cn = b.cn AND b.date_time > a.date_time)
SELECT s.cl AS cell_lat, s.cn AS cell_lon, sum(s.step)::BIGINT AS dwell_seconds,
       count(DISTINCT s.activity_id) AS activity_count, count(DISTINCT ac.user_id) AS user_count
FROM s LEFT JOIN geo_activities ac ON ac.id = s.activity_id GROUP BY 1, 2
"""

# Components by reachability: every node reaches itself and its neighbours'
# reach; the component is the smallest node reached.
COLOCATION_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS ({USER_COLOCATION_SQL}),
edges AS (SELECT user_a AS src, user_b AS dst FROM pairs
          UNION SELECT user_b, user_a FROM pairs),
reach(node, seen) AS (
    SELECT src, src FROM edges
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.seen)
SELECT node AS user_id, min(seen) AS component_id FROM reach GROUP BY node
"""

# Stays with the default 200 m and 20 minutes: for each point the first later
# point beyond 200 m (a self-join), then the greedy walk follows those links.
STAY_POINTS_SQL = """
WITH RECURSIVE o AS (
    SELECT p.id, p.activity_id, a.user_id, p.lat, p.lon, p.date_time,
           row_number() OVER (PARTITION BY p.activity_id ORDER BY p.id) AS k,
           count(*) OVER (PARTITION BY p.activity_id) AS n
    FROM geo_points p JOIN geo_activities a ON a.id = p.activity_id),
far AS (
    SELECT x.activity_id, x.k AS i, min(y.k) AS first_out
    FROM o x JOIN o y ON y.activity_id = x.activity_id AND y.k > x.k
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(y.lat - x.lat) / 2), 2)
          + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))))
          > 200
    GROUP BY 1, 2),
st AS (
    SELECT o.activity_id, o.k AS i, coalesce(f.first_out, o.n + 1) - 1 AS j FROM o
    LEFT JOIN far f ON f.activity_id = o.activity_id AND f.i = o.k),
judged AS (
    SELECT st.*, date_diff('second', a.date_time, b.date_time) >= 1200 AS stay
    FROM st JOIN o a ON a.activity_id = st.activity_id AND a.k = st.i
            JOIN o b ON b.activity_id = st.activity_id AND b.k = st.j),
walk(activity_id, i) AS (
    SELECT DISTINCT activity_id, CAST(1 AS BIGINT) FROM o
    UNION ALL
    SELECT w.activity_id, CASE WHEN s.stay THEN s.j + 1 ELSE w.i + 1 END
    FROM walk w JOIN judged s ON s.activity_id = w.activity_id AND s.i = w.i)
SELECT s.activity_id, any_value(m.user_id) AS user_id, arg_min(m.id, m.k) AS first_point_id,
       arg_max(m.id, m.k) AS last_point_id, count(*) AS point_count, avg(m.lat) AS lat,
       avg(m.lon) AS lon, arg_min(m.date_time, m.k) AS arrive, arg_max(m.date_time, m.k) AS leave
FROM walk w JOIN judged s ON s.activity_id = w.activity_id AND s.i = w.i AND s.stay
JOIN o m ON m.activity_id = s.activity_id AND m.k BETWEEN s.i AND s.j
GROUP BY s.activity_id, s.i
"""
