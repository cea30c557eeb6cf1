"""Contact tracing: who can have caught something from one person, when and through whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.operators.places import user_slots
from trackflow.session import checkpoint_root

_SLOT = ["cell_lat", "cell_lon", "hour"]
_ALWAYS = -(1 << 40)  # before any hour


def exposure_chain(activities: DataFrame, points: DataFrame, source: str | None = None) -> DataFrame:
    """Everyone exposed to ``source`` over chains of meetings: user_id, exposed_at, exposed_by.

    People meet when they have points in one grid cell in the same clock hour.
    Somebody exposed in an hour passes it on from the next hour.  exposed_by is
    the smallest user_id that can have passed it on in that hour.  Fixes at
    latitude and longitude 0 are ignored.  Without ``source``, the smallest
    user_id with a point is taken.

    Each round spreads from the people whose hour of exposure moved forward in
    the last one, until there are none.  A slot is reduced to its earliest
    exposure, so a crowded one costs no more than its visitors.
    """
    spark = activities.sparkSession
    checkpoint_root(spark)
    slots = (user_slots(activities, points.filter("not (lat = 0 and lon = 0)"))
             .filter(F.col("user_id").isNotNull() & F.col("hour").isNotNull())
             .withColumn("hour", (F.unix_date("hour.day") * 24 + F.col("hour.of_day")).cast("bigint"))
             .checkpoint())
    if source is None:
        source = slots.agg(F.min("user_id")).first()[0]
    crowded = (slots.groupBy(_SLOT).agg(F.min("user_id").alias("a"), F.max("user_id").alias("b"))
               .filter("a < b").select(_SLOT))
    meetings = slots.join(crowded, _SLOT).select(*_SLOT, "user_id").checkpoint()

    exposed = moved = spark.createDataFrame([] if source is None else [(source, _ALWAYS)],
                                            "user_id string, since bigint")
    while not moved.isEmpty():
        carriers = (meetings.join(moved, "user_id").groupBy(_SLOT).agg(F.min("since").alias("first"))
                    .filter(F.col("first") < F.col("hour")))
        reached = meetings.join(carriers, _SLOT).select("user_id", F.col("hour").alias("since"))
        now = (exposed.unionByName(reached).groupBy("user_id").agg(F.min("since").alias("since"))
               .checkpoint())
        moved = now.join(exposed, ["user_id", "since"], "left_anti").checkpoint()
        exposed = now

    known = meetings.join(exposed, "user_id")
    givers = (known.filter(F.col("since") < F.col("hour")).groupBy(_SLOT)
              .agg(F.min("user_id").alias("giver")))
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return (known.filter(F.col("since") == F.col("hour")).join(givers, _SLOT)
            .groupBy("user_id", "since").agg(F.min("giver").alias("exposed_by"))
            .select("user_id", F.timestamp_add("HOUR", F.col("since").cast("int"), start)
                    .alias("exposed_at"), "exposed_by"))
