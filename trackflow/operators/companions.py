"""Groups of people who stay together for hours in a row, wherever they go.

People are together in an hour when one grid cell holds a point of each of them
in that clock hour.  The search starts from the people of every cell and hour and
adds one hour per round: the next hour's cells split a group into the parts that
stay together.  A part that was already together an hour earlier belongs to a
longer group, which another start finds, so it goes at once.  That leaves about one
row per group and round, and as many rounds as the longest stay has hours.

Groups meet cells by joining on their people, so only those with somebody in
common are compared, and no pairs of people are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators.places import user_slots
from trackflow.session import checkpoint_root


def _hour_number(hour: Column) -> Column:
    """Clock hours since 1970 of a struct of day and hour of the day."""
    return F.unix_date(hour["day"]) * 24 + hour["of_day"]


def _gatherings(activities: DataFrame, points: DataFrame, min_users: int) -> DataFrame:
    """Different sets of at least ``min_users`` people seen in one cell in one hour."""
    seen = points.filter(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return (user_slots(activities, seen).filter(F.col("user_id").isNotNull())
            .groupBy("cell_lat", "cell_lon", _hour_number(F.col("hour")).alias("hour"))
            .agg(F.array_sort(F.collect_list("user_id")).alias("members"))
            .filter(F.size("members") >= min_users)
            .select("hour", "members").distinct())


def _named(groups: DataFrame) -> DataFrame:
    """Add key, which stands for the members in joins and groupings."""
    return groups.withColumn("key", F.sha2(F.to_json("members"), 256))


def _shared(groups: DataFrame, people: DataFrame, hour: Column) -> DataFrame:
    """The members that each group has in common with each gathering of another hour."""
    own = groups.select("start", "key", F.size("members").alias("users"), hour.alias("hour"),
                        F.explode("members").alias("user_id"))
    return (own.join(people, ["hour", "user_id"])
            .groupBy("start", "key", "users", "gathering")
            .agg(F.array_sort(F.collect_list("user_id")).alias("members")))


def _without_parts(groups: DataFrame) -> DataFrame:
    """Leave out groups that are part of a larger one with the same start."""
    people = groups.select(F.col("start").alias("hour"), F.col("key").alias("gathering"),
                           F.size("members").alias("larger"), F.explode("members").alias("user_id"))
    own = groups.select(F.col("start").alias("hour"), "key", F.size("members").alias("users"),
                        F.explode("members").alias("user_id"))
    parts = (own.join(people, ["hour", "user_id"]).filter("larger > users")
             .groupBy(F.col("hour").alias("start"), "key", "users", "gathering")
             .agg(F.count(F.lit(1)).alias("common")).filter("common = users"))
    return groups.join(parts.select("start", "key").distinct(), ["start", "key"], "left_anti")


def travelling_companions(activities: DataFrame, points: DataFrame, min_users: int = 2,
                          min_hours: int = 2) -> DataFrame:
    """The largest groups that stay together for at least ``min_hours`` clock hours in a row.

    No group could take in an hour before or after, or another person for all of its
    hours.  Somebody can be in several groups at once.  members holds the user ids in
    order, joined by commas.  Points at 0, 0 and people without an id don't count.
    """
    checkpoint_root(activities.sparkSession)
    gatherings = _named(_gatherings(activities, points, min_users)).checkpoint()
    people = gatherings.select("hour", F.col("key").alias("gathering"),
                               F.explode("members").alias("user_id"))

    def first_together(groups: DataFrame) -> DataFrame:
        """Groups not yet together in the hour before their start, without parts of others."""
        earlier = (_shared(groups, people, F.col("start") - 1).filter(F.size("members") == F.col("users"))
                   .select("start", "key").distinct())
        return _without_parts(groups.join(earlier, ["start", "key"], "left_anti").checkpoint()).checkpoint()

    groups = first_together(gatherings.withColumnRenamed("hour", "start"))
    found = groups.limit(0).select("members", "start", F.lit(0).alias("hours"))
    hours = 1
    while not groups.isEmpty():
        stayed = _shared(groups, people, F.col("start") + hours).filter(
            F.size("members") >= min_users).checkpoint()
        if hours >= min_hours:
            whole = stayed.filter(F.size("members") == F.col("users")).select("start", "key").distinct()
            found = found.unionByName(groups.join(whole, ["start", "key"], "left_anti")
                                      .select("members", "start", F.lit(hours).alias("hours")))
        groups = first_together(_named(stayed.select("start", "members")).dropDuplicates(["start", "key"]))
        hours += 1
    return found.select(
        F.array_join("members", ",").alias("members"),
        F.timestamp_seconds(F.col("start") * 3600).cast("timestamp_ntz").alias("start_hour"),
        F.col("hours").cast("bigint").alias("hours"), F.size("members").cast("bigint").alias("user_count"))
