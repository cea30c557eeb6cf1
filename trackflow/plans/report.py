"""All standard questions answered in one run, kept in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators import questions as Q
from trackflow.sources.tables import Store


def answer_questions(store: Store, path: str) -> DataFrame:
    """Write every answer below ``path`` and return them: question, subject, value and mode.

    subject is the user, transport mode or year that a row is about; value is
    its number.  An answer without rows adds none.
    """
    users, activities, points = store.users, store.activities, store.points

    def rows(question: str, answer: DataFrame, subject: str | None = None,
             value: str | Column | None = None, mode: str | None = None) -> DataFrame:
        number = F.col(value) if isinstance(value, str) else F.lit(value)
        return answer.select(
            F.lit(question).alias("question"),
            (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
            number.cast("double").alias("value"),
            (F.col(mode) if mode else F.lit(None)).cast("string").alias("mode"))

    counts = Q.dataset_counts(users, activities, points).select(F.stack(
        F.lit(3), F.lit("users"), "user_count", F.lit("activities"), "activity_count",
        F.lit("trackpoints"), "trackpoint_count").alias("subject", "value"))
    answers = [
        rows("dataset_counts", counts, "subject", "value"),
        rows("avg_activities_per_user", Q.avg_activities_per_user(activities),
             value="avg_activities"),
        rows("top_users_by_activity_count", Q.top_users_by_activity_count(activities),
             "user_id", "activity_count"),
        rows("users_by_mode", Q.users_by_mode(activities), "user_id"),
        rows("mode_counts", Q.mode_counts(activities), "transportation_mode", "activity_count"),
        rows("year_most_activities", Q.year_most_activities(activities), "year", "activity_count"),
        rows("year_most_hours", Q.year_most_hours(activities), "year", "total_hours"),
        rows("compare_peak_years", Q.compare_peak_years(activities),
             value=F.col("same_year").cast("int")),
        rows("total_distance", Q.total_distance(activities, points), value="total_km"),
        rows("top_users_by_altitude_gain", Q.top_users_by_altitude_gain(activities, points),
             "user_id", "total_meters_gained"),
        rows("invalid_activities_per_user", Q.invalid_activities_per_user(activities, points),
             "user_id", "invalid_activity_count"),
        rows("users_at_location", Q.users_at_location(activities, points), "user_id"),
        rows("most_used_mode_per_user", Q.most_used_mode_per_user(activities), "user_id",
             mode="most_used_transportation_mode"),
    ]
    reduce(DataFrame.unionByName, answers).write.mode("overwrite").parquet(path)
    return users.sparkSession.read.parquet(path)
