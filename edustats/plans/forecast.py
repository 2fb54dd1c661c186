"""Daily views of every course for the coming weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.functions.times import utc_date
from edustats.operators.joins import broadcast_if_bounded
from edustats.session import stored

HORIZON_DAYS = 28
#: A day counts half as much as one that is this many days younger.
HALF_LIFE_DAYS = 28.0
#: The weekday pattern of all courses counts as much as this many of the course's own views on that weekday.
PRIOR_VIEWS = 50.0


def daily_course_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, day, views) in UTC days; a view delivered more than once counts once."""
    listed = chapters.where("chapter_id is not null and course_id is not null").select("chapter_id", "course_id").distinct()
    return (views.where("chapter_id is not null and viewed_at is not null").select("user_id", "chapter_id", "viewed_at").distinct()
            .join(broadcast_if_bounded(listed), "chapter_id")
            .groupBy("course_id", utc_date("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("views")))


def forecast_days(spark: SparkSession, daily: DataFrame, horizon: int = HORIZON_DAYS, half_life: float = HALF_LIFE_DAYS,
                  prior_views: float = PRIOR_VIEWS) -> DataFrame:
    """Expected views of every course for the ``horizon`` days after the last one in ``daily`` (course_id, day, views).

    A course's level is its mean of views a day since its first view, recent days
    weighing more. Its weekday pattern is the share of each weekday in its views,
    drawn towards the pattern of all courses, more so for courses with few
    views. Days without a row had no views. Returns course_id, day, expected_views.
    """
    daily = stored(spark, daily, "daily-views")
    end, begin = daily.agg(F.max("day"), F.min("day")).first()
    if end is None:
        return daily.select("course_id", "day", F.col("views").cast("double").alias("expected_views"))
    age = F.datediff(F.lit(end), F.col("day"))
    weight = F.pow(F.lit(0.5), age / half_life)
    # Weights of all days, with views or not: the level divides by those since the first view of a course.
    days = spark.range((end - begin).days + 1).select(F.date_sub(F.lit(end), F.col("id").cast("int")).alias("day"))
    days = days.select("day", F.weekday("day").alias("weekday"), weight.alias("weight"))
    per_weekday = days.groupBy("weekday").agg(F.sum("weight").alias("weight"))
    shares = daily.groupBy("course_id", F.weekday("day").alias("weekday")).agg(
        F.sum(F.col("views") * weight).alias("recent"), F.sum("views").alias("views"), F.min("day").alias("first"))
    courses = shares.groupBy("course_id").agg(F.sum("recent").alias("course_recent"), F.min("first").alias("first"))
    rate = 0.5 ** (1 / half_life)
    since = (1 - F.pow(F.lit(rate), F.datediff(F.lit(end), F.col("first")) + 1)) / (1 - rate)
    # Views of a weekday per weighted day, relative to all days: 1 on a usual day.
    everyone = shares.groupBy("weekday").agg(F.sum("recent").alias("all_recent"))
    total = per_weekday.join(everyone, "weekday", "left").fillna(0.0)
    sums = total.agg(F.sum("weight"), F.sum("all_recent")).first()
    pattern = total.select("weekday", "weight", (F.col("all_recent") / F.col("weight") * (sums[0] / sums[1])).alias("usual"))
    coming = spark.range(1, horizon + 1).select(F.date_add(F.lit(end), F.col("id").cast("int")).alias("day"))
    coming = coming.withColumn("weekday", F.weekday("day")).join(pattern, "weekday")
    level = F.col("course_recent") / since
    own = F.coalesce(F.col("recent"), F.lit(0.0)) / F.col("weight") / (F.col("course_recent") / sums[0])
    trust = F.coalesce(F.col("views"), F.lit(0)) / (F.coalesce(F.col("views"), F.lit(0)) + prior_views)
    # Four weeks for each course, by design: every course has every coming day.
    return courses.join(F.broadcast(coming)).join(shares.drop("first"), ["course_id", "weekday"], "left").select(
        "course_id", "day", (level * (trust * own + (1 - trust) * F.col("usual"))).alias("expected_views"))


def course_view_forecast(spark: SparkSession, views: DataFrame, chapters: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected daily views of every viewed course for the four weeks after the last day with views."""
    return forecast_days(spark, daily_course_views(views, chapters), horizon)
