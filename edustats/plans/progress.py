"""Learners over time: how long courses take, and how many learners keep viewing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.functions.times import utc_date
from edustats.operators.joins import broadcast_if_bounded, is_bounded
from edustats.operators.sequences import exact_medians
from edustats.plans.engagement import chapter_copies, course_sizes
from edustats.session import stored

COMPLETE_ABOVE = 0.9


def course_time_to_complete(spark: SparkSession, views: DataFrame, chapters: DataFrame,
                            complete_above: float = COMPLETE_ABOVE) -> DataFrame:
    """Learners who started each course, those who completed it, and the median seconds that these took.

    A learner starts a course with the first view of any of its chapters, and
    completes it when the share of its catalog rows seen first exceeds
    ``complete_above``. Views without user, chapter or time are ignored.
    """
    small = is_bounded(chapters)
    # One row per learner and chapter, so what is ordered for a learner is never longer than the course.
    seen = (views.where("user_id is not null and chapter_id is not null and viewed_at is not null")
            .groupBy("user_id", "chapter_id").agg(F.min(F.unix_micros("viewed_at")).alias("at"))
            .join(broadcast_if_bounded(chapter_copies(chapters), bounded=small), "chapter_id"))
    # The default frame takes in all chapters first seen at the same moment.
    so_far = F.sum("copies").over(Window.partitionBy("user_id", "course_id").orderBy("at"))
    reached = seen.withColumn("seen", so_far).join(broadcast_if_bounded(course_sizes(chapters), bounded=small), "course_id")
    done = F.col("seen") / F.col("total") > complete_above
    runs = stored(spark, reached.groupBy("user_id", "course_id").agg(
        (F.min(F.when(done, F.col("at"))) - F.min("at")).alias("micros")), "course-runs")
    medians = exact_medians(spark, runs, "course_id", "micros")
    counts = runs.groupBy("course_id").agg(F.count(F.lit(1)).alias("learners"), F.count("micros").alias("completers"))
    return counts.join(medians, "course_id", "left").select(
        "course_id", "learners", "completers", (F.col("median") / 1_000_000).alias("median_seconds"))


def learner_retention_cohorts(views: DataFrame) -> DataFrame:
    """How many learners of each starting month view something in each later month, zeros included.

    Months are UTC. Every cohort has a row for each month from its own (month_no
    0) to the last month with views.
    """
    day = utc_date("viewed_at")
    months = (views.where("user_id is not null and viewed_at is not null")
              .select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct())
    # A learner has one row per month here, however many views.
    start = F.min("month").over(Window.partitionBy("user_id"))
    active = months.withColumn("start", start).groupBy("start", "month").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    cohorts = active.withColumn("last", last).where("start = month").select(
        "start", F.col("active").alias("learners"), F.explode(F.sequence("start", "last")).alias("month"))
    name = F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return cohorts.join(active, ["start", "month"], "left").fillna(0, ["active"]).select(
        name.alias("cohort"), (F.col("month") - F.col("start")).alias("month_no"), "learners", "active",
        (F.col("active") / F.col("learners")).alias("share"))


# --- DuckDB statements of the results above (tables registered as views) ----

COURSE_TIME_TO_COMPLETE_SQL = """
WITH n AS (SELECT course_id, count(*) AS total FROM chapters WHERE course_id IS NOT NULL GROUP BY course_id),
v AS (SELECT user_id, chapter_id, min(viewed_at) AS first_view FROM chapter_views
      WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL),
k AS (SELECT user_id, course_id, first_view, count(*) OVER (PARTITION BY user_id, course_id ORDER BY first_view) AS seen
      FROM v JOIN chapters USING (chapter_id) WHERE course_id IS NOT NULL),
r AS (SELECT user_id, course_id, min(first_view) AS started, min(first_view) FILTER (WHERE seen / total > 0.9) AS completed
      FROM k JOIN n USING (course_id) GROUP BY ALL)
SELECT course_id, count(*) AS learners, count(completed) AS completers,
       median((epoch_us(completed) - epoch_us(started)) / 1e6) AS median_seconds
FROM r GROUP BY course_id"""

LEARNER_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT DISTINCT user_id, date_trunc('month', viewed_at AT TIME ZONE 'UTC') AS m FROM chapter_views
           WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
c AS (SELECT user_id, min(m) AS c FROM v GROUP BY user_id),
size AS (SELECT c, count(*) AS learners FROM c GROUP BY c),
grid AS (SELECT c, learners, unnest(generate_series(c, (SELECT max(m) FROM v), INTERVAL 1 MONTH)) AS m FROM size)
SELECT strftime(g.c, '%Y-%m') AS cohort, CAST(datediff('month', g.c, g.m) AS INTEGER) AS month_no, any_value(learners) AS learners,
       count(v.user_id) AS active, count(v.user_id) / any_value(learners) AS share
FROM grid g LEFT JOIN (SELECT v.*, c.c FROM v JOIN c USING (user_id)) v ON v.c = g.c AND v.m = g.m
GROUP BY g.c, g.m"""
