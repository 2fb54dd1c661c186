"""Sets of courses that many learners take together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.operators.joins import broadcast_if_bounded
from edustats.session import stored


def taken_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): the courses of which a learner viewed some chapter."""
    listed = chapters.where("chapter_id is not null and course_id is not null").select("chapter_id", "course_id").distinct()
    return (views.where("user_id is not null and chapter_id is not null").select("user_id", "chapter_id")
            .join(broadcast_if_bounded(listed), "chapter_id").select("user_id", "course_id").distinct())


def course_bundles(spark: SparkSession, views: DataFrame, chapters: DataFrame, min_share: float = 0.01,
                   min_learners: int = 5) -> DataFrame:
    """Every set of two or more courses that enough learners take in full.

    Enough are ``min_share`` of all learners who take any course, and at least
    ``min_learners``. Returns courses (ascending ids), learners, and lift: how many
    times more learners that is than if courses were chosen independently. The sets are
    found by parallel FP-growth, which deals out the learners' courses by their
    rarest common course instead of listing candidate sets.
    """
    # A learner's list is no longer than the course catalog.
    lists = stored(spark, taken_courses(views, chapters).groupBy("user_id").agg(
        F.collect_list("course_id").alias("courses")).select("courses"), "courses-taken")
    n = lists.count()
    needed = max(min_learners, math.ceil(n * min_share - 1e-9))
    if needed > n:
        return spark.createDataFrame([], "courses array<bigint>, learners bigint, lift double")
    # Half a learner less than needed keeps rounding of the share from changing the bound.
    found = FPGrowth(itemsCol="courses", minSupport=(needed - 0.5) / n).fit(lists).freqItemsets
    found = stored(spark, found.select(F.sort_array("items").alias("courses"), F.col("freq").alias("learners")), "course-sets")
    single = found.where(F.size("courses") == 1).select(F.col("courses")[0].alias("course"), (F.col("learners") / n).alias("share"))
    several = found.where(F.size("courses") > 1)
    by_chance = several.select("courses", "learners", F.explode("courses").alias("course")).join(
        broadcast_if_bounded(single), "course").groupBy("courses", "learners").agg(F.product("share").alias("chance"))
    return by_chance.select("courses", "learners", (F.col("learners") / n / F.col("chance")).alias("lift"))
