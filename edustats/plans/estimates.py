"""Cheap estimates with stated error: distinct learners, viewers, words, quartiles, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.numbers import read_decimal
from edustats.functions.times import utc_date
from edustats.operators.joins import remove_listed
from edustats.operators.ranking import top_k
from edustats.operators.sketches import (
    QUANTILE_ACCURACY, approx_distinct, heavy_hitter_candidates, merge_heavy_hitters,
)
from edustats.plans.keywords import subtitle_words


def approx_daily_active_learners(views: DataFrame) -> DataFrame:
    """Per UTC day: exact view rows and an HLL estimate of distinct learners."""
    timed = views.where(F.col("viewed_at").isNotNull())
    return timed.groupBy(utc_date("viewed_at").alias("view_date")).agg(
        approx_distinct("user_id").alias("learners"), F.count(F.lit(1)).alias("views"))


def approx_chapter_viewers(views: DataFrame) -> DataFrame:
    """Per viewed chapter: exact views and an HLL estimate of distinct viewers.

    The hot preview chapter is summarised by a fixed-size sketch on every
    task, so it costs no more shuffle than any other chapter.
    """
    return (views.where(F.col("chapter_id").isNotNull()).groupBy("chapter_id")
            .agg(F.count(F.lit(1)).alias("views"), approx_distinct("user_id").alias("viewers")))


def approx_exam_score_quartiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per subject: exact count and approximate quartiles (values taken from the data)."""
    scored = (results.select("subject", read_decimal("score").alias("score"))
              .where(F.col("score").isNotNull()))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (scored.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("subject", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                    F.col("q")[2].alias("q3")))


def approx_course_distinct_words(lines: DataFrame) -> DataFrame:
    """Per course: exact word occurrences and an HLL estimate of distinct words."""
    return subtitle_words(lines).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("words"), approx_distinct("word").alias("distinct_words"))


def approx_top_keywords(lines: DataFrame, boring: DataFrame, k: int = 100,
                        error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent non-boring words from mergeable Misra-Gries summaries.

    With capacity c = ceil(2 / error), every reported total is a lower
    bound at most N / (c + 1) <= error * N / 2 below the exact total.
    """
    import math

    capacity = max(k, math.ceil(2 / error))
    words = remove_listed(subtitle_words(lines).select("word"), boring)
    merged = merge_heavy_hitters(heavy_hitter_candidates(words, "word", capacity), "word", capacity)
    ranked = top_k(merged.withColumnRenamed("count", "total"),
                   [F.col("total").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "total").orderBy("rank")
