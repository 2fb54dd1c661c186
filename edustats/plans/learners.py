"""Learners and their visits: the four outer-join forms of one pairing.

``visits`` is the number of view rows per non-null user_id, a partially
aggregated count whose result has one row per viewer. Joining it with
``learners`` on user_id is a one-to-one key join, so neither side
multiplies rows. Names are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visit_counts(views: DataFrame) -> DataFrame:
    return (views.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("visits")))


def learner_visits_inner(learners: DataFrame, views: DataFrame) -> DataFrame:
    """Learners with at least one view, with their name and visit count."""
    return learners.select("user_id", "name").join(visit_counts(views), "user_id", "inner") \
        .select("user_id", "name", "visits")


def learner_visits_left(learners: DataFrame, views: DataFrame) -> DataFrame:
    """Every learner; visits is NULL for a learner who never viewed."""
    return learners.select("user_id", "name").join(visit_counts(views), "user_id", "left") \
        .select("user_id", "name", "visits")


def learner_visits_right(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Visit counts joined to every learner, visits first (right outer join)."""
    return visit_counts(views).join(learners.select("user_id", "name"), "user_id", "right") \
        .select("user_id", "visits", "name")


def learner_visits_full(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Every user from either side under one merged id (full outer join)."""
    return visit_counts(views).join(learners.select("user_id", "name"), "user_id", "full") \
        .select("user_id", "visits", "name")


# --- DuckDB statements of the results above (tables registered as views) ----

_VISITS = """visits AS (SELECT user_id, count(*) AS visits FROM chapter_views
                        WHERE user_id IS NOT NULL GROUP BY user_id)"""

LEARNER_VISITS_INNER_SQL = f"""WITH {_VISITS}
SELECT l.user_id, l.name, v.visits FROM learners l JOIN visits v ON l.user_id = v.user_id"""

LEARNER_VISITS_LEFT_SQL = f"""WITH {_VISITS}
SELECT l.user_id, l.name, v.visits FROM learners l LEFT JOIN visits v ON l.user_id = v.user_id"""

LEARNER_VISITS_RIGHT_SQL = f"""WITH {_VISITS}
SELECT l.user_id, v.visits, l.name FROM visits v RIGHT JOIN learners l ON l.user_id = v.user_id"""

LEARNER_VISITS_FULL_SQL = f"""WITH {_VISITS}
SELECT coalesce(v.user_id, l.user_id) AS user_id, v.visits, l.name
FROM visits v FULL JOIN learners l ON l.user_id = v.user_id"""
