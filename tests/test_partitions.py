"""Reports on views keep the rows of a task bounded as the view table grows."""

import datetime as dt
import re

import pytest

from edustats.operators import partitions
from edustats.plans import engagement, views


@pytest.fixture(scope="module")
def viewed(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(i % 40, i % 7, start + dt.timedelta(minutes=7 * (i % 1900)), "a") for i in range(2000)]
    return spark.createDataFrame(rows, "user_id long, chapter_id long, viewed_at timestamp, source_file string")


def dealt(df):
    """The partition counts that adaptive execution leaves as they are."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_sessions(spark, viewed, monkeypatch):
    whole = sorted(views.view_sessions(viewed).collect())
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    sessions = views.view_sessions(viewed)
    assert dealt(sessions) == {20}
    assert sorted(sessions.collect()) == whole and sum(r.views for r in whole) == viewed.distinct().count()


def test_monthly_scores(spark, viewed, monkeypatch):
    chapters = spark.createDataFrame([(c, c % 2) for c in range(7)], "chapter_id long, course_id long")
    whole = sorted(engagement.course_scores_by_month(viewed, chapters).collect())
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    scores = engagement.course_scores_by_month(viewed, chapters)
    assert dealt(scores) == {20}
    assert sorted(scores.collect()) == whole and whole
