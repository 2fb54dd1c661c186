"""Course bundles against a count over all sets, and the forecast against last week's views."""

import datetime as dt
import math
from itertools import combinations

from pyspark.sql import functions as F

from edustats.plans import bundles, forecast
from edustats.sources.tables import Tables

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP"


def sets_of(users_of, needed):
    """Every set of courses with enough common users, grown from its first courses."""
    found = {(c,): users for c, users in users_of.items() if len(users) >= needed}
    level = dict(found)
    while level:
        level = {(*courses, c): both for courses, users in level.items() for c, own in users_of.items()
                 if c > courses[-1] and len(both := users & own) >= needed}
        found |= level
    return {courses: len(users) for courses, users in found.items()}


def test_bundles_are_all_frequent_sets(spark, sf_dir):
    t = Tables(spark, sf_dir)
    users_of = {}
    for r in bundles.taken_courses(t.chapter_views, t.chapters).collect():
        users_of.setdefault(r.course_id, set()).add(r.user_id)
    n = len(set().union(*users_of.values()))
    counts = sets_of(users_of, max(5, math.ceil(n / 100)))
    got = {tuple(r.courses): (r.learners, r.lift) for r in bundles.course_bundles(spark, t.chapter_views, t.chapters).collect()}
    assert {courses: learners for courses, (learners, _) in got.items()} == {c: k for c, k in counts.items() if len(c) > 1}
    for courses, (learners, lift) in got.items():
        assert math.isclose(lift, learners / n / math.prod(len(users_of[c]) / n for c in courses), rel_tol=1e-9)


def test_bundles_of_few_learners(spark):
    chapters = spark.createDataFrame([(c, c // 10) for c in range(10, 60)] + [(10, 1), (99, None)], "chapter_id BIGINT, course_id BIGINT")
    rows = [(u, 10 * c, None) for u in range(6) for c in range(1, 5)] + [(9, 50, None), (9, 99, None), (None, 10, None)]
    got = {tuple(r.courses): r.learners for r in bundles.course_bundles(spark, spark.createDataFrame(rows, VIEWS), chapters).collect()}
    assert got == {x: 6 for size in (2, 3, 4) for x in combinations(range(1, 5), size)}
    few = spark.createDataFrame(rows[:8], VIEWS)
    assert bundles.course_bundles(spark, few, chapters).count() == bundles.course_bundles(spark, few.limit(0), chapters).count() == 0


def test_forecast_beats_the_same_day_last_week(spark, sf_dir):
    t = Tables(spark, sf_dir)
    daily = forecast.daily_course_views(t.chapter_views, t.chapters).cache()
    views = {(r.course_id, r.day): r.views for r in daily.collect()}
    for end in (dt.date(2024, 6, 1), dt.date(2024, 8, 20), dt.date(2024, 10, 31)):
        expected = forecast.forecast_days(spark, daily.where(F.col("day") <= F.lit(end))).collect()
        assert len(expected) == 28 * len({c for c, day in views if day <= end})
        assert {r.day for r in expected} == {end + dt.timedelta(days=i) for i in range(1, 29)}
        mine = last_week = 0.0
        for r in expected:
            same_day = end - dt.timedelta(days=6 - ((r.day - end).days - 1) % 7)
            seen = views.get((r.course_id, r.day), 0)
            mine += (r.expected_views - seen) ** 2
            last_week += (views.get((r.course_id, same_day), 0) - seen) ** 2
        assert mine < 0.8 * last_week


def test_forecast_follows_weekdays_and_new_courses(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(1, monday + dt.timedelta(days=i), 700 if i % 7 == 0 else 70) for i in range(140)]
    rows += [(2, monday + dt.timedelta(days=i), 50) for i in range(126, 140)]
    daily = spark.createDataFrame(rows, "course_id BIGINT, day DATE, views BIGINT")
    got = {(r.course_id, r.day.weekday()): r.expected_views for r in forecast.forecast_days(spark, daily).collect()}
    assert 650 < got[1, 0] < 750 and 60 < got[1, 3] < 90
    assert sum(got[2, day] for day in range(7)) / 7 > 35
    assert forecast.forecast_days(spark, daily.limit(0)).count() == 0
