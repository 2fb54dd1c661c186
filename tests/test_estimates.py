"""Estimates stay within their stated error against exact answers computed by Spark."""

from pyspark.sql import functions as F

from edustats.functions.numbers import read_decimal
from edustats.plans import estimates, keywords, views
from edustats.sources.tables import Tables


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    t = Tables(spark, sf_dir)
    exact = {r.view_date: r.learners for r in views.daily_active_learners(t.chapter_views).collect()}
    for r in estimates.approx_daily_active_learners(t.chapter_views).collect():
        assert abs(r.learners - exact[r.view_date]) <= 0.05 * exact[r.view_date]
    exact_viewers = {r.chapter_id: r.viewers for r in
                     t.chapter_views.where(F.col("chapter_id").isNotNull()).groupBy("chapter_id")
                     .agg(F.countDistinct("user_id").alias("viewers")).collect()}
    got = estimates.approx_chapter_viewers(t.chapter_views).collect()
    assert len(got) == len(exact_viewers)
    for r in got:
        assert abs(r.viewers - exact_viewers[r.chapter_id]) <= 0.05 * exact_viewers[r.chapter_id]
    words = keywords.subtitle_words(t.subtitle_lines)
    exact_words = {r.course_id: r.n for r in words.groupBy("course_id").agg(F.countDistinct("word").alias("n")).collect()}
    for r in estimates.approx_course_distinct_words(t.subtitle_lines).collect():
        assert abs(r.distinct_words - exact_words[r.course_id]) <= 0.05 * exact_words[r.course_id]


def test_quartiles_within_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    scores = {}
    for r in t.exam_results.select("subject", read_decimal("score").alias("s")).where(F.col("s").isNotNull()).collect():
        scores.setdefault(r.subject, []).append(r.s)
    for r in estimates.approx_exam_score_quartiles(t.exam_results).collect():
        values = sorted(scores[r.subject])
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert q in values
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_keywords_error_bounds(spark, sf_dir):
    t = Tables(spark, sf_dir)
    exact_rows = keywords.keyword_ranking(t.subtitle_lines, t.boring_words).collect()
    exact = {r.word: r.total for r in exact_rows}
    n = sum(exact.values())
    threshold = exact_rows[min(99, len(exact_rows) - 1)].total
    got = estimates.approx_top_keywords(t.subtitle_lines, t.boring_words).collect()
    listed = {r.word: r.total for r in got}
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for word, total in exact.items():
        if total > threshold + 0.001 * n:
            assert word in listed
    for word, total in listed.items():
        assert exact[word] >= threshold - 0.001 * n
        assert abs(total - exact[word]) <= 0.001 * n


def test_view_sample_is_repeatable_and_sized(spark, sf_dir):
    t = Tables(spark, sf_dir)
    n = t.chapter_views.count()
    a = views.view_sample(t.chapter_views, seed=7)
    b = views.view_sample(t.chapter_views, seed=7)
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    assert rows_a == sorted((tuple(r) for r in b.collect()), key=repr)
    assert abs(len(rows_a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    assert a.exceptAll(t.chapter_views).count() == 0
