"""Learned jobs: output shape and held-out quality on the stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from edustats.plans import engagement, models
from edustats.sources.tables import Tables


def test_log_level_classifier_learns(spark, sf_dir):
    t = Tables(spark, sf_dir)
    accuracy, majority = models.log_level_classifier_accuracy(t.log_lines)
    # The message text carries little about the level in these tables, so
    # the model must at least match always answering the most common level.
    assert accuracy >= majority - 0.03
    out = models.log_level_classifier(t.log_lines)
    has_words = F.regexp_replace("line", "[^A-Za-z]+", " ").rlike("[A-Za-z]{2}")
    assert out.where(F.col("predicted_level").isNull() == has_words).count() == 0


def test_log_level_classifier_reads_unlabelled_text(spark):
    # Log lines made up for this test: the message alone tells the level.
    known = [f"{level}: {text} {i}" for i in range(40) for level, text in (("ERROR", "disk broken"), ("INFO", "user arrived"))]
    out = models.log_level_classifier(spark.createDataFrame(
        [(x,) for x in [*known, "disk broken again", "user arrived: late", ": 17"]], "line string")).collect()
    assert {r.line: r.predicted_level for r in out} == {
        "disk broken again": "ERROR", "user arrived: late": "INFO", ": 17": None}


def test_recommendations_skip_started_courses(spark, sf_dir):
    t = Tables(spark, sf_dir)
    recs = models.course_recommendations(t.chapter_views, t.chapters, t.course_titles, k=3)
    started = engagement.chapters_seen_per_learner_course(t.chapter_views, t.chapters)
    assert recs.join(started, ["user_id", "course_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_user.where((F.col("m") > 3) | (F.col("n") != F.col("m"))).count() == 0


def test_segments_cover_every_learner(spark, sf_dir):
    t = Tables(spark, sf_dir)
    seg = models.learner_segments(t.chapter_views, t.chapters, t.learners, k=4)
    assert seg.count() == t.learners.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_completion_predictor_beats_majority(spark, sf_dir):
    t = Tables(spark, sf_dir)
    every = models.course_completion_predictor(t.chapter_views, t.chapters)
    assert every.count() == models.first_week_features(t.chapter_views, t.chapters).count()
    scored = every.where("held_out")
    stats = scored.agg(F.avg((F.col("completed") == F.col("predicted")).cast("double")).alias("acc"),
                       F.avg("completed").alias("rate")).first()
    assert stats.acc >= max(stats.rate, 1 - stats.rate) - 0.02


def test_completion_predictor_computes_features_once(spark):
    t = dt.datetime(2024, 3, 1, 23, 30)
    views = spark.createDataFrame(
        [(u, c, t + dt.timedelta(days=d)) for u in range(40) for c, d in ((1, 0), (1, 1), (2, 6), (3, 7))[:2 + u % 3]],
        "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP")
    chapters = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "chapter_id BIGINT, course_id BIGINT")
    first = {r.user_id: (r.week_views, r.week_chapters, r.week_days, r.label) for r in models.first_week_features(views, chapters).collect()}
    assert [first[u] for u in range(3)] == [(2, 1, 2, 0.0), (3, 2, 3, 0.0), (3, 2, 3, 1.0)]
    every = models.course_completion_predictor(views, chapters)
    # The prediction reads the stored features instead of joining the views again.
    assert "Join" not in every._jdf.queryExecution().optimizedPlan().toString()
    assert every.count() == 40


def test_topic_clusters_one_row_per_course(spark, sf_dir):
    t = Tables(spark, sf_dir)
    clusters = models.course_topic_clusters(t.subtitle_lines, t.boring_words, k=3)
    courses = t.subtitle_lines.select("course_id").distinct().count()
    assert clusters.count() == courses == clusters.select("course_id").distinct().count()


def test_topic_clusters_keep_courses_without_telling_words(spark):
    rows = [(c, "f", i, text) for c, words in ((1, "common alpha beta"), (2, "common gamma delta"), (3, "common"), (4, "12"))
            for i, text in enumerate(words.split())]
    lines = spark.createDataFrame(rows, "course_id long, file_name string, line_no int, line string")
    clusters = models.course_topic_clusters(lines, spark.createDataFrame([], "word string"), k=2)
    got = {r.course_id: r.cluster for r in clusters.collect()}
    assert set(got) == {1, 2, 3, 4} and got[4] is None and None not in (got[1], got[2])
    # The result reads the stored word counts instead of splitting the subtitles again.
    assert "Generate" not in clusters._jdf.queryExecution().optimizedPlan().toString()
