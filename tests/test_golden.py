"""Small hand-built inputs with known answers, including the odd cases the jobs must handle."""

import math

from pyspark.sql import functions as F

from edustats.functions.scoring import completion_points
from edustats.plans import engagement, exams, keywords, learners, logs
from edustats.sources import files

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"


def _views(spark, pairs):
    return spark.createDataFrame([(u, c, None, "views-20240101-00-c000.csv") for u, c in pairs], VIEWS)


def test_course_scores_of_small_courses(spark):
    # Course 61: three of four chapters give 4 points, one of four gives none; course 62: two of three, and all three.
    views = _views(spark, [(7, 501), (7, 502), (7, 503), (8, 501), (8, 501), (8, 530),
                           (9, 520), (9, 521), (10, 522), (10, 520), (10, 521)])
    chapters = spark.createDataFrame(
        [(c, 61) for c in range(501, 505)] + [(c, 62) for c in range(520, 523)] + [(c, 63) for c in range(530, 538)],
        "chapter_id BIGINT, course_id BIGINT")
    titles = spark.createDataFrame([(61, "Sourdough for beginners"), (62, "Reading weather maps"), (63, "Bicycle repair")],
                                   "course_id BIGINT, title STRING")
    got = {r.course_id: r.score for r in engagement.course_scores(views, chapters, titles).collect()}
    assert got == {61: 4.0, 62: 14.0, 63: 0.0}


def test_course_scores_dirty_catalog(spark):
    # A chapter listed twice counts twice in both n and k; unknown chapters,
    # unviewed and untitled courses give no row; two title rows give two rows.
    views = _views(spark, [(1, 10), (1, 10), (1, 99), (2, 20), (None, 10), (3, None)])
    chapters = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (20, 2), (30, 3), (40, None)],
                                     "chapter_id BIGINT, course_id BIGINT")
    titles = spark.createDataFrame([(1, "A"), (1, "A"), (3, "C")], "course_id BIGINT, title STRING")
    rows = sorted(tuple(r) for r in engagement.course_scores(views, chapters, titles).collect())
    # user 1: k = 2 of n = 3 -> 0.667 -> 4 points; course 2 has no title.
    assert rows == [(1, 4.0, "A"), (1, 4.0, "A")]


def test_completion_points_strict_bounds(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.9,), (1.0,), (0.2500001,)], "r DOUBLE")
    got = [r.p for r in df.select(completion_points("r").alias("p")).collect()]
    assert got == [0.0, 2.0, 4.0, 10.0, 2.0]


LOG_SAMPLE = [("ERROR", "2017-08-14 11:02:45"), ("DEBUG", "2018-8-9 6:30:00"), ("ERROR", "2015-08-02 23:59:59"),
              ("INFO", "2016-2-29 00:00:01"), ("DEBUG", "2016-02-01 12:00:00")]


def test_log_monthly_counts_sample(spark):
    entries = spark.createDataFrame(LOG_SAMPLE, "level STRING, datetime STRING")
    got = [tuple(r) for r in logs.log_monthly_counts(entries).collect()]
    assert got == [("DEBUG", "Feb", 1), ("INFO", "Feb", 1), ("DEBUG", "Aug", 1), ("ERROR", "Aug", 2)]
    full = sorted(tuple(r) for r in logs.log_month_name_counts(entries).collect())
    assert ("ERROR", "August", 2) in full and ("INFO", "February", 1) in full


def test_log_month_pivot_sample(spark):
    entries = spark.createDataFrame(LOG_SAMPLE + [("FATAL", "junk")], "level STRING, datetime STRING")
    rows = {r["level"]: r for r in logs.log_month_pivot(entries).collect()}
    assert rows["DEBUG"]["2"] == 1 and rows["DEBUG"]["8"] == 1
    assert rows["INFO"]["8"] is None and rows["ERROR"]["8"] == 2
    assert all(rows["FATAL"][str(m)] is None for m in range(1, 13))


def test_log_time_reading(spark):
    # Years merge, junk and impossible dates fall under a NULL month.
    rows = [("WARN", "2015-04-01 10:00:00"), ("WARN", "2016-4-3 7:05:09"), ("WARN", "2016-04-03T07:05:09.250"),
            ("WARN", "2016-04-09"), ("WARN", "junk"), ("WARN", "2016-02-30 10:00:00"), ("WARN", "31/12/2016 04:19"),
            ("WARN", None), ("WARN", ""), ("WARN", "2016-04-03 25:00:00"), ("WARN", "2016-04-03 10:00:60")]
    entries = spark.createDataFrame(rows, "level STRING, datetime STRING")
    got = {(r.month): r.total for r in logs.log_monthly_counts(entries).collect()}
    assert got == {None: 7, "Apr": 4}
    typed = logs.log_entries_ingest(entries).orderBy("logged_at").collect()
    assert str(typed[-1].logged_at) == "2016-04-09 00:00:00"
    assert any(r.logged_at.microsecond == 250000 for r in typed)


def test_log_line_fields(spark):
    lines = spark.createDataFrame([(":a::b:c",), ("abc",), ("WARN : x",), ("::",), ("   ",), ("",)], "line STRING")
    got = [(r.level, r.message) for r in logs.log_line_fields(lines).collect()]
    assert got == [("a", "b"), ("abc", None), ("WARN ", " x"), (None, None), ("   ", None), (None, None)]


def test_log_level_counts_and_report(spark):
    lines = spark.createDataFrame([("INFO : cache warmed in 12 ms",), ("DEBUG : retry 3 of 5",), ("INFO : cache cleared",),
                                   ("FATAL: disk full",), ("INFO : bye",), ("::",)], "line STRING")
    got = {r.level: (r.total, r.report) for r in logs.log_level_report(lines).collect()}
    assert got == {"INFO ": (3, "INFO  has 3 instances"), "DEBUG ": (1, "DEBUG  has 1 instances"),
                   "FATAL": (1, "FATAL has 1 instances"), None: (1, "null has 1 instances")}


def test_content_tokens(spark):
    lines = spark.createDataFrame([("0405 -1.5 1e3 0x1F 10L +1 1,000 1.5L",), ("a\tb c  WARN : x ",)], "line STRING")
    got = sorted(r.token for r in logs.content_tokens(lines).collect())
    assert got == sorted(["+1", "1,000", "a\tb", "WARN"])


def test_exam_filters(spark):
    rows = [(1, 1, "Modern Art", "2006", "1", "50", "A"), (2, 1, "German", "2007", "1", "50", "A"),
            (3, 1, "german", "2007", "1", "50", "A"), (4, 1, "Modern Art", " 2008 ", "1", "50", "A"),
            (5, 1, "Modern Art", "20O7", "1", "50", "A"), (6, 1, "Modern Art", None, "1", "50", "A"),
            (7, 1, "Geography", "2010", "1", "50", None)]
    df = spark.createDataFrame(rows, files.EXAM_CSV_SCHEMA.replace("student_id STRING", "student_id BIGINT")
                               .replace("exam_center_id STRING", "exam_center_id BIGINT"))
    assert sorted(r.student_id for r in exams.art_or_g_subjects_since_2007(df).collect()) == [2, 4, 7]
    assert [r.student_id for r in exams.modern_art_since_2007(df).collect()] == [4]
    assert [r.student_id for r in exams.modern_art_since_2007_by_row(df).collect()] == [4]


def test_pass_flag_and_named_function_agree(spark):
    grades = [("A+",), ("A",), ("a+",), (" A+",), (None,)]
    df = spark.createDataFrame([(i, 1, "Math", "2010", "1", "50", g) for i, (g,) in enumerate(grades)],
                               "student_id BIGINT, exam_center_id BIGINT, subject STRING, year STRING, "
                               "quarter STRING, score STRING, grade STRING")
    plain = [r["pass"] for r in exams.exam_pass_flags(df).orderBy("student_id").collect()]
    name = exams.register_pass_test(spark, "hasPassedTest")
    by_name = [r["pass"] for r in exams.exam_pass_flags_by_name(df, name).orderBy("student_id").collect()]
    from_sql = [r[0] for r in spark.sql("SELECT hasPassedTest(g) FROM VALUES ('A+'), (NULL) AS t(g)").collect()]
    assert plain == [True, False, False, False, None] == by_name
    assert from_sql == [True, None]


def test_exam_score_reading(spark):
    scores = ["59.7", "60", " 61 ", "absent", "N/A", "", "-", None, "-3.9"]
    df = spark.createDataFrame([(i, 1, "Art", "2010", "1", s, "A") for i, s in enumerate(scores)],
                               "student_id BIGINT, exam_center_id BIGINT, subject STRING, year STRING, "
                               "quarter STRING, score STRING, grade STRING")
    stats = exams.exam_score_stats(df).first()
    assert (stats.max_score, stats.min_score) == (61, -3)
    assert math.isclose(stats.mean_score, (59 + 60 + 61 - 3) / 4)
    roots = {r.value: r.root for r in exams.exam_score_roots(df).collect()}
    assert math.isnan(roots[-3]) and roots[60] == math.sqrt(60)
    total = exams.exam_score_sum(df).first()
    assert (total.score_sum, total.scored_rows) == (177, 4)


def test_exam_year_pivot_single_score_cell(spark):
    df = spark.createDataFrame([(1, 1, "Art", "2007", "1", "71.005", "A"), (2, 1, "Art", "2008", "1", "1", "A"),
                                (3, 1, "Art", "2008", "1", "2", "A")],
                               "student_id BIGINT, exam_center_id BIGINT, subject STRING, year STRING, "
                               "quarter STRING, score STRING, grade STRING")
    row = exams.exam_year_pivot(df).first()
    assert row["2007_Average"] == 71.01 and row["2007_Std_Dev"] is None
    assert row["2008_Average"] == 1.5 and row["2008_Std_Dev"] == 0.71 and row["2003_Average"] is None


def test_subtitle_words_normalise(spark):
    lines = spark.createDataFrame([(1, "f.srt", 1, "Don't re-run  café 42"), (1, "f.srt", 2, "00:00:01,000 --> 00:00:02,000"),
                                   (1, "f.srt", 3, "<i>Okay\tthen"), (1, "f.srt", 4, "   ")],
                                  "course_id BIGINT, file_name STRING, line_no INT, line STRING")
    got = sorted(r.word for r in keywords.subtitle_words(lines).collect())
    assert got == sorted(["dont", "rerun", "caf", "iokay\tthen"])
    ranked = [tuple(r) for r in keywords.keyword_ranking(lines, keywords.word_table(spark, ["The", "caf\r"])).collect()]
    assert ranked == [("caf", 1), ("dont", 1), ("iokay\tthen", 1), ("rerun", 1)]


def test_stopwords_need_every_course(spark):
    lines = spark.createDataFrame([(1, "a.srt", 1, "the cat"), (2, "b.srt", 1, "the dog"), (3, "c.srt", 1, "42")],
                                  "course_id BIGINT, file_name STRING, line_no INT, line STRING")
    assert keywords.stopword_derive(lines).collect() == []
    two = lines.where(F.col("course_id") < 3)
    assert [r.word for r in keywords.stopword_derive(two).collect()] == ["the"]
    assert [tuple(r) for r in keywords.keyword_ranking_derived(two).collect()] == [("cat", 1), ("dog", 1)]


def test_visit_joins_sample(spark):
    visits = spark.createDataFrame([(1, None, None, "f"), (2, None, None, "f")] * 1 + [(42, None, None, "f")],
                                   VIEWS)
    people = spark.createDataFrame([(1, "John"), (2, "Mary"), (3, "James"), (4, "Andrew"), (5, "Thomas"),
                                    (6, "Mathew"), (7, "David"), (9, "Peter"), (10, "George")],
                                   "user_id BIGINT, name STRING")
    assert learners.learner_visits_inner(people, visits).count() == 2
    left = learners.learner_visits_left(people, visits).collect()
    assert len(left) == 9 and sum(r.visits is None for r in left) == 7
    right = learners.learner_visits_right(visits, people).collect()
    assert len(right) == 9 and right[0].__fields__ == ["user_id", "visits", "name"]
    full = learners.learner_visits_full(visits, people).collect()
    assert len(full) == 10 and sum(r.name is None for r in full) == 1 and all(r.user_id is not None for r in full)


def test_headerless_csv_keeps_two_fields(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w") as fh:
        fh.write("2,x,y\n3,Title with a space ,z\n")
    got = [tuple(r) for r in files.scan_csv_typed(spark, path, "k INT, v STRING").collect()]
    assert got == [(2, "x"), (3, "Title with a space ")]


def test_sessions_across_hour_slices(spark):
    import datetime as dt

    from edustats.plans import views

    t = dt.datetime(2024, 1, 1, 0, 50, 0)
    sec = dt.timedelta(seconds=1)
    rows = [(1, 10, t), (1, 11, t + 1800 * sec),                      # exactly 30 min: same session, next hour
            (1, 12, t + 3600 * sec + dt.timedelta(microseconds=1)),    # 30 min and 1 us later: new session
            (1, 12, t + 3600 * sec + dt.timedelta(microseconds=1)),    # exact repeat counts once
            (1, 13, t + 3600 * sec + dt.timedelta(microseconds=1)),    # same instant, other chapter
            (1, None, t + 5 * 3600 * sec),                             # hours later, no chapter
            (2, 10, t), (None, 10, t), (3, 10, None)]
    df = spark.createDataFrame([(u, c, ts, "f") for u, c, ts in rows], VIEWS)
    got = sorted((r.user_id, r.session_no, r.views, r.chapters) for r in views.view_sessions(df).collect())
    assert got == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 1, 0), (2, 1, 1, 1)]


def test_streaks_and_reentries_edges(spark):
    import datetime as dt

    day = dt.datetime(2024, 1, 1, 12)
    d = dt.timedelta(days=1)
    # Learner 1 in course 1: days 0, 1, 2, then 32 (a 30-day gap), then 61 (29 days later).
    # Learner 2 in course 1: days 0 and 1 at two chapters of the same course.
    rows = [(1, 10, day), (1, 10, day + d), (1, 11, day + 2 * d), (1, 10, day + 32 * d), (1, 11, day + 61 * d),
            (2, 10, day), (2, 11, day + d), (2, 99, day + 90 * d), (None, 10, day)]
    views = spark.createDataFrame([(u, c, t, "f") for u, c, t in rows], VIEWS)
    chapters = spark.createDataFrame([(10, 1), (11, 1), (11, 1)], "chapter_id BIGINT, course_id BIGINT")
    streaks = sorted(tuple(r) for r in engagement.learner_course_streaks(views, chapters).collect())
    assert streaks == [(1, 1, 5, 3), (2, 1, 2, 2)]
    back = [tuple(r) for r in engagement.course_reentries(views, chapters).collect()]
    assert back == [(1, 2, 1, 1)]
