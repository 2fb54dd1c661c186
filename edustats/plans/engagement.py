"""Course engagement: which courses do learners finish?

A learner's completion of a course is k / n, where n is the number of
catalog rows of the course and k the number of those rows whose chapter
the learner has viewed (each learner and chapter pair counts once, however
often it was watched). Ratios above 0.9, 0.5 and 0.25 earn 10, 4 and 2
points; a course's score is the sum of its learners' points.

Plan shape: the view table, the only large input, is projected to two
columns and de-duplicated with a map-side partial aggregate; the catalog,
whose size is checked, is broadcast; the per-(learner, course) count is a
second partially aggregated shuffle. Hot chapters and the monitoring
account are spread because the first shuffle hashes on both ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustats.functions.scoring import DEFAULT_TIERS, completion_points
from edustats.functions.times import utc_date, utc_month
from edustats.operators.joins import broadcast_if_bounded, is_bounded
from edustats.operators.partitions import dealt_by
from edustats.operators.ranking import top_k


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per distinct (user_id, chapter_id); NULLs compare equal and are kept."""
    return views.select("user_id", "chapter_id").distinct()


def _viewed_pairs(views: DataFrame, *extra: str) -> DataFrame:
    """Distinct (user, chapter[, extra]) pairs with both ids present."""
    return (views.select("user_id", "chapter_id", *extra)
            .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .distinct())


def chapters_per_course(chapters: DataFrame) -> DataFrame:
    """Catalog rows per course_id (NULL course included; repeated rows count twice)."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters"))


def course_sizes(chapters: DataFrame) -> DataFrame:
    """(course_id, total): catalog rows of each course."""
    return (chapters.where(F.col("course_id").isNotNull())
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("total")))


def chapter_copies(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id, copies): how many catalog rows list the chapter in the course."""
    return (chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
            .groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("copies")))


def _seen_from_pairs(pairs: DataFrame, chapters: DataFrame, *extra: str, small: bool | None = None) -> DataFrame:
    copies = broadcast_if_bounded(chapter_copies(chapters), bounded=small)
    return (pairs.join(copies, "chapter_id")
            .groupBy(*extra, "user_id", "course_id")
            .agg(F.sum("copies").alias("seen")))


def chapters_seen_per_learner_course(views: DataFrame, chapters: DataFrame, small: bool | None = None) -> DataFrame:
    """(user_id, course_id, seen): catalog rows of the course whose chapter the user viewed."""
    return _seen_from_pairs(_viewed_pairs(views), chapters, small=small)


def _points(seen: DataFrame, chapters: DataFrame, tiers=DEFAULT_TIERS, small: bool | None = None) -> DataFrame:
    sizes = broadcast_if_bounded(course_sizes(chapters), bounded=small)
    ratio = F.col("seen") / F.col("total")
    return (seen.join(sizes, "course_id")
            .withColumn("ratio", ratio.cast("double"))
            .withColumn("points", completion_points("ratio", tiers)))


def learner_course_points(views: DataFrame, chapters: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Per learner and started course: seen, total, ratio and points.

    The catalog is counted once; its per-course and per-chapter aggregates
    are no larger, so both are broadcast on that one check.
    """
    small = is_bounded(chapters)
    seen = chapters_seen_per_learner_course(views, chapters, small=small)
    return _points(seen, chapters, tiers, small=small).select(
        "user_id", "course_id", "seen", "total", "ratio", "points")


def course_completion_distribution(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Learners of each course in each completion tier (0, 2, 4, 10 points)."""
    pts = learner_course_points(views, chapters)

    def tier(p: float):
        return F.count(F.when(F.col("points") == p, 1)).alias(f"tier_{int(p)}")

    return pts.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("learners"), tier(0.0), tier(2.0), tier(4.0), tier(10.0))


def course_points_total(views: DataFrame, chapters: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """(course_id, score, learners) over the courses with a counted view, untitled included."""
    pts = learner_course_points(views, chapters, tiers)
    return pts.groupBy("course_id").agg(
        F.sum("points").cast("double").alias("score"), F.count(F.lit(1)).alias("learners"))


def course_scores(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                  tiers=DEFAULT_TIERS) -> DataFrame:
    """Course score with its title: one row per title row of a scored course."""
    scores = course_points_total(views, chapters, tiers).select("course_id", "score")
    return scores.join(broadcast_if_bounded(titles.select("course_id", "title")), "course_id") \
        .select("course_id", "score", "title")


def scores_of_seen(seen: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Course scores from (user_id, course_id, seen), the catalog rows of each course that a learner has seen."""
    scores = _points(seen, chapters).groupBy("course_id").agg(F.sum("points").cast("double").alias("score"))
    return scores.join(broadcast_if_bounded(titles.select("course_id", "title")), "course_id").select("course_id", "score", "title")


def top_courses_by_score(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                         k: int = 10) -> DataFrame:
    """The ``k`` best-scoring titled courses, ranked by score, then id, then title."""
    scored = course_scores(views, chapters, titles)
    order = [F.col("score").desc(), F.col("course_id").asc(), F.col("title").asc_nulls_first()]
    return top_k(scored, order, k).select("rank", "course_id", "title", "score").orderBy("rank")


def course_scores_by_month(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Course scores computed on each UTC calendar month's views separately."""
    monthly = (views.where(F.col("viewed_at").isNotNull())
               .select("user_id", "chapter_id", utc_month("viewed_at").alias("month")))
    # Few views repeat within a month, so they are dealt out before the repeats are dropped.
    pairs = _viewed_pairs(dealt_by(monthly, "user_id", "chapter_id"), "month")
    small = is_bounded(chapters)
    seen = _seen_from_pairs(pairs, chapters, "month", small=small)
    return (_points(seen, chapters, small=small)
            .groupBy("month", "course_id").agg(F.sum("points").cast("double").alias("score")))


def chapter_view_counts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views, distinct viewers and catalog membership of every viewed chapter.

    Viewers are counted in two steps, (chapter, user) then chapter, so the
    hot preview chapter is pre-aggregated on every task before its shuffle.
    """
    per_user = (views.where(F.col("chapter_id").isNotNull())
                .groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    counts = per_user.groupBy("chapter_id").agg(
        F.sum("n").alias("views"), F.count("user_id").alias("viewers"))
    known = broadcast_if_bounded(
        chapters.select("chapter_id").where(F.col("chapter_id").isNotNull()).distinct()
        .withColumn("known", F.lit(True)))
    return (counts.join(known, "chapter_id", "left")
            .select("chapter_id", "views", "viewers",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def course_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Viewers of each catalog chapter by position in its course, relative to the first."""
    viewers = (views.where(F.col("chapter_id").isNotNull() & F.col("user_id").isNotNull())
               .select("chapter_id", "user_id").distinct()
               .groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers")))
    course_chapters = (chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
                       .select("course_id", "chapter_id").distinct())
    w = Window.partitionBy("course_id").orderBy("chapter_id")
    laid_out = (course_chapters.join(viewers, "chapter_id", "left")
                .withColumn("viewers", F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint"))
                .withColumn("position", F.row_number().over(w).cast("int"))
                .withColumn("first", F.first("viewers").over(w)))
    share = F.when(F.col("first") > 0, (F.col("viewers") / F.col("first")).cast("double"))
    return laid_out.select("course_id", "position", "chapter_id", "viewers", share.alias("share"))


def learner_engagement_summary(learners: DataFrame, views: DataFrame, chapters: DataFrame) -> DataFrame:
    """One row per registered learner: views, chapters, courses started and completed, first and last view.

    The view table is aggregated once per (learner, chapter), with row
    counts and first and last times; both the per-learner activity and the
    course points are derived from that aggregate. It has nearly as many rows
    as the views, so computing it for each of the two costs less than storing it.
    """
    per_pair = (views.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "chapter_id").agg(
                    F.count(F.lit(1)).alias("n"), F.min("viewed_at").alias("lo"), F.max("viewed_at").alias("hi")))
    activity = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("views"), F.count("chapter_id").alias("chapters"),
        F.min("lo").alias("first_view"), F.max("hi").alias("last_view"))
    pairs = per_pair.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id")
    small = is_bounded(chapters)
    points = _points(_seen_from_pairs(pairs, chapters, small=small), chapters, small=small)
    courses = points.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses_started"),
        F.count(F.when(F.col("ratio") > 0.9, 1)).alias("courses_completed"))
    zero = F.lit(0).cast("bigint")
    return (learners.select("user_id", "name")
            .join(activity, "user_id", "left")
            .join(courses, "user_id", "left")
            .select("user_id", "name",
                    F.coalesce("views", zero).alias("views"),
                    F.coalesce("chapters", zero).alias("chapters"),
                    F.coalesce("courses_started", zero).alias("courses_started"),
                    F.coalesce("courses_completed", zero).alias("courses_completed"),
                    "first_view", "last_view"))


def course_overview(chapters: DataFrame, views: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per catalog course: its titles, size, learners and score."""
    sizes = course_sizes(chapters).withColumnRenamed("total", "chapters")
    scored = course_points_total(views, chapters)
    # A course has few titles, and the title table is a bounded dimension.
    course_titles = (titles.where(F.col("title").isNotNull())
                     .groupBy("course_id").agg(F.array_sort(F.collect_set("title")).alias("titles")))
    empty = F.array().cast("array<string>")
    return (sizes.join(scored, "course_id", "left")
            .join(course_titles, "course_id", "left")
            .select("course_id",
                    F.coalesce(F.col("titles"), empty).alias("titles"),
                    "chapters",
                    F.coalesce(F.col("learners"), F.lit(0).cast("bigint")).alias("learners"),
                    F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def course_month_grid(titles: DataFrame, views: DataFrame, chapters: DataFrame) -> DataFrame:
    """View counts for every (course, month) from the first to the last view month; 0 when none.

    The grid is the set of titled courses times the calendar months of the
    view span. Each course row expands the month sequence with ``explode``;
    the counts are a partially aggregated (course, month) group-by.
    """
    timed = views.where(F.col("viewed_at").isNotNull())
    courses = titles.select("course_id").where(F.col("course_id").isNotNull()).distinct()
    # Two scalars: the first and last view month, read in UTC.
    bounds = timed.agg(F.min("viewed_at").alias("lo"), F.max("viewed_at").alias("hi")).select(
        F.date_format(F.trunc(utc_date("lo"), "month"), "yyyy-MM-dd").alias("lo"),
        F.date_format(F.trunc(utc_date("hi"), "month"), "yyyy-MM-dd").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return courses.select("course_id", F.lit(None).cast("string").alias("month"),
                              F.lit(0).cast("bigint").alias("views")).where(F.lit(False))
    months = F.sequence(F.to_date(F.lit(bounds["lo"])), F.to_date(F.lit(bounds["hi"])),
                        F.expr("INTERVAL 1 MONTH"))
    grid = (courses.select("course_id", F.explode(months).alias("m"))
            .select("course_id", F.date_format("m", "yyyy-MM").alias("month")))
    course_of = broadcast_if_bounded(
        chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
        .select("chapter_id", "course_id").distinct())
    counts = (timed.where(F.col("chapter_id").isNotNull())
              .select("chapter_id", utc_month("viewed_at").alias("month"))
              .join(course_of, "chapter_id")
              .groupBy("course_id", "month").agg(F.count(F.lit(1)).alias("views")))
    return (grid.join(counts, ["course_id", "month"], "left")
            .select("course_id", "month", F.coalesce("views", F.lit(0).cast("bigint")).alias("views")))




def course_weekly_active_learners(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct learners and view rows per course and UTC week (weeks start on Monday).

    A view counts once for each course that lists its chapter. Learners are
    counted in two steps, (course, week, learner) then (course, week), so a
    hot course or account is pre-aggregated on every task.
    """
    course_of = broadcast_if_bounded(
        chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
        .select("chapter_id", "course_id").distinct())
    week = F.date_trunc("week", utc_date("viewed_at").cast("timestamp")).cast("date")
    per_learner = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
                   .select("chapter_id", "user_id", week.alias("week_start"))
                   .join(course_of, "chapter_id")
                   .groupBy("course_id", "week_start", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_learner.groupBy("course_id", "week_start").agg(
        F.count("user_id").alias("learners"), F.sum("n").alias("views"))


def learner_course_streaks(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per learner and course: active days and the longest run of consecutive UTC viewing days.

    Days are first reduced to distinct (learner, course, day) rows, so the
    ordering window over a (learner, course) holds at most one row per day.
    Consecutive days share ``day - row_number``, which labels each run.
    """
    course_of = broadcast_if_bounded(
        chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
        .select("chapter_id", "course_id").distinct())
    days = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                        & F.col("viewed_at").isNotNull())
            .select("user_id", "chapter_id", utc_date("viewed_at").alias("day"))
            .join(course_of, "chapter_id").select("user_id", "course_id", "day").distinct())
    w = Window.partitionBy("user_id", "course_id").orderBy("day")
    runs = (days.withColumn("run", F.date_sub("day", F.row_number().over(w)))
            .groupBy("user_id", "course_id", "run").agg(F.count(F.lit(1)).alias("length")))
    return runs.groupBy("user_id", "course_id").agg(
        F.sum("length").alias("active_days"), F.max("length").alias("longest_streak"))


def run_course_scores(spark, views_glob: str, chapters: DataFrame, titles: DataFrame, result_path: str,
                      quarantine_path: str, mode: str = "errorifexists") -> int:
    """Score courses from delivered view files and write the result; return the rows set aside.

    The files are headerless CSV read with a fixed positional schema (user,
    chapter, time; later fields ignored). Rows whose user or chapter id is
    missing or not an integer go to the quarantine with a reason; the
    viewing time plays no part in the score, so it is not checked here.
    """
    from edustats.plans.views import view_rows_typed
    from edustats.sources.files import scan_csv_glob
    from edustats.sources.sinks import write_table

    typed = view_rows_typed(scan_csv_glob(spark, views_glob)).persist()
    id_problem = F.col("reason").isin("missing user_id", "malformed user_id",
                                      "missing chapter_id", "malformed chapter_id")
    bad = typed.where(id_problem).select(
        F.col("raw_user_id").alias("user_id"), F.col("raw_chapter_id").alias("chapter_id"),
        F.col("raw_viewed_at").alias("viewed_at"), "source_file", "reason")
    write_table(bad, quarantine_path, mode=mode)
    good = typed.where(~id_problem | F.col("reason").isNull()).select("user_id", "chapter_id")
    write_table(course_scores(good, chapters, titles), result_path, mode=mode)
    set_aside = spark.read.parquet(quarantine_path).count()
    typed.unpersist()
    return set_aside


def course_reentries(views: DataFrame, chapters: DataFrame, idle_days: int = 30) -> DataFrame:
    """Per course: learners, learners who came back after ``idle_days`` or more idle days, and re-entries.

    A re-entry is a UTC viewing day of a learner in a course that follows
    the learner's previous viewing day in that course by at least
    ``idle_days`` days. The ordering window runs over distinct
    (learner, course, day) rows, at most one row per day.
    """
    course_of = broadcast_if_bounded(
        chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
        .select("chapter_id", "course_id").distinct())
    days = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                        & F.col("viewed_at").isNotNull())
            .select("user_id", "chapter_id", utc_date("viewed_at").alias("day"))
            .join(course_of, "chapter_id").select("user_id", "course_id", "day").distinct())
    w = Window.partitionBy("user_id", "course_id").orderBy("day")
    gaps = days.withColumn("reentry", (F.datediff("day", F.lag("day").over(w)) >= idle_days).cast("int"))
    per_learner = gaps.groupBy("course_id", "user_id").agg(F.coalesce(F.sum("reentry"), F.lit(0)).alias("n"))
    return per_learner.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count(F.when(F.col("n") > 0, 1)).alias("returning_learners"),
        F.sum("n").cast("bigint").alias("reentries"))

# --- DuckDB statements of the results above (tables registered as views) ----

_PAIRS = """pairs AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views
                WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL)"""
_SEEN = f"""{_PAIRS},
     seen AS (SELECT p.user_id, c.course_id, count(*) AS seen
              FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id
              WHERE c.course_id IS NOT NULL GROUP BY p.user_id, c.course_id),
     sizes AS (SELECT course_id, count(*) AS total FROM chapters
               WHERE course_id IS NOT NULL GROUP BY course_id),
     points AS (SELECT s.user_id, s.course_id, s.seen, z.total,
                       s.seen::DOUBLE / z.total AS ratio,
                       CASE WHEN s.seen::DOUBLE / z.total > 0.9 THEN 10.0
                            WHEN s.seen::DOUBLE / z.total > 0.5 THEN 4.0
                            WHEN s.seen::DOUBLE / z.total > 0.25 THEN 2.0 ELSE 0.0 END::DOUBLE AS points
                FROM seen s JOIN sizes z ON s.course_id = z.course_id)"""

DISTINCT_VIEWS_SQL = "SELECT DISTINCT user_id, chapter_id FROM chapter_views"

CHAPTERS_PER_COURSE_SQL = "SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id"

CHAPTERS_SEEN_PER_LEARNER_COURSE_SQL = f"WITH {_SEEN} SELECT user_id, course_id, seen FROM seen"

LEARNER_COURSE_POINTS_SQL = f"WITH {_SEEN} SELECT user_id, course_id, seen, total, ratio, points FROM points"

COURSE_COMPLETION_DISTRIBUTION_SQL = f"""WITH {_SEEN}
SELECT course_id, count(*) AS learners,
       count(*) FILTER (WHERE points = 0) AS tier_0, count(*) FILTER (WHERE points = 2) AS tier_2,
       count(*) FILTER (WHERE points = 4) AS tier_4, count(*) FILTER (WHERE points = 10) AS tier_10
FROM points GROUP BY course_id"""

COURSE_SCORES_SQL = f"""WITH {_SEEN},
     scores AS (SELECT course_id, sum(points)::DOUBLE AS score FROM points GROUP BY course_id)
SELECT s.course_id, s.score, t.title FROM scores s JOIN course_titles t ON s.course_id = t.course_id"""

TOP_COURSES_BY_SCORE_SQL = f"""WITH scored AS ({COURSE_SCORES_SQL})
SELECT CAST(row_number() OVER (ORDER BY score DESC, course_id, title NULLS FIRST) AS INTEGER) AS rank,
       course_id, title, score
FROM scored ORDER BY rank LIMIT 10"""

COURSE_SCORES_BY_MONTH_SQL = """
WITH pairs AS (SELECT DISTINCT strftime(viewed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, user_id, chapter_id
               FROM chapter_views
               WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
     seen AS (SELECT p.month, p.user_id, c.course_id, count(*) AS seen
              FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id
              WHERE c.course_id IS NOT NULL GROUP BY ALL),
     sizes AS (SELECT course_id, count(*) AS total FROM chapters WHERE course_id IS NOT NULL GROUP BY course_id)
SELECT month, s.course_id,
       sum(CASE WHEN seen::DOUBLE / total > 0.9 THEN 10.0 WHEN seen::DOUBLE / total > 0.5 THEN 4.0
                WHEN seen::DOUBLE / total > 0.25 THEN 2.0 ELSE 0.0 END)::DOUBLE AS score
FROM seen s JOIN sizes z ON s.course_id = z.course_id GROUP BY month, s.course_id"""

CHAPTER_VIEW_COUNTS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       chapter_id IN (SELECT chapter_id FROM chapters WHERE chapter_id IS NOT NULL) AS known
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY chapter_id"""

COURSE_DROPOFF_SQL = """
WITH cc AS (SELECT DISTINCT course_id, chapter_id FROM chapters
            WHERE course_id IS NOT NULL AND chapter_id IS NOT NULL),
     v AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views
           WHERE chapter_id IS NOT NULL AND user_id IS NOT NULL GROUP BY chapter_id),
     laid AS (SELECT cc.course_id, cc.chapter_id, coalesce(v.viewers, 0) AS viewers,
                     CAST(row_number() OVER (PARTITION BY cc.course_id ORDER BY cc.chapter_id) AS INTEGER) AS position
              FROM cc LEFT JOIN v ON cc.chapter_id = v.chapter_id),
     firsts AS (SELECT course_id, viewers AS first FROM laid WHERE position = 1)
SELECT l.course_id, l.position, l.chapter_id, l.viewers,
       CASE WHEN f.first > 0 THEN l.viewers::DOUBLE / f.first END AS share
FROM laid l JOIN firsts f ON l.course_id = f.course_id"""

LEARNER_ENGAGEMENT_SUMMARY_SQL = f"""WITH {_SEEN},
     act AS (SELECT user_id, count(*) AS views, count(DISTINCT chapter_id) AS chapters,
                    min(viewed_at) AS first_view, max(viewed_at) AS last_view
             FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id),
     crs AS (SELECT user_id, count(*) AS started, count(*) FILTER (WHERE ratio > 0.9) AS completed
             FROM points GROUP BY user_id)
SELECT l.user_id, l.name, coalesce(a.views, 0) AS views, coalesce(a.chapters, 0) AS chapters,
       coalesce(c.started, 0) AS courses_started, coalesce(c.completed, 0) AS courses_completed,
       a.first_view, a.last_view
FROM learners l LEFT JOIN act a ON l.user_id = a.user_id LEFT JOIN crs c ON l.user_id = c.user_id"""

COURSE_OVERVIEW_SQL = f"""WITH {_SEEN},
     sc AS (SELECT course_id, count(*) AS learners, sum(points)::DOUBLE AS score FROM points GROUP BY course_id),
     tt AS (SELECT course_id, list(DISTINCT title ORDER BY title) AS titles FROM course_titles
            WHERE title IS NOT NULL GROUP BY course_id)
SELECT z.course_id, coalesce(tt.titles, []::VARCHAR[]) AS titles, z.total AS chapters,
       coalesce(sc.learners, 0) AS learners, coalesce(sc.score, 0.0) AS score
FROM sizes z LEFT JOIN sc ON z.course_id = sc.course_id LEFT JOIN tt ON z.course_id = tt.course_id"""

COURSE_MONTH_GRID_SQL = """
WITH bounds AS (SELECT date_trunc('month', min(viewed_at AT TIME ZONE 'UTC'))::DATE AS lo,
                       date_trunc('month', max(viewed_at AT TIME ZONE 'UTC'))::DATE AS hi
                FROM chapter_views WHERE viewed_at IS NOT NULL),
     months AS (SELECT strftime(m, '%Y-%m') AS month
                FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) AS g(m)),
     courses AS (SELECT DISTINCT course_id FROM course_titles WHERE course_id IS NOT NULL),
     cc AS (SELECT DISTINCT chapter_id, course_id FROM chapters
            WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
     counts AS (SELECT cc.course_id, strftime(v.viewed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS views
                FROM chapter_views v JOIN cc ON v.chapter_id = cc.chapter_id
                WHERE v.viewed_at IS NOT NULL GROUP BY ALL)
SELECT c.course_id, m.month, coalesce(n.views, 0) AS views
FROM courses c JOIN months m ON TRUE
LEFT JOIN counts n ON n.course_id = c.course_id AND n.month = m.month"""

COURSE_WEEKLY_ACTIVE_LEARNERS_SQL = """
WITH cc AS (SELECT DISTINCT chapter_id, course_id FROM chapters
            WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL)
SELECT cc.course_id, CAST(date_trunc('week', CAST(v.viewed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       count(DISTINCT v.user_id) AS learners, count(*) AS views
FROM chapter_views v JOIN cc ON v.chapter_id = cc.chapter_id
WHERE v.viewed_at IS NOT NULL GROUP BY ALL"""

LEARNER_COURSE_STREAKS_SQL = """
WITH cc AS (SELECT DISTINCT chapter_id, course_id FROM chapters
            WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
     d AS (SELECT DISTINCT v.user_id, cc.course_id, CAST(v.viewed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM chapter_views v JOIN cc ON v.chapter_id = cc.chapter_id
           WHERE v.user_id IS NOT NULL AND v.viewed_at IS NOT NULL),
     r AS (SELECT user_id, course_id,
                  day - CAST(row_number() OVER (PARTITION BY user_id, course_id ORDER BY day) AS INTEGER) AS run
           FROM d)
SELECT user_id, course_id, sum(n) AS active_days, max(n) AS longest_streak
FROM (SELECT user_id, course_id, run, count(*) AS n FROM r GROUP BY ALL) GROUP BY user_id, course_id"""

COURSE_REENTRIES_SQL = """
WITH cc AS (SELECT DISTINCT chapter_id, course_id FROM chapters
            WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
     d AS (SELECT DISTINCT v.user_id, cc.course_id, CAST(v.viewed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM chapter_views v JOIN cc ON v.chapter_id = cc.chapter_id
           WHERE v.user_id IS NOT NULL AND v.viewed_at IS NOT NULL),
     g AS (SELECT user_id, course_id,
                  CASE WHEN day - lag(day) OVER (PARTITION BY user_id, course_id ORDER BY day) >= 30
                       THEN 1 ELSE 0 END AS reentry
           FROM d),
     p AS (SELECT course_id, user_id, sum(reentry) AS n FROM g GROUP BY ALL)
SELECT course_id, count(*) AS learners, count(*) FILTER (WHERE n > 0) AS returning_learners,
       CAST(sum(n) AS BIGINT) AS reentries
FROM p GROUP BY course_id"""
