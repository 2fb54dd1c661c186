"""Exam results: pass flags, filters and score statistics.

The export carries every field as text. Scores are read with
``read_decimal`` (``'59.7'`` is 59.7) or truncated to whole numbers with
``read_truncated``; years with ``read_whole``. Junk reads as NULL and is
ignored, never an error. Subjects and grades are compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.functions.numbers import WHOLE_TEXT, read_decimal, read_truncated, read_whole
from edustats.sources.files import source_inline

EXAM_COLUMNS = ("student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade")
# The passing grade, and the pivot's year columns.
PASSING_GRADE = "A+"
PIVOT_YEARS = tuple(str(y) for y in range(2003, 2015))
# Grade columns of the grade grid: (grade text, column name).
GRADE_COLUMNS = (("A+", "A_plus"), ("A", "A"), ("B", "B"), ("C", "C"), ("D", "D"), ("E", "E"), ("F", "F"))


def exam_pass_flags(results: DataFrame, passing_grade: str = PASSING_GRADE) -> DataFrame:
    """Every result with ``pass``: true only for the exact passing grade, NULL for a NULL grade."""
    return results.withColumn("pass", F.col("grade") == F.lit(passing_grade))


def register_pass_test(spark: SparkSession, name: str = "hasPassed",
                       passing_grade: str = PASSING_GRADE) -> str:
    """Register the pass test as a named SQL function of the grade.

    It is an Arrow-batched pandas UDF, usable from SQL text and from
    ``call_function``; it gives the same answers as ``exam_pass_flags``.
    """
    @F.pandas_udf("boolean")
    def has_passed(grade: pd.Series) -> pd.Series:
        return grade.eq(passing_grade).astype("boolean").mask(grade.isna())

    spark.udf.register(name, has_passed)
    return name


def exam_pass_flags_by_name(results: DataFrame, function_name: str) -> DataFrame:
    """Append ``pass`` by calling a registered function of the grade."""
    return results.withColumn("pass", F.call_function(function_name, F.col("grade")))


def _since_2007(year_col: str = "year"):
    return read_whole(year_col) >= 2007


def modern_art_since_2007(results: DataFrame) -> DataFrame:
    """Modern Art results whose year reads as a whole number of at least 2007."""
    return results.where((F.col("subject") == "Modern Art") & _since_2007())


def modern_art_since_2007_test(row) -> bool:
    """The Modern Art since 2007 test as a function of a whole row."""
    year = row["year"]
    if row["subject"] != "Modern Art" or year is None or not re.fullmatch(WHOLE_TEXT, year):
        return False
    value = int(year.strip(" "))
    return -2**31 <= value < 2**31 and value >= 2007


def filter_rows(results: DataFrame, test: Callable) -> DataFrame:
    """Keep the rows for which a caller-supplied Python test of the whole row is true.

    The test runs in Arrow-batched Python workers; it is the route for
    user logic that has no column-expression form.
    """
    udf = F.udf(lambda r: bool(test(r)), "boolean", useArrow=True)
    return results.where(udf(F.struct(*[F.col(c) for c in results.columns])))


def modern_art_since_2007_by_row(results: DataFrame) -> DataFrame:
    return filter_rows(results, modern_art_since_2007_test)


def art_or_g_subjects_since_2007(results: DataFrame) -> DataFrame:
    """(Modern Art or a subject starting with upper-case G) and year >= 2007."""
    subject = (F.col("subject") == "Modern Art") | F.col("subject").like("G%")
    return results.where(subject & _since_2007())


def exam_years_desc(results: DataFrame) -> DataFrame:
    """Distinct year texts, descending by code point, NULL last."""
    return results.select("year").distinct().orderBy(F.col("year").desc_nulls_last())


def exam_first_rows(results: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` results in a fixed total order (a preview)."""
    order = [F.col(c).asc_nulls_first() for c in
             ("student_id", "subject", "year", "quarter", "score", "grade", "exam_center_id")]
    return results.orderBy(*order).limit(n)


def exam_score_roots(results: DataFrame) -> DataFrame:
    """Each whole score with its square root (NaN for a negative value)."""
    value = read_truncated("score")
    return (results.select(value.alias("value")).where(F.col("value").isNotNull())
            .withColumn("root", F.sqrt(F.col("value").cast("double"))))


def exam_score_sum(results: DataFrame) -> DataFrame:
    """Sum (BIGINT) and count of the whole scores; the sum is NULL when nothing is readable."""
    value = read_truncated("score").cast("bigint")
    return results.agg(F.sum(value).alias("score_sum"), F.count(value).alias("scored_rows"))


def exam_score_stats(results: DataFrame) -> DataFrame:
    """Highest, lowest and mean whole score per subject."""
    value = read_truncated("score")
    return (results.select("subject", value.alias("v")).groupBy("subject")
            .agg(F.max("v").alias("max_score"), F.min("v").alias("min_score"),
                 F.avg("v").alias("mean_score")))


def exam_year_pivot(results: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Subject by year grid of mean and sample deviation, rounded to two places."""
    scored = results.select("subject", "year", read_decimal("score").alias("score"))
    grid = (scored.groupBy("subject").pivot("year", list(years))
            .agg(F.round(F.avg("score"), 2).alias("Average"),
                 F.round(F.stddev_samp("score"), 2).alias("Std_Dev")))
    cols = ["subject"]
    for y in years:
        cols += [f"{y}_Average", f"{y}_Std_Dev"]
    return grid.select(*cols)


def exam_pass_rate_by_subject_year(results: DataFrame) -> DataFrame:
    """Share of results with grade A+ per (subject, year)."""
    rows = (results.where(F.col("grade").isNotNull())
            .select("subject", read_whole("year").alias("year"), "grade")
            .where(F.col("year").isNotNull()))
    return (rows.groupBy("subject", "year")
            .agg(F.count(F.lit(1)).alias("results"),
                 F.count(F.when(F.col("grade") == PASSING_GRADE, 1)).alias("passes"))
            .withColumn("pass_rate", (F.col("passes") / F.col("results")).cast("double")))


def exam_center_ranking(results: DataFrame) -> DataFrame:
    """Centres ranked within each subject by mean score (ties share a rank, next rank skipped).

    The ranking window runs over the per-(subject, centre) aggregate, one
    small row per centre, not over the raw results.
    """
    scored = (results.select("subject", "exam_center_id", read_decimal("score").alias("score"))
              .where(F.col("score").isNotNull()))
    # Ties are decided on the exact decimal mean, so the order of summation
    # cannot split two equal means.
    # The types leave the quotient 17 decimals, so close but unequal means stay apart.
    exact = (F.sum(F.col("score").cast("decimal(20,6)")).cast("decimal(20,6)")
             / F.count(F.lit(1)).cast("decimal(10,0)"))
    means = scored.groupBy("subject", "exam_center_id").agg(
        F.count(F.lit(1)).alias("exams"), F.avg("score").alias("mean_score"), exact.alias("exact_mean"))
    w = Window.partitionBy("subject").orderBy(F.col("exact_mean").desc())
    return (means.withColumn("rank", F.rank().over(w).cast("int"))
            .select("subject", "exam_center_id", "exams", "mean_score", "rank"))


def exam_center_trend(results: DataFrame) -> DataFrame:
    """Mean score per centre, subject and year, and its change from the calendar year before.

    Rows without a readable score or year are left out. ``change`` is NULL
    when the centre has no result in the subject in the year before.
    """
    means = (results.select("exam_center_id", "subject", read_whole("year").cast("int").alias("year"),
                            read_decimal("score").alias("score"))
             .where(F.col("score").isNotNull() & F.col("year").isNotNull())
             .groupBy("exam_center_id", "subject", "year")
             .agg(F.count(F.lit(1)).alias("exams"), F.avg("score").alias("mean_score")))
    w = Window.partitionBy("exam_center_id", "subject").orderBy("year").rangeBetween(-1, -1)
    return means.withColumn("change", F.round(F.col("mean_score") - F.first("mean_score").over(w), 6))


def exam_grade_distribution(results: DataFrame) -> DataFrame:
    """Results per subject and exact grade as a grid; other grades (and NULL) in ``other``."""
    cells = [F.count(F.when(F.col("grade") == g, 1)).alias(name) for g, name in GRADE_COLUMNS]
    known = F.col("grade").isin(*[g for g, _ in GRADE_COLUMNS])
    other = F.count(F.when(known.isNull() | ~known, 1)).alias("other")
    return results.groupBy("subject").agg(*cells, other)


def exam_median_score_by_subject(results: DataFrame) -> DataFrame:
    """Exact median score per subject (mean of the two middle values when even).

    ``median`` keeps a count per distinct score, so its buffer grows with
    the number of distinct scores, not with the number of results.
    """
    scored = (results.select("subject", read_decimal("score").alias("score"))
              .where(F.col("score").isNotNull()))
    return scored.groupBy("subject").agg(F.count(F.lit(1)).alias("exams"),
                                         F.median("score").cast("double").alias("median_score"))


def exam_subject_year_rollup(results: DataFrame) -> DataFrame:
    """Counts and means per (subject, year), per subject and overall, tagged by tier."""
    used = (results.select("subject", read_whole("year").alias("year"), read_decimal("score").alias("score"))
            .where(F.col("year").isNotNull() & F.col("score").isNotNull()))
    rolled = used.rollup("subject", "year").agg(
        F.count(F.lit(1)).alias("results"), F.avg("score").alias("mean_score"),
        F.grouping_id().alias("gid"))
    tier = (F.when(F.col("gid") == 0, "subject_year").when(F.col("gid") == 1, "subject")
            .otherwise("all"))
    return rolled.select(tier.alias("tier"), "subject", "year", "results", "mean_score")


def exam_student_best_scores(results: DataFrame) -> DataFrame:
    """Each student's best score per subject, attempts, and the earliest year it was reached.

    ``max(struct(score, -year))`` picks the best score and, among its rows,
    the least readable year (a NULL year sorts below any year).
    """
    scored = (results.select("student_id", "subject", read_decimal("score").alias("score"),
                             read_whole("year").alias("year"))
              .where(F.col("score").isNotNull()))
    best = scored.groupBy("student_id", "subject").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(F.col("score"), (-F.col("year")).alias("neg_year"))).alias("best"))
    return best.select("student_id", "subject", "attempts",
                       F.col("best.score").alias("best_score"),
                       (-F.col("best.neg_year")).cast("int").alias("best_year"))


def exam_duplicate_results(results: DataFrame) -> DataFrame:
    """Whole rows sent more than once (NULL equals NULL), with their number of copies."""
    return (results.groupBy(*EXAM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _typed_checks(results: DataFrame) -> DataFrame:
    ids = {c: F.col(c).try_cast("bigint") for c in ("student_id", "exam_center_id")}
    return (results.withColumns({f"{c}_n": number for c, number in ids.items()})
            .withColumn("year_n", read_whole("year"))
            .withColumn("quarter_n", read_whole("quarter"))
            .withColumn("score_n", read_decimal("score"))
            .withColumn("reason",
                        F.when(F.col("year_n").isNull(), F.lit("unreadable year"))
                        .when(F.col("quarter_n").isNull(), F.lit("unreadable quarter"))
                        .when(F.col("score_n").isNull(), F.lit("unreadable score"))
                        .when(F.col("student_id").isNotNull() & F.col("student_id_n").isNull(), F.lit("unreadable student_id"))
                        .when(F.col("exam_center_id").isNotNull() & F.col("exam_center_id_n").isNull(),
                              F.lit("unreadable exam_center_id"))))


def exam_results_typed(results: DataFrame) -> DataFrame:
    """Typed results: rows with a readable year, quarter and score, and ids that are whole numbers or missing.

    Exact resends are kept once.
    """
    checked = _typed_checks(results.dropDuplicates(list(EXAM_COLUMNS)))
    return (checked.where(F.col("reason").isNull())
            .select(F.col("student_id_n").alias("student_id"), F.col("exam_center_id_n").alias("exam_center_id"), "subject",
                    F.col("year_n").alias("year"), F.col("quarter_n").alias("quarter"),
                    F.col("score_n").alias("score"), "grade"))


def exam_results_quarantine(results: DataFrame) -> DataFrame:
    """Rows set aside by ``exam_results_typed``, with their raw values and a reason."""
    return (_typed_checks(results).where(F.col("reason").isNotNull())
            .select(*EXAM_COLUMNS, "reason"))


def run_exam_results_typed(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str,
        mode: str = "errorifexists") -> None:
    """Read the headered CSV export (all text), write the typed table and the quarantine."""
    from edustats.sources.files import EXAM_CSV_SCHEMA, scan_csv_header
    from edustats.sources.sinks import write_table

    raw = scan_csv_header(spark, csv_path, EXAM_CSV_SCHEMA)
    write_table(exam_results_typed(raw), table_path, mode=mode)
    write_table(exam_results_quarantine(raw), quarantine_path, mode=mode)


#: The usual points of the grades.
GRADE_POINTS = (("A+", 6.0), ("A", 5.0), ("B", 4.0), ("C", 3.0), ("D", 2.0), ("E", 1.0), ("F", 0.0))


def exam_student_grade_points(results: DataFrame, scale: Iterable[tuple[str, float]] = GRADE_POINTS) -> DataFrame:
    """Each student's mean grade on a scale of (grade, points) that the caller gives.

    Results sent more than once count once. Grades are compared exactly; results
    with another grade are counted as ungraded.
    """
    points = source_inline(results.sparkSession, scale, "grade STRING, points DOUBLE")
    return results.distinct().join(F.broadcast(points), "grade", "left").groupBy("student_id").agg(
        F.count("points").alias("graded"), F.count_if(F.col("points").isNull()).alias("ungraded"),
        F.avg("points").alias("mean_points"))


# --- DuckDB statements of the results above (tables registered as views) ----

_DEC = r"CASE WHEN regexp_full_match({c}, ' *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim({c}) AS DOUBLE) END"
_WHOLE = r"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({c}) AS INTEGER) END"
_SCORE = _DEC.format(c="score")
_TRUNC = f"try_cast(trunc({_SCORE}) AS INTEGER)"
_YEAR = _WHOLE.format(c="year")
_COLS = "student_id, exam_center_id, subject, year, quarter, score, grade"

EXAM_SCORE_ROOTS_SQL = f"""SELECT value, sqrt(value::DOUBLE) AS root
FROM (SELECT {_TRUNC} AS value FROM exam_results) WHERE value IS NOT NULL"""

EXAM_PASS_RATE_BY_SUBJECT_YEAR_SQL = f"""
SELECT subject, year, count(*) AS results, count(*) FILTER (WHERE grade = 'A+') AS passes,
       (count(*) FILTER (WHERE grade = 'A+'))::DOUBLE / count(*) AS pass_rate
FROM (SELECT subject, {_YEAR} AS year, grade FROM exam_results WHERE grade IS NOT NULL)
WHERE year IS NOT NULL GROUP BY subject, year"""

EXAM_CENTER_RANKING_SQL = f"""
WITH s AS (SELECT subject, exam_center_id, {_SCORE} AS score FROM exam_results),
     m AS (SELECT subject, exam_center_id, count(*) AS exams, avg(score) AS mean_score,
                  CAST(sum(CAST(score AS DECIMAL(20, 6))) AS DECIMAL(38, 6)) / count(*) AS exact_mean
           FROM s WHERE score IS NOT NULL GROUP BY ALL)
SELECT subject, exam_center_id, exams, mean_score,
       CAST(rank() OVER (PARTITION BY subject ORDER BY exact_mean DESC) AS INTEGER) AS rank FROM m"""

EXAM_GRADE_DISTRIBUTION_SQL = """
SELECT subject, count(*) FILTER (WHERE grade = 'A+') AS A_plus, count(*) FILTER (WHERE grade = 'A') AS A,
       count(*) FILTER (WHERE grade = 'B') AS B, count(*) FILTER (WHERE grade = 'C') AS C,
       count(*) FILTER (WHERE grade = 'D') AS D, count(*) FILTER (WHERE grade = 'E') AS E,
       count(*) FILTER (WHERE grade = 'F') AS F,
       count(*) FILTER (WHERE grade IS NULL OR grade NOT IN ('A+', 'A', 'B', 'C', 'D', 'E', 'F')) AS other
FROM exam_results GROUP BY subject"""

EXAM_MEDIAN_SCORE_BY_SUBJECT_SQL = f"""
SELECT subject, count(*) AS exams, median(score)::DOUBLE AS median_score
FROM (SELECT subject, {_SCORE} AS score FROM exam_results) WHERE score IS NOT NULL GROUP BY subject"""

EXAM_SUBJECT_YEAR_ROLLUP_SQL = f"""
SELECT CASE grouping(subject, year) WHEN 0 THEN 'subject_year' WHEN 1 THEN 'subject' ELSE 'all' END AS tier,
       subject, year, count(*) AS results, avg(score) AS mean_score
FROM (SELECT subject, {_YEAR} AS year, {_SCORE} AS score FROM exam_results)
WHERE year IS NOT NULL AND score IS NOT NULL GROUP BY ROLLUP (subject, year)"""

EXAM_STUDENT_BEST_SCORES_SQL = f"""
WITH s AS (SELECT student_id, subject, {_SCORE} AS score, {_YEAR} AS year FROM exam_results),
     b AS (SELECT student_id, subject, count(*) AS attempts, max(score) AS best_score
           FROM s WHERE score IS NOT NULL GROUP BY ALL)
SELECT b.student_id, b.subject, b.attempts, b.best_score,
       (SELECT min(year) FROM s WHERE s.student_id = b.student_id AND s.subject = b.subject
          AND s.score = b.best_score) AS best_year
FROM b"""

EXAM_DUPLICATE_RESULTS_SQL = f"""SELECT {_COLS}, count(*) AS copies FROM exam_results
GROUP BY {_COLS} HAVING count(*) >= 2"""

EXAM_RESULTS_TYPED_SQL = f"""
SELECT student_id, exam_center_id, subject, {_YEAR} AS year, {_WHOLE.format(c="quarter")} AS quarter,
       {_SCORE} AS score, grade
FROM (SELECT DISTINCT {_COLS} FROM exam_results)
WHERE {_YEAR} IS NOT NULL AND {_WHOLE.format(c="quarter")} IS NOT NULL AND {_SCORE} IS NOT NULL"""

EXAM_PASS_FLAGS_SQL = f"SELECT {_COLS}, grade = 'A+' AS pass FROM exam_results"

EXAM_SCORE_STATS_SQL = f"""
SELECT subject, max(v) AS max_score, min(v) AS min_score, avg(v) AS mean_score
FROM (SELECT subject, {_TRUNC} AS v FROM exam_results) GROUP BY subject"""

EXAM_YEAR_PIVOT_SQL = f"""
SELECT subject, {", ".join(
    f"round(avg(score) FILTER (WHERE year = '{y}')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS \"{y}_Average\", "
    f"round(stddev_samp(score) FILTER (WHERE year = '{y}')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS \"{y}_Std_Dev\""
    for y in PIVOT_YEARS)}
FROM (SELECT subject, year, {_SCORE} AS score FROM exam_results) GROUP BY subject"""

MODERN_ART_SINCE_2007_SQL = f"SELECT {_COLS} FROM exam_results WHERE subject = 'Modern Art' AND {_YEAR} >= 2007"

MODERN_ART_SINCE_2007_BY_ROW_SQL = MODERN_ART_SINCE_2007_SQL

ART_OR_G_SUBJECTS_SINCE_2007_SQL = f"""SELECT {_COLS} FROM exam_results
WHERE (subject = 'Modern Art' OR starts_with(subject, 'G')) AND {_YEAR} >= 2007"""

EXAM_YEARS_DESC_SQL = "SELECT DISTINCT year FROM exam_results ORDER BY year DESC NULLS LAST"

EXAM_FIRST_ROWS_SQL = f"""SELECT {_COLS} FROM exam_results
ORDER BY student_id NULLS FIRST, subject NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST,
         score NULLS FIRST, grade NULLS FIRST, exam_center_id NULLS FIRST LIMIT 20"""

EXAM_SCORE_SUM_SQL = f"SELECT sum(v)::BIGINT AS score_sum, count(v) AS scored_rows FROM (SELECT {_TRUNC} AS v FROM exam_results)"

EXAM_STUDENT_GRADE_POINTS_SQL = f"""
WITH scale(grade, points) AS (VALUES {", ".join(f"('{grade}', {points}::DOUBLE)" for grade, points in GRADE_POINTS)})
SELECT student_id, count(points) AS graded, count(*) - count(points) AS ungraded, avg(points) AS mean_points
FROM (SELECT DISTINCT * FROM exam_results) LEFT JOIN scale USING (grade) GROUP BY student_id"""
