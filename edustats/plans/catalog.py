"""Catalog checks and table load checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finding(df: DataFrame, check: str, id_col: str, n_col: str) -> DataFrame:
    return df.select(F.lit(check).alias("check"), F.col(id_col).cast("bigint").alias("id"),
                     F.col(n_col).cast("bigint").alias("n"))


def catalog_validation(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per catalog problem: (check, id, n). Checks that find nothing give no rows."""
    per_chapter = chapters.where(F.col("chapter_id").isNotNull()).groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("course_id").isNull(), 1)).alias("null_course"),
        F.count_distinct("course_id").alias("courses"))
    course_rows = (chapters.where(F.col("course_id").isNotNull())
                   .groupBy("course_id").agg(F.count(F.lit(1)).alias("rows")))
    title_courses = titles.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("title").alias("titles"))
    repeated_titles = (titles.groupBy("course_id", "title").agg(F.count(F.lit(1)).alias("rows"))
                       .where(F.col("rows") > 1).groupBy("course_id").agg(F.sum("rows").alias("rows")))
    findings = [
        _finding(per_chapter.where(F.col("rows") > 1), "chapter_repeated", "chapter_id", "rows"),
        _finding(per_chapter.where(F.col("null_course") > 0), "chapter_without_course", "chapter_id",
                 "null_course"),
        _finding(per_chapter.where(F.col("courses") > 1), "chapter_in_many_courses", "chapter_id", "courses"),
        _finding(course_rows.join(title_courses.select("course_id"), "course_id", "left_anti"),
                 "course_without_title", "course_id", "rows"),
        _finding(title_courses.join(course_rows.select("course_id"), "course_id", "left_anti"),
                 "course_without_chapters", "course_id", "rows"),
        _finding(title_courses.where(F.col("titles") > 1), "course_with_many_titles", "course_id", "titles"),
        _finding(repeated_titles, "title_repeated", "course_id", "rows"),
    ]
    return reduce(DataFrame.unionByName, findings)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every given table, one row per table (name in lower case)."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.lower()).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# --- DuckDB statements of the results above (tables registered as views) ----

CATALOG_VALIDATION_SQL = """
WITH pc AS (SELECT chapter_id, count(*) AS rows, count(*) FILTER (WHERE course_id IS NULL) AS null_course,
                   count(DISTINCT course_id) AS courses
            FROM chapters WHERE chapter_id IS NOT NULL GROUP BY chapter_id),
     cr AS (SELECT course_id, count(*) AS rows FROM chapters WHERE course_id IS NOT NULL GROUP BY course_id),
     tc AS (SELECT course_id, count(*) AS rows, count(DISTINCT title) AS titles FROM course_titles GROUP BY course_id),
     rt AS (SELECT course_id, sum(rows) AS rows FROM (
              SELECT course_id, title, count(*) AS rows FROM course_titles GROUP BY ALL HAVING count(*) > 1)
            GROUP BY course_id)
SELECT 'chapter_repeated' AS "check", chapter_id AS id, rows AS n FROM pc WHERE rows > 1
UNION ALL SELECT 'chapter_without_course', chapter_id, null_course FROM pc WHERE null_course > 0
UNION ALL SELECT 'chapter_in_many_courses', chapter_id, courses FROM pc WHERE courses > 1
UNION ALL SELECT 'course_without_title', course_id, rows FROM cr WHERE course_id NOT IN (SELECT course_id FROM tc WHERE course_id IS NOT NULL)
UNION ALL SELECT 'course_without_chapters', course_id, rows FROM tc WHERE course_id NOT IN (SELECT course_id FROM cr)
UNION ALL SELECT 'course_with_many_titles', course_id, titles FROM tc WHERE titles > 1
UNION ALL SELECT 'title_repeated', course_id, rows FROM rt"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in (
        "chapter_views", "chapters", "course_titles", "learners", "log_entries", "log_lines",
        "exam_results", "subtitle_lines", "boring_words"))
