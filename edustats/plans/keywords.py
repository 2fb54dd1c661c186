"""Keywords from subtitles: word occurrences, rankings and boring words.

A subtitle line is normalised (everything but ASCII letters and white
space deleted, then lower-cased) and split at single spaces; tokens with
no character above U+0020 are dropped. Boring words are removed by exact,
case-sensitive match through a broadcast anti join whose size is checked.
Word counts are partially aggregated before their shuffle, so a frequent
word costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.functions.text import is_visible, normalize_words_text, space_split
from edustats.operators.joins import keep_listed, remove_listed
from edustats.operators.ranking import top_k_per_group
from edustats.session import stored


def subtitle_words(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per word occurrence, with the course, file and line it came from, and the ``extra`` columns of the line."""
    words = lines.select("course_id", "file_name", "line_no", *extra,
                         F.explode(space_split(normalize_words_text("line"))).alias("word"))
    return words.where(is_visible("word"))


def word_table(spark: SparkSession, words: DataFrame | Iterable[str]) -> DataFrame:
    """Accept a boring word list as a table with a ``word`` column or as literal words."""
    if isinstance(words, DataFrame):
        return words.select("word")
    return spark.createDataFrame([(w,) for w in words], "word STRING")


def keyword_ranking(lines: DataFrame, boring: DataFrame) -> DataFrame:
    """All non-boring words by total occurrences, descending, then word ascending."""
    kept = remove_listed(subtitle_words(lines).select("word"), boring)
    return (kept.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), F.col("word").asc()))


def stopword_derive(lines: DataFrame) -> DataFrame:
    """Words that occur in the subtitles of every course present.

    Courses include those whose lines yield no words. The course count is
    one scalar; the word side is a (word, course) distinct followed by a
    count per word.
    """
    courses = lines.select(F.countDistinct("course_id").alias("n")).first()["n"]
    per_word = (subtitle_words(lines).select("word", "course_id").distinct()
                .groupBy("word").agg(F.count(F.lit(1)).alias("courses")))
    return per_word.where(F.col("courses") == F.lit(courses)).select("word")


def save_word_list(words: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a derived word list so later ranking runs can reuse it."""
    words.select("word").write.mode(mode).parquet(path)


def keyword_ranking_derived(lines: DataFrame) -> DataFrame:
    """The keyword ranking with the derived boring words, which are derived once and stored."""
    return keyword_ranking(lines, stored(lines.sparkSession, stopword_derive(lines), "derived-words"))


def boring_word_occurrences(lines: DataFrame, boring: DataFrame) -> DataFrame:
    """How often each listed boring word occurs (a repeated entry does not double it)."""
    kept = keep_listed(subtitle_words(lines).select("word"), boring)
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def keyword_ranking_per_course(lines: DataFrame, boring: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-boring words of each course."""
    kept = remove_listed(subtitle_words(lines).select("course_id", "word"), boring)
    counts = kept.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("total"))
    ranked = top_k_per_group(counts, ["course_id"], [F.col("total").desc(), F.col("word").asc()], k)
    return ranked.select("course_id", "rank", "word", "total")


def course_distinctive_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each course with the highest tf * ln(N / df)."""
    n_courses = lines.select(F.countDistinct("course_id").alias("n")).first()["n"]
    # Stored, as the counts per course also give the courses per word.
    tf = stored(lines.sparkSession, subtitle_words(lines).groupBy("course_id", "word").agg(
        F.count(F.lit(1)).alias("tf")), "course-words")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = (tf.join(df, "word")
              .withColumn("score", F.col("tf") * F.log(F.lit(float(n_courses)) / F.col("df")))
              .where(F.col("df") < F.lit(n_courses)))
    ranked = top_k_per_group(scored, ["course_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("course_id", "rank", "word", "tf", "df", "score")


def subtitle_file_summary(lines: DataFrame) -> DataFrame:
    """Per subtitle file: lines, cues, words, and whether it has CRLF endings or a BOM."""
    words_in_line = F.size(F.filter(space_split(normalize_words_text("line")), is_visible))
    return lines.groupBy("file_name").agg(
        F.min("course_id").alias("course_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").contains("-->"), 1)).alias("cues"),
        F.sum(words_in_line).cast("bigint").alias("words"),
        F.coalesce(F.bool_or(F.col("line").endswith("\r")), F.lit(False)).alias("crlf"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & F.col("line").startswith("﻿")),
                   F.lit(False)).alias("bom"))


def read_subtitle_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.srt`` files one row per line, with the course taken from the file name.

    File names look like ``cCCCC-chNNN-uUUU.srt``.
    """
    from edustats.sources.files import scan_text_files_with_name

    lines = scan_text_files_with_name(spark, path)
    course = F.regexp_extract("file_name", r"^c([0-9]+)-", 1)
    return lines.select("file_name", F.nullif(course, F.lit("")).cast("bigint").alias("course_id"),
                        "line_no", "line")


# --- DuckDB statements of the results above (tables registered as views) ----

_WORDS = r"""words AS (
  SELECT course_id, file_name, line_no, word FROM (
    SELECT course_id, file_name, line_no,
           unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
    FROM subtitle_lines)
  WHERE regexp_matches(word, '[^\x00-\x20]'))"""

SUBTITLE_WORDS_SQL = f"WITH {_WORDS} SELECT course_id, file_name, line_no, word FROM words"

KEYWORD_RANKING_SQL = f"""WITH {_WORDS}
SELECT word, count(*) AS total FROM words WHERE word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL)
GROUP BY word ORDER BY total DESC, word ASC"""

_STOPWORDS = """stop AS (SELECT word FROM words GROUP BY word
                 HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines))"""

STOPWORD_DERIVE_SQL = f"WITH {_WORDS}, {_STOPWORDS} SELECT word FROM stop"

KEYWORD_RANKING_DERIVED_SQL = f"""WITH {_WORDS}, {_STOPWORDS}
SELECT word, count(*) AS total FROM words WHERE word NOT IN (SELECT word FROM stop)
GROUP BY word ORDER BY total DESC, word ASC"""

BORING_WORD_OCCURRENCES_SQL = f"""WITH {_WORDS}
SELECT word, count(*) AS total FROM words WHERE word IN (SELECT word FROM boring_words) GROUP BY word"""

KEYWORD_RANKING_PER_COURSE_SQL = f"""WITH {_WORDS},
     c AS (SELECT course_id, word, count(*) AS total FROM words
           WHERE word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL) GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY total DESC, word) AS INTEGER) AS rank FROM c)
SELECT course_id, rank, word, total FROM r WHERE rank <= 10"""

COURSE_DISTINCTIVE_KEYWORDS_SQL = f"""WITH {_WORDS},
     n AS (SELECT count(DISTINCT course_id) AS n FROM subtitle_lines),
     tf AS (SELECT course_id, word, count(*) AS tf FROM words GROUP BY ALL),
     df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
     s AS (SELECT tf.course_id, tf.word, tf.tf, df.df, tf.tf * ln(n.n::DOUBLE / df.df) AS score
           FROM tf JOIN df ON tf.word = df.word, n WHERE df.df < n.n),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT course_id, rank, word, tf, df, score FROM r WHERE rank <= 10"""

SUBTITLE_FILE_SUMMARY_SQL = r"""
WITH w AS (SELECT file_name, line_no,
                  len(list_filter(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' '),
                                  lambda x: regexp_matches(x, '[^\x00-\x20]'))) AS n
           FROM subtitle_lines)
SELECT s.file_name, min(course_id) AS course_id, count(*) AS lines,
       count(*) FILTER (WHERE contains(line, '-->')) AS cues, sum(w.n)::BIGINT AS words,
       bool_or(suffix(line, chr(13))) AS crlf,
       coalesce(bool_or(s.line_no = 1 AND starts_with(line, chr(65279))), false) AS bom
FROM subtitle_lines s JOIN w ON s.file_name = w.file_name AND s.line_no = w.line_no
GROUP BY s.file_name"""
