"""Timed cues of the subtitle files, a word index over them, and vocabulary growth.

A cue spans several ordered lines: its timing line, then text up to an empty
line, the next timing line or the end of the file. Lines are put in order within
slices of a file (``operators.sequences``), so a file of any length is read by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.operators.joins import remove_listed
from edustats.operators.sequences import carry_forward, with_previous
from edustats.plans.keywords import _WORDS, subtitle_words
from edustats.sources.sinks import write_table

TIMING = r"\A([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> ([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})\z"
BYTE_ORDER_MARK = "﻿"
#: Lines of a file that are put in order together.
SLICE_LINES = 10_000
NO_CUE = -1


def line_content(line: str = "line") -> Column:
    """The line without byte-order marks and without spaces, tabs and carriage returns around it; NULL is empty."""
    return F.coalesce(F.btrim(F.translate(line, BYTE_ORDER_MARK, ""), F.lit(" \t\r")), F.lit(""))


def _milliseconds(content: str, first: int) -> Column:
    hours, minutes, seconds, rest = (F.regexp_extract(content, TIMING, first + i).cast("bigint") for i in range(4))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """One row per timing line: file_name, line_no, course_id, start_ms, end_ms and the text shown."""
    read = lines.select("file_name", "line_no", "course_id", line_content().alias("content"))
    read = read.withColumns({"timing": F.col("content").rlike(TIMING), "_back": -F.col("line_no")})
    # Read backwards, the previous line is the next one: a number right before a timing line counts the cues.
    read = with_previous(read, ["file_name"], "_back", [], ["timing"], SLICE_LINES)
    number = F.col("content").rlike(r"\A[0-9]+\z") & F.coalesce("prev_timing", F.lit(False))
    read = read.withColumn("cue", F.when(F.col("timing"), F.col("line_no")).when(F.col("content") == "", NO_CUE))
    shown = carry_forward(read, ["file_name"], "line_no", "cue", SLICE_LINES).where(F.col("last_cue") != NO_CUE)
    text = F.collect_list(F.when(~F.col("timing") & ~number, F.struct("line_no", "content")))
    times = shown.groupBy("file_name", F.col("last_cue").alias("line_no")).agg(
        F.max(F.when(F.col("timing"), F.struct("course_id", "content"))).alias("at"),
        F.array_join(F.array_sort(text)["content"], " ").alias("text"))
    return times.select("file_name", "line_no", "at.course_id", _milliseconds("at.content", 1).alias("start_ms"),
                        _milliseconds("at.content", 5).alias("end_ms"), "text")


def unreadable_timing_lines(lines: DataFrame) -> DataFrame:
    """Lines with an arrow that cannot be read as timing lines, as delivered."""
    return lines.where(F.col("line").contains("-->") & ~line_content().rlike(TIMING))


def write_subtitle_cues(lines: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write the cue table, and aside from it the timing lines that cannot be read."""
    write_table(subtitle_cues(lines), table_path, mode=mode)
    write_table(unreadable_timing_lines(lines), quarantine_path, mode=mode)


def subtitle_search_index(lines: DataFrame, boring: DataFrame) -> DataFrame:
    """Where each word that is not boring occurs: a row per word, course_id and file_name.

    hits counts its occurrences there, first_line is the first line with it, and
    first_ms the start of the cue shown at that line (NULL before the first cue).
    """
    content = line_content()
    timed = lines.withColumn("start_ms", F.when(content.rlike(TIMING), _milliseconds(content, 1)))
    timed = carry_forward(timed, ["file_name"], "line_no", "start_ms", SLICE_LINES)
    words = remove_listed(subtitle_words(timed, "last_start_ms"), boring)
    found = words.groupBy("word", "course_id", "file_name").agg(
        F.count(F.lit(1)).alias("hits"), F.min(F.struct("line_no", "last_start_ms")).alias("first"))
    return found.select("word", "course_id", "file_name", "hits", F.col("first.line_no").alias("first_line"),
                        F.col("first.last_start_ms").alias("first_ms"))


def write_search_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the index by the first letter of the word, sorted, so that a look-up opens few files and reads few rows.

    A word that fills more than one file is split by course and file name.
    """
    dealt = index.withColumn("initial", F.substring("word", 1, 1)).repartitionByRange("word", "course_id", "file_name")
    dealt.sortWithinPartitions("initial", "word", "course_id", "file_name").write.mode(mode).partitionBy("initial").parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Files of a stored index that mention the word, and when it is first said in each."""
    index = spark.read.parquet(path)
    return index.where((F.col("initial") == word[:1]) & (F.col("word") == word)).drop("initial")


def subtitle_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Words, new words and all words so far for each subtitle file of a course, in upload order.

    The upload number ends the file name (``-u12.srt``); files without one come
    last, and ties go by name. A word is new in the first file that has it.
    """
    number = F.regexp_extract("file_name", r"-u([0-9]+)\.srt\z", 1).try_cast("decimal(38,0)")
    order = Window.partitionBy("course_id").orderBy(F.col("number").asc_nulls_last(), "file_name")
    files = lines.select("course_id", "file_name").distinct().withColumn("number", number).select(
        "course_id", "file_name", F.row_number().over(order).alias("position"))
    counts = subtitle_words(lines).groupBy("course_id", "file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(files, ["course_id", "file_name"])
    first = counts.groupBy("course_id", "word").agg(F.min("position").alias("position")).groupBy(
        "course_id", "position").agg(F.count(F.lit(1)).alias("new_words"))
    words = counts.groupBy("course_id", "position").agg(F.sum("n").alias("words"))
    so_far = Window.partitionBy("course_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    joined = files.join(words, ["course_id", "position"], "left").join(first, ["course_id", "position"], "left")
    return joined.fillna(0, ["words", "new_words"]).select(
        "course_id", "file_name", "position", "words", "new_words", F.sum("new_words").over(so_far).alias("vocabulary"))


# --- DuckDB statements of the results above (tables registered as views) ----

_CUES = r"""lines AS (
  SELECT *, regexp_matches(content, '^\d{2}:\d{2}:\d{2},\d{3} --> \d{2}:\d{2}:\d{2},\d{3}$') AS timing
  FROM (SELECT file_name, line_no, course_id,
               trim(replace(line, chr(65279), ''), ' ' || chr(9) || chr(13)) AS content FROM subtitle_lines)),
ordered AS (
  SELECT *, coalesce(lead(timing) OVER w, false) AND regexp_matches(content, '^[0-9]+$') AS number,
         last_value(CASE WHEN timing THEN line_no WHEN content = '' THEN -1 END IGNORE NULLS) OVER w AS cue
  FROM lines WINDOW w AS (PARTITION BY file_name ORDER BY line_no)),
cues AS (
  SELECT file_name, cue AS line_no, max(course_id) FILTER (WHERE timing) AS course_id,
         max(content) FILTER (WHERE timing) AS t,
         coalesce(string_agg(content, ' ' ORDER BY line_no) FILTER (WHERE NOT timing AND NOT number), '') AS text
  FROM ordered WHERE cue > -1 GROUP BY file_name, cue),
timed AS (
  SELECT file_name, line_no, course_id,
         (t[1:2]::BIGINT * 3600 + t[4:5]::BIGINT * 60 + t[7:8]::BIGINT) * 1000 + t[10:12]::BIGINT AS start_ms,
         (t[18:19]::BIGINT * 3600 + t[21:22]::BIGINT * 60 + t[24:25]::BIGINT) * 1000 + t[27:29]::BIGINT AS end_ms, text
  FROM cues)"""

SUBTITLE_CUES_SQL = f"WITH {_CUES} SELECT * FROM timed"

SUBTITLE_SEARCH_INDEX_SQL = f"""WITH {_WORDS}, {_CUES},
found AS (SELECT word, course_id, file_name, count(*) AS hits, min(line_no) AS first_line FROM words
          WHERE word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL) GROUP BY ALL)
SELECT word, course_id, file_name, hits, first_line,
       (SELECT max_by(start_ms, line_no) FROM timed t WHERE t.file_name = f.file_name AND t.line_no < f.first_line) AS first_ms
FROM found f"""

SUBTITLE_VOCABULARY_GROWTH_SQL = rf"""WITH {_WORDS},
files AS (SELECT course_id, file_name, CAST(row_number() OVER (
            PARTITION BY course_id
            ORDER BY TRY_CAST(nullif(regexp_extract(file_name, '-u([0-9]+)\.srt$', 1), '') AS HUGEINT) NULLS LAST, file_name)
          AS INTEGER) AS position FROM (SELECT DISTINCT course_id, file_name FROM subtitle_lines)),
placed AS (SELECT * FROM words JOIN files USING (course_id, file_name))
SELECT course_id, file_name, position,
       (SELECT count(*) FROM placed p WHERE p.course_id = f.course_id AND p.position = f.position) AS words,
       (SELECT count(DISTINCT word) FROM placed p WHERE p.course_id = f.course_id AND p.position = f.position AND word NOT IN (
          SELECT word FROM placed q WHERE q.course_id = f.course_id AND q.position < f.position)) AS new_words,
       (SELECT count(DISTINCT word) FROM placed p WHERE p.course_id = f.course_id AND p.position <= f.position) AS vocabulary
FROM files f"""
