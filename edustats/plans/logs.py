"""Log reports: entries per level and month, raw line fields and tokens.

Two inputs: ``log_entries`` (a headered CSV export, every field text:
``level``, ``datetime``) and ``log_lines`` (raw text lines shaped like
``LEVEL : message``). Levels are compared exactly as written unless a job
says otherwise. Every count is a partially aggregated group-by; the key
spaces (levels, months, components) are small, so each shuffle moves a few
rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.functions.text import (
    is_number_token, log_level, log_message, log_third_field, report_sentence, space_split,
)
from edustats.functions.times import (
    LOG_TIME_PATTERN, log_time_parts, month_full_name, month_short_name, time_from_parts,
)
from edustats.sources.files import scan_text_lines

# The level names a clean log entry may carry.
LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
MONTH_NUMBERS = tuple(range(1, 13))


def with_log_time(entries: DataFrame, out: str = "ts") -> DataFrame:
    """(level, ts): the time is parsed once and projected, so expressions that
    read it several times (month number, month name) do not parse again."""
    split = entries.select("level", "datetime", log_time_parts("datetime").alias("_parts"))
    return split.select("level", time_from_parts("datetime", "_parts").alias(out))


def log_monthly_counts(entries: DataFrame) -> DataFrame:
    """Entries per (level, 'Jan'..'Dec'), years merged, ordered by month number then level.

    The group key is the month number (an integer) with the name carried
    along, so the aggregate stays a hash aggregate.
    """
    ts = F.col("ts")
    counted = (with_log_time(entries)
               .select("level", F.month(ts).alias("month_num"), month_short_name(ts).alias("month"))
               .groupBy("level", "month_num", "month").agg(F.count(F.lit(1)).alias("total")))
    return (counted.orderBy(F.col("month_num").asc_nulls_first(), F.col("level").asc_nulls_first())
            .select("level", "month", "total"))


# Spark SQL run by log_monthly_counts_sql against the view name given to it.
LOG_MONTHLY_COUNTS_SPARK_QUERY = """
WITH parts AS (
  SELECT level, datetime RLIKE '{pattern}' AS ok,
         split(regexp_replace(datetime, '([.][0-9]{{6}})[0-9]+$', '$1'), '[-: T]') AS p FROM {view}
), timed AS (
  SELECT level,
         CASE WHEN ok AND CAST(coalesce(get(p, 5), '0') AS DECIMAL(16, 6)) < 60 THEN
           try_make_timestamp_ntz(CAST(get(p, 0) AS INT), CAST(get(p, 1) AS INT), CAST(get(p, 2) AS INT),
                                  CAST(coalesce(get(p, 3), '0') AS INT), CAST(coalesce(get(p, 4), '0') AS INT),
                                  CAST(coalesce(get(p, 5), '0') AS DECIMAL(16, 6)))
         END AS ts
  FROM parts
), grouped AS (
  SELECT level, month(ts) AS month_num, date_format(ts, 'MMM') AS month, count(*) AS total
  FROM timed GROUP BY level, month(ts), date_format(ts, 'MMM')
)
SELECT level, month, total FROM grouped
ORDER BY month_num ASC NULLS FIRST, level ASC NULLS FIRST
"""


def log_monthly_counts_sql(spark: SparkSession, entries: DataFrame, view_name: str = "log_entries") -> DataFrame:
    """The monthly level counts answered by Spark SQL over a named temp view."""
    entries.createOrReplaceTempView(view_name)
    return spark.sql(LOG_MONTHLY_COUNTS_SPARK_QUERY.format(pattern=LOG_TIME_PATTERN, view=view_name))


#: The month of an entry as a SQL expression text; NULL where its datetime gives no time.
MONTH_EXPRESSION = f"""CASE WHEN datetime RLIKE '{LOG_TIME_PATTERN}'
  AND CAST(coalesce(get(split(regexp_replace(datetime, '([.][0-9]{{6}})[0-9]+$', '$1'), '[-: T]'), 5), '0') AS DECIMAL(16, 6)) < 60
  AND coalesce(CAST(get(split(datetime, '[-: T]'), 3) AS INT), 0) < 24 AND coalesce(CAST(get(split(datetime, '[-: T]'), 4) AS INT), 0) < 60
THEN date_format(try_to_date(regexp_extract(datetime, '^[0-9]+-[0-9]+-[0-9]+', 0), 'yyyy-M-d'), 'MMM') END"""


def log_entry_columns(entries: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Reduce the log to the columns that the caller describes as (name, SQL expression text), one row per entry."""
    return entries.select(*(F.expr(text).alias(name) for name, text in columns))


def log_month_name_counts(entries: DataFrame) -> DataFrame:
    """Entries per (level, full month name), years merged, unordered."""
    ts = F.col("ts")
    return (with_log_time(entries).select("level", F.month(ts).alias("m"), month_full_name(ts).alias("month"))
            .groupBy("level", "m", "month").agg(F.count(F.lit(1)).alias("total"))
            .select("level", "month", "total"))


def log_month_pivot(entries: DataFrame, months=MONTH_NUMBERS) -> DataFrame:
    """Grid of levels by month number; empty cells are NULL.

    The month values are given, so the pivot needs no extra job to find
    them and the twelve columns are always present.
    """
    pivoted = (with_log_time(entries).select("level", F.month("ts").alias("month_num"))
               .groupBy("level").pivot("month_num", list(months)).agg(F.count(F.lit(1))))
    return pivoted.select("level", *[F.col(str(m)).cast("bigint").alias(str(m)) for m in months])


def log_datetime_non_null_counts(entries: DataFrame) -> DataFrame:
    """Per level, the entries whose datetime is not NULL (unreadable text counts)."""
    return entries.groupBy("level").agg(F.count("datetime").alias("total"))


def log_level_year_month_counts(entries: DataFrame) -> DataFrame:
    """Entries per (level, year, month number), years kept apart."""
    ts = F.col("ts")
    return (with_log_time(entries).select("level", F.year(ts).alias("year"), F.month(ts).alias("month"))
            .groupBy("level", "year", "month").agg(F.count(F.lit(1)).alias("total")))


def log_error_share_by_month(entries: DataFrame) -> DataFrame:
    """Share of ERROR and FATAL entries per 'yyyy-MM' month (level trimmed and upper-cased)."""
    clean = F.upper(F.trim(F.col("level")))
    timed = with_log_time(entries).select(F.date_format("ts", "yyyy-MM").alias("month"),
                           clean.isin("ERROR", "FATAL").alias("is_error")).where(F.col("month").isNotNull())
    return (timed.groupBy("month").agg(F.count(F.lit(1)).alias("entries"),
                                       F.count(F.when(F.col("is_error"), 1)).alias("errors"))
            .withColumn("share", (F.col("errors") / F.col("entries")).cast("double")))


def _log_entry_checks(entries: DataFrame) -> DataFrame:
    clean = F.upper(F.trim(F.col("level")))
    return (entries.withColumn("clean_level", clean)
            .withColumn("_parts", log_time_parts("datetime"))
            .withColumn("logged_at", time_from_parts("datetime", "_parts"))
            .withColumn("reason",
                        F.when(F.col("level").isNull(), F.lit("missing level"))
                        .when(~F.col("clean_level").isin(*LOG_LEVELS), F.lit("unknown level"))
                        .when(F.col("datetime").isNull(), F.lit("missing datetime"))
                        .when(F.col("logged_at").isNull(), F.lit("unreadable datetime"))))


def log_entries_ingest(entries: DataFrame, *kept: str) -> DataFrame:
    """Valid entries as a typed table: clean level, time, year and month, and the columns ``kept``; repeats kept."""
    checked = _log_entry_checks(entries).where(F.col("reason").isNull())
    return checked.select(F.col("clean_level").alias("level"), "logged_at",
                          F.year("logged_at").alias("year"), F.month("logged_at").alias("month"), *kept)


def log_entries_quarantine(entries: DataFrame, *kept: str) -> DataFrame:
    """Invalid entries with their raw values and the reason they were set aside."""
    return (_log_entry_checks(entries).where(F.col("reason").isNotNull())
            .select("level", "datetime", "reason", *kept))


def run_log_entries_ingest(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str,
        mode: str = "errorifexists") -> None:
    """Read headered CSV logs, write the typed table and the quarantine.

    Both are split by the file that the entries came from, the table also by year
    and month. With ``mode="overwrite"`` a run replaces what an earlier run
    wrote for the same files, so it can be repeated after a failure, and entries
    of other files stay. Files are told apart by their names.
    """
    from edustats.sources.files import LOG_CSV_SCHEMA, scan_csv_header
    from edustats.sources.sinks import write_table

    raw = scan_csv_header(spark, csv_path, LOG_CSV_SCHEMA).withColumn("source_file", F.col("_metadata.file_name"))
    write_table(log_entries_ingest(raw, "source_file"), table_path, partition_by=("year", "month", "source_file"), mode=mode)
    write_table(log_entries_quarantine(raw, "source_file"), quarantine_path, partition_by=("source_file",), mode=mode)


# --- raw log lines ---------------------------------------------------------

def log_line_fields(lines: DataFrame) -> DataFrame:
    """Each line with its first two colon-separated fields, untrimmed."""
    return lines.select("line", log_level("line").alias("level"), log_message("line").alias("message"))


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level, the level being the first colon-separated field as written."""
    return lines.groupBy(log_level("line").alias("level")).agg(F.count(F.lit(1)).alias("total"))


def log_level_counts_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``log_level_counts`` of raw text log files, one row per line."""
    return log_level_counts(scan_text_lines(spark, path))


def log_level_report(lines: DataFrame) -> DataFrame:
    """The level counts rendered as ``<level> has <n> instances``."""
    return log_level_counts(lines).withColumn("report", report_sentence("level", "total"))


def log_messages_sorted(lines: DataFrame) -> DataFrame:
    """Every non-null message with its level, globally sorted by (level, message).

    This is the distributed form of "all messages of a level as one sorted
    list": a range-partitioned sort spreads a dominant level over many
    tasks instead of building one huge row. The place of a row is the last sort
    key, so that equal lines are spread as well.
    """
    fields = log_line_fields(lines).where(F.col("message").isNotNull())
    placed = fields.select("level", "message", F.monotonically_increasing_id().alias("place"))
    return placed.orderBy(F.col("level").asc_nulls_first(), "message", "place").drop("place")


def content_tokens(lines: DataFrame) -> DataFrame:
    """Space-separated tokens longer than one character that are not numbers."""
    tokens = lines.select(F.explode(space_split(F.rtrim(F.col("line")))).alias("token"))
    return tokens.where((F.length("token") > 1) & ~is_number_token("token"))


def log_component_counts(lines: DataFrame) -> DataFrame:
    """Lines per (level, component) over lines with at least three fields."""
    strip = r"^\s+|\s+$"
    fields = lines.select(
        F.upper(F.regexp_replace(log_level("line"), strip, "")).alias("level"),
        F.regexp_replace(log_message("line"), strip, "").alias("component"),
        log_third_field("line").alias("third"))
    return (fields.where(F.col("third").isNotNull())
            .groupBy("level", "component").agg(F.count(F.lit(1)).alias("lines")))


# --- DuckDB statements of the results above (tables registered as views) ----

# Log times: the regex groups, then a date check (try_cast refuses 2016-02-30)
# and clock bounds. Yields ts (TIMESTAMP) or NULL.
_LOG_TIMES = r"""timed AS (
  SELECT *, CASE WHEN ok AND d IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
                 THEN d + to_microseconds(CAST(round(((hh * 60 + mi) * 60 + ss) * 1e6) AS BIGINT)) END AS ts
  FROM (SELECT *, regexp_full_match(coalesce(datetime, ''), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?))?$') AS ok,
               try_cast(printf('%04d-%02d-%02d', try_cast(g.y AS INTEGER), try_cast(g.mo AS INTEGER), try_cast(g.dd AS INTEGER)) AS DATE) AS d,
               coalesce(try_cast(nullif(g.h, '') AS INTEGER), 0) AS hh,
               coalesce(try_cast(nullif(g.mi, '') AS INTEGER), 0) AS mi,
               coalesce(try_cast(nullif(g.s, '') AS DOUBLE), 0) AS ss
        FROM (SELECT *, regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?))?$',
                                       ['y', 'mo', 'dd', 'h', 'mi', 's']) AS g
              FROM log_entries)))"""

LOG_MONTHLY_COUNTS_SQL = f"""WITH {_LOG_TIMES}
SELECT level, strftime(ts, '%b') AS month, count(*) AS total FROM timed
GROUP BY level, month(ts), strftime(ts, '%b')
ORDER BY month(ts) ASC NULLS FIRST, level ASC NULLS FIRST"""

LOG_MONTHLY_COUNTS_SQL_SQL = LOG_MONTHLY_COUNTS_SQL

LOG_ENTRY_MONTHS_SQL = f"WITH {_LOG_TIMES} SELECT level, strftime(ts, '%b') AS month FROM timed"

LOG_MONTH_NAME_COUNTS_SQL = f"""WITH {_LOG_TIMES}
SELECT level, strftime(ts, '%B') AS month, count(*) AS total FROM timed GROUP BY level, strftime(ts, '%B')"""

LOG_MONTH_PIVOT_SQL = f"""WITH {_LOG_TIMES}
SELECT level, {", ".join(f"nullif(count(*) FILTER (WHERE month(ts) = {m}), 0) AS \"{m}\"" for m in range(1, 13))}
FROM timed GROUP BY level"""

LOG_DATETIME_NON_NULL_COUNTS_SQL = "SELECT level, count(datetime) AS total FROM log_entries GROUP BY level"

LOG_LEVEL_YEAR_MONTH_COUNTS_SQL = f"""WITH {_LOG_TIMES}
SELECT level, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS total
FROM timed GROUP BY ALL"""

LOG_ERROR_SHARE_BY_MONTH_SQL = f"""WITH {_LOG_TIMES}
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS entries,
       count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) AS errors,
       (count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')))::DOUBLE / count(*) AS share
FROM timed WHERE ts IS NOT NULL GROUP BY 1"""

LOG_ENTRIES_INGEST_SQL = f"""WITH {_LOG_TIMES}
SELECT upper(trim(level)) AS level, ts AS logged_at, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month
FROM timed WHERE ts IS NOT NULL AND upper(trim(level)) IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')"""

_LINE_FIELDS = """fields AS (
  SELECT line,
         nullif(regexp_extract(line, '^:*([^:]+)', 1), '') AS level,
         nullif(regexp_extract(line, '^:*[^:]+:+([^:]+)', 1), '') AS message,
         nullif(regexp_extract(line, '^:*[^:]+:+[^:]+:+([^:]+)', 1), '') AS third
  FROM log_lines)"""

LOG_LINE_FIELDS_SQL = f"WITH {_LINE_FIELDS} SELECT line, level, message FROM fields"

LOG_LEVEL_COUNTS_SQL = f"WITH {_LINE_FIELDS} SELECT level, count(*) AS total FROM fields GROUP BY level"

LOG_LEVEL_REPORT_SQL = f"""WITH {_LINE_FIELDS}
SELECT level, count(*) AS total, coalesce(level, 'null') || ' has ' || count(*) || ' instances' AS report
FROM fields GROUP BY level"""

CONTENT_TOKENS_SQL = r"""
SELECT token FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS token FROM log_lines)
WHERE length(token) > 1
  AND NOT regexp_full_match(token, '-?(?:0x[0-9a-fA-F]+|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[lL]|(?:[eE][+-]?[0-9]+)?[dDfF]?))')"""

LOG_COMPONENT_COUNTS_SQL = rf"""WITH {_LINE_FIELDS}
SELECT upper(regexp_replace(level, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS level,
       regexp_replace(message, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS component,
       count(*) AS lines
FROM fields WHERE third IS NOT NULL GROUP BY 1, 2"""

LOG_MESSAGES_SORTED_SQL = f"""WITH {_LINE_FIELDS}
SELECT level, message FROM fields WHERE message IS NOT NULL ORDER BY level ASC NULLS FIRST, message ASC"""
