"""View deliveries: ingest with quarantine, delivery reports, sessions, daily activity.

Views arrive in hourly files named ``views-YYYYMMDD-HH-cNNN.csv``. Some rows
are repeated in a file, some are re-sent in a later file and some arrive
days late. Per-row identity is (user_id, chapter_id, viewed_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.functions.times import floor_seconds_between, utc_date
from edustats.operators.joins import broadcast_if_bounded
from edustats.operators.partitions import dealt_by

IDENTITY = ("user_id", "chapter_id", "viewed_at")
IDENTITY_SCHEMA = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP"
# Delivery file name: views-YYYYMMDD-HH-cNNN.csv (NNN is the collector).
VIEW_FILE_NAME = r"^views-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})-c[0-9]{3}\.csv$"
LATE_AFTER_SECONDS = 7200
SESSION_GAP_SECONDS = 1800


def view_rows_typed(raw: DataFrame) -> DataFrame:
    """Type raw delivered view rows (text fields) and give each bad row a reason.

    Adds ``reason``: NULL for a good row, else what is missing or malformed.
    """
    def as_id(c):
        return F.when(F.trim(F.col(c)).rlike(r"^[+-]?[0-9]+$"), F.trim(F.col(c)).try_cast("bigint"))

    typed = raw.select(
        F.col("user_id").alias("raw_user_id"), F.col("chapter_id").alias("raw_chapter_id"),
        F.col("viewed_at").alias("raw_viewed_at"), "source_file",
        as_id("user_id").alias("user_id"), as_id("chapter_id").alias("chapter_id"),
        F.trim(F.col("viewed_at")).try_cast("timestamp").alias("viewed_at"))
    reason = (F.when(F.col("raw_user_id").isNull(), "missing user_id")
              .when(F.col("user_id").isNull(), "malformed user_id")
              .when(F.col("raw_chapter_id").isNull(), "missing chapter_id")
              .when(F.col("chapter_id").isNull(), "malformed chapter_id")
              .when(F.col("raw_viewed_at").isNull(), "missing viewed_at")
              .when(F.col("viewed_at").isNull(), "malformed viewed_at"))
    return typed.withColumn("reason", reason)


def view_quarantine(views: DataFrame) -> DataFrame:
    """Typed view rows with a missing id or time, with a reason."""
    reason = (F.when(F.col("user_id").isNull(), "missing user_id")
              .when(F.col("chapter_id").isNull(), "missing chapter_id")
              .when(F.col("viewed_at").isNull(), "missing viewed_at"))
    return views.withColumn("reason", reason).where(F.col("reason").isNotNull())


def view_files_ingest(views: DataFrame) -> DataFrame:
    """Clean view table: one row per distinct valid identity, with copies and first file."""
    valid = views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                        & F.col("viewed_at").isNotNull())
    return (valid.groupBy(*IDENTITY)
            .agg(F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("copies"))
            .select(*IDENTITY, utc_date("viewed_at").alias("view_date"), "first_file", "copies"))


def run_view_files_ingest(spark: SparkSession, files_glob: str, table_path: str, quarantine_path: str,
        mode: str = "errorifexists") -> None:
    """Read the delivered headerless CSV files, write the clean table by view_date and the quarantine.

    The clean table is a function of the whole set of files (copies and
    first file look across files). With ``mode="overwrite"`` a run replaces
    the view_date partitions it produces, so running again over the same
    files, or after a stop, gives the same table; a run that leaves out files
    the table holds is refused, as it would delete their views. By default an
    existing table is left alone and the run fails.
    """
    from edustats.sources.files import scan_csv_glob
    from edustats.sources.sinks import read_state, write_table

    typed = view_rows_typed(scan_csv_glob(spark, files_glob))
    good = typed.where(F.col("reason").isNull()).select(*IDENTITY, "source_file")
    held = read_state(spark, table_path, "first_file STRING")
    if mode == "overwrite" and held is not None:
        missing = held.select(F.col("first_file").alias("source_file")).join(typed, "source_file", "left_anti").first()
        if missing is not None:
            raise ValueError(f"the table holds views of {missing[0]}, which is not among the files; pass the whole set, "
                             "or load new files with streaming.jobs.ingest_view_files")
    write_table(view_files_ingest(good), table_path, partition_by=("view_date",), mode=mode)
    bad = typed.where(F.col("reason").isNotNull()).select(
        F.col("raw_user_id").alias("user_id"), F.col("raw_chapter_id").alias("chapter_id"),
        F.col("raw_viewed_at").alias("viewed_at"), "source_file", "reason")
    write_table(bad, quarantine_path, mode=mode)


def _known_chapters(chapters: DataFrame) -> DataFrame:
    return broadcast_if_bounded(chapters.select("chapter_id").where(F.col("chapter_id").isNotNull()).distinct())


def unknown_view_rows(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The view rows whose chapter is missing from the catalog (for the quarantine table)."""
    return views.where(F.col("chapter_id").isNotNull()).join(_known_chapters(chapters), "chapter_id", "left_anti")


def unknown_chapter_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per unknown chapter id: views, distinct viewers, first and last time."""
    rows = unknown_view_rows(views, chapters)
    per_user = rows.groupBy("chapter_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("viewed_at").alias("lo"), F.max("viewed_at").alias("hi"))
    return per_user.groupBy("chapter_id").agg(
        F.sum("n").alias("views"), F.count("user_id").alias("viewers"),
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))


def run_unknown_chapter_views(views: DataFrame, chapters: DataFrame, report_path: str, quarantine_path: str,
                              mode: str = "errorifexists") -> None:
    """Write the per-chapter summary of unknown chapters and the unknown view rows themselves."""
    from edustats.sources.sinks import write_table

    write_table(unknown_chapter_views(views, chapters), report_path, mode=mode)
    write_table(unknown_view_rows(views, chapters), quarantine_path, mode=mode)


def late_view_report(views: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per delivery file: rows, rows later than ``late_after`` seconds, and the greatest lateness."""
    # The name has a fixed layout, so after one pattern check the fields
    # are cut out by position: views-YYYYMMDD-HH-cNNN.csv.
    def part(pos, length):
        return F.substring("source_file", pos, length).cast("int")

    file_hour = F.when(F.col("source_file").rlike(VIEW_FILE_NAME),
                       F.try_make_timestamp(part(7, 4), part(11, 2), part(13, 2), part(16, 2), F.lit(0), F.lit(0),
                                            F.lit("UTC")))
    rows = views.select("source_file", floor_seconds_between(file_hour, "viewed_at").alias("lateness"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness") > late_after, 1)).alias("late_rows"),
        F.max("lateness").alias("max_lateness"))


def duplicate_view_report(views: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct identities, and rows re-sent from an earlier file.

    Rows are first counted per (file, identity). The window that finds an
    identity's first file then runs over that aggregate, where an identity
    has one row per file holding it, so a common identity stays small.
    """
    per_file = views.groupBy("source_file", *IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*IDENTITY)
    marked = per_file.withColumn("first_file", F.min("source_file").over(w))
    return marked.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("first_file") < F.col("source_file"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("resent_rows"))


def view_sessions(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                  slice_micros: int = 3_600_000_000) -> DataFrame:
    """Each learner's sessions: views split where more than ``gap_seconds`` pass without one.

    Rows are dealt out and ordered by (learner, hour slice), so a very active
    account is spread over many tasks. Each slice reports its first and
    last time and the session starts inside it; a small per-learner window
    over the slices decides whether a slice opens a session and how many
    sessions came before it. Views at the same instant share a session.
    """
    gap = gap_seconds * 1_000_000
    sliced = (views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull())
              .select(*IDENTITY, F.unix_micros("viewed_at").alias("_t"))
              .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_micros))))
    distinct = dealt_by(sliced, "user_id", "_slice").distinct()
    w = Window.partitionBy("user_id", "_slice").orderBy("_t")
    local = (distinct.withColumn("_prev", F.lag("_t").over(w))
             .withColumn("_start", (F.col("_prev").isNotNull() & ((F.col("_t") - F.col("_prev")) > gap)).cast("int"))
             .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ws = Window.partitionBy("user_id").orderBy("_slice")
    slices = (local.groupBy("user_id", "_slice").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.sum("_start").alias("_inner"))
        .withColumn("_opens", (F.lag("_hi").over(ws).isNull()
                               | ((F.col("_lo") - F.lag("_hi").over(ws)) > gap)).cast("int"))
        .withColumn("_offset", F.coalesce(F.sum(F.col("_opens") + F.col("_inner"))
                                          .over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("user_id", "_slice", "_opens", "_offset"))
    numbered = (local.join(slices, ["user_id", "_slice"])
                .withColumn("session_no", (F.col("_offset") + F.col("_opens") + F.col("_run")).cast("int")))
    per_chapter = numbered.groupBy("user_id", "session_no", "chapter_id").agg(
        F.min("viewed_at").alias("lo"), F.max("viewed_at").alias("hi"), F.count(F.lit(1)).alias("n"))
    return per_chapter.groupBy("user_id", "session_no").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"),
        F.sum("n").alias("views"), F.count("chapter_id").alias("chapters"))


def daily_active_learners(views: DataFrame) -> DataFrame:
    """Distinct learners and view rows per UTC day, pre-aggregated per (day, learner)."""
    per_user = (views.where(F.col("viewed_at").isNotNull())
                .groupBy(utc_date("viewed_at").alias("view_date"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("view_date").agg(F.count("user_id").alias("learners"),
                                             F.sum("n").alias("views"))


def view_sample(views: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of a stored table: each row kept independently with ``fraction``.

    A row is drawn by a hash of the seed, its file and its place in the file,
    so the same rows come back however Spark splits the files. ``views`` must
    be read from files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return views.where(draw < int(fraction * (1 << 32)))


def view_store_summary(views: DataFrame) -> DataFrame:
    """Per (user, chapter): first and last time, distinct times and the last file holding it."""
    valid = views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                        & F.col("viewed_at").isNotNull())
    return valid.groupBy("user_id", "chapter_id").agg(
        F.min("viewed_at").alias("first_viewed_at"), F.max("viewed_at").alias("last_viewed_at"),
        F.count_distinct("viewed_at").alias("views"), F.max("source_file").alias("last_file"))


# --- DuckDB statements of the results above (tables registered as views) ----

VIEW_FILES_INGEST_SQL = """
SELECT user_id, chapter_id, viewed_at, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS view_date,
       min(source_file) AS first_file, count(*) AS copies
FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY user_id, chapter_id, viewed_at"""

UNKNOWN_CHAPTER_VIEWS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       min(viewed_at) AS first_seen, max(viewed_at) AS last_seen
FROM chapter_views
WHERE chapter_id IS NOT NULL
  AND chapter_id NOT IN (SELECT chapter_id FROM chapters WHERE chapter_id IS NOT NULL)
GROUP BY chapter_id"""

LATE_VIEW_REPORT_SQL = r"""
WITH f AS (SELECT source_file, viewed_at,
                  CASE WHEN regexp_full_match(source_file, 'views-([0-9]{8})-([0-9]{2})-c[0-9]{3}\.csv')
                       THEN epoch_us(try_strptime(substr(source_file, 7, 11), '%Y%m%d-%H')) END AS hour_us
           FROM chapter_views),
     l AS (SELECT source_file, CAST(floor((hour_us - epoch_us(viewed_at)) / 1000000.0) AS BIGINT) AS lateness FROM f)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lateness > 7200) AS late_rows,
       max(lateness) AS max_lateness
FROM l GROUP BY source_file"""

DUPLICATE_VIEW_REPORT_SQL = """
WITH m AS (SELECT source_file,
                  min(source_file) OVER (PARTITION BY user_id, chapter_id, viewed_at) AS first_file
           FROM chapter_views),
     d AS (SELECT source_file, count(*) AS distinct_rows
           FROM (SELECT DISTINCT source_file, user_id, chapter_id, viewed_at FROM chapter_views)
           GROUP BY source_file)
SELECT m.source_file, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE m.first_file < m.source_file) AS resent_rows
FROM m JOIN d ON m.source_file = d.source_file GROUP BY m.source_file"""

VIEW_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views
           WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
     g AS (SELECT *, lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS prev FROM v),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(viewed_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY viewed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(viewed_at) AS session_start,
       max(viewed_at) AS session_end, count(*) AS views, count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, session_no"""

DAILY_ACTIVE_LEARNERS_SQL = """
SELECT CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS view_date, count(DISTINCT user_id) AS learners,
       count(*) AS views
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1"""

VIEW_STORE_UPSERT_SQL = """
SELECT user_id, chapter_id, min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at,
       count(DISTINCT viewed_at) AS views, max(source_file) AS last_file
FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY user_id, chapter_id"""
