"""Streaming jobs: log counts, course scores, view ingest, hourly views, daily learners.

Counters publish their whole current result once per micro-batch under
``<result>/batch=<id>``; ``read_result`` returns the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edustats.functions.text import log_level
from edustats.functions.times import log_time_parts, month_short_name, time_from_parts, utc_date, utc_hour_start
from edustats.operators.joins import broadcast_if_bounded
from edustats.plans.engagement import chapter_copies, scores_of_seen
from edustats.plans.views import IDENTITY, IDENTITY_SCHEMA, view_files_ingest, view_rows_typed
from edustats.sources.files import LOG_CSV_SCHEMA, VIEW_FILE_SCHEMA
from edustats.sources.sinks import publish_batch, read_published

# Schema of the stored view table when views arrive as Parquet files.
VIEW_TABLE_SCHEMA = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"


def read_view_stream(spark: SparkSession, path: str, fmt: str = "csv",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of typed view rows (user_id, chapter_id, viewed_at, source_file).

    CSV delivery files are headerless with a fixed positional schema; bad
    ids or times become NULL. Parquet files carry the stored table schema.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = (reader.schema(VIEW_FILE_SCHEMA).option("header", False).csv(path)
               .withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1)))
        typed = view_rows_typed(raw)
        return typed.select(*IDENTITY, "source_file")
    return reader.schema(VIEW_TABLE_SCHEMA).format(fmt).load(path)


def _publish(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, result, batch_id)
    return write


# Spark keeps state that grows with learners or views on the executors' disks, with changes saved to the checkpoint.
# A micro-batch saves its changes alone, and writing a key does not look it up first only to count the keys.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(df: DataFrame, checkpoint: str, sink, mode: str = "complete", available_now: bool = True,
           name: str | None = None, large_state: bool = False) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not large_state:
        return writer.start()
    # A query takes the session's settings as it starts; other queries keep theirs.
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def stream_log_level_counts(spark: SparkSession, source: str, checkpoint: str, result: str,
                            available_now: bool = True) -> StreamingQuery:
    """Lines per level as text log files arrive; the result table holds the current counts."""
    lines = spark.readStream.format("text").load(source).withColumnRenamed("value", "line")
    counts = lines.groupBy(log_level("line").alias("level")).agg(F.count(F.lit(1)).alias("total"))
    return _start(counts, checkpoint, _publish(result), available_now=available_now)


def stream_log_monthly_counts(spark: SparkSession, source: str, checkpoint: str, result: str,
                              available_now: bool = True) -> StreamingQuery:
    """Entries per (level, month name) as headered CSV log files arrive, ordered like the batch report."""
    entries = spark.readStream.schema(LOG_CSV_SCHEMA).option("header", True).csv(source)
    ts = F.col("ts")
    counts = (entries.select("level", "datetime", log_time_parts("datetime").alias("_parts"))
              .select("level", time_from_parts("datetime", "_parts").alias("ts"))
              .select("level", F.month(ts).alias("month_num"), month_short_name(ts).alias("month"))
              .groupBy("level", "month_num", "month").agg(F.count(F.lit(1)).alias("total")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The few counts are brought together first and then sorted once: one task that
        # sorts many range partitions in turn keeps the memory of all their sorts.
        ordered = batch.repartition(1).sortWithinPartitions(F.col("month_num").asc_nulls_first(), F.col("level").asc_nulls_first())
        publish_batch(ordered.select("level", "month", "total"), result, batch_id)

    return _start(counts, checkpoint, write, available_now=available_now)


def stream_course_scores(spark: SparkSession, views: DataFrame, chapters: DataFrame, checkpoint: str, result: str,
                         available_now: bool = True) -> StreamingQuery:
    """What course scores are made of, kept current as view files arrive.

    Spark's state store holds the (learner, chapter) pairs seen, so a repeat counts
    once however late it arrives, and how many catalog rows of each course a
    learner has seen. A micro-batch publishes only the counts it changed, to
    ``<result>/batch=<id>``; ``read_course_scores`` turns the current ones into scores.
    """
    seen = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .select("user_id", "chapter_id").dropDuplicates(["user_id", "chapter_id"])
            .join(broadcast_if_bounded(chapter_copies(chapters)), "chapter_id")
            .groupBy("user_id", "course_id").agg(F.sum("copies").alias("seen")))
    return _start(seen, checkpoint, _publish(result), mode="update", available_now=available_now, large_state=True)


def read_course_scores(spark: SparkSession, result: str, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """The current score of every course with its title, as the batch report gives it."""
    rows = spark.read.schema("user_id BIGINT, course_id BIGINT, seen BIGINT, batch INT").parquet(result)
    # A count only grows, so the largest one published is the newest.
    return scores_of_seen(rows.groupBy("user_id", "course_id").agg(F.max("seen").alias("seen")), chapters, titles)


#: What a view is known by in ``_dealt_by_view``.
VIEW = ["learner", "chapter", "time"]


def _dealt_by_view(views: DataFrame, file: Column) -> DataFrame:
    """The rows as (learner, chapter, time, file), all copies of a view in one partition.

    A stream can use them twice, with and without copies, and still read and shuffle
    its files once: columns with names of their own keep the plans of both uses alike.
    """
    return views.select(*(F.col(c).alias(name) for c, name in zip(IDENTITY, VIEW, strict=True)), file.alias("file")).repartition(*VIEW)


def stream_view_ingest(spark: SparkSession, views: DataFrame, checkpoint: str, table: str,
                       quarantine: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving views to the clean table, each once, however late it is sent again.

    Spark's state store holds the views seen so far, also those with a missing id or
    time, as all rows are read and shuffled once. A micro-batch writes its new
    whole ones, split by view_date, to ``<table>/batch=<id>``, and every row with a
    missing id or time to ``<quarantine>/batch=<id>``, so a replay rewrites its own
    folders and stored views are never read again.
    """
    missing = F.col("user_id").isNull() | F.col("chapter_id").isNull() | F.col("viewed_at").isNull()
    rows = _dealt_by_view(views, F.when(missing, F.col("source_file")))
    both = rows.dropDuplicates(VIEW).withColumn("new", F.lit(True)).union(rows.withColumn("new", F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.toDF(*IDENTITY, "source_file", "new")
        # The new ones of the whole views, and every row with a missing value.
        batch = batch.where(F.col("new") != missing).select(
            *IDENTITY, "source_file", F.when(missing, "missing value").alias("reason")).persist()
        publish_batch(batch.where("reason is not null"), quarantine, batch_id)
        fresh = batch.where("reason is null").select(*IDENTITY, utc_date("viewed_at").alias("view_date"))
        publish_batch(fresh, table, batch_id, "view_date")
        batch.unpersist()

    return _start(both, checkpoint, write, mode="append", available_now=available_now, large_state=True)


def read_streamed_views(spark: SparkSession, table: str) -> DataFrame:
    """The clean view table that ``stream_view_ingest`` keeps; a filter on view_date reads only the folders of those days."""
    return spark.read.schema(f"{IDENTITY_SCHEMA}, batch INT, view_date DATE").parquet(table).select(*IDENTITY, "view_date")


def ingest_view_files(spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str,
                      available_now: bool = True) -> StreamingQuery:
    """Incrementally load delivered headerless view CSV files into the clean view table.

    The file source takes each file once and the checkpoint lets a stopped
    run resume. Each micro-batch types its rows, publishes the bad ones
    with a reason to ``<quarantine>/batch=<id>`` and its distinct good ones, split
    by view_date, to ``<table>/batch=<id>``. Earlier batches are neither read nor
    changed, so a batch costs what it delivers, and a replay rewrites its own
    folder only. ``read_ingested_views`` merges the batches.
    """
    raw = (spark.readStream.schema(VIEW_FILE_SCHEMA).option("header", False).csv(source)
           .withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1)))
    typed = view_rows_typed(raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish_batch(batch.where(F.col("reason").isNotNull()).select(
            F.col("raw_user_id").alias("user_id"), F.col("raw_chapter_id").alias("chapter_id"),
            F.col("raw_viewed_at").alias("viewed_at"), "source_file", "reason"), quarantine, batch_id)
        publish_batch(view_files_ingest(batch.where(F.col("reason").isNull())), table, batch_id, "view_date")
        batch.unpersist()

    return _start(typed, checkpoint, write, mode="append", available_now=available_now)


def read_ingested_views(spark: SparkSession, table: str) -> DataFrame:
    """The clean view table that ``ingest_view_files`` keeps: one row per view, with copies and first file.

    A filter on view_date reads only the folders of those days.
    """
    rows = spark.read.schema(f"{IDENTITY_SCHEMA}, first_file STRING, copies BIGINT, batch INT, view_date DATE").parquet(table)
    return rows.groupBy(*IDENTITY, "view_date").agg(F.min("first_file").alias("first_file"), F.sum("copies").alias("copies"))


def stream_hourly_course_views(spark: SparkSession, views: DataFrame, chapters: DataFrame,
                               checkpoint: str, result: str, available_now: bool = True) -> StreamingQuery:
    """Views per (course, UTC hour) as files arrive; late rows update their own hour.

    The state store keeps the running total of every (course, hour); in
    update mode a micro-batch emits only the totals it changed, and they are
    published, split by the hour's date, to ``<result>/batch=<id>``. Totals are
    absolute, so a replayed batch writes the same values.
    ``read_hourly_course_views`` gives the current ones.
    """
    course_of = (chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
                 .select("chapter_id", "course_id").distinct())
    counts = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
              .join(broadcast_if_bounded(course_of), "chapter_id")
              .groupBy("course_id", utc_hour_start("viewed_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("views")))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.withColumn("hour_date", utc_date("hour_start")), result, batch_id, "hour_date")

    return _start(counts, checkpoint, write, mode="update", available_now=available_now, large_state=True)


def read_hourly_course_views(spark: SparkSession, result: str) -> DataFrame:
    """Current views per (course_id, hour_start), with the hour's date; a filter on hour_date reads only those days."""
    rows = spark.read.schema("course_id BIGINT, hour_start TIMESTAMP, views BIGINT, batch INT, hour_date DATE").parquet(result)
    # A total only grows, so the largest one published is the newest.
    return rows.groupBy("course_id", "hour_start", "hour_date").agg(F.max("views").alias("views"))


def stream_daily_active_learners(spark: SparkSession, views: DataFrame, checkpoint: str, result: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Exact distinct learners and view rows per UTC day as files arrive; late rows update their own day.

    Spark's state store holds the learners seen on each day and the counts per day.
    The published result has a row per day.
    """
    timed = views.where(F.col("viewed_at").isNotNull()).select(utc_date("viewed_at").alias("view_date"), "user_id")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    learners = timed.where(F.col("user_id").isNotNull()).dropDuplicates(["view_date", "user_id"])
    counted = learners.select("view_date", one.alias("learner"), none.alias("view")).union(
        timed.select("view_date", none.alias("learner"), one.alias("view")))
    counts = counted.groupBy("view_date").agg(F.sum("learner").alias("learners"), F.sum("view").alias("views"))
    return _start(counts, checkpoint, _publish(result), available_now=available_now, large_state=True)


def stream_view_store(spark: SparkSession, views: DataFrame, checkpoint: str, store: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep a store of each learner's views of each chapter current: first and last time, distinct times and last file.

    Spark's state store holds the views seen, so one that is sent again adds
    nothing to the count. A micro-batch publishes what it adds to each learner and
    chapter, and a replay rewrites its own folder; ``read_view_store`` merges the batches.
    """
    valid = views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull() & F.col("viewed_at").isNotNull())
    # Each distinct view adds one; every delivered row may move the times and the last file.
    once = valid.dropDuplicates(list(IDENTITY)).select(*IDENTITY, F.lit(None).cast("string").alias("source_file"), F.lit(1).alias("n"))
    rows = once.union(valid.select(*IDENTITY, "source_file", F.lit(0).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.groupBy("user_id", "chapter_id").agg(
            F.min("viewed_at").alias("first_viewed_at"), F.max("viewed_at").alias("last_viewed_at"), F.sum("n").alias("views"),
            F.max("source_file").alias("last_file")), store, batch_id)

    return _start(rows, checkpoint, write, mode="append", available_now=available_now, large_state=True)


def read_view_store(spark: SparkSession, store: str) -> DataFrame:
    """The current store, one row per (user_id, chapter_id)."""
    rows = spark.read.schema("user_id BIGINT, chapter_id BIGINT, first_viewed_at TIMESTAMP, last_viewed_at TIMESTAMP, "
                             "views BIGINT, last_file STRING, batch INT").parquet(store)
    return rows.groupBy("user_id", "chapter_id").agg(
        F.min("first_viewed_at").alias("first_viewed_at"), F.max("last_viewed_at").alias("last_viewed_at"),
        F.sum("views").alias("views"), F.max("last_file").alias("last_file"))


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete result a streaming counter has published."""
    return read_published(spark, result)
