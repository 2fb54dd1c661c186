"""Streaming jobs: stop and restart with the same checkpoint, late and re-sent rows."""

import datetime as dt

from pyspark.sql import functions as F

from edustats.plans import engagement, logs, views as batch_views
from edustats.streaming import jobs

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"


def _write_lines(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_log_level_counts_restart(spark, scratch):
    import os
    src = f"{scratch}/in"
    os.makedirs(src)
    first = ["WARN : a", "INFO : b", "WARN : c"]
    second = ["ERROR: d", "::", "WARN : e"]
    _write_lines(f"{src}/1.txt", first)
    jobs.run_until_done(jobs.stream_log_level_counts(spark, src, f"{scratch}/cp", f"{scratch}/out"))
    # A restart with no new files changes nothing.
    jobs.run_until_done(jobs.stream_log_level_counts(spark, src, f"{scratch}/cp", f"{scratch}/out"))
    _write_lines(f"{src}/2.txt", second)
    jobs.run_until_done(jobs.stream_log_level_counts(spark, src, f"{scratch}/cp", f"{scratch}/out"))
    got = sorted((tuple(r) for r in jobs.read_result(spark, f"{scratch}/out").collect()), key=repr)
    want = sorted((tuple(r) for r in logs.log_level_counts(
        spark.createDataFrame([(x,) for x in first + second], "line STRING")).collect()), key=repr)
    assert got == want


def _stage(spark, rows, path):
    spark.createDataFrame(rows, VIEWS).coalesce(1).write.mode("append").parquet(path)


def test_view_streams_survive_restart_and_resends(spark, scratch):
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    batch1 = [(1, 10, t, "views-20240301-10-c000.csv"), (1, 10, t, "views-20240301-10-c000.csv"),
              (2, 11, t, "views-20240301-10-c000.csv"), (None, 11, t, "views-20240301-10-c000.csv")]
    # Re-sent rows and a row three days late arrive in a later file.
    batch2 = [(1, 10, t, "views-20240304-12-c001.csv"), (3, 11, t - dt.timedelta(days=3), "views-20240304-12-c001.csv"),
              (2, 12, None, "views-20240304-12-c001.csv"), (2, 10, t, "views-20240304-12-c001.csv")]
    chapters = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (12, 2)], "chapter_id BIGINT, course_id BIGINT")
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "course_id BIGINT, title STRING")
    src = f"{scratch}/views"

    def run_all():
        stream = jobs.read_view_stream(spark, src, fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_course_scores(spark, stream, chapters, f"{scratch}/cp1", f"{scratch}/scores"))
        stream = jobs.read_view_stream(spark, src, fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_view_ingest(spark, stream, f"{scratch}/cp2", f"{scratch}/table", f"{scratch}/q"))
        stream = jobs.read_view_stream(spark, src, fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_daily_active_learners(spark, stream, f"{scratch}/cp3", f"{scratch}/daily"))
        stream = jobs.read_view_stream(spark, src, fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_hourly_course_views(spark, stream, chapters, f"{scratch}/cp4", f"{scratch}/hourly"))

    _stage(spark, batch1, src)
    run_all()
    _stage(spark, batch2, src)
    run_all()
    run_all()
    every = spark.createDataFrame(batch1 + batch2, VIEWS)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(jobs.read_course_scores(spark, f"{scratch}/scores", chapters, titles)) == rows(engagement.course_scores(every, chapters, titles))
    table = jobs.read_streamed_views(spark, f"{scratch}/table")
    want = batch_views.view_files_ingest(every).select("user_id", "chapter_id", "viewed_at", "view_date")
    assert rows(table) == rows(want)
    assert spark.read.parquet(f"{scratch}/q").count() == 2
    daily = jobs.read_result(spark, f"{scratch}/daily").select("view_date", "learners", "views")
    assert rows(daily) == rows(batch_views.daily_active_learners(every))
    hourly = {(r.course_id, r.hour_start): r.views for r in jobs.read_hourly_course_views(spark, f"{scratch}/hourly").collect()}
    # Rows with a known chapter and time: six at t in course 1 (repeats and
    # the row without a user included), one three days late; the row
    # without a time is ignored.
    assert hourly == {(1, t): 6, (1, t - dt.timedelta(days=3)): 1}


def test_log_monthly_counts_stream_of_csv(spark, scratch):
    import os
    src = f"{scratch}/csv"
    os.makedirs(src)
    with open(f"{src}/a.csv", "w") as fh:
        fh.write('level,datetime\nWARN,2016-12-31 04:19:32\n"WARN ",2015-4-21 14:32:21\n,junk\n')
    jobs.run_until_done(jobs.stream_log_monthly_counts(spark, src, f"{scratch}/cp", f"{scratch}/out"))
    got = [tuple(r) for r in jobs.read_result(spark, f"{scratch}/out").collect()]
    assert got == [(None, None, 1), ("WARN ", "Apr", 1), ("WARN", "Dec", 1)]


def test_log_monthly_counts_are_sorted_once(spark, scratch, monkeypatch):
    import os
    src, plans = f"{scratch}/csv", []
    os.makedirs(src)
    _write_lines(f"{src}/a.csv", ["level,datetime", "WARN,2016-12-31 04:19:32", "INFO,2015-04-21 14:32:21"])
    publish = jobs.publish_batch

    def noted(batch, *where):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        publish(batch, *where)

    monkeypatch.setattr(jobs, "publish_batch", noted)
    jobs.run_until_done(jobs.stream_log_monthly_counts(spark, src, f"{scratch}/cp", f"{scratch}/out"))
    # Range partitions sorted one after the other in the writing task would add up their memory.
    assert plans and not any("rangepartitioning" in plan or "Coalesce" in plan for plan in plans)


def test_view_ingest_stream_of_delivery_csv(spark, scratch):
    import os

    src = f"{scratch}/deliveries"
    os.makedirs(src)
    with open(f"{src}/views-20240301-10-c000.csv", "w") as fh:
        fh.write("1,10,2024-03-01 09:55:00,extra\n1,10,2024-03-01 09:55:00\nx,10,2024-03-01 09:56:00\n")
    stream = jobs.read_view_stream(spark, src, fmt="csv")
    jobs.run_until_done(jobs.stream_view_ingest(spark, stream, f"{scratch}/cp", f"{scratch}/table", f"{scratch}/q"))
    with open(f"{src}/views-20240301-11-c001.csv", "w") as fh:
        fh.write("1,10,2024-03-01 09:55:00\n2,11,2024-03-01 10:30:00\n")
    stream = jobs.read_view_stream(spark, src, fmt="csv")
    jobs.run_until_done(jobs.stream_view_ingest(spark, stream, f"{scratch}/cp", f"{scratch}/table", f"{scratch}/q"))
    rows = sorted((r.user_id, r.chapter_id, str(r.view_date)) for r in spark.read.parquet(f"{scratch}/table").collect())
    assert rows == [(1, 10, "2024-03-01"), (2, 11, "2024-03-01")]
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_incremental_view_file_ingest(spark, scratch):
    import os

    src = f"{scratch}/deliveries"
    os.makedirs(src)
    files = {
        "views-20240301-10-c000.csv": "1,10,2024-03-01 09:55:00,extra\n1,10,2024-03-01 09:55:00\nx,10,2024-03-01 09:56:00\n",
        "views-20240301-11-c001.csv": "2,11,2024-03-01 10:30:00\n3,12,\n",
        "views-20240302-09-c000.csv": "1,10,2024-03-01 09:55:00\n2,11,2024-03-02 08:00:00\n",
    }
    names = sorted(files)

    def deliver(name):
        with open(f"{src}/{name}", "w") as fh:
            fh.write(files[name])

    def run():
        jobs.run_until_done(jobs.ingest_view_files(spark, src, f"{scratch}/cp", f"{scratch}/table", f"{scratch}/q"))

    deliver(names[0])
    deliver(names[1])
    run()
    run()                 # a restart with nothing new changes nothing
    deliver(names[2])     # re-sends a row of the first day
    run()
    got = sorted((r.user_id, r.chapter_id, str(r.viewed_at), str(r.view_date), r.first_file, r.copies)
                 for r in jobs.read_ingested_views(spark, f"{scratch}/table").collect())
    assert got == [(1, 10, "2024-03-01 09:55:00", "2024-03-01", names[0], 3),
                   (2, 11, "2024-03-01 10:30:00", "2024-03-01", names[1], 1),
                   (2, 11, "2024-03-02 08:00:00", "2024-03-02", names[2], 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["malformed user_id", "missing viewed_at"]


def test_a_batch_writes_few_files_for_each_day(spark, scratch):
    t = dt.datetime(2024, 3, 1, 10)
    _stage(spark, [(i, i % 7, t + dt.timedelta(days=i % 2), "views-20240302-10-c000.csv") for i in range(400)], f"{scratch}/views")
    stream = jobs.read_view_stream(spark, f"{scratch}/views", fmt="parquet")
    jobs.run_until_done(jobs.stream_view_ingest(spark, stream, f"{scratch}/cp", f"{scratch}/table", f"{scratch}/q"))
    table = spark.read.parquet(f"{scratch}/table")
    files = table.groupBy("view_date").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("views"))
    assert [r.views for r in files.collect()] == [200, 200]
    # The session shuffles into eight partitions.
    assert max(r.files for r in files.collect()) <= 4


def test_hourly_totals_are_kept_on_disk(spark, scratch):
    t = dt.datetime(2024, 3, 1, 10)
    _stage(spark, [(1, 10, t, "views-20240301-10-c000.csv")], f"{scratch}/views")
    chapters = spark.createDataFrame([(10, 1)], "chapter_id BIGINT, course_id BIGINT")
    stream = jobs.read_view_stream(spark, f"{scratch}/views", fmt="parquet")
    query = jobs.stream_hourly_course_views(spark, stream, chapters, f"{scratch}/cp", f"{scratch}/hourly")
    jobs.run_until_done(query)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all(any(name.startswith("rocksdb") for name in state["customMetrics"]) for state in states)


def test_view_ingest_reads_its_files_once_and_keeps_every_incomplete_row(spark, scratch, capsys):
    t = dt.datetime(2024, 3, 1, 10)
    rows = [(1, 10, t, "a.csv"), (1, 10, t, "a.csv"), (None, 10, t, "a.csv"), (None, 10, t, "a.csv"), (None, None, None, None)]
    for _ in range(2):
        _stage(spark, rows, f"{scratch}/views")
        stream = jobs.read_view_stream(spark, f"{scratch}/views", fmt="parquet")
        query = jobs.stream_view_ingest(spark, stream, f"{scratch}/cp", f"{scratch}/table", f"{scratch}/q")
        jobs.run_until_done(query)
        query.explain()
        assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert [tuple(r) for r in jobs.read_streamed_views(spark, f"{scratch}/table").collect()] == [(1, 10, t, t.date())]
    kept = spark.read.parquet(f"{scratch}/q").select("user_id", "chapter_id", "viewed_at", "source_file", "reason").collect()
    assert sorted((tuple(r) for r in kept), key=repr) == sorted(
        2 * [(*row, "missing value") for row in rows if None in row], key=repr)
