"""Rare inputs of the log, exam, sample, stream and view store jobs, all made up for the tests."""

import datetime as dt

import pytest

from edustats.plans import exams, logs, views
from edustats.sources.tables import Tables
from edustats.streaming import jobs

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"
NOON = dt.datetime(2024, 3, 1, 12)


def test_log_time_cuts_long_fractions(spark):
    entries = spark.createDataFrame([("WARN", "2016-04-30 23:59:59.9999999")], "level string, datetime string")
    assert [tuple(r) for r in logs.log_monthly_counts(entries).collect()] == [("WARN", "Apr", 1)]
    assert [tuple(r) for r in logs.log_monthly_counts_sql(spark, entries, "long_fractions").collect()] == [("WARN", "Apr", 1)]


def test_close_means_have_their_own_rank(spark):
    # 150001 / 3000 and 200001 / 4000 differ by less than a hundred-thousandth.
    rows = [(1, c, "Art", "2010", "1", s, "B") for c, n, last in ((1, 3000, "51"), (2, 4000, "51")) for s in ["50"] * (n - 1) + [last]]
    rows += [(1, 3, "Art", "2010", "1", "50.00033322", "B"), (1, 4, "Art", "2010", "1", "50.000333", "B")]
    results = spark.createDataFrame(rows, "student_id long, exam_center_id long, subject string, year string, quarter string, "
                                    "score string, grade string")
    rank = {r.exam_center_id: r["rank"] for r in exams.exam_center_ranking(results).collect()}
    assert rank[1] < rank[2]


def test_center_trend(spark):
    rows = [(1, 7, "Art", y, "1", s, "B") for y, s in (("2010", "50"), ("2010", "60"), (" 2011", "58"), ("2013", "70"), ("20O7", "1"))]
    got = exams.exam_center_trend(spark.createDataFrame(
        rows, "student_id long, exam_center_id long, subject string, year string, quarter string, score string, grade string"))
    assert sorted((r.year, r.exams, r.mean_score, r.change) for r in got.collect()) == [
        (2010, 2, 55.0, None), (2011, 1, 58.0, 3.0), (2013, 1, 70.0, None)]


def test_levels_from_text_files(spark, scratch):
    spark.createDataFrame([("WARN: a",), ("",), ("INFO: b\rWARN: c",)], "line string").write.text(f"{scratch}/logs")
    got = {r.level: r.total for r in logs.log_level_counts_from_files(spark, f"{scratch}/logs").collect()}
    assert got == {"WARN": 2, "INFO": 1, None: 1}


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    kept = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = views.view_sample(Tables(spark, sf_dir).chapter_views).collect()
        kept.append(sorted(map(str, rows)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[1] and len(kept[0]) > 0


def test_streams_start_with_an_invalid_delivery(spark, scratch):
    """A first batch without a valid row is followed by a good one."""
    batches = [[(None, 10, None, "views-20240301-11-c000.csv")], [(1, 10, NOON, "views-20240301-12-c000.csv")]]
    chapters = spark.createDataFrame([(10, 5)], "chapter_id BIGINT, course_id BIGINT")
    titles = spark.createDataFrame([(5, "Five")], "course_id BIGINT, title STRING")
    starts = {
        "scores": lambda s, c, r: jobs.stream_course_scores(spark, s, chapters, c, r),
        "ingest": lambda s, c, r: jobs.stream_view_ingest(spark, s, c, r, f"{r}-quarantine"),
        "hourly": lambda s, c, r: jobs.stream_hourly_course_views(spark, s, chapters, c, r),
        "daily": lambda s, c, r: jobs.stream_daily_active_learners(spark, s, c, r),
    }
    for rows in batches:
        spark.createDataFrame(rows, VIEWS).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        for name, start in starts.items():
            source = jobs.read_view_stream(spark, f"{scratch}/source", fmt="parquet", max_files_per_trigger=1)
            jobs.run_until_done(start(source, f"{scratch}/{name}-checkpoint", f"{scratch}/{name}"))
    assert [tuple(r) for r in jobs.read_course_scores(spark, f"{scratch}/scores", chapters, titles).collect()] == [(5, 10.0, "Five")]
    assert [(r.learners, r.views) for r in jobs.read_result(spark, f"{scratch}/daily").collect()] == [(1, 1)]
    assert spark.read.parquet(f"{scratch}/ingest").count() == 1
    assert [(r.course_id, r.views) for r in jobs.read_hourly_course_views(spark, f"{scratch}/hourly").collect()] == [(5, 1)]


def test_view_store_after_a_failed_batch(spark, scratch, monkeypatch):
    def run():
        source = jobs.read_view_stream(spark, f"{scratch}/source", fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_view_store(spark, source, f"{scratch}/checkpoint", f"{scratch}/store"))

    def stops(*_):
        raise OSError("stopped")

    for user, broken in ((None, False), (1, True), (2, False)):
        spark.createDataFrame([(user, 10, NOON, "a.csv")], VIEWS).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        if broken:
            with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
                patched.setattr(jobs, "publish_batch", stops)
                run()
        else:
            run()
    assert {r.user_id: r.views for r in jobs.read_view_store(spark, f"{scratch}/store").collect()} == {1: 1, 2: 1}


def test_ingest_refuses_to_drop_earlier_files(spark, scratch):
    for day in (1, 2):
        with open(f"{scratch}/views-2024010{day}-00-c000.csv", "w") as file:
            file.write(f"-{day},10,2024-01-01 00:10:00\n")
    run = lambda files, **mode: views.run_view_files_ingest(spark, f"{scratch}/{files}", f"{scratch}/clean", f"{scratch}/bad", **mode)
    run("views-20240101*.csv")
    with pytest.raises(ValueError, match="whole set"):
        run("views-20240102*.csv", mode="overwrite")
    run("views-*.csv", mode="overwrite")
    assert {r.user_id for r in spark.read.parquet(f"{scratch}/clean").collect()} == {-1, -2}


def test_log_ingest_keeps_earlier_deliveries(spark, scratch):
    """The second log brings a late entry of the first one's month; repeating a run adds nothing."""
    for day, rows in ((1, "INFO,2016-04-01 10:00:00\nINFO,junk\n"), (2, "WARN,2016-04-01 23:00:00\nWARN,2016-04-02 10:00:00\n")):
        with open(f"{scratch}/day{day}.csv", "w") as file:
            file.write("level,datetime\n" + rows)
    for day in (1, 2, 2):
        logs.run_log_entries_ingest(spark, f"{scratch}/day{day}.csv", f"{scratch}/table", f"{scratch}/bad", mode="overwrite")
    assert sorted(r.level for r in spark.read.parquet(f"{scratch}/table").collect()) == ["INFO", "WARN", "WARN"]
    assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_hourly_totals_grow_over_batches(spark, scratch):
    chapters = spark.createDataFrame([(10, 5)], "chapter_id BIGINT, course_id BIGINT")
    for user in (1, 2, 3):
        spark.createDataFrame([(user, 10, NOON, "a")], VIEWS).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        source = jobs.read_view_stream(spark, f"{scratch}/source", fmt="parquet")
        jobs.run_until_done(jobs.stream_hourly_course_views(spark, source, chapters, f"{scratch}/checkpoint", f"{scratch}/hourly"))
    assert [r.views for r in jobs.read_hourly_course_views(spark, f"{scratch}/hourly").collect()] == [3]
