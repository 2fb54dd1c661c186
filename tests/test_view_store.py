"""The streamed view store equals a batch summary, whatever is sent again or late."""

import datetime as dt

from edustats.plans import views
from edustats.streaming import jobs

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"


def test_file_by_file_equals_batch(spark, scratch):
    t = dt.datetime(2024, 5, 1, 8)
    files = [
        [(1, 10, t, "views-20240501-08-c000.csv"), (1, 10, t, "views-20240501-08-c000.csv")],
        [(1, 10, t + dt.timedelta(hours=1), "views-20240501-09-c000.csv"), (2, 11, t, "views-20240501-09-c000.csv"),
         (None, 11, t, "views-20240501-09-c000.csv")],
        [(1, 10, t, "views-20240502-00-c001.csv"), (3, 12, None, "views-20240502-00-c001.csv")],  # sent again
        [(1, 10, t - dt.timedelta(days=1), "views-20240503-00-c000.csv")],  # late
    ]

    def rows_of(d):
        return sorted((tuple(r) for r in d.select("user_id", "chapter_id", "first_viewed_at", "last_viewed_at", "views", "last_file").collect()))

    for i, rows in enumerate(files):
        spark.createDataFrame(rows, VIEWS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = jobs.read_view_stream(spark, f"{scratch}/in", fmt="parquet", max_files_per_trigger=1)
        jobs.run_until_done(jobs.stream_view_store(spark, stream, f"{scratch}/cp", f"{scratch}/store"))
        delivered = spark.createDataFrame([row for file in files[:i + 1] for row in file], VIEWS)
        assert rows_of(jobs.read_view_store(spark, f"{scratch}/store")) == rows_of(views.view_store_summary(delivered))


def test_only_the_views_seen_are_kept_as_state(spark, scratch):
    t = dt.datetime(2024, 5, 1, 8)
    spark.createDataFrame([(1, 10, t, "views-20240501-08-c000.csv")], VIEWS).write.parquet(f"{scratch}/in")
    query = jobs.stream_view_store(spark, jobs.read_view_stream(spark, f"{scratch}/in", fmt="parquet"), f"{scratch}/cp", f"{scratch}/store")
    jobs.run_until_done(query)
    assert {state["operatorName"] for progress in query.recentProgress for state in progress["stateOperators"]} == {"dedupe"}
