"""Ingest jobs read delivered files, quarantine bad rows and can be re-run."""

import os

from edustats.plans import exams, logs, views


def test_view_files_ingest_from_csv(spark, scratch):
    src = f"{scratch}/deliveries"
    os.makedirs(src)
    with open(f"{src}/views-20240101-00-c000.csv", "w") as fh:
        fh.write("1,10,2024-01-01 00:10:00,extra\n1,10,2024-01-01 00:10:00\nx,10,2024-01-01 00:11:00\n2,,2024-01-01 00:12:00\n")
    with open(f"{src}/views-20240101-01-c000.csv", "w") as fh:
        fh.write("1,10,2024-01-01 00:10:00\n3,11,2024-01-01 00:30:00\n3,11,not a time\n")
    views.run_view_files_ingest(spark, f"{src}/*.csv", f"{scratch}/clean", f"{scratch}/quarantine")
    # A second run over the same files, replacing the first run's output, gives the same table.
    views.run_view_files_ingest(spark, f"{src}/*.csv", f"{scratch}/clean", f"{scratch}/quarantine",
                                mode="overwrite")
    clean = sorted((r.user_id, r.chapter_id, r.first_file, r.copies)
                   for r in spark.read.parquet(f"{scratch}/clean").collect())
    assert clean == [(1, 10, "views-20240101-00-c000.csv", 3), (3, 11, "views-20240101-01-c000.csv", 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["malformed user_id", "malformed viewed_at", "missing chapter_id"]


def test_log_entries_ingest_from_csv(spark, scratch):
    path = f"{scratch}/log.csv"
    with open(path, "w") as fh:
        fh.write('level,datetime\nWARN,2016-4-3 7:05:09\n"error ",2017-01-01 00:00:00\nNOTICE,2016-01-01 00:00:00\n'
                 'INFO,N/A\nINFO,2016-02-30 10:00:00\n')
    logs.run_log_entries_ingest(spark, path, f"{scratch}/table", f"{scratch}/quarantine")
    table = sorted((r.level, r.year, r.month) for r in spark.read.parquet(f"{scratch}/table").collect())
    assert table == [("ERROR", 2017, 1), ("WARN", 2016, 4)]
    assert {"year=2016", "year=2017"} <= set(os.listdir(f"{scratch}/table"))
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["unknown level", "unreadable datetime", "unreadable datetime"]


def test_exam_results_typed_from_csv(spark, scratch):
    path = f"{scratch}/exams.csv"
    with open(path, "w") as fh:
        fh.write("student_id,exam_center_id,subject,year,quarter,score,grade\n"
                 "1,7,Math,2010,1,59.7,B\n1,7,Math,2010,1,59.7,B\n2,7,Math,20O7,1,60,B\n3,7,Math,2011,1,absent,F\n"
                 "x7,7,Math,2011,1,50,F\n4,7.5,Math,2011,1,50,F\n,7,Math,2012,2,50,F\n")
    exams.run_exam_results_typed(spark, path, f"{scratch}/typed", f"{scratch}/quarantine")
    typed = [tuple(r) for r in spark.read.parquet(f"{scratch}/typed").collect()]
    assert sorted(typed, key=str) == [(1, 7, "Math", 2010, 1, 59.7, "B"), (None, 7, "Math", 2012, 2, 50.0, "F")]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["unreadable exam_center_id", "unreadable score", "unreadable student_id", "unreadable year"]


def test_writers_refuse_an_existing_folder(spark, scratch):
    import pytest

    from edustats.sources.sinks import write_table

    df = spark.createDataFrame([(1,)], "x INT")
    write_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        write_table(df, f"{scratch}/t")
    write_table(df, f"{scratch}/t", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_subtitle_files_read_with_names_and_line_numbers(spark, scratch):
    from edustats.plans import keywords

    folder = f"{scratch}/srt"
    os.makedirs(folder)
    # Made-up subtitle files for the test: one with CRLF endings and a byte-order mark.
    with open(f"{folder}/c0012-ch003-u1.srt", "w", newline="") as fh:
        fh.write("﻿1\r\n00:00:00,000 --> 00:00:01,000\r\nHello there\r\n\r\n")
    with open(f"{folder}/c0007-ch001-u0.srt", "w") as fh:
        fh.write("1\n00:00:00,000 --> 00:00:02,000\nDon't re-run it\n")
    lines = keywords.read_subtitle_files(spark, f"{folder}/*.srt")
    got = sorted((r.file_name, r.course_id, r.line_no, r.line) for r in lines.collect())
    assert got[:3] == [("c0007-ch001-u0.srt", 7, 1, "1"), ("c0007-ch001-u0.srt", 7, 2, "00:00:00,000 --> 00:00:02,000"),
                       ("c0007-ch001-u0.srt", 7, 3, "Don't re-run it")]
    assert [g[2] for g in got if g[1] == 12] == [1, 2, 3, 4]
    summary = {r.file_name: r for r in keywords.subtitle_file_summary(lines).collect()}
    assert summary["c0012-ch003-u1.srt"].crlf and summary["c0012-ch003-u1.srt"].bom
    assert summary["c0007-ch001-u0.srt"].words == 3 and not summary["c0007-ch001-u0.srt"].crlf


def test_course_scores_from_delivered_files(spark, scratch):
    from edustats.plans import engagement

    src = f"{scratch}/deliveries"
    os.makedirs(src)
    with open(f"{src}/views-20240101-00-c000.csv", "w") as fh:
        fh.write("14,96,2024-01-01 00:01:00,x\n14,97,2024-01-01 00:02:00\n13,96,bad time\n14,x7,2024-01-01 00:03:00\n"
                 ",99,2024-01-01 00:04:00\n14,99,2024-01-01 00:05:00\n")
    chapters = spark.createDataFrame([(96, 1), (97, 1), (98, 1), (99, 2)], "chapter_id BIGINT, course_id BIGINT")
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "course_id BIGINT, title STRING")
    set_aside = engagement.run_course_scores(spark, f"{src}/*.csv", chapters, titles, f"{scratch}/scores",
                                             f"{scratch}/quarantine")
    assert set_aside == 2
    scores = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/scores").collect())
    # user 14 saw 2 of 3 chapters of course 1 (4 points) and all of course 2 (10);
    # user 13 saw 1 of 3 (2 points), its bad time does not matter.
    assert scores == [(1, 6.0, "One"), (2, 10.0, "Two")]


def test_unknown_chapter_rows_written(spark, scratch):
    import datetime as dt

    from edustats.plans import views

    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, 5, t, "f"), (2, 5, t, "f"), (1, 6, t, "f"), (1, None, t, "f")],
                                 "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING")
    chapters = spark.createDataFrame([(6, 1)], "chapter_id BIGINT, course_id BIGINT")
    views.run_unknown_chapter_views(rows, chapters, f"{scratch}/report", f"{scratch}/rows")
    assert [(r.chapter_id, r.views, r.viewers) for r in spark.read.parquet(f"{scratch}/report").collect()] == [(5, 2, 2)]
    assert spark.read.parquet(f"{scratch}/rows").count() == 2
