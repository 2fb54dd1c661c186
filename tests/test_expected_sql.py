"""Every job with an exact answer against its DuckDB statement, on two table folders."""

import os

import pytest

from edustats.plans import registry
from edustats.plans.expected_sql import EXPECTED_SQL
from duckdb_check import compare

ORDERED = {"log_monthly_counts", "log_monthly_counts_sql", "keyword_ranking", "keyword_ranking_derived",
           "exam_years_desc", "exam_first_rows", "top_courses_by_score", "log_messages_sorted"}
BATCH = sorted(n for n in EXPECTED_SQL if hasattr(registry, n))


@pytest.mark.parametrize("name", BATCH)
def test_matches_expected_sql(spark, sf_dir, name):
    df = getattr(registry, name)(spark, sf_dir)
    assert compare(df, sf_dir, EXPECTED_SQL[name], ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", BATCH)
def test_matches_expected_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table folder next to the scale folders")
    df = getattr(registry, name)(spark, odd)
    assert compare(df, odd, EXPECTED_SQL[name], ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", ["daily_active_learners", "course_month_grid", "late_view_report",
                                  "course_scores_by_month", "view_files_ingest"])
def test_calendar_jobs_ignore_the_session_time_zone(spark, sf_dir, name):
    # Days, months and hours are UTC whatever zone the session uses.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(registry, name)(spark, sf_dir)
        assert compare(df, sf_dir, EXPECTED_SQL[name]) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
