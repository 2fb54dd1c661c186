"""Physical plans: pushdown and pruning reach the scan, no Python in native jobs, no cartesian products."""

import pytest

from edustats.plans import registry

NATIVE = ["course_scores", "log_monthly_counts", "keyword_ranking", "exam_year_pivot", "daily_active_learners",
          "view_sessions", "duplicate_view_report", "chapter_view_counts", "learner_visits_full", "course_month_grid"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_native_jobs_stay_in_the_jvm(spark, sf_dir, name):
    plan = _plan(getattr(registry, name)(spark, sf_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_row_test_is_the_only_python_filter(spark, sf_dir):
    assert "ArrowEvalPython" in _plan(registry.modern_art_since_2007_by_row(spark, sf_dir))
    assert "Python" not in _plan(registry.modern_art_since_2007(spark, sf_dir))


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(registry.daily_active_learners(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint,viewed_at:timestamp>" in plan
    plan = _plan(registry.course_scores(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(chapter_id)]" in plan


def test_catalog_is_broadcast(spark, sf_dir):
    plan = _plan(registry.course_scores(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
