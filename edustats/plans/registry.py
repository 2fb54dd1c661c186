"""Table-folder bindings of the jobs: each function takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler calls: they read the stored
tables from ``data_dir`` and hand them to the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edustats.plans import (
    bundles, catalog, engagement, estimates, exams, forecast, graphs, keywords, learners, logs, models, progress, subtitles, views,
)
from edustats.session import scratch_path
from edustats.sources.tables import PLATFORM_TABLES, Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# engagement
def course_scores(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_scores(t.chapter_views, t.chapters, t.course_titles)


def distinct_views(spark: SparkSession, d: str) -> DataFrame:
    return engagement.distinct_views(_t(spark, d).chapter_views)


def chapters_per_course(spark: SparkSession, d: str) -> DataFrame:
    return engagement.chapters_per_course(_t(spark, d).chapters)


def chapters_seen_per_learner_course(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.chapters_seen_per_learner_course(t.chapter_views, t.chapters)


def learner_course_points(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.learner_course_points(t.chapter_views, t.chapters)


def course_completion_distribution(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_completion_distribution(t.chapter_views, t.chapters)


def top_courses_by_score(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.top_courses_by_score(t.chapter_views, t.chapters, t.course_titles)


def course_scores_by_month(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_scores_by_month(t.chapter_views, t.chapters)


def chapter_view_counts(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.chapter_view_counts(t.chapter_views, t.chapters)


def course_dropoff(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_dropoff(t.chapter_views, t.chapters)


def learner_engagement_summary(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.learner_engagement_summary(t.learners, t.chapter_views, t.chapters)


def course_overview(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_overview(t.chapters, t.chapter_views, t.course_titles)


def course_month_grid(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_month_grid(t.course_titles, t.chapter_views, t.chapters)


def course_weekly_active_learners(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_weekly_active_learners(t.chapter_views, t.chapters)


def learner_course_streaks(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.learner_course_streaks(t.chapter_views, t.chapters)


def course_reentries(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return engagement.course_reentries(t.chapter_views, t.chapters)


# learners and catalog
def learner_visits_inner(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return learners.learner_visits_inner(t.learners, t.chapter_views)


def learner_visits_left(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return learners.learner_visits_left(t.learners, t.chapter_views)


def learner_visits_right(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return learners.learner_visits_right(t.chapter_views, t.learners)


def learner_visits_full(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return learners.learner_visits_full(t.chapter_views, t.learners)


def catalog_validation(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return catalog.catalog_validation(t.chapters, t.course_titles)


def table_row_counts(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return catalog.table_row_counts({name: getattr(t, name) for name in PLATFORM_TABLES})


# views
def view_files_ingest(spark: SparkSession, d: str) -> DataFrame:
    return views.view_files_ingest(_t(spark, d).chapter_views)


def unknown_chapter_views(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return views.unknown_chapter_views(t.chapter_views, t.chapters)


def late_view_report(spark: SparkSession, d: str) -> DataFrame:
    return views.late_view_report(_t(spark, d).chapter_views)


def duplicate_view_report(spark: SparkSession, d: str) -> DataFrame:
    return views.duplicate_view_report(_t(spark, d).chapter_views)


def view_sessions(spark: SparkSession, d: str) -> DataFrame:
    return views.view_sessions(_t(spark, d).chapter_views)


def daily_active_learners(spark: SparkSession, d: str) -> DataFrame:
    return views.daily_active_learners(_t(spark, d).chapter_views)


def view_sample(spark: SparkSession, d: str) -> DataFrame:
    return views.view_sample(_t(spark, d).chapter_views)


# logs
def log_monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_monthly_counts(_t(spark, d).log_entries)


def log_monthly_counts_sql(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_monthly_counts_sql(spark, _t(spark, d).log_entries)


def log_month_name_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_month_name_counts(_t(spark, d).log_entries)


def log_month_pivot(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_month_pivot(_t(spark, d).log_entries)


def log_datetime_non_null_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_datetime_non_null_counts(_t(spark, d).log_entries)


def log_level_year_month_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_level_year_month_counts(_t(spark, d).log_entries)


def log_error_share_by_month(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_error_share_by_month(_t(spark, d).log_entries)


def log_entries_ingest(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_entries_ingest(_t(spark, d).log_entries)


def log_level_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_level_counts(_t(spark, d).log_lines)


def log_level_report(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_level_report(_t(spark, d).log_lines)


def log_line_fields(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_line_fields(_t(spark, d).log_lines)


def log_messages_sorted(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_messages_sorted(_t(spark, d).log_lines)


def content_tokens(spark: SparkSession, d: str) -> DataFrame:
    return logs.content_tokens(_t(spark, d).log_lines)


def log_component_counts(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_component_counts(_t(spark, d).log_lines)


# exams
def exam_score_roots(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_score_roots(_t(spark, d).exam_results)


def exam_pass_rate_by_subject_year(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_pass_rate_by_subject_year(_t(spark, d).exam_results)


def exam_center_trend(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_center_trend(_t(spark, d).exam_results)


def exam_center_ranking(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_center_ranking(_t(spark, d).exam_results)


def exam_grade_distribution(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_grade_distribution(_t(spark, d).exam_results)


def exam_median_score_by_subject(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_median_score_by_subject(_t(spark, d).exam_results)


def exam_subject_year_rollup(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_subject_year_rollup(_t(spark, d).exam_results)


def exam_student_best_scores(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_student_best_scores(_t(spark, d).exam_results)


def exam_duplicate_results(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_duplicate_results(_t(spark, d).exam_results)


def exam_results_typed(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_results_typed(_t(spark, d).exam_results)


def exam_pass_flags(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_pass_flags(_t(spark, d).exam_results)


def exam_pass_flags_udf(spark: SparkSession, d: str) -> DataFrame:
    name = exams.register_pass_test(spark)
    return exams.exam_pass_flags_by_name(_t(spark, d).exam_results, name)


def exam_score_stats(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_score_stats(_t(spark, d).exam_results)


def exam_year_pivot(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_year_pivot(_t(spark, d).exam_results)


def modern_art_since_2007(spark: SparkSession, d: str) -> DataFrame:
    return exams.modern_art_since_2007(_t(spark, d).exam_results)


def modern_art_since_2007_by_row(spark: SparkSession, d: str) -> DataFrame:
    return exams.modern_art_since_2007_by_row(_t(spark, d).exam_results)


def art_or_g_subjects_since_2007(spark: SparkSession, d: str) -> DataFrame:
    return exams.art_or_g_subjects_since_2007(_t(spark, d).exam_results)


def exam_years_desc(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_years_desc(_t(spark, d).exam_results)


def exam_first_rows(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_first_rows(_t(spark, d).exam_results)


def exam_score_sum(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_score_sum(_t(spark, d).exam_results)


# keywords
def subtitle_words(spark: SparkSession, d: str) -> DataFrame:
    return keywords.subtitle_words(_t(spark, d).subtitle_lines)


def keyword_ranking(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return keywords.keyword_ranking(t.subtitle_lines, t.boring_words)


def stopword_derive(spark: SparkSession, d: str) -> DataFrame:
    return keywords.stopword_derive(_t(spark, d).subtitle_lines)


def keyword_ranking_derived(spark: SparkSession, d: str) -> DataFrame:
    return keywords.keyword_ranking_derived(_t(spark, d).subtitle_lines)


def boring_word_occurrences(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return keywords.boring_word_occurrences(t.subtitle_lines, t.boring_words)


def keyword_ranking_per_course(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return keywords.keyword_ranking_per_course(t.subtitle_lines, t.boring_words)


def course_distinctive_keywords(spark: SparkSession, d: str) -> DataFrame:
    return keywords.course_distinctive_keywords(_t(spark, d).subtitle_lines)


def subtitle_file_summary(spark: SparkSession, d: str) -> DataFrame:
    return keywords.subtitle_file_summary(_t(spark, d).subtitle_lines)


def log_entry_months(spark: SparkSession, d: str) -> DataFrame:
    return logs.log_entry_columns(_t(spark, d).log_entries, [("level", "level"), ("month", logs.MONTH_EXPRESSION)])


def exam_student_grade_points(spark: SparkSession, d: str) -> DataFrame:
    return exams.exam_student_grade_points(_t(spark, d).exam_results)


# subtitle cues and search
def subtitle_cues(spark: SparkSession, d: str) -> DataFrame:
    path = scratch_path(spark, "subtitle-cues")
    subtitles.write_subtitle_cues(_t(spark, d).subtitle_lines, f"{path}/cues", f"{path}/unreadable")
    return spark.read.parquet(f"{path}/cues")


def subtitle_search_index(spark: SparkSession, d: str) -> DataFrame:
    t, path = _t(spark, d), scratch_path(spark, "subtitle-index")
    subtitles.write_search_index(subtitles.subtitle_search_index(t.subtitle_lines, t.boring_words), path)
    return spark.read.parquet(path).drop("initial")


def subtitle_vocabulary_growth(spark: SparkSession, d: str) -> DataFrame:
    return subtitles.subtitle_vocabulary_growth(_t(spark, d).subtitle_lines)


# progress of learners over time
def course_time_to_complete(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return progress.course_time_to_complete(spark, t.chapter_views, t.chapters)


def learner_retention_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return progress.learner_retention_cohorts(_t(spark, d).chapter_views)


def course_bundles(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return bundles.course_bundles(spark, t.chapter_views, t.chapters)


def course_view_forecast(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return forecast.course_view_forecast(spark, t.chapter_views, t.chapters)


# estimates
def approx_daily_active_learners(spark: SparkSession, d: str) -> DataFrame:
    return estimates.approx_daily_active_learners(_t(spark, d).chapter_views)


def approx_chapter_viewers(spark: SparkSession, d: str) -> DataFrame:
    return estimates.approx_chapter_viewers(_t(spark, d).chapter_views)


def approx_exam_score_quartiles(spark: SparkSession, d: str) -> DataFrame:
    return estimates.approx_exam_score_quartiles(_t(spark, d).exam_results)


def approx_course_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    return estimates.approx_course_distinct_words(_t(spark, d).subtitle_lines)


def approx_top_keywords(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return estimates.approx_top_keywords(t.subtitle_lines, t.boring_words)


# graphs and models
def chapter_transition_rank(spark: SparkSession, d: str) -> DataFrame:
    return graphs.chapter_transition_rank(spark, _t(spark, d).chapter_views)


def course_co_view_components(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return graphs.course_co_view_components(spark, t.chapter_views, t.chapters)


def learner_segments(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return models.learner_segments(t.chapter_views, t.chapters, t.learners)


def course_topic_clusters(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return models.course_topic_clusters(t.subtitle_lines, t.boring_words)


def course_recommendations(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return models.course_recommendations(t.chapter_views, t.chapters, t.course_titles)


def course_completion_predictor(spark: SparkSession, d: str) -> DataFrame:
    t = _t(spark, d)
    return models.course_completion_predictor(t.chapter_views, t.chapters)


def log_level_classifier(spark: SparkSession, d: str) -> DataFrame:
    return models.log_level_classifier(_t(spark, d).log_lines)

