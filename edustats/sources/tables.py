"""The platform's stored tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The platform's own tables.
PLATFORM_TABLES = (
    "chapter_views", "chapters", "course_titles", "learners", "log_entries",
    "log_lines", "exam_results", "subtitle_lines", "boring_words",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the stored tables of one data folder: ``Tables(spark, d).chapters``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name)
