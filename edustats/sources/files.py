"""Readers for delivered files: headered CSV, headerless CSV, text, inline rows.

Every reader fixes its schema up front; nothing is inferred, so a file
scan is one pass and column pruning reaches the reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Fixed positional schema of an hourly view file: user, chapter, time. Any
# later field on a line is ignored.
VIEW_FILE_SCHEMA = "user_id STRING, chapter_id STRING, viewed_at STRING"
# Exam result export: a headered CSV whose every field is text.
EXAM_CSV_SCHEMA = ("student_id STRING, exam_center_id STRING, subject STRING, year STRING, "
                   "quarter STRING, score STRING, grade STRING")
# Structured log export: a headered CSV of two text fields.
LOG_CSV_SCHEMA = "level STRING, datetime STRING"


def scan_csv_header(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a headered CSV. Without a schema every column is a string."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    # Keep values exactly as written, spaces included.
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, as a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_text_files_with_name(spark: SparkSession, path: str) -> DataFrame:
    """Read text files one row per line and keep each row's file name and line number.

    Line numbers come from the whole-file reader so a file's order is
    kept; each file is one task, which suits many small files such as
    subtitles.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.col("value"), "\n", -1)
    # A trailing newline ends the last line; it does not start a new one.
    lines = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    named = whole.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                         lines.alias("lines"))
    return (named.select("file_name", F.posexplode("lines").alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def scan_csv_typed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headerless CSV with a positional schema; extra fields are ignored."""
    return (spark.read.schema(ddl).option("header", False).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def scan_csv_glob(spark: SparkSession, pattern: str, ddl: str = VIEW_FILE_SCHEMA,
                  with_file_name: bool = True) -> DataFrame:
    """Read every file matching a glob as one table, keeping each row's file name."""
    df = scan_csv_typed(spark, pattern, ddl)
    if with_file_name:
        df = df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return df


def source_inline(spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType) -> DataFrame:
    """Make a table from literal rows (small lookup lists, test inputs)."""
    return spark.createDataFrame(list(rows), schema)
