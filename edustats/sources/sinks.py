"""Result writers.

By default a writer refuses to touch a folder that already exists. A caller
that wants a re-run to replace its earlier output passes
``mode="overwrite"``; with ``partition_by`` only the partitions the job
produces are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A published batch has at most so many files for each partition value.
FILES_PER_VALUE = 4


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write a whole result.

    ``partition_by`` uses dynamic partition overwrite, so only the
    partitions present in ``df`` are replaced. ``single_file`` coalesces to
    one task and is meant for small reports only.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode(mode)
    if partition_by:
        # A few files for each partition value instead of one from every task; large values are split.
        writer = df.hint("rebalance", *partition_by).write.mode(mode)
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.format(fmt).save(path)


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_state(spark, path: str, schema: str, **values) -> DataFrame | None:
    """The stored rows of a state table, None before its first write.

    ``values`` names a partition column and the frame that holds its wanted
    values. They are few (the days or buckets of one batch) and become literals,
    so only their partitions are read. The schema is given, as a table written
    from an empty batch has no file to infer it from.
    """
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(schema).parquet(path)
    for column, frame in values.items():
        rows = rows.where(rows[column].isin([r[0] for r in frame.select(column).distinct().collect()]))
    return rows


def publish_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Publish one complete result under ``root/batch=<id>``, with a few files for each partition value.

    The folder name is made here, never taken from the data; a replay of
    the same batch after a failure writes the same folder again.
    """
    if partition_by:
        # Micro-batches run without adaptive execution, which a rebalance hint needs.
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_VALUE)))
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/batch={batch_id:012d}")


def published_batches(spark, root: str, complete: bool = True) -> list[int]:
    """Ids of the ``batch=<id>`` folders under ``root``, by default those whose write completed (``_SUCCESS``)."""
    jvm, hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(hpath) if status.getPath().getName().startswith("batch=")]
    return sorted(int(folder.getName()[len("batch="):]) for folder in folders
                  if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def read_published(spark, root: str) -> DataFrame:
    """Read the newest complete published result under ``root``."""
    done = published_batches(spark, root)
    if not done:
        raise FileNotFoundError(f"no complete result under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/batch={done[-1]:012d}")
