"""Dense 0-based ids for the distinct values of a column, computed without one global task.

Values are range-partitioned and numbered within their partition; each
partition's offset comes from the per-partition counts, a table with one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): every distinct non-null value of ``col`` with a dense id in value order."""
    values = (df.select(col).where(F.col(col).isNotNull()).distinct()
              .repartitionByRange(col).withColumn("_pid", F.spark_partition_id()))
    local = values.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    counts = values.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(out)))
