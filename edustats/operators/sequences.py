"""Ordered per-key operators that stay spread when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` puts all rows of a key
in one task. ``with_previous`` orders rows within (key, time slice)
windows instead and fixes each slice's first row from the last row of the
key's previous non-empty slice, found in a small per-(key, slice) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.operators.joins import broadcast_if_bounded
from edustats.session import stored

DEFAULT_SLICE = 3_600_000_000  # one hour of microseconds


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str],
                  values: Sequence[str], slice_width: int = DEFAULT_SLICE) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the previous row's value per key.

    Rows are ordered by ``order_col`` (a numeric column) then ``tiebreak``.
    The first row of each key gets NULLs.
    """
    keys, tiebreak, values = list(keys), list(tiebreak), list(values)
    order = [order_col, *tiebreak]
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(slice_width)))
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced
    for v in values:
        local = local.withColumn(f"prev_{v}", F.lag(v).over(w))
    local = local.withColumn("_first", F.row_number().over(w) == 1)
    # Last row of every (key, slice), then the previous slice's last row per key.
    last = sliced.groupBy(*keys, "_slice").agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
        .alias("_last"))
    slice_w = Window.partitionBy(*keys).orderBy("_slice")
    carried = last.withColumn("_carry", F.lag("_last").over(slice_w)).select(*keys, "_slice", "_carry")
    joined = local.join(carried, [*keys, "_slice"], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}", F.when(F.col("_first"), F.col(f"_carry._v_{v}")).otherwise(F.col(f"prev_{v}")))
    return joined.drop("_slice", "_first", "_carry")


def carry_forward(df: DataFrame, keys: Sequence[str], order_col: str, value: str, slice_width: int = DEFAULT_SLICE) -> DataFrame:
    """Add ``last_<value>``: the last value that is not NULL at or before each row of its key.

    The order column is numeric. Rows are ordered within slices of it, and a
    slice starts from what the earlier slices of its key end with.
    """
    keys, name = list(keys), f"last_{value}"
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(slice_width)))
    within = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    known = F.when(F.col(value).isNotNull(), F.col(order_col))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(*keys, "_slice").agg(F.max_by(value, known).alias("_end")).select(
        *keys, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    local = sliced.withColumn(name, F.last(value, ignorenulls=True).over(within))
    return local.join(carried, [*keys, "_slice"]).withColumn(name, F.coalesce(name, "_carried")).drop("_slice", "_carried")


def running_sums(rows: DataFrame, key: str, order: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Append running sums over the rows of each key in order.

    ``rows`` are range-partitioned by key and order, with the partition in
    ``_part``; a key with very many rows is summed in each partition by itself,
    on top of what its earlier partitions hold.
    """
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, "_part").agg(*(F.sum(value).alias(name) for name, value in sums.items())).select(
        key, "_part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums))
    own = rows.select("*", *(F.sum(value).over(within).alias(name) for name, value in sums.items()))
    return own.join(before, [key, "_part"]).select(
        *rows.columns, *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in sums))


def exact_medians(spark: SparkSession, rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median): the middle value of every key, or the mean of the two middle ones.

    Equal values are counted first. The counts are added up over range
    partitions, so a key with very many different values is not sorted in one task.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = stored(spark, counts.repartitionByRange(key, value).withColumn("_part", F.spark_partition_id()), "value-counts")
    placed = running_sums(dealt, key, [value], {"_to": F.col("_n")})
    total = broadcast_if_bounded(dealt.groupBy(key).agg(F.sum("_n").alias("_total")))

    def holds(place: Column) -> Column:
        return ((F.col("_to") - F.col("_n") < place) & (place <= F.col("_to"))).cast("int")

    middle = holds(F.floor((F.col("_total") + 1) / 2)) + holds(F.floor((F.col("_total") + 2) / 2))
    return placed.join(total, key).withColumn("_middle", middle).where("_middle > 0").groupBy(key).agg(
        (F.sum(F.col(value) * F.col("_middle")) / 2).alias("median"))
