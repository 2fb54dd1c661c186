"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a
group's sketch starts as a small exact list and only grows into its fixed
register array for large groups, so many small groups stay cheap. Sketches
merge by register maximum, so an estimate does not depend on how rows are
spread over tasks. Quantiles use ``percentile_approx``, which
returns values that occur in the data. Frequent items use mergeable
Misra-Gries summaries built per task in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.session import stored

# log2 of the HLL register count: 2^14 registers give a relative standard
# error of about 0.8%, so estimates stay well inside a 5% bound.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def _misra_gries_prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_hitter_candidates(items: DataFrame, col: str, capacity: int) -> DataFrame:
    """Misra-Gries summary of a column: (item, count) lower bounds, at most ``capacity`` per task.

    Each task folds its Arrow batches into one summary of at most
    ``capacity`` counters, so memory is bounded whatever the input size.
    Summaries of all tasks are added with a group-by and pruned again by
    ``merge_heavy_hitters``; the merged count of an item is at most
    N / (capacity + 1) below its true count, N being the number of items.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _misra_gries_prune(summary, capacity)
        yield pd.DataFrame({col: summary.index.astype(object), "count": summary.values.astype("int64")})

    return items.select(col).where(F.col(col).isNotNull()).mapInPandas(
        summarise, f"{col} STRING, count BIGINT")


def merge_heavy_hitters(partials: DataFrame, col: str, capacity: int) -> DataFrame:
    """Add per-task summaries and keep the counters above the (capacity+1)-th largest sum."""
    # A small table; stored, as it is read for the cut and again for the result.
    summed = stored(partials.sparkSession, partials.groupBy(col).agg(F.sum("count").alias("count")), "heavy-hitters")
    cut_row = summed.orderBy(F.col("count").desc()).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("k"), F.min("count").alias("cut")).first()
    cut = cut_row["cut"] if cut_row["k"] > capacity else 0
    return (summed.withColumn("count", F.col("count") - F.lit(cut))
            .where(F.col("count") > 0))
