"""Graph reports: chapter importance from learner moves, and course clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.operators.graph import connected_components, pagerank
from edustats.operators.joins import broadcast_if_bounded
from edustats.operators.sequences import with_previous


def chapter_moves(views: DataFrame) -> DataFrame:
    """Weighted moves (src, dst, w) between consecutive distinct views of a learner.

    A learner's distinct (chapter, time) views are ordered by time then
    chapter; each consecutive pair with different chapters is a move.
    Ordering happens in hourly slices per learner, so the monitoring
    account does not land in one task.
    """
    distinct = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                            & F.col("viewed_at").isNotNull())
                .select("user_id", "chapter_id", F.unix_micros("viewed_at").alias("t")).distinct())
    prev = with_previous(distinct, ["user_id"], "t", ["chapter_id"], ["chapter_id"])
    moves = prev.where(F.col("prev_chapter_id").isNotNull() & (F.col("prev_chapter_id") != F.col("chapter_id")))
    return (moves.groupBy(F.col("prev_chapter_id").alias("src"), F.col("chapter_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def chapter_transition_rank(spark: SparkSession, views: DataFrame) -> DataFrame:
    """PageRank of chapters in the graph of learner moves."""
    ranks = pagerank(spark, chapter_moves(views))
    return ranks.select(F.col("node").alias("chapter_id"), "rank")


def _co_reach_counts(reached: DataFrame, blocks: int) -> DataFrame:
    """(course_a, course_b, n): learners reaching both courses, a < b.

    Learners are hash-partitioned into blocks; each task sorts its learners
    and, in Arrow batches, accumulates the course co-occurrence matrix
    A^T A of the batch's learners with numpy. Per-task partial counts are
    then summed by Spark. No per-learner pair list is built.
    """
    def co_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            # The last learner of a batch may continue in the next batch.
            last_user = batch["user_id"].iloc[-1]
            done = batch[batch["user_id"] != last_user]
            carry = batch[batch["user_id"] == last_user]
            if not done.empty:
                yield _block_pairs(done)
        if carry is not None and not carry.empty:
            yield _block_pairs(carry)

    arranged = reached.repartition(blocks, "user_id").sortWithinPartitions("user_id")
    partial = arranged.mapInPandas(co_counts, "course_a BIGINT, course_b BIGINT, n BIGINT")
    return partial.groupBy("course_a", "course_b").agg(F.sum("n").alias("n"))


def _block_pairs(block: pd.DataFrame) -> pd.DataFrame:
    users, u_idx = np.unique(block["user_id"].to_numpy(), return_inverse=True)
    courses, c_idx = np.unique(block["course_id"].to_numpy(), return_inverse=True)
    incidence = np.zeros((len(users), len(courses)), dtype=np.float32)
    incidence[u_idx, c_idx] = 1.0
    co = incidence.T @ incidence
    a, b = np.nonzero(np.triu(co, k=1))
    return pd.DataFrame({"course_a": courses[a].astype("int64"), "course_b": courses[b].astype("int64"),
                         "n": co[a, b].astype("int64")})


def course_co_view_components(spark: SparkSession, views: DataFrame, chapters: DataFrame,
                              min_learners: int = 5, blocks: int | None = None) -> DataFrame:
    """Clusters of courses linked by at least ``min_learners`` shared learners."""
    course_of = broadcast_if_bounded(
        chapters.where(F.col("chapter_id").isNotNull() & F.col("course_id").isNotNull())
        .select("chapter_id", "course_id").distinct())
    reached = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
               .select("user_id", "chapter_id").join(course_of, "chapter_id")
               .select("user_id", "course_id").distinct())
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (_co_reach_counts(reached, blocks).where(F.col("n") >= min_learners)
             .select(F.col("course_a").alias("a"), F.col("course_b").alias("b")))
    nodes = reached.select(F.col("course_id").alias("node")).distinct()
    labels = connected_components(spark, nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("course_id"), F.col("label").alias("component_id"), "size"))
