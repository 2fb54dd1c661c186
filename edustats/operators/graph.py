"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join of the edges with the current vertex values and
a group-by on the target vertex. Vertex tables are broadcast after their
size has been checked once. Several iterations are chained into one job,
and lineage is cut with a reliable checkpoint after each block, so a lost
executor replays one block only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.operators.joins import DEFAULT_BROADCAST_ROWS
from edustats.operators.partitions import dealt_by
from edustats.session import cut_lineage

ITERATIONS_PER_BLOCK = 10
#: The plan of a step holds the plans of the steps before it twice, back to where the lineage was last cut.
STEPS_PER_CUT = 5
#: So many edges are worth a task of their own; short lists in many partitions cost more in files than in rows.
EDGES_PER_TASK = 10_000


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 400, check_every: int = ITERATIONS_PER_BLOCK,
             max_broadcast_nodes: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PageRank over weighted edges (src, dst, w); dangling rank is spread evenly.

    Solves r(v) = (1 - d) / N + d * (sum_u r(u) * w(u, v) / W(u) + D / N),
    with W(u) the out-weight of u and D the rank held by vertices without
    out-edges. Because ranks sum to 1, a step is r' = d P r + (1 - |d P r|) / N.

    The rank is kept as r(v) = y(v) + b: a uniform base b (a driver-side
    scalar) plus y on the vertices that have in-edges. A step is
    y' = d (P y + b P 1) and b' = (1 - sum y') / N. The edges are dealt out once and
    kept, so that a step moves no edge: by target, when the ranks can be
    broadcast, and by source otherwise, when only what each edge passes on is
    shuffled. Returns (node, rank).
    """
    edges = cut_lineage(spark, edges)
    nodes = cut_lineage(spark, edges.select(F.col("src").alias("node"))
                        .union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    bounded = n <= max_broadcast_nodes
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = cut_lineage(spark, edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    norm = dealt_by(norm, "dst" if bounded else "src").cache()
    tasks = norm.rdd.getNumPartitions()
    kept = edges.select(F.col("dst").alias("node")).distinct().cache()
    n_targets = kept.count()
    y = kept.select("node", F.lit(0.0).alias("y"))
    base = 1.0 / n
    checked_y, checked_base = y, base
    for i in range(max_iter):
        ranks = y.withColumnRenamed("node", "src").hint("broadcast" if bounded else "shuffle_hash")
        passed = norm.join(ranks, "src", "left").select(
            F.col("dst").alias("node"), "p", (F.coalesce("y", F.lit(0.0)) * F.col("p")).alias("part"))
        if not bounded:
            passed = passed.repartition(tasks, "node")
        # The base changes with every step. It is left out here, so that Spark compiles the pass over the edges once.
        sums = passed.groupBy("node").agg(F.sum("part").alias("py"), F.sum("p").alias("q"))
        cut = (i + 1) % STEPS_PER_CUT == 0 or (i + 1) % check_every == 0
        sums = cut_lineage(spark, sums) if cut else sums.cache()
        py, q = (total or 0.0 for total in sums.agg(F.sum("py"), F.sum("q")).first())
        if i % check_every:
            kept.unpersist()
        kept, y = sums, sums.select("node", (F.lit(damping) * (F.col("py") + F.lit(base) * F.col("q"))).alias("y"))
        base = (1.0 - damping * (py + base * q)) / n
        if (i + 1) % check_every == 0:
            # L1 change over all vertices: vertices without in-edges moved by the base only.
            moved = (y.join(checked_y.withColumnRenamed("y", "old"), "node")
                     .agg(F.sum(F.abs(F.col("y") + F.lit(base) - F.col("old") - F.lit(checked_base))).alias("d"))
                     .first()["d"] or 0.0)
            moved += (n - n_targets) * abs(base - checked_base)
            checked_y, checked_base = y, base
            if moved < tol:
                break
    else:
        raise RuntimeError(f"ranks have not converged to {tol} after {max_iter} iterations")
    norm.unpersist()
    return nodes.join(y, "node", "left").select(
        "node", (F.coalesce("y", F.lit(0.0)) + F.lit(base)).alias("rank"))


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the least vertex id of its component (undirected edges a, b).

    Alternates two steps on the edge list until it no longer changes. The
    large-star step links every larger neighbour of a vertex to the vertex's
    least neighbour, the small-star step does so for the smaller neighbours.
    What is left is one star per component around its least id. The number of
    rounds grows with the logarithm of a component's size, not its diameter.
    Vertices without edges are their own component. Returns (node, label).
    """
    cur = cut_lineage(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = _fingerprint(cur)
    while size[0]:
        cur = cur.coalesce(-(-size[0] // EDGES_PER_TASK))
        both = cur.union(cur.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Here every row has a > b, so the least smaller neighbour of a is its minimum b.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        cur = cut_lineage(spark, moved.union(least).distinct())
        before, size = size, _fingerprint(cur)
        if size == before:
            break
    return (vertices.select("node").join(cur.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of the rows; equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]
