"""The tree of common beginnings of conversations.

Conversations that start with the same turns share a path from the root. A node
is known by a digest of its turns: the sum of hashes of (place, role, text), so
sums over parts of a very long conversation can be added up.

What a subtree holds is summed by tree contraction. A round rakes all leaves into
their parents and then splices nodes with a single child out of their chains,
chosen so that no two neighbours go at once. The number of rounds grows with the
logarithm of the tree's size, however deep it is. Spliced nodes get their totals
in the end, last ones first, from the child that was left in their place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.operators.sequences import running_sums
from edustats.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids in this many places in a row are written as one text before they are hashed.
IDS_TOGETHER = 4096


def numbered_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation, from 1, as ``place``.

    A NULL turn comes first. Turns with equal numbers stand in the order of their
    hashes. NULL roles and texts become empty; turns without conv_id are left out.
    """
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    clean = clean.withColumns({"_one": F.xxhash64("role", "text"), "_two": F.xxhash64(F.lit("turn"), "text", "role")})
    order = ["turn", "_one", "_two"]
    dealt = stored(spark, clean.repartitionByRange("conv_id", *order).withColumn("_part", F.spark_partition_id()), "turns")
    return running_sums(dealt, "conv_id", order, {"place": F.lit(1)})


def _node(depth: Column, one: Column, two: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth, one, two)))


def conversation_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all distinct beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name all conversations, those without turns too.
    ``numbered_turns`` says how turns are ordered and NULLs are read; a
    table without conversations has no tree. Returns one row per node:

    - conv_id: the least of its members, the conversations that begin with its
      turns; depth: the number of these turns; parent_conv_id (NULL for the root)
    - n_convs (members), n_children, n_leaves (nodes without children in its subtree)
    - saved_tokens: words that its subtree need not process again when members
      share a node: (members - 1) times the words of the node's last text, summed
    - ends_sha256: a digest of the ids of the members that end here, ascending
    """
    numbered = numbered_turns(spark, turns)
    number = "decimal(20,0)"
    marked = stored(spark, numbered.select(
        "conv_id", "_part", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("place", "_one", "_two").cast(number).alias("_one"),
        F.xxhash64("_two", "_one", "place").cast(number).alias("_two")), "numbered-turns")
    paths = running_sums(marked, "conv_id", ["place"], {"one": F.col("_one"), "two": F.col("_two")})
    zero = F.lit(0).cast("decimal(30,0)")
    paths = stored(spark, paths.select(
        "conv_id", F.col("place").alias("depth"), "words", _node(F.col("place"), F.col("one"), F.col("two")).alias("node"),
        _node(F.col("place") - 1, (F.col("one") - F.col("_one")).cast("decimal(30,0)"),
              (F.col("two") - F.col("_two")).cast("decimal(30,0)")).alias("parent")), "paths")

    everyone = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long"))).where("conv_id is not null").distinct()
    total = everyone.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")).first()
    top = spark.range(1 if total.n else 0).select(
        _node(F.lit(0), zero, zero).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(total.least).cast("long").alias("conv_id"), F.lit(total.n).alias("n_convs"), F.lit(0).cast("long").alias("words"))
    nodes = stored(spark, paths.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")).union(top.select(
            "node", "parent", "depth", "conv_id", "n_convs", "words")), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(spark, nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    sums = subtree_sums(spark, nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])

    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    empty = everyone.join(ends, "conv_id", "left_anti").crossJoin(F.broadcast(top.select("node")))
    ends = _id_digests(ends.union(empty))
    # The root's children are too many for a join by parent; they all have the same one.
    parents = nodes.where("n_children > 0 and depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    above = F.when(F.col("depth") == 1, F.lit(total.least)).otherwise(F.col("_above"))
    key = F.when(F.col("depth") > 1, F.col("parent"))
    placed = stored(spark, nodes.withColumn("parent", key).join(parents, "parent", "left").withColumn("parent_conv_id", above), "nodes")
    return placed.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """For every node the SHA-256 of its conversation ids (unique), ascending, with commas between.

    Ids are joined to texts of bounded size first, so that the task that hashes
    the ids of a node with very many of them reads few rows, one after another.
    """
    part = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")
    texts = ends.groupBy("node", part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for other, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if other == node:
                    sha.update(b"," + ids.encode())
                else:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = other, hashlib.sha256(ids.encode())
            yield _digests(done)
        if sha:
            yield _digests([(node, sha.hexdigest())])

    dealt = texts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return dealt.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def subtree_sums(spark: SparkSession, tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node of a forest (node, parent, values); roots have no parent.

    Returns (node, values).
    """
    names = list(values)
    # up_<value> is what the spliced nodes between a node and its parent hold.
    alive = tree.select("node", "parent", *names, *(F.lit(0).cast("long").alias(f"up_{v}") for v in names))
    done, spliced, turn = [], [], 0
    while True:
        # Rake: a leaf is complete, and goes to its parent together with the spliced nodes between.
        inner = alive.select(F.col("parent").alias("node")).where("node is not null").distinct()
        leaves = stored(spark, alive.join(inner, "node", "left_anti"), "leaves")
        done.append(leaves.select("node", *names))
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"_{v}") for v in names))
        alive = alive.join(inner, "node", "left_semi").join(raked, "node", "left").select(
            "node", "parent", *((F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in names), *(f"up_{v}" for v in names))
        alive = stored(spark, alive, "inner-nodes")
        if alive.isEmpty():
            break

        # Compress: of nodes with one child take those that draw a higher number than their child and their parent.
        def draw(node: str, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), node)

        only = alive.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("child"))
        only = only.where((F.col("n") == 1) & (draw("node") > draw("child"))).select("node", "child")
        gone = alive.where(draw("node") > draw("parent")).where("parent is not null").join(only, "node").select(
            F.col("child").alias("node"), F.col("node").alias("_gone"), F.col("parent").alias("_parent"),
            *(F.col(v).alias(f"_{v}") for v in names), *(F.col(f"up_{v}").alias(f"_up_{v}") for v in names))
        joined = stored(spark, alive.join(gone.select(F.col("_gone").alias("node")), "node", "left_anti").join(
            gone, "node", "left"), "inner-nodes")
        # The total of a spliced node is its own value, that of its child, and what lay between.
        spliced.append(joined.where("_gone is not null").select(
            "node", "_gone", *((F.col(f"_{v}") + F.col(f"up_{v}")).alias(f"_{v}") for v in names)))
        alive = joined.select(
            "node", F.coalesce("_parent", "parent").alias("parent"), *names,
            *((F.col(f"up_{v}") + F.coalesce(F.col(f"_{v}") + F.col(f"_up_{v}"), F.lit(0))).alias(f"up_{v}") for v in names))
        turn += 1
    sums = reduce(DataFrame.union, done)
    for step in reversed(spliced):
        found = step.join(sums, "node").select(F.col("_gone").alias("node"), *((F.col(v) + F.col(f"_{v}")).alias(v) for v in names))
        sums = sums.union(stored(spark, found, "spliced-sums"))
    return sums
