"""Links and components of nearly equal embeddings.

Vectors are dealt over shards of bounded size, each with a small-world graph
whose beam has passed a recall audit. Every vector is searched in every shard.
What the graphs find is verified by cosine in double precision. A task returns
the number of links of each vector and a spanning forest of them, not all pairs.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm import small_world
from edustats.operators.graph import connected_components
from edustats.session import stored

SHARD_VECTORS = 100_000
QUERY_VECTORS = 50_000


def similar_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.95, recall: float = 0.999,
                    min_shards: int = 8) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id (least
    vec_id of the linked group) and kept (vec_id = component_id). Vectors that
    are NULL, zero, or hold NULL or non-finite components have no links. Only vectors
    of the same length are compared. Rows without vec_id are left out and repeated ones count once. Equal vectors are searched once, together.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull())
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")))
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists("embedding", lambda x: x != 0)
    rows = stored(spark, rows.withColumn("sound", F.coalesce(sound, F.lit(False))), "vectors")
    rows = rows.withColumn("key", F.when(F.col("sound"), F.col("embedding")))
    distinct = stored(spark, rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total = distinct.count()
    shards = max(min_shards, -(-total // SHARD_VECTORS))
    blocks = max(2, -(-total // QUERY_VECTORS))

    def graph(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        raw = np.stack(group["key"].to_numpy())
        built = small_world.audit(small_world.build(_unit(raw)), least, recall)
        file = io.BytesIO()
        np.savez(file, raw=raw, ids=group["vec_id"], copies=group["copies"], beam=built.beam,
                 **{f"nodes{i}": x.nodes for i, x in enumerate(built.layers)},
                 **{f"links{i}": x.links for i, x in enumerate(built.layers)})
        return pd.DataFrame({"shard": [key[0]], "graph": [file.getvalue()]})

    def search(group: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"vec_id": [], "n_links": [], "linked": []}).astype("int64")
        if group.empty or graphs.empty:
            return none
        file = np.load(io.BytesIO(graphs["graph"][0]))
        raw, ids, copies = file["raw"], file["ids"], file["copies"]
        layers = [small_world.Layer(file[f"nodes{i}"], file[f"links{i}"]) for i in range(sum("nodes" in x for x in file.files))]
        built = small_world.Graph(_unit(raw), layers, int(file["beam"]))
        own, own_id = np.stack(group["key"].to_numpy()), group["vec_id"].to_numpy()
        query, found = small_world.within(built, _unit(own), least - 1e-5)
        near = _cosine(own[query], raw[found]) >= least
        near &= own_id[query] != ids[found]
        query, found = query[near], found[near]
        count = np.bincount(query, copies[found], len(own)).astype(np.int64)
        a, b = forest(own_id[query], ids[found])
        linked = count > 0
        return pd.concat([pd.DataFrame({"vec_id": own_id[linked], "n_links": count[linked], "linked": own_id[linked]}),
                          pd.DataFrame({"vec_id": a, "n_links": np.zeros(len(a), np.int64), "linked": b})])

    # Every length has shards of its own.
    first = F.size("key").cast("long") * shards
    dealt = distinct.withColumn("shard", first + F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    graphs = stored(spark, dealt.groupBy("shard").applyInPandas(graph, "shard long, graph binary"), "graphs")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")).alias(name)
    queries = distinct.select("key", "vec_id", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
                              F.explode(F.sequence(first, first + shards - 1)).alias("shard"))
    links = stored(spark, queries.groupBy("shard", "block").cogroup(
        graphs.select("shard", "graph", every(blocks, "block")).groupBy("shard", "block"))
        .applyInPandas(search, "vec_id long, n_links long, linked long"), "links")
    edges = links.where("vec_id <> linked").select(F.col("vec_id").alias("a"), F.col("linked").alias("b"))
    groups = connected_components(spark, distinct.select(F.col("vec_id").alias("node")), edges)
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    told = (distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
            .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "label"))
    return (rows.select("vec_id", "key").join(told, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("label", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _unit(raw: np.ndarray) -> np.ndarray:
    wide = raw.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.einsum("id,id->i", a, b) / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-300)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Star edges with the same connected groups as the edges (a, b)."""
    names, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = both[:len(a)], both[len(a):]
    label = np.arange(len(names))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]
