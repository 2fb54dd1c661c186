"""Graph jobs against brute-force Python versions on small built inputs."""

import datetime as dt

import numpy as np

from edustats.operators import graph
from edustats.operators.graph import connected_components, pagerank
from edustats.operators.sequences import with_previous
from edustats.plans import graphs
from edustats.session import cut_lineage

VIEWS = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, source_file STRING"


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (m @ r + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # Node 4 has no out-edges (dangling); 5 has only out-edges.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (5, 3, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, w DOUBLE")
    got = {r.node: r.rank for r in pagerank(spark, df).collect()}
    want = _brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_deals_out_the_edges_once(spark, monkeypatch):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (5, 3, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, w DOUBLE")
    plans = []

    def noted(session, rows):
        cut = cut_lineage(session, rows)
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return cut

    monkeypatch.setattr(graph, "cut_lineage", noted)
    want = _brute_pagerank(edges)
    pagerank(spark, df)
    # A step reads the kept edges and sums them by target without another shuffle.
    assert "InMemoryTableScan" in plans[-1] and "Exchange" not in plans[-1].split("InMemoryTableScan")[0]
    # Ranks too many to broadcast give the same result.
    got = {r.node: r.rank for r in pagerank(spark, df, max_broadcast_nodes=0).collect()}
    assert set(got) == set(want) and all(abs(got[k] - v) < 1e-9 for k, v in want.items())


def test_chapter_moves_and_rank(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(1, 10, t0, "f"), (1, 11, t0 + dt.timedelta(hours=2), "f"), (1, 11, t0 + dt.timedelta(hours=3), "f"),
            (1, 12, t0 + dt.timedelta(days=3), "f"), (1, 12, t0 + dt.timedelta(days=3), "f"),
            (2, 12, t0, "f"), (2, 10, t0, "f"), (2, 11, t0 + dt.timedelta(minutes=1), "f"),
            (3, 10, None, "f"), (None, 10, t0, "f")]
    views = spark.createDataFrame(rows, VIEWS)
    moves = {(r.src, r.dst): r.w for r in graphs.chapter_moves(views).collect()}
    # user 1: 10->11, 11->12; user 2 (ties ordered by chapter): 10->12, 12->11.
    assert moves == {(10, 11): 1.0, (11, 12): 1.0, (10, 12): 1.0, (12, 11): 1.0}
    ranks = {r.chapter_id: r.rank for r in graphs.chapter_transition_rank(spark, views).collect()}
    want = _brute_pagerank([(a, b, w) for (a, b), w in moves.items()])
    for k, v in want.items():
        assert abs(ranks[k] - v) < 1e-9


def test_with_previous_matches_plain_lag(spark):
    rng = np.random.default_rng(3)
    rows = [(int(u), int(t), int(c)) for u, t, c in zip(rng.integers(0, 4, 400), rng.integers(0, 50_000_000_000, 400),
                                                       rng.integers(0, 9, 400))]
    df = spark.createDataFrame(rows, "u BIGINT, t BIGINT, c BIGINT").distinct()
    got = {(r.u, r.t, r.c): r.prev_c for r in with_previous(df, ["u"], "t", ["c"], ["c"]).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        seq = sorted({(t, c) for uu, t, c in rows if uu == u})
        for i, (t, c) in enumerate(seq):
            want[(u, t, c)] = seq[i - 1][1] if i else None
    assert got == want


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (7, 8), (10, 10)]
    nodes = [1, 2, 3, 4, 7, 8, 10]
    v = spark.createDataFrame([(n,) for n in nodes], "node BIGINT")
    e = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r.node: r.label for r in connected_components(spark, v, e).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 7: 7, 8: 7, 10: 10}


def test_course_co_view_components_threshold(spark):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for u in range(5):          # five learners take courses 1 and 2
        rows += [(u, 101, t, "f"), (u, 201, t, "f")]
    for u in range(10, 14):     # only four take courses 3 and 4
        rows += [(u, 301, t, "f"), (u, 401, t, "f")]
    rows += [(99, 901, t, "f")]  # chapter outside the catalog
    views = spark.createDataFrame(rows, VIEWS)
    chapters = spark.createDataFrame([(101, 1), (201, 2), (301, 3), (401, 4), (402, None)],
                                     "chapter_id BIGINT, course_id BIGINT")
    got = {r.course_id: (r.component_id, r.size) for r in
           graphs.course_co_view_components(spark, views, chapters, blocks=3).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}


def test_short_edge_lists_take_few_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    nodes = spark.range(61).withColumnRenamed("id", "node")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    tracker = spark.sparkContext.statusTracker()
    try:
        for k, value in zip(before, ("40", "false"), strict=True):
            spark.conf.set(k, value)
        spark.sparkContext.setJobGroup("short-edge-list", "components of a short edge list")
        labels = connected_components(spark, nodes, edges).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, value in before.items():
            spark.conf.set(k, value)
    stages = {s for j in tracker.getJobIdsForGroup("short-edge-list") for s in tracker.getJobInfo(j).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert {r.label for r in labels} == {0} and len(labels) == 61
    assert tasks < 3000


def test_co_view_components_on_stored_tables(spark, sf_dir):
    from pyspark.sql import functions as F

    from edustats.sources.tables import Tables

    t = Tables(spark, sf_dir)
    got = {r.course_id: (r.component_id, r.size) for r in
           graphs.course_co_view_components(spark, t.chapter_views, t.chapters).collect()}
    reached = (t.chapter_views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
               .join(t.chapters.where(F.col("course_id").isNotNull()), "chapter_id")
               .select("user_id", "course_id").distinct().collect())
    by_user = {}
    for r in reached:
        by_user.setdefault(r.user_id, set()).add(r.course_id)
    shared = {}
    for courses in by_user.values():
        ordered = sorted(courses)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                shared[(a, b)] = shared.get((a, b), 0) + 1
    parent = {c: c for cs in by_user.values() for c in cs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in shared.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    assert got == want
