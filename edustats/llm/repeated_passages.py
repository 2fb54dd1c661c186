"""Passages that repeat, also with small changes, across documents.

Hashes of ``SEED_WORDS`` words, thinned so that every stretch of text keeps some,
are joined with the first document that holds them: one match for each seed,
however many documents share it. Matches of a document with one source that run
in the same order are chained; a Fenwick tree finds the best predecessor under
gap costs. Each chain is aligned word by word on the two texts, which settles
where the passage begins and ends. The first occurrence of a passage is the
source and is never reported as a copy.

The first holders of the seeds of a passage can all be different documents. So
seeds outside the passages found are matched again, now with the nearest earlier
document that holds them. A text that repeats a phrase has all its matches in one
place, so exact repeats are also found as a whole: each contains ``ANCHOR_SEEDS`` kept seeds in a row, and
around those that several documents share, every run of ``min_words`` words is
joined with the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.llm.words import Words, hashed_words, mix, shingles
from edustats.operators.sequences import with_previous
from edustats.session import stored

SEED_WORDS = 8
#: Of so many consecutive seeds at least one is kept.
SEED_WINDOW = 10
MIN_WORDS = 50
#: So many kept seeds in a row lie within any ``MIN_WORDS`` words.
ANCHOR_SEEDS = (MIN_WORDS - SEED_WORDS + 1) // SEED_WINDOW
GAP_COST = 0.2
MARGIN = 32
#: Words that an alignment may skip on one side at a time.
MAX_SKIP = 3
#: The holders of a seed are put in order in so many slices of doc_id, as a third of all documents may hold it.
SLICES = 256
SPACE = r"[\x20\x09-\x0D]+"


def thinned_seeds(words: Words, runs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of the seeds that are least in some window of neighbours.

    Of a run of equal seeds, as in a word repeated over and over, only the first is kept unless ``runs``.
    """
    seed, text = shingles(words, SEED_WORDS)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    low = seed.copy()
    for j in range(1, SEED_WINDOW):
        if j < len(seed):
            near = text[j:] == text[:-j]
            low[:-j] = np.where(near, np.minimum(low[:-j], seed[j:]), low[:-j])
    high = low.copy()
    for j in range(1, SEED_WINDOW):
        if j < len(seed):
            near = text[j:] == text[:-j]
            high[j:] = np.where(near, np.maximum(high[j:], low[:-j]), high[j:])
    kept = high == seed
    if not runs:
        kept[1:] &= (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
    kept &= (np.diff(words.first) >= SEED_WORDS)[text]
    return seed[kept], text[kept], place[kept]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            seed, text, place = thinned_seeds(words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[words.rows].take(pa.array(text)), pa.array(seed.view(np.int64)),
                pa.array(place.astype(np.int32))], names=["doc_id", "seed", "at"])


def _anchors(min_words: int):
    """Kept seeds in a row, with the stretch of all runs of ``min_words`` words around them; equal neighbours are one."""
    row = max(1, min(ANCHOR_SEEDS, (min_words - SEED_WORDS + 1) // SEED_WINDOW))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                seed, text, place = thinned_seeds(words, runs=True)
                n = max(len(seed) - row + 1, 0)
                key = np.zeros(n, np.uint64)
                for j in range(row):
                    key = mix(key + seed[j:j + n] + (place[j:j + n] - place[:n]).astype(np.uint64))
                whole = text[:n] == text[row - 1:row - 1 + n]
                key, of, first, last = key[whole], text[:n][whole], place[:n][whole], place[row - 1:row - 1 + n][whole]
                new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1])))[:len(key)]
                end = np.append(new[1:], len(key))[:len(new)] - 1
                of = of[new]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[words.rows].take(pa.array(of)), pa.array(key[new].view(np.int64)),
                    pa.array(np.maximum(last[new] + SEED_WORDS - min_words, 0).astype(np.int32)),
                    pa.array(np.minimum(first[end] + min_words, np.diff(words.first)[of]).astype(np.int32))],
                    names=["doc_id", "anchor", "begin", "stop"])

    return anchors


def run_hashes(words: Words, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; meaningless for the last words of a text."""
    factor, n = 0x9E3779B97F4A7C15, len(words.hash)
    power = np.cumprod(np.full(n, factor, np.uint64))
    back = np.cumprod(np.full(n, pow(factor, -1, 2 ** 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(words.hash * power, dtype=np.uint64))
    return mix((sums[np.minimum(np.arange(n) + size, n)] - sums[:-1]) * back)


def _runs(min_words: int):
    """Hashes of all runs of ``min_words`` words in the given stretches of each text."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                stretches = batch.column(2)[words.rows]
                text = np.repeat(np.arange(len(stretches)), np.asarray(stretches.value_lengths()))
                begin, stop = (np.asarray(c).astype(np.int64) for c in stretches.flatten().flatten())
                inside = stop - begin >= min_words
                base = words.first[:-1][text[inside]]
                edges = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(edges, base + begin[inside], 1)
                np.add.at(edges, base + stop[inside] - min_words + 1, -1)
                at = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
                of = np.searchsorted(words.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[words.rows].take(pa.array(of)), pa.array(run_hashes(words, min_words)[at].view(np.int64)),
                    pa.array((at - words.first[of]).astype(np.int32))], names=["doc_id", "run", "at"])

    return runs


def chain(at: np.ndarray, source: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Chains (first, last, source_first, source_last) of the matches of one pair of documents.

    Neighbouring matches on one diagonal are one anchor. Anchors score their
    length; linking two costs ``GAP_COST`` for every word between them on either
    side, which lets the best predecessor be a prefix maximum.
    """
    order = np.lexsort((source, at))
    at, source = at[order], source[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - source) != 0) | (np.diff(at) > 2 * SEED_WINDOW)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    q0, q1, s0, s1 = (x.tolist() for x in (at[first], at[last], source[first], source[last]))
    n = len(q0)
    if n == 1:
        return [(q0[0], q1[0], s0[0], s1[0])] if q1[0] > q0[0] else []
    ranks = {s: r + 1 for r, s in enumerate(sorted(set(s1)))}
    bounds = sorted(ranks)
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, before = [0.0] * n, [-1] * n
    waiting, done = sorted(range(n), key=q1.__getitem__), 0
    for i in range(n):
        while done < n and q1[waiting[done]] < q0[i]:
            j = waiting[done]
            done += 1
            value, r = (score[j] + GAP_COST * (q1[j] + s1[j]), j), ranks[s1[j]]
            while r < len(tree):
                tree[r] = max(tree[r], value)
                r += r & -r
        r, best = int(np.searchsorted(bounds, s0[i])), (-1e18, -1)
        while r > 0:
            best = max(best, tree[r])
            r -= r & -r
        linked = best[0] - GAP_COST * (q0[i] + s0[i])
        score[i] = q1[i] - q0[i] + SEED_WORDS + max(linked, 0.0)
        before[i] = best[1] if linked > 0 else -1
    chains, used = [], [False] * n
    for i in sorted(range(n), key=score.__getitem__, reverse=True):
        # A lone seed is no sign of a passage: every passage of MIN_WORDS words has several.
        if used[i] or (before[i] < 0 and q0[i] == q1[i]):
            continue
        end = start = i
        while True:
            used[start] = True
            earlier = before[start]
            last = earlier < 0 or used[earlier]
            # The alignment bridges small differences only, so a chain is cut at larger ones.
            if last or q0[start] - q1[earlier] > MARGIN or abs(q0[start] - s0[start] - q1[earlier] + s1[earlier]) > MAX_SKIP:
                chains.append((q0[start], q1[end], s0[start], s1[end]))
                end = earlier
            if last:
                break
            start = earlier
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of sorted match rows (doc_id, source_id, at, source_at); pairs may span batches."""
    rest = np.zeros((4, 0), np.int64)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
        out = []
        for a, b in zip(np.append(0, edge), np.append(edge, rows.shape[1]), strict=True):
            out += [(rows[0, a], rows[1, a], *c) for c in chain(rows[2, a:b], rows[3, a:b])]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(out, np.int64).T],
                                             names=["doc_id", "source_id", "first", "last", "source_first", "source_last"])

    for batch in batches:
        rows = np.concatenate([rest, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        same = (rows[:2] == rows[:2, -1:]).all(axis=0)
        cut = rows.shape[1] - int(np.argmin(same[::-1])) if not same.all() else 0
        rest = rows[:, cut:]
        if cut:
            yield from found(rows[:, :cut])
    if rest.shape[1]:
        yield from found(rest)


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Align two word sequences from their beginnings as far as it pays.

    A matching word earns one and a differing one costs two; up to ``MAX_SKIP``
    words on one side may be skipped at a time. Returns the words covered in ``a`` and
    ``b`` and the number of equal ones.
    """
    i = j = equal = 0
    while True:
        best = (0.0, 0, 0, 0)
        for skip in sorted(range(-MAX_SKIP, MAX_SKIP + 1), key=abs):
            x, y = a[i + max(skip, 0):], b[j + max(-skip, 0):]
            n = min(len(x), len(y))
            if not n:
                continue
            same = x[:n] == y[:n]
            gain = np.cumsum(np.where(same, 1, -2))
            drop = np.flatnonzero(np.maximum.accumulate(gain) - gain > 12)
            end = int(np.argmax(gain[:drop[0]] if len(drop) and drop[0] else gain)) + 1
            value = gain[end - 1] - 2 * abs(skip)
            if value > best[0]:
                best = (value, end + max(skip, 0), end + max(-skip, 0), int(same[:end].sum()))
        if not best[0]:
            return i, j, equal
        i, j, equal = i + best[1], j + best[2], equal + best[3]


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact bounds of each chain from the words around it on both sides."""
    names = ["doc_id", "source_id", "start", "end", "source_start", "equal"]
    for batch in batches:
        get = lambda name: np.asarray(batch.column(name)).astype(np.int64)
        begin, first, last = get("begin"), get("first"), get("last")
        source_begin, source_first, source_last = get("source_begin"), get("source_first"), get("source_last")
        own, other = (_word_lists(batch.column(c)) for c in ("words", "source_words"))
        rows, out = [], []
        for r, (a, b) in enumerate(zip(own, other, strict=True)):
            reached = -1
            # Where the texts differ much in between, the end of the chain is aligned on its own.
            for at, source in ((first[r], source_first[r]), (last[r], source_last[r])):
                if at < reached:
                    continue
                i, j = at - begin[r], source - source_begin[r]
                right, _, equal = extend(a[i:], b[j:])
                left, source_left, more = extend(a[:i][::-1], b[:j][::-1])
                reached = at + right
                rows.append(r)
                out.append((at - left, reached, source - source_left, equal + more))
        if rows:
            keys = [batch.column(c).take(pa.array(rows)) for c in names[:2]]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, np.array(out, np.int64).T)], names=names)


def _word_lists(column: pa.Array) -> list[np.ndarray]:
    return [words.hash[a:b] for words in hashed_words(column)
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Copies of passages of at least ``min_words`` words (doc_id, text).

    One row per passage that also stands in a document of smaller doc_id: doc_id,
    start, end (places of its first word and after its last), n_words, source_id,
    source_start and similarity (share of equal words). Repeats within one
    document are not reported. Rows without doc_id or text have none; rows that
    repeat a doc_id count as one document.
    """
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = docs.mapInArrow(_seeds, "doc_id long, seed long, at int")
    # Stored on their own, so that the join can split a seed that very many rows hold.
    sources = stored(spark, seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"))
                     .where("last > source.doc_id").select("seed", F.col("source.doc_id").alias("source_id"),
                                                           F.col("source.at").alias("source_at")), "first-holders")
    shared = stored(spark, seeds.join(sources, "seed"), "shared-seeds")
    spans = _spans(spark, docs, shared.where("doc_id > source_id"))
    found = _joined(spans).where(F.col("n_words") >= min_words)
    spans = spans.unionByName(_spans(spark, docs, _nearest_holders(spark, shared, found)))
    found = _joined(spans).where(F.col("n_words") >= min_words)
    return _joined(spans.unionByName(_exact(spark, docs, found, min_words))).where(F.col("n_words") >= min_words)


def _nearest_holders(spark: SparkSession, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Matches of the shared seeds outside the passages ``found`` with the nearest earlier document that holds them."""
    covered = found.select(F.col("doc_id").alias("in_doc"), "start", "end")
    inside = (F.col("doc_id") == F.col("in_doc")) & (F.col("start") <= F.col("at")) & (F.col("at") + SEED_WORDS <= F.col("end"))
    marked = shared.join(covered, inside, "left").select(
        "seed", "doc_id", "at", (F.col("in_doc").isNull() & (F.col("doc_id") > F.col("source_id"))).alias("open"))
    # One row for each document first: a text may hold a common seed many times.
    holders = stored(spark, marked.groupBy("seed", "doc_id").agg(
        F.min("at").alias("held_at"), F.collect_set(F.when(F.col("open"), F.col("at"))).alias("places")), "holders")
    wanted = stored(spark, holders.where(F.size("places") > 0).select("seed").distinct(), "open-seeds")
    holders = stored(spark, holders.join(wanted, "seed", "left_semi"), "open-holders")
    least, most = shared.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(((most or 0) - (least or 0)) // SLICES, 1)
    nearest = with_previous(holders, ["seed"], "doc_id", [], ["doc_id", "held_at"], width).where("prev_doc_id is not null")
    return nearest.select("doc_id", F.col("prev_doc_id").alias("source_id"), F.explode("places").alias("at"),
                          F.col("prev_held_at").alias("source_at"))


def _spans(spark: SparkSession, docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Chain the matches (doc_id, source_id, at, source_at) of each pair of documents and align the chains on the texts."""
    matches = matches.select("doc_id", "source_id", "at", "source_at")
    chains = stored(spark, matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "at").mapInArrow(
        _chains, "doc_id long, source_id long, first long, last long, source_first long, source_last long"), "chains")
    chains = chains.withColumns({
        "begin": F.greatest(F.col("first") - MARGIN, F.lit(0)), "stop": F.col("last") + SEED_WORDS + MARGIN,
        "source_begin": F.greatest(F.col("source_first") - MARGIN, F.lit(0)),
        "source_stop": F.col("source_last") + SEED_WORDS + MARGIN})
    # The stretches of text around both ends; the stretch of a source that many share is cut once.
    wanted = chains.select("doc_id", "begin", "stop").union(
        chains.select("source_id", "source_begin", "source_stop")).distinct()
    texts = docs.withColumn("text", F.ltrim(F.regexp_replace("text", SPACE, " ")))
    pieces = stored(spark, texts.join(wanted, "doc_id").select("doc_id", "begin", "stop", _stretch("text", "begin", "stop").alias("words"))
                    .groupBy("doc_id", "begin", "stop").agg(F.min("words").alias("words")), "stretches")
    # Very many chains may share a stretch of one source, so the copies' own stretches, joined last, deal out the alignment.
    both = (chains.join(pieces.select(F.col("doc_id").alias("source_id"), F.col("begin").alias("source_begin"),
                                      F.col("stop").alias("source_stop"), F.col("words").alias("source_words")),
                        ["source_id", "source_begin", "source_stop"])
            .join(pieces, ["doc_id", "begin", "stop"]))
    spans = both.select("doc_id", "source_id", "begin", "first", "last", "source_begin", "source_first", "source_last", "words",
                        "source_words").mapInArrow(
        _aligned, "doc_id long, source_id long, start long, end long, source_start long, equal long")
    return stored(spark, spans, "spans")


def _exact(spark: SparkSession, docs: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """Spans of exact repeats around shared anchors, save where all copies lie within the passages ``found``."""
    anchors = docs.mapInArrow(_anchors(min_words), "doc_id long, anchor long, begin int, stop int")
    sources = stored(spark, anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                     .where("least < most").select("anchor", "least"), "first-anchors")
    shared = stored(spark, anchors.join(sources, "anchor"), "anchors")
    covered = found.select(F.col("doc_id").alias("in_doc"), "start", "end")
    open_ = shared.where("doc_id > least").join(
        covered, (F.col("doc_id") == F.col("in_doc")) & (F.col("start") <= F.col("begin")) & (F.col("end") >= F.col("stop")),
        "left_anti").select("anchor").distinct()
    stretches = (shared.join(open_, "anchor", "left_semi").groupBy("doc_id")
                 .agg(F.collect_set(F.struct("begin", "stop")).alias("stretches")))
    runs = stored(spark, docs.join(stretches, "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        _runs(min_words), "doc_id long, run long, at int"), "runs")
    sources = stored(spark, runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"))
                     .where("last > source.doc_id"), "first-runs")
    # Neighbouring runs with neighbouring sources are one span.
    matches = runs.join(sources, "run").where("doc_id > source.doc_id").select(
        "doc_id", F.col("source.doc_id").alias("source_id"), "at", (F.col("source.at") - F.col("at")).alias("shift"))
    place = F.dense_rank().over(Window.partitionBy("doc_id", "source_id", "shift").orderBy("at"))
    start, end = F.min("at").cast("long"), (F.max("at") + min_words).cast("long")
    return (matches.withColumn("island", F.col("at") - place).groupBy("doc_id", "source_id", "shift", "island")
            .agg(start.alias("start"), end.alias("end"))
            .select("doc_id", "source_id", "start", "end", (F.col("start") + F.col("shift")).alias("source_start"),
                    (F.col("end") - F.col("start")).alias("equal")))


def _stretch(text: str, begin: str, stop: str):
    """Words ``begin`` to ``stop`` of a text with single spaces."""
    return F.array_join(F.slice(F.split(F.col(text), " "), (F.col(begin) + 1).cast("int"), (F.col(stop) - F.col(begin)).cast("int")), " ")


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping and adjoining spans of a document as one passage, named after its longest part."""
    order = Window.partitionBy("doc_id").orderBy("start", "end", "source_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = (spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
             .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    longest = F.max_by(F.struct("source_id", "source_start", (F.col("equal") / (F.col("end") - F.col("start"))).alias("similarity")),
                       F.struct(F.col("end") - F.col("start"), -F.col("source_id"), -F.col("start")))
    return (parts.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), longest.alias("part"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "part.*"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the passages (doc_id, start, end) out of the documents' texts.

    All rows and columns stay; a document that is all copy is left with an empty text.
    """
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    whole = F.struct(*(F.col(c) for c in docs.columns))
    joined = docs.select(F.col("doc_id").alias("doc_id"), whole.alias("_row")).join(cuts, "doc_id", "left")

    @F.pandas_udf("string")
    def cut(text, cuts):
        out = []
        for body, spans in zip(text, cuts, strict=True):
            data = body.encode()
            words = next(hashed_words(pa.array([body])))
            bounds = np.append(words.start, len(data))
            kept, at = [], 0
            for span in spans:
                kept.append(data[at:bounds[min(span["start"], len(bounds) - 1)]])
                at = bounds[min(span["end"], len(bounds) - 1)]
            out.append(b"".join([*kept, data[at:]]).decode())
        return type(text)(out)

    # Only documents with passages go through Python.
    some = joined.where(F.col("_cuts").isNotNull() & F.col("_row.text").isNotNull()).select(
        *(cut("_row.text", "_cuts").alias(c) if c == "text" else F.col(f"_row.{c}").alias(c) for c in docs.columns))
    rest = joined.where(F.col("_cuts").isNull() | F.col("_row.text").isNull()).select("_row.*")
    return some.union(rest)
