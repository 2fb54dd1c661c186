"""Near-duplicate documents by weighted minwise hashing with darts.

Every document is a bag of five-word shingles, each weighted by how often it
occurs. Hashed darts are thrown at the plane of (element, weight) and time;
the darts that hit the document's own region are its darts. Each dart belongs
to one of ``COORDINATES`` coordinates, and the earliest dart of a coordinate
is its value. Two documents agree in a coordinate with a probability equal to
their weighted Jaccard similarity. The work per document is proportional to
its shingles plus the darts needed to fill all coordinates, not to their product.

Documents that agree in a whole band of coordinates are candidates. Each is
compared with two pivots of its band bucket, of which one is the member that
shares most buckets with others, as the original of a group of copies does.
So a bucket of any size costs two pairs per member. Candidate pairs are
verified on the exact shingle counts, and links are joined into classes. Every
document is first compared with the pivot that shares most buckets; pairs that
this already puts into one class need no comparison of their own.

Documents built on one template fill large buckets without being similar enough
to a pivot. Where a bucket still holds several classes, every pair of them that
can be similar is compared: the rarest shingle that two documents share tells
how many they can share at most, as all others are commoner. Shingles are first
used to compare each holder with the shortest one, which has the least text
besides what they share, so that few classes are left for the comparison of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.llm.words import hashed_words, mix, shingles, unit
from edustats.operators.graph import connected_components
from edustats.operators.joins import broadcast_if_bounded
from edustats.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 8
COORDINATES = BANDS * ROWS
#: So many holders of a rare shingle, besides those of its largest class, are compared with all others in one task.
BLOCK = 1024


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document (doc_id, text).

    Returns one row per distinct doc_id: doc_id, class_id (the least doc_id of
    the class) and kept (doc_id = class_id). Equal texts are always in one
    class. Texts without words (NULL, empty, only white space) are alone in
    their class, rows without doc_id are left out, and repeated rows count
    once. Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(spark, docs.mapInArrow(_signatures, "doc_id long, content binary, buckets array<long>"), "signatures")
    with_words = signed.where(F.size("buckets") > 0)
    copies = with_words.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    representatives = stored(spark, copies, "representatives")
    joined = representatives.select(F.col("doc_id").alias("node"))
    pairs = stored(spark, _candidates(spark, representatives), "candidates")
    nearest = pairs.groupBy("doc_id").agg(F.max_by("pivot", F.struct("links", -F.col("pivot"))).alias("pivot"))
    links = stored(spark, _verified(spark, _undirected(nearest), docs, similarity), "links")
    groups = stored(spark, connected_components(spark, joined, links), "groups")
    apart = (pairs.join(groups.select(F.col("node").alias("doc_id"), "label"), "doc_id")
             .join(groups.select(F.col("node").alias("pivot"), F.col("label").alias("other_label")), "pivot")
             .where("label <> other_label"))
    groups = _united(spark, groups, _verified(spark, _undirected(apart), docs, similarity))
    crowded = stored(spark, _crowded(representatives, groups), "crowded")
    if not crowded.isEmpty():
        rare = _rare_elements(spark, crowded, docs, similarity)
        for candidates in (_with_shortest, _all_apart):
            groups = _united(spark, groups, _verified(spark, candidates(rare, groups, similarity), docs, similarity))
    classes = (representatives.select("content", F.col("doc_id").alias("node")).join(groups, "node")
               .select("content", F.col("label").alias("class_id")))
    return (signed.select("doc_id", F.when(F.size("buckets") > 0, F.col("content")).otherwise(
                F.col("doc_id").cast("string").cast("binary")).alias("content"))
            .join(classes, "content", "left")
            .groupBy("doc_id").agg(F.coalesce(F.min("class_id"), F.col("doc_id")).alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def _united(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (node, label) after more links (a, b): only classes that a link connects are looked at again."""
    between = (links.join(groups.select(F.col("node").alias("a"), F.col("label").alias("one")), "a")
               .join(groups.select(F.col("node").alias("b"), F.col("label").alias("other")), "b").where("one <> other"))
    between = stored(spark, between.select(F.col("one").alias("a"), F.col("other").alias("b")).distinct(), "class-links")
    if between.isEmpty():
        return groups
    linked = between.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    united = connected_components(spark, linked, between).select(F.col("node").alias("label"), F.col("label").alias("least"))
    return stored(spark, groups.join(united, "label", "left").select("node", F.coalesce("least", "label").alias("label")), "groups")


def dart_signatures(element: np.ndarray, text: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of ``n`` weighted sets, an (n, coordinates) array.

    ``element`` holds the hashes of all sets, ``text`` (ascending) the set of
    each; an element's weight is the number of times it occurs in its set.
    Sets without elements get zeros.
    """
    region, text = _regions(element, text)
    size = np.bincount(text, minlength=n)
    none = np.uint64(2 ** 64 - 1)
    best = np.full(n * coordinates, none)
    darts = coordinates * (np.log(coordinates) + 3.0)
    until = 0.0
    todo = np.flatnonzero(size > 0)
    while len(todo):
        # Throw the darts of the next span of time at every set that has an empty coordinate.
        since, until = until, until + darts
        chosen = np.zeros(n, bool)
        chosen[todo] = True
        at = np.flatnonzero(chosen[text])
        clock, throw = np.zeros(len(at)), 0
        while len(at):
            throw += 1
            dart = mix(region[at] + np.uint64(throw * 0xD1342543DE82EF95 % 2 ** 64))
            clock = clock - np.log(unit(dart))
            hit = clock * size[text[at]] <= until
            at, clock, dart = at[hit], clock[hit], dart[hit]
            new = clock * size[text[at]] > since
            value = mix(dart[new])
            # The time in the upper half orders the darts, the lower half names them.
            time = clock[new].astype(np.float32).view(np.uint32).astype(np.uint64)
            slot = text[at[new]] * coordinates + (value >> np.uint64(40)).astype(np.int64) % coordinates
            np.minimum.at(best, slot, (time << np.uint64(32)) | (value & np.uint64(2 ** 32 - 1)))
        todo = todo[(best.reshape(n, coordinates)[todo] == none).any(axis=1)]
    best[best == none] = 0
    return best.reshape(n, coordinates)


def _regions(element: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted elements as plain ones: copy u of an element is the region of weights u to u + 1."""
    order = np.lexsort((element, text))
    element, text = element[order], text[order]
    fresh = np.ones(len(element), bool)
    fresh[1:] = (element[1:] != element[:-1]) | (text[1:] != text[:-1])
    copy = np.arange(len(element)) - np.maximum.accumulate(np.where(fresh, np.arange(len(element)), 0))
    return mix(element + mix(copy.astype(np.uint64) + np.uint64(1))), text


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a 128-bit digest of its words and one bucket number per band."""
    odd = (np.arange(ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            n = len(words.first) - 1
            element, text = shingles(words, SHINGLE_WORDS)
            bands = dart_signatures(element, text, n).reshape(n, BANDS, ROWS)
            keys = mix((bands * odd).sum(axis=2, dtype=np.uint64) + mix(np.arange(1, BANDS + 1, dtype=np.uint64)))
            filled = np.diff(words.first) > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[words.rows],
                pa.array(_digests(words), pa.binary()),
                pa.array([k if f else k[:0] for k, f in zip(keys.view(np.int64), filled, strict=True)],
                         pa.list_(pa.int64())),
            ], names=["doc_id", "content", "buckets"])


def _digests(words) -> list[bytes]:
    """Two independent 64-bit hashes of the word sequence of each text."""
    counts = np.diff(words.first)
    place = (np.arange(len(words.hash)) - np.repeat(words.first[:-1], counts)).astype(np.uint64)
    sums = np.zeros((len(counts), 2), np.uint64)
    filled = counts > 0
    if filled.any():
        for k, salt in enumerate((1, 2 ** 40 + 1)):
            mixed = mix(words.hash ^ mix(place + np.uint64(salt)))
            sums[filled, k] = np.add.reduceat(mixed, words.first[:-1][filled])
    return [row.tobytes() for row in sums]


def _candidates(spark: SparkSession, representatives: DataFrame) -> DataFrame:
    """Pairs (doc_id, pivot) of a document and a pivot of a bucket that both are in, and the links of the pivot."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(spark, members.join(shared, "bucket"), "buckets")
    rank = members.groupBy("doc_id").agg(F.sum("size").alias("links"))
    ranked = members.join(rank, "doc_id")
    pivot = F.struct(F.col("doc_id").alias("pivot"), "links")
    pivots = ranked.groupBy("bucket").agg(
        F.max_by(pivot, F.struct("links", -F.col("doc_id"))).alias("central"),
        F.min_by(pivot, F.xxhash64("doc_id", "bucket")).alias("other"))
    return (members.join(pivots, "bucket").select("doc_id", F.explode(F.array("central", "other")).alias("one"))
            .select("doc_id", "one.pivot", "one.links").where("doc_id <> pivot").distinct())


def _undirected(pairs: DataFrame) -> DataFrame:
    """Pairs of a document and a pivot as (a, b), a < b, each once."""
    return pairs.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def _crowded(representatives: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents (doc_id) of buckets that have more than two members and several classes."""
    members = (representatives.select("doc_id", F.explode("buckets").alias("bucket"))
               .join(groups.select(F.col("node").alias("doc_id"), "label"), "doc_id"))
    mixed = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("least"), F.max("label").alias("most"))
             .where("size > 2 and least < most").select("bucket"))
    return members.join(mixed, "bucket", "left_semi").select("doc_id").distinct()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of every document, repeated ones as different elements, and how many the document has."""
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            element, text = _regions(*shingles(words, SHINGLE_WORDS))
            size = np.bincount(text, minlength=len(words.first) - 1)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[words.rows].take(at), pa.array(element.view(np.int64)), pa.array(size[text].astype(np.int32))],
                names=["doc_id", "element", "size"])


def _rare_elements(spark: SparkSession, crowded: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The shared shingles (element, doc_id, size, place) of which two similar documents have one at least in common.

    ``place`` counts the shingles of the document from the commonest to the rarest.
    """
    texts = docs.join(broadcast_if_bounded(crowded), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    elements = stored(spark, texts.mapInArrow(_elements, "doc_id long, element long, size int"), "elements")
    holders = elements.groupBy("element").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # Elements of one document only are the rarest of all, so they need no place.
    order = Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("element"))
    rare = (elements.join(holders, "element").withColumn("place", F.row_number().over(order))
            .where(F.col("place") >= F.ceil(F.col("size") * similarity - 1e-9)))
    return stored(spark, rare.select("element", "doc_id", "size", "place"), "rare-elements")


def _can_be_similar(similarity: float, a: str, b: str) -> Column:
    """Whether two holders of an element can be similar if they share no rarer one.

    They then share no more elements than either has up to the place of this one.
    """
    return (F.least(f"{a}.place", f"{b}.place") * (1 + similarity)
            >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * similarity - 1e-6)


def _holders(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """(element, label, one): the holders of every rare element with their classes."""
    return rare.join(groups.select(F.col("node").alias("doc_id"), "label"), "doc_id").select(
        "element", "label", F.struct("size", "doc_id", "place", "label").alias("one"))


def _with_shortest(rare: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of every holder of a rare element and the shortest one, if of different classes."""
    held = _holders(rare, groups)
    shortest = held.groupBy("element").agg(F.min("one").alias("other"))
    return _ordered(held.join(shortest, "element").where("label <> other.label").where(_can_be_similar(similarity, "one", "other")))


def _all_apart(rare: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different classes that share a rare element and can be similar.

    One of the two is always outside the largest class of the element's holders.
    Where very many are, they are dealt out in blocks.
    """
    held = _holders(rare, groups)
    classes = held.groupBy("element", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (classes.groupBy("element").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"))
             .where("n > largest.n").select("element", F.col("largest.label").alias("main"),
                                            F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).cast("int").alias("blocks")))
    held = held.join(mixed, "element")
    few = held.where("label <> main").select("element", "one", F.pmod(F.xxhash64("one.doc_id"), "blocks").cast("int").alias("block"))
    every = held.select("element", F.col("one").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return _ordered(few.join(every, ["element", "block"]).where("one.label <> other.label")
                    .where(_can_be_similar(similarity, "one", "other")))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Pairs of the holders ``one`` and ``other`` as (a, b), a < b, each once."""
    return pairs.select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b")).distinct()


def _verified(spark: SparkSession, pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity of shingles is at least ``similarity``."""
    pairs = stored(spark, pairs, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(spark, docs.join(broadcast_if_bounded(named), "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.min("text").alias("text")), "texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pair_similarity(batch.column(2), batch.column(3)) >= similarity - 1e-12
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(near))

    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(check, "a long, b long"))


def pair_similarity(left: pa.Array, right: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two aligned text columns."""
    found = np.zeros(len(left))
    turn = np.arange(2 * len(left)).reshape(2, -1).T.ravel()
    both = pa.concat_arrays([left.cast(pa.large_string()), right.cast(pa.large_string())]).take(pa.array(turn))
    at = 0
    for words in _paired(both):
        element, text = shingles(words, size)
        pair, side = text // 2, text % 2
        order = np.lexsort((element, pair))
        element, pair, side = element[order], pair[order], side[order]
        first = np.flatnonzero(np.append(True, (element[1:] != element[:-1]) | (pair[1:] != pair[:-1])))[:len(element)]
        n = (len(words.first) - 1) // 2
        if len(element):
            on_right = np.add.reduceat(side, first)
            on_left = np.add.reduceat(1 - side, first)
            shared = np.bincount(pair[first], np.minimum(on_left, on_right), n)
            either = np.bincount(pair[first], np.maximum(on_left, on_right), n)
            found[at:at + n] = shared / np.maximum(either, 1)
        at += n
    return found


def _paired(both: pa.Array):
    """Words of an even number of texts at a time, so that no pair is split."""
    step = 64
    for start in range(0, len(both), step):
        yield from hashed_words(both[start:start + step], block_bytes=2 ** 62)
