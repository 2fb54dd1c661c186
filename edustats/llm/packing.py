"""Documents packed into training sequences by a grouping genetic algorithm.

Documents are tokenized and cut into pieces that fit a sequence. Whole pieces
of full length are sequences of their own; the others are spread over blocks of
bounded size. Several islands evolve packings of each block: a crossover puts
the fullest bins of one packing into another, drops the bins that hold the same
documents, and puts the displaced ones where they fit best. After each epoch the
best packing of every island migrates to the next one. A block stops as soon as
no smaller number of sequences is possible.
"""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.session import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer splits a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 2
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_pieces(docs: DataFrame, capacity: int, ranks_path: str | None = None) -> DataFrame:
    """Tokenize every document, end it with id ``END`` and cut it where it exceeds ``capacity``.

    Only the first piece of a longer document may be shorter than ``capacity``.
    Returns doc_id, piece, start, length and the CRC-32 of the little-endian ids.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                at, to = 0, len(ids) % capacity or min(len(ids), capacity)
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, at, to - at, zlib.crc32(ids[at:to])))
                    at, to = to, to + capacity
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


class Packer:
    """Packings of one block: lists of bins, each a list of item numbers."""

    def __init__(self, lengths: list[int], capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.least = -(-sum(lengths) // capacity)
        self.random = random.Random(seed)

    def best_fit(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put the items, longest first, each into the open bin that it fills most."""
        room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_ = 0  # bit r is set if a bin has r tokens left
        for i, members in enumerate(bins):
            left = self.capacity - sum(self.lengths[x] for x in members)
            room[left].append(i)
            open_ |= 1 << left
        for item in sorted(items, key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[item]
            fits = open_ >> size
            if fits:
                left = size + (fits & -fits).bit_length() - 1
                at = room[left].pop()
                if not room[left]:
                    open_ ^= 1 << left
            else:
                left, at = self.capacity, len(bins)
                bins.append([])
            bins[at].append(item)
            room[left - size].append(at)
            open_ |= 1 << (left - size)
        return bins

    def fill(self, members: list[int]) -> int:
        return sum(self.lengths[x] for x in members)

    def worth(self, bins: list[list[int]]) -> tuple[int, float]:
        """Fewer bins are better, then fuller ones beside emptier ones."""
        return len(bins), -sum(self.fill(b) ** 2 for b in bins)

    def cross(self, one: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        """Inject the fullest bins of ``other`` into ``one`` and best-fit what they displace."""
        ranked = sorted(other, key=self.fill, reverse=True)
        injected = ranked[:max(1, int(len(ranked) * self.random.uniform(0.2, 0.8)))]
        there = {x for members in injected for x in members}
        kept = [members for members in one if there.isdisjoint(members)]
        # The emptiest bin is opened as well, or two equal parents would only reproduce.
        if kept:
            kept.remove(min(kept, key=self.fill))
        placed = there.union(*kept)
        return self.best_fit([list(b) for b in injected + kept], [x for x in range(len(self.lengths)) if x not in placed])

    def evolve(self, elites: list[list[list[int]]], population: int = 6, generations: int = 12) -> list[list[int]]:
        """The best packing found from the elites and random starts."""
        people = elites or [self.best_fit([], list(range(len(self.lengths))))]
        if min(map(len, people)) > self.least:
            while len(people) < population:
                start = self.random.sample(range(len(self.lengths)), len(self.lengths) // 4)
                first = self.best_fit([], start)
                rest = set(range(len(self.lengths))).difference(start)
                people.append(self.best_fit(first, list(rest)))
        for _ in range(generations):
            people.sort(key=self.worth)
            if len(people[0]) <= self.least:
                break
            one, other = self.random.sample(people[:-1], 2)
            people[-1] = self.cross(one, other)
        return min(people, key=self.worth)


def pack(spark: SparkSession, docs: DataFrame, capacity: int = 1024, block_items: int = 8192, islands: int = 2,
         epochs: int = 2, ranks_path: str | None = None) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. NULL and empty texts are a single end token, and
    repeated rows are packed once each.
    """
    pieces = stored(spark, token_pieces(docs, capacity, ranks_path), "token-pieces")
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = pieces.where(F.col("length") < capacity)
    n_blocks = max(1, -(-parts.count() // block_items))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # Rows are dealt by a hash of their place in the stored table, so equal rows spread too.
    dealt = parts.withColumn("_at", F.xxhash64(F.monotonically_increasing_id()))
    blocks = stored(spark, dealt.groupBy(F.pmod("_at", F.lit(n_blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_at", *names))).alias("items")), "packing-blocks")

    def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packer = Packer(row["lengths"], capacity, row["block"] * 1009 + row["island"] * 31 + len(row["elites"]))
                best = packer.evolve([_bins(elite) for elite in row["elites"]])
                bin_of, offset = np.zeros(len(row["lengths"]), np.int32), np.zeros(len(row["lengths"]), np.int32)
                for number, members in enumerate(best):
                    at = 0
                    for item in members:
                        bin_of[item], offset[item] = number, at
                        at += row["lengths"][item]
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "island": row["island"], "n_bins": len(best), "bins": bin_of, "offsets": offset}],
                    schema=pa.schema([("block", pa.int64()), ("island", pa.int32()), ("n_bins", pa.int32()),
                                      ("bins", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))]))

    solved = "block long, island int, n_bins int, bins array<int>, offsets array<int>"
    lengths = blocks.select("block", F.col("items.length").alias("lengths"))
    island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    best = None
    for _ in range(epochs):
        if best is None:
            start = lengths.select("block", "lengths", island, F.array().cast("array<array<int>>").alias("elites"))
        else:
            # Each island goes on from its own best packing and that of its neighbour.
            elites = best.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("island", "bins"))).alias("all"))
            start = lengths.join(elites, "block").select("block", "lengths", island, "all").select(
                "block", "lengths", "island", F.array(F.get("all.bins", F.col("island")), F.get(
                    "all.bins", F.pmod(F.col("island") + 1, F.lit(islands)))).alias("elites"))
        best = stored(spark, start.repartition(n_blocks * islands, "block", "island").mapInArrow(evolve, solved), "packings")
    chosen = best.groupBy("block").agg(F.min_by(F.struct("bins", "offsets"), F.struct("n_bins", "island")).alias("_best"))
    packed = (blocks.join(chosen, "block")
              .select("block", F.explode(F.arrays_zip("items", F.col("_best.bins").alias("bins"),
                                                      F.col("_best.offsets").alias("offsets"))).alias("_one"))
              .select(*(F.col(f"_one.items.{c}").alias(c) for c in names),
                      (F.col("block") * 2 ** 31 + F.col("_one.bins")).alias("sequence_id"),
                      F.col("_one.offsets").cast("long").alias("offset")))
    return packed.union(whole)


def _bins(bin_of: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(bin_of) + 1)]
    for item, number in enumerate(bin_of):
        bins[number].append(item)
    return bins
