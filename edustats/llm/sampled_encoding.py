"""Sampled SentencePiece encoding, and decoding that restores every text.

A forward pass sums the probability of all segmentations up to each node of the
lattice. A backward pass then draws the pieces of each word from its end, each
with its exact posterior probability. The draws are hashes of the row's key, the
word's place and the step, so a row is always encoded alike, wherever it runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.llm.pieces import Lattice, Pieces, blocks, groups, load_pieces, model_bytes, piece_texts
from edustats.llm.words import mix, text_blocks, text_buffer, unit

#: Text that is sampled together. The arrays of a lattice take many times its bytes.
SAMPLED_BYTES = 250_000


def edge_steps(lattice: Lattice, pieces: Pieces, sharpness: float) -> np.ndarray:
    """For every edge its node number plus the cumulative posterior within the node."""
    total = np.zeros(lattice.nodes)
    steps = np.zeros(len(lattice.node))
    for part in lattice.level:
        node = lattice.node[part]
        at = groups(node)
        size = np.diff(np.append(at, len(node)))
        score = total[lattice.start[part]] + sharpness * pieces.score[lattice.piece[part]]
        top = np.maximum.reduceat(score, at)
        weight = np.exp(score - np.repeat(top, size))
        mass = np.add.reduceat(weight, at)
        total[node[at]] = top + np.log(mass)
        share = np.cumsum(weight / np.repeat(mass, size))
        share -= np.repeat(share[at] - weight[at] / mass, size)
        share[np.append(at[1:], len(node)) - 1] = 1.0
        steps[part] = node + np.minimum(share, 1.0)
    return steps


def sample_pieces(lattice: Lattice, steps: np.ndarray, word: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a segmentation of every pre-token; returns all pieces and the number of each."""
    node, open_ = lattice.terminal[word], np.arange(len(word))
    drawn, count, turn = [], np.zeros(len(word), np.int64), 0
    while len(open_):
        turn += 1
        chance = unit(mix(seed[open_] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2 ** 64)))
        edge = np.searchsorted(steps, node + chance)
        drawn.append((open_, lattice.piece[edge]))
        count[open_] += 1
        node = lattice.start[edge]
        open_, node = open_[node > 0], node[node > 0]
    end = np.cumsum(count)
    out = np.zeros(int(end[-1]) if len(end) else 0, np.int32)
    for i, (at, piece) in enumerate(drawn):
        out[end[at] - 1 - i] = piece
    return out, count


def encode_sampled(docs: DataFrame, key: str = "doc_id", text: str = "text", sharpness: float = 1.0,
                   model_path: str | None = None, decoded: str | None = None) -> DataFrame:
    """Append ``ids``, a segmentation of ``text`` drawn at random but fixed by ``key``.

    A piece sequence is drawn in proportion to its probability to the power
    ``sharpness``. NULL stays NULL and an empty text has no ids. Equal rows get
    equal ids. Returns (key, ids), and with ``decoded`` a column of that name with
    the text read back from the ids, without sending them to another Python process.
    """
    model = model_bytes(model_path)
    names = [key, "ids", *([decoded] if decoded else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for rows in text_blocks(text_buffer(batch.column(1))[1], SAMPLED_BYTES):
                yield from encoded(batch.slice(rows.start, rows.stop - rows.start), pieces)
                # Spark holds a worker to what it takes at its highest, so memory is given back between blocks.
                pa.default_memory_pool().release_unused()

    def encoded(batch: pa.RecordBatch, pieces: Pieces) -> Iterator[pa.RecordBatch]:
        seeds = np.asarray(batch.column(2)).astype(np.int64).view(np.uint64)
        for block in blocks(batch.column(1), pieces):
            rows, size = block.rows, np.diff(block.first)
            place = np.arange(len(block.word)) - np.repeat(block.first[:-1], size)
            seed = mix(np.repeat(seeds[rows], size) ^ mix(place.astype(np.uint64) + np.uint64(1)))
            ids, count = sample_pieces(block.lattice, edge_steps(block.lattice, pieces, sharpness), block.word, seed)
            ends = np.append(0, np.cumsum(count))[block.first]
            source = batch.column(1)[rows]
            filled = np.asarray(pc.fill_null(pc.binary_length(source), 0)) > 0
            # The space in front of an empty text is not worth a token.
            sizes = np.where(filled, np.diff(ends), 0)
            ids = ids[np.repeat(filled, np.diff(ends))]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids),
                                             mask=source.is_null())
            columns = [batch.column(0)[rows], lists]
            if decoded:
                columns.append(texts_of(lists, piece_texts(model)))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(key, text, F.xxhash64(key).alias("_seed"))
    text_back = f", `{decoded}` string" if decoded else ""
    return rows.mapInArrow(encode, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids array<int>{text_back}")


def texts_of(column: pa.ListArray, names: pa.Array) -> pa.Array:
    """The texts that lists of piece ids stand for; NULL stays NULL, unknown ids read as nothing."""
    ids = column.flatten()
    pieces = names.take(pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(names))), ids, None))
    ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(pieces), 0)))
    ends = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0)))]
    data = memoryview(pieces.buffers()[2] or b"")
    # Every text was encoded with a space in front.
    return pa.array([str(data[start + 1:end], "utf-8", "replace") if known else None for start, end, known in zip(
        ends[:-1], ends[1:], column.is_valid().to_pylist(), strict=True)], pa.string())


def decode(encoded: DataFrame, ids: str = "ids", text: str = "text", model_path: str | None = None) -> DataFrame:
    """Append the text that ``ids`` stand for; NULL stays NULL, unknown ids read as nothing."""
    model = model_bytes(model_path)

    @F.arrow_udf("string")
    def joined(column: pa.Array) -> pa.Array:
        return texts_of(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, piece_texts(model))

    return encoded.withColumn(text, joined(ids))
