"""Word pieces of a SentencePiece model and the lattices of words over them.

A text gets one space in front, and every piece is its bytes with plain
spaces. No piece reaches from one word into the space before the next, so a
text is cut there into pre-tokens, whose lattices are independent. The distinct
pre-tokens of a block of text form a trie; words with a common beginning share
its nodes, edges and scores.

A model trained by merges stores ranks, not probabilities; they are read as a
frequency that falls with the rank (Zipf's law). Bytes no piece covers are
encoded by the model's byte pieces, so every text can be encoded and decoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from edustats.llm.words import _run_hashes, text_blocks, text_buffer

PIECE_MODEL = "piece_bpe_32k.model"


def model_bytes(path: str | None = None) -> bytes:
    """The model file; by default ``PIECE_MODEL`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


@dataclass
class Pieces:
    """The vocabulary as arrays; ``step[state, byte]`` walks its prefix tree, -1 leads nowhere."""

    text: list[bytes]
    score: np.ndarray
    step: np.ndarray
    piece: np.ndarray
    byte_piece: np.ndarray
    alone: np.ndarray


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = processor.vocab_size()
    text, byte_piece = [b""] * n, np.zeros(256, np.int32)
    tree: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}
    inner: set[int] = set()
    for i in range(n):
        name = processor.id_to_piece(i)
        if processor.is_byte(i):
            value = int(name[3:-1], 16)
            text[i], byte_piece[value] = bytes([value]), i
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            text[i] = name.replace("▁", " ").encode()
            state = 0
            for byte in text[i]:
                state = tree.setdefault((state, byte), len(tree) + 1)
            ends[state] = i
            if len(text[i]) > 1:
                inner.update(text[i])
    step = np.full((len(tree) + 1, 256), -1, np.int32)
    for (state, byte), to in tree.items():
        step[state, byte] = to
    piece = np.full(len(tree) + 1, -1, np.int32)
    piece[list(ends)] = list(ends.values())
    score = np.array([processor.get_score(i) for i in range(n)])
    if score.min() < -1000:
        score = -np.log(np.clip(-score, 0, n) + 3.0)
    alone = np.ones(256, bool)
    alone[list(inner)] = False
    score[byte_piece] = score.min() - 10.0
    return Pieces(text, score, step, piece, byte_piece, alone)


@dataclass
class Lattice:
    """All segmentations of the distinct pre-tokens of a block, as edges of their trie.

    Edge e ends at node ``node[e]`` (ascending), begins at ``start[e]`` and
    stands for ``piece[e]``; ``level`` cuts the edges by the depth of their end.
    """

    nodes: int
    node: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    level: list[slice]
    terminal: np.ndarray


@dataclass
class Block:
    """A run of texts; pre-token i of it is ``word[i]`` among the distinct ones."""

    rows: slice
    first: np.ndarray
    word: np.ndarray
    lattice: Lattice


@lru_cache(maxsize=1)
def piece_texts(model: bytes) -> pa.Array:
    """The bytes of every piece, empty for control pieces: all that decoding needs."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pa.array([bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i)
                     else b"" if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
                     else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.vocab_size())],
                    pa.large_binary())


def blocks(column: pa.Array, pieces: Pieces) -> Iterator[Block]:
    """The pre-tokens of every text and the lattice of the distinct ones, block by block."""
    column = pc.binary_join_element_wise(pa.scalar("", pa.large_string()),
                                         column.cast(pa.large_string()).fill_null(""), pa.scalar(" ", pa.large_string()))
    data, offsets = text_buffer(column)
    for rows in text_blocks(offsets):
        bounds = offsets[rows.start:rows.stop + 1] - offsets[rows.start]
        part = data[offsets[rows.start]:offsets[rows.stop]]
        space, alone = part == 32, pieces.alone[part]
        begins = alone.copy()
        begins[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
        begins[bounds[:-1]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(part))
        _, one, word = np.unique(_run_hashes(part, start, end), return_index=True, return_inverse=True)
        yield Block(rows, np.searchsorted(start, bounds), word, _lattice(part, start[one], end[one], pieces))


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of every member and its place in the group."""
    group = np.repeat(np.arange(len(count)), count)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)


def _lattice(part: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> Lattice:
    length = end - start
    at_node = np.zeros(len(start), np.int64)
    words = np.arange(len(start))
    total, first_of_level = 1, 0
    # Open spans: a beginning (trie node) and a state in the vocabulary, grouped by the node reached.
    span_count = np.zeros(1, np.int64)
    span_from = span_state = np.zeros(0, np.int64)
    found, level, seen = [], [], 0
    depth = 0
    while True:
        words = words[length[words] > depth]
        if not len(words):
            break
        key = at_node[words] * 256 + part[start[words] + depth]
        key, which = np.unique(key, return_inverse=True)
        at_node[words] = total + which
        parent, byte = key // 256, key % 256
        # A child carries on the spans of its parent, and one that begins there.
        local = parent - first_of_level
        before = np.cumsum(span_count) - span_count
        child, place = _spread(span_count[local] + 1)
        fresh = place == span_count[local][child]
        old = np.minimum(before[local][child] + place, max(len(span_from) - 1, 0))
        begin = np.where(fresh, parent[child], span_from[old] if len(span_from) else 0)
        state = np.where(fresh, 0, span_state[old] if len(span_state) else 0)
        state = pieces.step[state, byte[child]]
        alive = state >= 0
        child, begin, state = child[alive], begin[alive], state[alive]
        piece = pieces.piece[state]
        whole = piece >= 0
        # The byte piece comes with every child, so each node can be reached.
        ends = np.concatenate([child[whole], np.arange(len(key))])
        order = np.argsort(ends, kind="stable")
        found.append((ends[order] + total, np.concatenate([begin[whole], parent])[order],
                      np.concatenate([piece[whole], pieces.byte_piece[byte]])[order]))
        level.append(slice(seen, seen + len(order)))
        seen += len(order)
        span_count = np.bincount(child, minlength=len(key))
        span_from, span_state = begin, state
        first_of_level, total, depth = total, total + len(key), depth + 1
    node, begin, piece = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (
        zip(*found, strict=True) if found else ((), (), ())))
    return Lattice(total, node, begin, piece, level, at_node)


def groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
