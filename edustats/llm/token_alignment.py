"""Alignment of two tokenizers over the same texts.

A byte-level tokenizer (A) and a word-piece tokenizer (B) cut each text, with a
space in front, into tokens. Byte offsets where tokens of both end cut the text
into groups, the smallest stretches that both tokenizers cover with whole
tokens. These offsets are found by galloping: every end of the shorter list
steps through the longer one by doubling strides, then searches between the
last two. The ranks of the common ends give the tokens of each group.

Two tokens that end together are a link. One of them is then a suffix of the
other, so the vocabularies alone bound the number of different links: fewer than
the bytes of all tokens together. Each has a fixed number, and counts over any
corpus fit one small array.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.llm.packing import RANKS_FILE, _tokenizer
from edustats.llm.pieces import model_bytes
from edustats.llm.words import text_blocks, text_buffer

BLOCK_BYTES = 1_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and the numbers of their links."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = _tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_is_byte = np.array([self.b.is_byte(i) for i in range(len(names))])
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if byte else name.replace("▁", " ").encode()
                        for name, byte in zip(names, self.b_is_byte, strict=True)]
        self.a_size = np.array([len(x) for x in self.a_bytes])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        # An A token has a number for each B token that is a suffix of it (0 for the byte token), and a B token
        # one for each shorter A token.
        self.a_first = np.cumsum(self.a_size + 1) - self.a_size - 1
        self.b_first = np.cumsum(self.b_size) - self.b_size + int((self.a_size + 1).sum())
        self.n_links = int((self.a_size + 1).sum() + self.b_size.sum())
        self.b_array = pa.array(self.b_bytes, pa.large_binary())
        # Ids as written in a list of groups: with what follows inside a side, after it, and after the last group.
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(names)))
                                 for mark in (",", "|", ";", "")], pa.large_string())

    def link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair of tokens, one of which is a suffix of the other."""
        inner = np.where(self.b_is_byte[b], 0, self.b_size[b])
        return np.where(self.b_size[b] <= self.a_size[a], self.a_first[a] + inner, self.b_first[b] + self.a_size[a])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B id of every number; -1 where no such token exists."""
        a_of, b_of = np.full(self.n_links, -1), np.full(self.n_links, -1)
        a_id = {text: i for i, text in enumerate(self.a_bytes)}
        b_id = {text: i for i, text in enumerate(self.b_bytes) if not self.b_is_byte[i]}
        byte_id = {text: i for i, text in enumerate(self.b_bytes) if self.b_is_byte[i]}
        for a, text in enumerate(self.a_bytes):
            at = self.a_first[a]
            a_of[at:at + len(text) + 1] = a
            b_of[at] = byte_id.get(text[-1:], -1)
            b_of[at + 1:at + len(text) + 1] = [b_id.get(text[-size:], -1) for size in range(1, len(text) + 1)]
        for b, text in enumerate(self.b_bytes):
            at = self.b_first[b]
            b_of[at:at + len(text)] = b
            a_of[at + 1:at + len(text)] = [a_id.get(text[-size:], -1) for size in range(1, len(text))]
        return a_of, b_of


@lru_cache(maxsize=1)
def vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    return Vocabularies(ranks, model)


def vocabulary_files(ranks_path: str | None, model_path: str | None) -> tuple[bytes, bytes]:
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read(), model_bytes(model_path)


def gallop(ends: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place in ``among`` of the first value not below each of ``ends``.

    Both ascend, and the last value of ``among`` is not below any of ``ends``.
    Every sixteenth end is placed first; the others start from there.
    """
    if len(ends) < 2:
        low = np.zeros(len(ends), np.int64)
    else:
        low = np.repeat(gallop(ends[::16], among), 16)[:len(ends)]
    high, step, open_ = low.copy(), 1, np.arange(len(ends))
    while len(open_ := open_[among[high[open_]] < ends[open_]]):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(among) - 1)
        step *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        right = among[middle] < ends[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of the values that they share; their last values are equal."""
    if len(a_ends) > len(b_ends):
        b_at, a_at = common_ends(b_ends, a_ends)
        return a_at, b_at
    place = gallop(a_ends, b_ends)
    shared = np.flatnonzero(b_ends[place] == a_ends) if len(place) else place
    return shared, place[shared]


@dataclass
class Alignment:
    """The tokens of a run of texts and their groups.

    Text i has A tokens ``a_first[i]:a_first[i + 1]``, likewise B tokens and
    groups; group g ends with A token ``a_end[g]`` and B token ``b_end[g]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray

    def group_first(self) -> np.ndarray:
        return np.searchsorted(self.a_end, self.a_first)


def _firsts(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[:len(column) + 1]


def align_texts(texts: list[str], v: Vocabularies) -> Alignment:
    """Tokenize the texts twice and cut them into groups.

    Empty texts, and those that the B tokens do not give back byte by byte, get no tokens.
    """
    a_lists = [v.a.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
    b_lists = v.b.encode(texts, num_threads=1)
    b_first = _firsts(np.array([len(ids) for ids in b_lists]))
    b = np.fromiter(chain.from_iterable(b_lists), np.int32, int(b_first[-1]))
    data, offsets = _buffers(v.b_array.take(pa.array(b)))
    at = offsets[b_first]
    good = np.array([bool(text) and data[at[i]:at[i + 1]].tobytes() == b" " + text.encode() for i, text in enumerate(texts)])
    b_count = np.diff(b_first)
    b = b[np.repeat(good, b_count)]
    a = np.concatenate([np.zeros(0, np.uint32), *(ids for ids, ok in zip(a_lists, good, strict=True) if ok)]).astype(np.int32)
    a_count = np.array([len(ids) for ids in a_lists])
    # Both lists of ends run through the same bytes, so the end of every text is a common one.
    a_end, b_end = common_ends(np.cumsum(v.a_size[a]), np.cumsum(v.b_size[b]))
    return Alignment(a, b, _firsts(a_count * good), _firsts(b_count * good), a_end, b_end)


def written_groups(x: Alignment, v: Vocabularies) -> pa.Array:
    """The groups of every text as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    n_groups = len(x.a_end)
    a_size, b_size = np.diff(x.a_end, prepend=-1), np.diff(x.b_end, prepend=-1)
    code = np.zeros(len(x.a) + len(x.b), np.int64)
    # The A tokens of a group stand behind all earlier B tokens, its B tokens behind its A tokens.
    a_at = np.arange(len(x.a)) + np.repeat(x.b_end + 1 - b_size, a_size)
    b_at = np.arange(len(x.b)) + np.repeat(x.a_end + 1, b_size)
    code[a_at], code[b_at] = x.a.astype(np.int64) * 4, x.b.astype(np.int64) * 4
    if n_groups:
        code[a_at[x.a_end]] += 1
        code[b_at[x.b_end]] += 2
        last = np.unique(x.group_first()[1:]) - 1
        code[b_at[x.b_end[last[last >= 0]]]] += 1
    _, offsets = _buffers(written := v.written.take(pa.array(code)))
    bounds = offsets[x.a_first + x.b_first]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), written.buffers()[2]])


def align(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Align the tokens of every document (doc_id, text).

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, groups
    (the ids of each group, ``a1,a2|b1;a3|b2,b3``) and links (the numbers of the
    pairs of tokens that end together). A document has no tokens if its text is
    NULL or empty, or if B changes it, as it does U+2581. Strings that name special tokens are
    plain text. Other columns are ignored.
    """
    files = vocabulary_files(ranks_path, model_path)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(*files)
        for batch in batches:
            for rows in text_blocks(text_buffer(batch.column(1))[1], BLOCK_BYTES):
                x = align_texts([text or "" for text in batch.column(1)[rows].to_pylist()], v)
                first = x.group_first()
                links = v.link(x.a[x.a_end], x.b[x.b_end]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], *(pa.array(np.diff(n)) for n in (x.a_first, x.b_first, first)),
                     written_groups(x, v).cast(pa.string()), pa.ListArray.from_arrays(first.astype(np.int32), links)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, ALIGNED)


def count_links(aligned: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> np.ndarray:
    """How often each link occurs in all rows of ``aligned``, by its number.

    Every task adds up its own array; the vocabularies bound its length, whatever the rows.
    """
    v = vocabularies(*vocabulary_files(ranks_path, model_path))
    n_links = v.n_links

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_links, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=n_links)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["link", "n"])

    sums = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_links, np.int64)
    counts[np.asarray(sums["link"])] = np.asarray(sums["n"])
    return counts


def most_frequent_partner(counts: np.ndarray, ranks_path: str | None = None, model_path: str | None = None) -> np.ndarray:
    """For every link number whether no other A token ends together with its B token more often."""
    b_of = vocabularies(*vocabulary_files(ranks_path, model_path)).pairs()[1]
    best = np.zeros(b_of.max() + 1, np.int64)
    known = b_of >= 0
    np.maximum.at(best, b_of[known], counts[known])
    return known & (counts == best[b_of])


def sum_links(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Put n_best (links that are ``best``) and count_sum (their ``counts`` added up) in place of the links."""
    names = [c for c in aligned.columns if c != "links"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(names))
            links, at = np.asarray(column.flatten()), _firsts(np.asarray(column.value_lengths()))
            sums = [np.diff(_firsts(values[links])[at]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(names).schema)
    return aligned.select(*names, "links").mapInArrow(add, f"{schema}, n_best long, count_sum long")
