"""Aligned tokens against a plain walk over both token lists, on texts made up for the test."""

import base64
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from edustats.llm import token_alignment as ta

TEXTS = ["The cat sat on the mat, unbelievably.", "", None, "x", " leading  and  double spaces \n\n tabs\t", "Ωmega und zwei Räume 🙂🙂",
         "a ▁ mark that pieces cannot give back", "<|endoftext|> <s> </s> <unk> <0x41>", "naïve café ﬁne Ａ", "z" * 5000,
         "The cat sat on the mat, again and again.", "▁", "日本語のテキスト", "\r\n", "line\nline\nline", "end "]


def by_walking(texts):
    """Per text: A ids, B ids and the groups as pairs of id lists."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        a_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}

    def b_bytes(i):
        name = b_tokens.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if b_tokens.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        a = a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokens.encode(text or "")
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            yield [], [], []
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            one, other = [a[i]], [b[j]]
            reach = [len(a_bytes[a[i]]), len(b_bytes(b[j]))]
            i, j = i + 1, j + 1
            while reach[0] != reach[1]:
                if reach[0] < reach[1]:
                    one.append(a[i])
                    reach[0] += len(a_bytes[a[i]])
                    i += 1
                else:
                    other.append(b[j])
                    reach[1] += len(b_bytes(b[j]))
                    j += 1
            groups.append((one, other))
        yield a, b, groups


def test_alignment_equals_a_walk_over_both_lists(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], None, None), (None, TEXTS[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, links long").repartition(3)
    walked = list(by_walking([row[1] for row in rows]))
    pairs = Counter((one[-1], other[-1]) for _, _, groups in walked for one, other in groups)
    top = Counter()
    for (_, b), n in pairs.items():
        top[b] = max(top[b], n)
    want = Counter()
    for (doc_id, *_), (a, b, groups) in zip(rows, walked, strict=True):
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in groups)
        links = [(one[-1], other[-1]) for one, other in groups]
        want[doc_id, len(a), len(b), len(groups), text, sum(pairs[x] == top[x[1]] for x in links), sum(pairs[x] for x in links)] += 1
    assert sum(bool(groups) for _, _, groups in walked) > 10
    aligned = ta.align(docs)
    counts = ta.count_links(aligned)
    got = ta.sum_links(aligned, counts, ta.most_frequent_partner(counts))
    assert Counter(map(tuple, got.collect())) == want
    a_of, b_of = ta.vocabularies(*ta.vocabulary_files(None, None)).pairs()
    assert {(a_of[i], b_of[i]): counts[i] for i in np.flatnonzero(counts)} == pairs


def test_galloping_finds_every_place():
    rng = random.Random(1)
    for size in (1, 2, 17, 300, 5000):
        among = sorted(rng.sample(range(20_000), size))
        ends = sorted(rng.sample(range(among[-1] + 1), min(among[-1] + 1, rng.randint(1, 400))))
        assert ta.gallop(np.array(ends), np.array(among)).tolist() == [bisect_left(among, x) for x in ends]


def test_empty_table(spark):
    aligned = ta.align(spark.createDataFrame([], "doc_id long, text string"))
    counts = ta.count_links(aligned)
    assert counts.sum() == 0 and ta.sum_links(aligned, counts, ta.most_frequent_partner(counts)).count() == 0
