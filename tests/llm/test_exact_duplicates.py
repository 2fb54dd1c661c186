"""Exact duplicates against a plain grouping of whole texts, on rows made up for the test."""

import hashlib
import re
from collections import Counter

import pytest

from edustats.llm.exact_duplicates import ContentTable, exact_duplicates

SCHEMA = "doc_id long, text string, first string, content string, row long"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = Counter()
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        keep, *rest = sorted(members)
        keep_id = None if keep[1] else keep[2]
        out[keep_id, keep_id, len(members), True, digest] += 1
        for member in rest:
            out[None if member[1] else member[2], keep_id, len(members), False, digest] += 1
    return out


@pytest.mark.parametrize("table_bytes", [96_000_000, 2_000])
def test_groups_equal_those_of_whole_texts(spark, table_bytes):
    rows = [(9, "a b c"), (4, "ab c"), (3, "abc "), (3, "abc "), (8, None), (7, ""), (None, " \t\n\v\f\r"), (None, "abc"),
            (20, "a bc"), (21, "abc "), (22, "x" * 50_000), (23, "x" * 49_999 + " x"), (24, "ABC"), (25, "é"), (26, "é")]
    rows += [(100 + i, f"text {i % 40} of many") for i in range(200)] + [(1000 + i, "the same everywhere") for i in range(300)]
    rows = [(doc_id, text, "clash", None, 5) for doc_id, text in rows]
    got = exact_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), table_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, got.collect())) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_table_still_finds_what_it_holds():
    table = ContentTable(400)
    assert table.find(b"a" * 1000, 1) == 1  # the first content goes in whatever its size
    assert table.find(b"b", 2) is None and table.find(b"a" * 1000, 3) == 1
