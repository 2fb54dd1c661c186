"""Subtitle cues, the search index and ordered operators on small and long files made up for the test."""

import random

from pyspark.sql import functions as F

from edustats.operators.sequences import carry_forward, exact_medians
from edustats.plans import subtitles

LINES = "file_name STRING, course_id BIGINT, line_no INT, line STRING"


def lines_of(spark, text, name="c1-ch1-u1.srt"):
    return spark.createDataFrame([(name, 1, 2 * i + 1, line) for i, line in enumerate(text)], LINES)


def test_cues_of_odd_lines(spark):
    text = ["﻿1\r", "00:00:01,500 --> 00:00:02,000\r", "Hello  <i>there</i>\r", "\tand you \r", "\r",
            "never shown", "7", "00:01:00,000 --> 00:01:01,000", "12", "13", "01:00:00,000 --> 01:00:00,001", "",
            "0:00:09,000 --> 00:00:10,000", "99:59:59,999 --> 00:00:00,000", "42", "last"]
    got = sorted(tuple(r) for r in subtitles.subtitle_cues(lines_of(spark, text)).collect())
    name = "c1-ch1-u1.srt"
    assert got == [(name, 3, 1, 1500, 2000, "Hello  <i>there</i> and you"), (name, 15, 1, 60000, 61000, "12"),
                   (name, 21, 1, 3600000, 3600001, ""), (name, 27, 1, 359999999, 0, "42 last")]
    aside = subtitles.unreadable_timing_lines(lines_of(spark, text)).collect()
    assert [r.line for r in aside] == ["0:00:09,000 --> 00:00:10,000"]


def test_cue_text_across_slices_of_a_long_file(spark, monkeypatch):
    monkeypatch.setattr(subtitles, "SLICE_LINES", 7)
    text = []
    for i in range(60):
        text += [str(i), f"00:00:{i:02},000 --> 00:00:{i:02},900", *(f"{i} says {j}" for j in range(i % 9))]
        text += [""] if i % 2 else []
    got = {r.start_ms // 1000: r.text for r in subtitles.subtitle_cues(lines_of(spark, text)).collect()}
    assert got == {i: " ".join(f"{i} says {j}" for j in range(i % 9)) for i in range(60)}


def test_one_word_reads_its_part_of_the_index(spark, scratch):
    rng = random.Random(1)
    words = [rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 5) for _ in range(300)]
    text = [x for i, w in enumerate(words) for x in (f"00:{i // 60:02}:{i % 60:02},000 --> 00:59:00,000", w, "")]
    lines = lines_of(spark, ["bxx before any cue", *text]).union(lines_of(spark, ["BXX!"], "c1-ch2-u1.srt"))
    index = subtitles.subtitle_search_index(lines, spark.createDataFrame([("axx",), (None,)], "word STRING"))
    subtitles.write_search_index(index, f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index")
    assert stored.where("word = 'axx'").count() == 0 and {r.word for r in stored.collect()} == {*words, "bxx", "before", "any", "cue"} - {"axx"}
    found = subtitles.find_word(spark, f"{scratch}/index", "bxx")
    assert sorted((r.file_name, r.hits, r.first_line, r.first_ms) for r in found.collect()) == [
        ("c1-ch1-u1.srt", 1 + words.count("bxx"), 1, None), ("c1-ch2-u1.srt", 1, 1, None)]
    word = next(w for w in words if w != "axx" and w != "bxx")
    first = subtitles.find_word(spark, f"{scratch}/index", word).first()
    assert first.first_ms == 1000 * words.index(word) and first.hits == words.count(word)
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(initial" in plan and "EqualTo(word,bxx)" in plan


def test_carry_forward_equals_a_loop(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 2), at, rng.choice([None, None, at])) for at in rng.sample(range(2000), 300)]
    want, last = [], {}
    for key, at, value in sorted(rows, key=lambda r: r[1]):
        last[key] = at if value is not None else last.get(key)
        want.append((key, at, last[key]))
    got = carry_forward(spark.createDataFrame(rows, "key INT, at LONG, v LONG"), ["key"], "at", "v", slice_width=50)
    assert sorted(map(tuple, got.select("key", "at", "last_v").collect()), key=lambda r: r[1]) == want


def test_medians_of_hot_and_small_keys(spark):
    rows = spark.range(5001).select((F.col("id") % 7 == 0).cast("int").alias("k"), (F.col("id") * 37 % 1009).alias("v"))
    rows = rows.union(spark.createDataFrame([(5, 4), (5, 9), (6, 3), (7, None)], "k INT, v LONG"))
    want = {r.k: r.m for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert {r.k: r.median for r in exact_medians(spark, rows, "k", "v").collect()} == want
