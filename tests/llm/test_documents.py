"""Operations on documents against plain Python versions, on rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from edustats.llm import (
    near_duplicates, packing, quality_rules, repeated_passages, sampled_encoding, surrogates, token_counts,
)
from edustats.llm.pieces import load_pieces, model_bytes

SCHEMA = "doc_id long, text string, source string, _new string"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("aeioust") + "".join(rng.choice("abdegilmnorst") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def changed(words, seed, n):
    rng, out = random.Random(seed), list(words)
    for at in rng.sample(range(len(out)), n):
        out[at] = f"changed{seed}x{at}"
    return out


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 300), prose(2, 70)
    texts = {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(changed(base, 3, 3)), 4: " ".join(changed(base, 4, 60)),
        5: " ".join(prose(5, 100) + shared + prose(6, 80)), 6: " ".join(prose(7, 90) + changed(shared, 8, 1) + prose(9, 60)),
        7: "", 8: None, 9: " \n\t ", 10: "word " * 500, 11: "Ωmega ▁ und\tzwei  Räume\r\n🙂 <|endoftext|>", 12: "short",
        13: "x" * 30000, 14: " ".join(prose(10, 6000)),
    }
    rows = [(i, t, "a", "b") for i, t in texts.items()] + [(1, texts[1], "again", None), (None, texts[5], None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates(spark, docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert got == {i: 1 if i in (1, 2, 3) else i for i in range(1, 15)}


def test_near_duplicates_within_a_template(spark):
    # Every two documents share 172 of 200 words in a row (similarity below 0.8); planted pairs share 12 more.
    template, rows = prose(20, 172), []
    for i in range(600):
        pair = prose(f"pair {i // 2}", 12) if i < 120 else prose(f"own {i}", 12)
        rows.append((i, " ".join(template + pair + prose(f"rest {i}", 16))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in range(600)}


def test_near_duplicates_where_many_share_every_shingle(spark, monkeypatch):
    # Each document has its own words at four places of one text. Those with other places are less similar than 0.8,
    # those with the same places more so, though all they share is in most other documents as well.
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rng, text, places, rows = random.Random(4), prose("shared", 300), [], []
    while len(places) < 120:
        new = set(rng.sample(range(49), 4))
        places += [new] if all(len(new & other) < 2 for other in places) else []
    for i in range(160):
        words = list(text)
        for at in places[i % 120]:
            words[6 * at + 2:6 * at + 4] = [f"own{i}x{at}", f"own{i}y{at}"]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert got == {i: i % 120 for i in range(160)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(1, 2 ** 62, 300), rng.integers(1, 2 ** 62, 100)
    one, two = np.concatenate([shared, shared[:50]]), np.concatenate([shared, own])
    signature = near_duplicates.dart_signatures(
        np.concatenate([one, two]).astype(np.uint64), np.repeat([0, 1], [len(one), len(two)]), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - 300 / 450) < 0.04


def test_repeated_passages(spark, docs):
    rows = repeated_passages.repeated_passages(spark, docs).collect()
    found = {(r.doc_id, r.source_id): r for r in rows}
    assert {(2, 1), (3, 1), (6, 5)} <= set(found) and not {7, 8, 9, 10, 12, 13, 14} & {r.doc_id for r in rows}
    passage = found[6, 5]
    assert abs(passage.start - 90) <= 2 and abs(passage.end - 160) <= 2 and passage.source_start - 100 <= 2
    cut = repeated_passages.without_passages(docs, spark.createDataFrame(rows))
    assert cut.columns == docs.columns and cut.count() == docs.count()
    text = {r.doc_id: r.text for r in cut.collect()}
    assert text[2] == "" and text[8] is None and len(words(text[6])) == 220 - passage.n_words


def test_passages_whose_parts_stand_in_other_documents(spark):
    shared, phrase = prose(30, 60), prose(31, 5)
    # Every eight words of the shared passage also stand in one of the first six documents.
    texts = [prose(f"before {k}", 40) + shared[10 * k:10 * k + 17] + prose(f"after {k}", 40) for k in range(6)]
    texts += [prose(32, 30) + shared + prose(33, 20), prose(34, 45) + shared + prose(35, 25),
              ["again"] * 300, prose(36, 10) + ["again"] * 200, phrase * 30, prose(37, 20) + phrase * 20 + prose(38, 20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.source_id) for r in repeated_passages.repeated_passages(spark, docs).collect()}
    assert got == {(7, 45, 105, 6), (9, 10, 210, 8), (11, 20, 120, 10)}


def test_changed_passages_whose_seeds_stand_in_earlier_documents(spark):
    shared = prose(40, 120)
    # The first 14 documents hold 17 words each of the passage that the last two share; one word in 30 differs there.
    texts = [prose(f"left {k}", 40) + shared[7 * k:7 * k + 17] + prose(f"right {k}", 40) for k in range(14)]
    texts += [prose(41, 30) + shared + prose(42, 20), prose(43, 45) + changed(shared, 44, 4) + prose(45, 25)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    row, = repeated_passages.repeated_passages(spark, docs).collect()
    assert (row.doc_id, row.source_id) == (15, 14) and abs(row.start - 45) <= 2 and abs(row.end - 165) <= 2


def test_a_seed_that_many_texts_repeat_does_not_stay_in_one_task(spark, monkeypatch):
    stored, plans, tables = repeated_passages.stored, {}, {}

    def noted(spark, df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        tables[purpose] = stored(spark, df, purpose)
        return tables[purpose]

    monkeypatch.setattr(repeated_passages, "stored", noted)
    phrase = prose(50, 12)
    docs = spark.createDataFrame([(i, " ".join(prose(f"own {i}", 20) + phrase * 10)) for i in range(12)] + [(3, None), (None, "a b")],
                                 "doc_id long, text string")
    rows = repeated_passages.repeated_passages(spark, docs).collect()
    assert {(r.doc_id, r.start, r.end, r.source_id) for r in rows} == {(i, 20, 140, 0) for i in range(1, 12)}
    # Spark splits the rows of one key only where both sides come straight from a shuffle.
    assert not any("Aggregate" in plans[purpose] for purpose in ("shared-seeds", "anchors"))
    pairs = tables["shared-seeds"].select("seed", "doc_id")
    assert tables["holders"].count() == pairs.distinct().count() < pairs.count()


def test_chain_follows_the_common_order():
    at = np.array([0, 5, 12, 40, 47, 60])
    source = np.array([100, 105, 112, 141, 148, 3])
    chains = repeated_passages.chain(at, source)
    assert (0, 47, 100, 148) in chains


def test_quality_measures(docs):
    for r in quality_rules.apply_rules(docs).collect():
        w, text = words(r.text), r.text or ""
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + j for i, x in enumerate(zip(w, w[1:], w[2:], strict=False)) if windows[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.quality.n_words, r.quality.word_chars, r.quality.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (r.quality.n_symbols, r.quality.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.quality.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_sampled_pieces_are_lossless_and_repeatable(docs):
    encoded = sampled_encoding.encode_sampled(docs)
    first = sorted((r.doc_id or 0, r.ids, r.text) for r in sampled_encoding.decode(encoded).collect() if r.ids is not None)
    again = sorted((r.doc_id or 0, r.ids) for r in encoded.repartition(5).collect() if r.ids is not None)
    assert [x[:2] for x in first] == again
    texts = {r.doc_id or 0: r.text for r in docs.collect() if r.text is not None}
    at_once = sampled_encoding.encode_sampled(docs, decoded="back").collect()
    assert sorted((r.doc_id or 0, r.ids, r.back) for r in at_once if r.ids is not None) == first
    assert all(text == texts[i] for i, _, text in first) and len(first) == docs.where("text is not null").count()


def test_token_counts_match_a_plain_search(docs):
    pieces = load_pieces(model_bytes())
    score = {}
    for i, piece in enumerate(pieces.text):
        score[piece] = max(score.get(piece, -1e9), pieces.score[i])

    def best(text):
        data = (" " + text).encode()
        found = [(0.0, 0)] + [(-1e18, 0)] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - 48), end):
                if data[start:end] in score:
                    value = found[start][0] + score[data[start:end]]
                    if value > found[end][0] + 1e-9:
                        found[end] = (value, found[start][1] + 1)
        return found[-1][1]

    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert got[7] == got[8] == 0
    for r in docs.where("doc_id in (1, 5, 10, 11, 12)").collect():
        assert got[r.doc_id] == best(r.text)


def test_packing_places_every_token_once(spark, docs):
    rows = packing.pack(spark, docs, capacity=256, block_items=8).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 256 and [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
    assert {r.doc_id: r.length for r in rows if r.doc_id in (7, 8)} == {7: 1, 8: 1}
    assert sum(r.doc_id == 1 and r.piece == 0 for r in rows) == 2
    assert len(sequences) <= sum(r.length for r in rows) / 256 + 4


def test_crossover_keeps_every_item():
    rng = random.Random(3)
    packer = packing.Packer([rng.randint(1, 90) for _ in range(200)], 100, 1)
    best = packer.evolve([])
    assert sorted(x for members in best for x in members) == list(range(200))
    assert all(packer.fill(members) <= 100 for members in best)


def test_surrogates(spark):
    # The persons, numbers and keys below are made up for this test.
    rows = [(1, "Mr. John Smith met Anna Berg. Mrs Smith called +1 (555) 555-1234.", "x", None),
            (1, "Dr Smith: JO.Berg@acme.co.uk or jo.berg@acme.co.uk, card 4111 1111 1111 1111, host 10.20.30.40", "y", None),
            (None, None, None, "z"), (3, "", None, None), (4, "nothing here 12.5", None, None)]
    out = surrogates.replace_personal_data(spark, spark.createDataFrame(rows, SCHEMA), "key").collect()
    text = {r.source: r.text for r in out if r.source}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) met (\w+) \w+\. Mrs (\w+) called \+1 \(\d{3}\) \d{3}-\d{4}\.", text["x"])
    second = re.fullmatch(r"Dr (\w+): (\S+@\S+\.uk) or (\S+@\S+\.uk), card (4\d{3}(?: \d{4}){3}), host (\S+)", text["y"])
    assert first[2] == first[4] == second[1] != "Smith" and second[2].lower() == second[3]
    assert first[1] in surrogates.GIVEN_NAMES["male"] and first[3] in surrogates.GIVEN_NAMES["female"]
    digits = [int(c) for c in second[4].replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    assert {r.text for r in out if not r.source} == {None, "", "nothing here 12.5"}


def test_later_mentions_of_a_person(spark):
    # The persons are made up for the test.
    text = "Mr Smith called. Smith said: Smith's and Mr Smith's dog, not Smithson's. Anna O'Brien left; O'Brien and Anna wrote."
    rows = [(1, text, "a", "b"), (2, "Smith is a trade, 3 < 4.", "c", "d")]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark, spark.createDataFrame(rows, SCHEMA), "key").collect()}
    got = re.fullmatch(r"Mr (\w+) called\. (\w+) said: (\w+)'s and Mr (\w+)'s dog, not Smithson's\. "
                       r"(\w+) (\w'\w+) left; (\w'\w+) and (\w+) wrote\.", out[1])
    assert len({*got.groups()[:4], "Smith"}) == 2 and got[5] == got[8] != "Anna" and got[6] == got[7] != "O'Brien"
    assert out[2] == rows[1][1]


def test_credentials_under_names_in_any_case(spark):
    # The credentials are made up for the test.
    values = ["q7Rt2mPx9w", "zk41LmQe8s", "hunter2hunter", "b5Yc0nVd3f"]
    text = 'TOKEN = "{}"\nAPI_KEY={}\nPassword: {}\ntoken={}'.format(*values)
    row = surrogates.replace_personal_data(spark, spark.createDataFrame([(1, text, "a", "b")], SCHEMA), "key").first()
    assert row.n_entities == 4 and not any(v in row.text for v in values)


def test_formats_with_too_few_surrogates(spark):
    # All persons, addresses and credentials are made up for the test.
    short = [a + b for a in "BDFGHJKL" for b in "aeiou"] + [a + b for a in "AEIOU" for b in "bdfgk"]
    texts = ["password: ********", "Mail 王小明@例子.中国 now", "Mr Gulnara Petrov and Gulnara left", "Olivia Brown and Noah Garcia",
             *(f"Mr {name} came" for name in short), *(f"host {i // 10 + 1}.{i % 10}.3.4 up" for i in range(90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark, docs, "key").collect()}
    assert out[0] == texts[0]
    assert re.fullmatch(r"Mail [\u4e00-\u9fff]{3}@[\u4e00-\u9fff]{2}\.中国 now", out[1]) and out[1] != texts[1]
    person = re.fullmatch(r"Mr (\w+) (\w+) and (\w+) left", out[2])
    assert person[1] == person[3] != "Gulnara" and person[2] != "Petrov"
    assert not set(re.findall(r"\w+", out[3])) & {"Olivia", "Brown", "Noah", "Garcia"}
    names = [out[i].split()[1] for i in range(4, 4 + len(short))]
    assert len({*names, *short}) == 2 * len(short) and max(map(len, names)) < 6
    hosts = [out[i].split()[1] for i in range(4 + len(short), len(texts))]
    assert len({*hosts, *(text.split()[1] for text in texts[-90:])}) == 180
    assert all(re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", host) for host in hosts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(spark, none).count() == 0
    assert repeated_passages.repeated_passages(spark, none).count() == 0
    assert surrogates.replace_personal_data(spark, none, "key").count() == 0
    assert packing.pack(spark, none).count() == 0
    assert quality_rules.apply_rules(none).count() == token_counts.count_tokens(none).count() == 0
    assert sampled_encoding.decode(sampled_encoding.encode_sampled(none)).count() == 0
