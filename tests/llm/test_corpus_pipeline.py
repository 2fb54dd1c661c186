"""The stages of the training corpus, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is that it was for on with as at by be this from have not".split()


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choice("abdegilmnorst") for _ in range(rng.randint(3, 8)))
            for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts], SCHEMA)


def test_rows_that_share_an_id(spark):
    one, two, passage = prose(1, 200), prose(2, 200), prose(3, 80)
    texts = [(1, one), (1, one), (2, one), (3, one), (3, two), (4, passage + prose(4, 90)), (5, prose(5, 90) + passage),
             (6, prose(6, 90) + passage), (6, prose(7, 120)), (None, one), (None, one)]
    docs = table(spark, [(i, " ".join(t)) for i, t in texts] + [(7, None), (8, "")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 3, 4, 5, 6, 6, 7, 8]
    cut = corpus_pipeline.repeats_removed(spark, kept.where("doc_id > 3"), "")
    sizes = sorted((r.doc_id, len((r.text or "").split())) for r in cut.collect())
    assert sizes == [(4, 170), (5, 90), (6, 120), (6, 170), (7, 0), (8, 0)]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cut.collect())


def test_copies_go_where_many_share_every_shingle(spark):
    # Documents with their own words at other places of one text are less similar than 0.8, those with the same places more so.
    rng, text, places = random.Random(4), [f"shared{i}" for i in range(300)], []
    while len(places) < 120:
        new = set(rng.sample(range(49), 4))
        places += [new] if all(len(new & other) < 2 for other in places) else []
    texts = []
    for i in range(160):
        words = list(text)
        for at in places[i % 120]:
            words[6 * at + 2:6 * at + 4] = [f"own{i}x{at}", f"own{i}y{at}"]
        texts.append((i, " ".join(words)))
    kept = corpus_pipeline.one_of_each_group(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))


def test_whole_run(spark, scratch):
    base = prose(10, 300)
    near = [*base[:150], "other", *base[151:]]
    person = prose(11, 100) + "Mr Smith wrote to jo.berg@acme.example today".split() + prose(12, 100)
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(person)), (4, "too short"), (5, None), (6, "")]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs = corpus_pipeline.load_table(spark, scratch, "documents")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, scratch), name.replace(" ", "-"))
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(after["quality rules"]) == {1, 2, 3} and set(after["near duplicates"]) == {1, 3}
    assert after["repeated passages"] == after["near duplicates"]
    assert "Smith" not in after["personal data"][3] and "jo.berg" not in after["personal data"][3]
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {1, 3} and sum(r.length for r in pieces) > 500


def test_no_documents(spark, scratch):
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
