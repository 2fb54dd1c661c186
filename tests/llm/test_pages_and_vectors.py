"""Web pages, URLs and embeddings, on rows made up for the test."""

import time

import numpy as np

from edustats.llm import html_text, similar_vectors, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="content" class="post has-sidebar"><h1>Title &amp; more</h1><p>First  part<br>goes
on with <b>bold</b> words, long enough to be the text.<p>Second part &copy; of the same article.</p>
<div class="ad">Buy now</div><script>var x = "</p>";</script></div>
<div class="comments"><p>I liked this very much indeed, thank you for it.</p></div><form>Search</form>
<aside>Related things</aside><footer>End</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "y"), (2, None, "x"), (3, "", "x"), (4, "plain &lt;text&gt;", "x"), (5, "<p" * 2000, "x"),
            (None, "<div>" * 3000 + "deep", "x")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == 7 and text[1] == ("Title & more\nFirst part goes on with bold words, long enough to be the text.\n"
                                         "Second part © of the same article.")
    assert (text[2], text[3], text[4], text[None]) == ("", "", "plain <text>", "deep")
    assert html_text.extract_text(spark.createDataFrame([], "html string")).count() == 0


def test_page_text_of_an_article_in_parts():
    part = "This part of the story is told in plain words. " * 6
    for other in ("article", "section"):
        page = f"<body><div><article>{part * 4}</article>" + f"<{other}>{part}</{other}>" * 3 + "</div></body>"
        assert html_text.Page(page).main_text().count("This part") == 42


def test_parts_of_an_article_with_telling_names():
    part = "This part of the story is told in plain words. " * 6
    page = (f"<body><div class=post><h1>Title</h1><p>{part}</p><h2 id=cookies>Cookies</h2><section id=discussion><p>{part}</p></section>"
            f"<div class=related-work><p>{part}</p></div><p>It costs <span class=share-price>12 euros</span> today.</p>"
            "<div class=related-links><a href=/x>More</a></div></div></body>")
    lines = html_text.Page(page).main_text().split("\n")
    assert lines == ["Title", part.strip(), "Cookies", part.strip(), part.strip(), "It costs 12 euros today."]


def test_malformed_pages_are_read_in_time():
    began = time.perf_counter()
    for piece in ("<p", "<p '", '<a href="', "<!x", "</", "<script", "<!--", "<p a='\"b"):
        assert html_text.Page("<p>before</p>" + piece * (100_000 // len(piece))).main_text().startswith("before")
    assert html_text.Page("a <b>c</b> 1 < 2 <!-- > lost").main_text() == "a c 1 < 2"
    assert time.perf_counter() - began < 8


def test_url_rules_and_learned_verdicts(spark):
    rules = (url_filter.UrlRule("com", "/", "allow"), url_filter.UrlRule("shop.com", "/x/", "block"))
    rows = [(i, f"https://{'blog' if i % 2 else 'www.shop'}.com/{'x' if i % 4 == 0 else 'y'}/{i}", "r") for i in range(60)]
    rows += [(100, None, None), (101, "no address", None), (102, "http://WWW.Shop.COM/x/?a=/b", None), (103, "ftp://a.org?q", None),
             (103, "ftp://a.org?q", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judge_urls(spark, pages, rules, trees=2).collect()}
    assert len(got) == 64 and got[4].rule == "shop.com/x/" and got[4].verdict == "block" and got[1].verdict == "allow"
    assert (got[102].host, got[102].path, got[102].rule) == ("www.shop.com", "/x/", "shop.com/x/")
    assert (got[103].host, got[103].path, got[103].rule) == ("a.org", "", None)
    assert (got[100].host, got[100].path, got[101].host) == ("", "", "") and {got[i].verdict for i in (100, 101)} <= {"allow", "block"}
    assert url_filter.judge_urls(spark, pages.limit(0), rules).count() == 0


def test_learned_verdicts_follow_the_labels(spark):
    """Held-out URLs look like the labelled ones of their kind."""
    rules = (url_filter.UrlRule("good.com", "/", "allow"), url_filter.UrlRule("bad.com", "/", "block"))
    site = lambda kind, i, host: f"http://{host}/{'a/b/c/' + str(i * 7919) + '?x=1&y=2' if kind else 'news'}"
    rows = [(i, site(i % 2, i, ("good.com", "bad.com")[i % 2])) for i in range(200)]
    rows += [(1000 + i, site(i % 2, i, "new.org")) for i in range(100)]
    got = url_filter.judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string"), rules, trees=3).where("page_id >= 1000")
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in got.collect()) >= 90


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    data = np.concatenate([centres[rng.integers(0, 40, 600)] + rng.normal(scale=0.12, size=(600, 16)), rng.normal(size=(300, 16))])
    data = np.concatenate([data, data[:20]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [1.0]), (None, rows[0][1]), rows[3]]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(
        spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), min_shards=3).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(data))
    for _ in range(len(data)):
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    assert len(got) == len(data) + 5
    assert [got[i].n_links for i in range(len(data))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(data))] == label.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(2000, 2005))
    assert similar_vectors.similar_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(5)
    rows = []
    for length, n in ((2, 30), (3, 40), (8, 60), (1, 3)):
        base = rng.normal(size=(n // 3, length))
        rows += [(len(rows) + i, (base[i % len(base)] + 0.05 * rng.normal(size=length)).tolist()) for i in range(n)]
    linked = {i: {j for j, other in rows if i != j and len(own) == len(other)
                  and np.dot(own, other) >= 0.95 * np.linalg.norm(own) * np.linalg.norm(other)} for i, own in rows}
    got = similar_vectors.similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), min_shards=2)
    assert {r.vec_id: r.n_links for r in got.collect()} == {i: len(others) for i, others in linked.items()}
