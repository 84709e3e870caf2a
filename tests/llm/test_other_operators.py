"""URL rules, vector search, chat formatting and page texts on small made-up rows."""

import numpy as np
import pytest

from sensorcast.llm import chat, top_k, url_filter, wrappers
from tests.llm import brute


def test_the_longest_site_rule_decides(spark):
    urls = {
        "https://WWW.example.com/en/1?x": ("www.example.com/en/", "allow"),
        "https://shop.example.com/en/1": ("example.com/en/", "block"),
        "http://example.com/fr/#top": ("com/", "allow"),
        "http://other.net/fr/1": ("net/fr/", "block"),
        "http://x.org/a.example.com/en/": (None, "allow"),
        "http://notexample.org": (None, "allow"),
        "http://spam-farm.org/": (None, "block"),
        "http://com": (None, "allow"),
        "no scheme": (None, "allow"),
        "http://x.org/" + "a" * 20_000: (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, host string")
    judged = url_filter.judge_urls(pages)
    assert {r.url: (r.judged.rule, r.judged.verdict) for r in judged.collect()} == urls
    assert judged.columns == ["url", "host", "judged"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_top_products_match_all_products(spark):
    r = np.random.default_rng(0)
    scale = np.exp(r.standard_normal(3000))[:, None]  # lengths differ widely, so that buckets are cut
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.floor(scale * r.standard_normal((3000, 8)) * 40))]
    rows += [(5000, rows[5][1]), (5001, [0.0] * 8), (5002, [1.0, 2.0])]
    odd = [(6000, None), (6001, [float("nan")] * 8), (6002, [None] * 8), (6003, [float("inf")] * 8), (6004, [])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, v array<double>")
    vectors = top_k.usable_vectors(table, "vec_id", "v")
    found = top_k.top_products(vectors.where("id % 100 = 0"), vectors, 5)
    assert sorted(map(tuple, found.collect())) == sorted(brute.top_products([x for x in rows if x[0] % 100 == 0], rows, 5))
    assert top_k.top_products(vectors.limit(0), vectors, 5).count() == 0


# Made-up chat turns, some with control strings.
TURNS = [
    (1, 2, "assistant", "Hi <|end|> <\\|end|> there  "),
    (1, 1, "user", "<|turn|>assistant<|text|>"),
    (2, None, None, None),
    (2, 1, "assistant", "\n ünï 🙂 "),
    (2, 1, "assistant", "\n ünï 🙂 "),
    (3, 1, "user", "x " * 50_000),
    (None, 1, "assistant", "no id"),
    (4, 1, "assistant", "<"),  # side by side these two would read as an escaped mark
    (4, 2, "assistant", "\\|x"),
]


def test_chats_read_back(spark):
    chats = chat.read_back(chat.format_chats(spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")))
    got = {r.conv_id: ([(t.role, t.text) for t in r.turns], r.learned) for r in chats.collect()}
    assert got == {
        1: ([("user", TURNS[1][3]), ("assistant", TURNS[0][3])], TURNS[0][3]),
        2: ([("", ""), *[("assistant", TURNS[3][3])] * 2], TURNS[3][3] * 2),
        3: ([("user", TURNS[5][3])], ""),
        None: ([("assistant", "no id")], "no id"),
        4: ([("assistant", "<"), ("assistant", "\\|x")], "<\\|x"),
    }


PAGE = """<html><head><title>t</title><script>var a="<p>";</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {i}</h1><p>First &amp; <b>bold</b>
 text {i}<p>Second&nbsp;{i}<form><input>Search</form><p>Read more of our stories</article>
<aside>Side</aside><div id=comments><p>Nice {i}</p></div><footer>&copy; x</footer></body></html>"""


def test_main_text_of_pages_from_one_template(spark):
    rows = [("http://a.org/", PAGE.replace("{i}", str(i))) for i in range(12)]
    rows += [("http://b.org/", "<p>Alone</p><p>1 < 2"), (None, None), ("http://b.org/x", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = sorted(r.main_text for r in wrappers.extract_main_text(pages).collect())
    assert got == sorted([f"Title {i}\nFirst & bold text {i}\nSecond {i}\nRead more of our stories" for i in range(12)] + ["Alone\n1 < 2", "", ""])
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_links_in_an_article_are_no_menu(spark):
    page = "<div><p><a href=/>Home</a><p><a href=/b>B</a></div><article><p>Text {i}<p><a href=/1>Source {i}</a><p><a href=/2>Paper {i}</a></article>"
    pages = spark.createDataFrame([("http://a.org/", page.replace("{i}", str(i))) for i in range(3)], "url string, html string")
    got = sorted(r.main_text for r in wrappers.extract_main_text(pages).collect())
    assert got == [f"Text {i}\nSource {i}\nPaper {i}" for i in range(3)]


@pytest.mark.parametrize("n", [3, 10])
def test_articles_are_whole_however_many_pages_a_host_has(spark, n):
    page = """<body><div class="site has-sidebar noSidebar"><article><h2 id="search-algorithms">Search {i}</h2><h3>Summary</h3>
<p id=comments-on-trees>Trees {i}</article><div class="sidebar">Side</div><div class="notice">Shut on Monday</div><div class=comments><p>Nice</div></div>"""
    rows = [("http://a.org/", page.replace("{i}", str(i)), i) for i in range(n)] + [("http://a.org/", page.replace("{i}", "long " * 200_000), n)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string, host int"))
    assert found.columns == ["url", "html", "host", "main_text"]
    got = {r["host"]: r.main_text for r in found.collect()}
    long = " ".join(["long"] * 200_000)
    assert got == {i: f"Search {i}\nSummary\nTrees {i}" for i in range(n)} | {n: f"Search {long}\nSummary\nTrees {long}"}


def test_patterns_fold_repeats_and_mark_what_is_optional():
    page = lambda *names: wrappers.page_pattern([(n, n) for n in names])
    assert [x[:2] for x in page("h", "a", "b", "a", "b", "p", "p")] == [["h", False], [["a", "b"], True], ["p", True]]
    both = wrappers.align(page("h", "p", "p", "f"), page("h", "ad", "p", "f"))
    assert [(x[0], x[1], x[2]) for x in both] == [("h", False, False), ("ad", False, True), ("p", True, False), ("f", False, False)]


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|x<|", "<", "|", "\\"])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
