"""Page text and the two classifiers on small made-up input."""

import numpy as np
import pytest

from strataflow.llm import quality, toxicity
from strataflow.llm.html_text import extract_text, main_text

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div id="nav"><ul><li><a href="/a">A</a></ul></div>
<div class="content"><h2>Head &amp; line</h2><p>First, with <b>bo</b>ld text, and more.<br>Next&nbsp;line<p>Second   paragraph.
<div class="ad">Buy</div><form><p>Mail</p></form><blockquote>Short</blockquote></div>
<div class="sidebar"><p>Other, long, text, with, many, commas, here.</p></div><section id="comments"><p>Nice, really, good, one.</p></section>
<footer>End</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Head & line First, with bold text, and more. Next line Second paragraph. Short"
    assert main_text("<article><p>a</p><section><p>b, c</p></section></article><p>d") == "a b, c"
    assert [main_text(x) for x in (None, "", "<p>", "plain &lt;text", "<a <b <<", "<script>x")][:4] == ["", "", "", "plain <text"]
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_short_text_beside_the_longest_section():
    """A made-up page without <article> or <main>, with sections of uneven length."""
    long = "".join(f"<p>Paragraph {i} of the long section, which has some commas, and words.</p>" for i in range(10))
    page = (f"<body><div><h2>Short title</h2>An <b>opening</b> line.<section>{long}</section><blockquote>Brief.</blockquote>"
            "<section><p>The last section.</p></section><div><a href='/x'>More pages</a></div><div class='share'>Share this</div></div></body>")
    text = main_text(page)
    assert text.startswith("Short title An opening line. Paragraph 0") and text.endswith("and words. Brief. The last section.")


@pytest.mark.parametrize("page, text", [
    ("<div>" * 100_000 + "deep" + "</div>" * 100_000, "deep"),
    ("<p>Start" + "<a href='/x'>link</a> " * 50_000 + "</p>", "Start" + "link " * 49_999 + "link"),
    ("<div><p>Text, of an article.</p>" + "<ul><li>" * 50_000 + "<a>a</a><a>b</a><a>c</a></div>", "Text, of an article."),
    ("text " + "<a " * 200_000, "text"),
])
def test_long_and_deep_pages(page, text):
    """These take about a second each; time that grows with the square of a page would be minutes."""
    assert main_text(page) == text


def test_extract_keeps_rows(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>"), (1, "<p>x</p>"), (2, None)], "page_id long, html string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, "x"), (1, "x"), (2, "")]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; "grumbo" stands for an insult, and poor texts repeat one word."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = " ".join(rng.choice(words, 40))
        if i % 6 == 0:
            text += " Grumbo " + text[:20]
        if i % 5 == 0:
            text = " ".join([words[i % 300]] * 40) + text[:30]
        rows.append((i, text, int(i % 6 == 0 and i % 5 != 0), int(i % 5 != 0)))
    rows += [(None, "no id", None, None), (900, None, None, None), (901, "", 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_on_held_out_rows(labelled):
    known, rest = labelled.where("doc_id % 4 > 0"), labelled.where("doc_id % 4 = 0 or doc_id is null or doc_id > 899")
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), known.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rest, model).collect()
    assert len(scored) == rest.count() and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored if r.toxic is not None]) > 0.97
    none = toxicity.fit_toxicity(labelled.limit(0), known.limit(0).select("doc_id", "toxic"))
    assert none.score("grumbo") < 0.01


def test_toxicity_keeps_features_packed(labelled, monkeypatch):
    """Lists of features or of their places would fill the memory of executors."""
    written, write = [], toxicity.write_table
    monkeypatch.setattr(toxicity, "write_table", lambda session, df, job: written.append(dict(df.dtypes)) or write(session, df, job))
    monkeypatch.setattr(toxicity.F, "collect_list", None)
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert model.weights["grumbo"] > 0 and written[0]["features"] == "string"


def test_quality_on_held_out_rows(labelled):
    known, rest = labelled.where("doc_id % 4 > 0"), labelled.where("doc_id % 4 = 0 or doc_id is null")
    model = quality.fit_quality(labelled.select("doc_id", "text"), known.select("doc_id", "quality"))
    scored = quality.score_quality(rest, model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored if r.quality is not None]) > 0.97
    assert len(model.pairs) > 0 and len(scored) == rest.count()
    none = quality.fit_quality(labelled.limit(0), known.limit(0).select("doc_id", "quality"))
    assert none.score(np.zeros((1, len(quality.FEATURES))))[0] == pytest.approx(0.5)
