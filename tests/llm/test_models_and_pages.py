"""Held-out accuracy of the classifiers; exact round trips of pages and conversations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.llm import chat, html_extraction, language, quality, queries, toxicity


def accuracy(predicted, truth, column):
    rows = predicted.where("held_out").join(truth, "doc_id")
    return rows.agg(F.avg(F.col("predicted").eqNullSafe(F.col(column)).cast("int"))).first()[0]


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs, labels = (queries.table(spark, folder, n) for n in ("documents", "labels"))
    found = queries.document_language(spark, folder).withColumnRenamed("lang_pred", "predicted")
    assert accuracy(found, docs.select("doc_id", "lang"), "lang") > 0.97
    assert accuracy(queries.document_quality(spark, folder), labels, "quality") > 0.95
    assert accuracy(queries.document_toxicity(spark, folder), labels, "toxic") > 0.95


ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !?"), (5, "word " * 50_000)]


def test_models_score_odd_texts_and_fit_without_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    one_class = spark.createDataFrame([(5, 1), (None, 1), (1, None)], "doc_id long, label int")
    for labels in (none, one_class):
        toxic = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), "text")
        good = quality.quality_score(quality.fit_quality(docs, labels), quality.text_statistics("text"))
        rows = docs.select(toxic.alias("t"), good.alias("q")).collect()
        assert len(rows) == 5 and all(0 <= r["t"] <= 1 and 0 <= r["q"] <= 1 for r in rows)
    for known in (docs.withColumn("lang", F.lit("en")), docs.withColumn("lang", F.lit(None).cast("string"))):
        found = docs.select("doc_id", language.language(language.fit_language_filters(known), "text").alias("l"))
        names = {r["doc_id"]: r["l"]["lang"] for r in found.collect()}
        assert all(names[i] == "und" for i in (1, 2, 3, 4))


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now, it is really cheap today</div>
<article><h1>Head &amp; line</h1><p><b>First   long paragraph, with&nbsp;text that
goes on for a while.<br><p>Short.</p><div class="comments"><p>I liked this article a lot, thank you all!</p></div>
<p>1 &lt; 2</article><footer>&copy; nobody, all rights reserved by nobody at all</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Head & line\nFirst long paragraph, with text that goes on for a while.\nShort.\n1 < 2"),
    ("", ""), ("plain words", "plain words"), ("<p>a<p>b", "a\nb"), ("<nav>x</nav>", ""), ("<", "<"),
    ("<article><p>" + "long " * 100_000 + "</article>", ("long " * 100_000).strip())])
def test_main_text(html, text):
    assert html_extraction.main_text(html) == text


def test_main_text_spans_sections_without_article():
    long, links = "A sentence of the story that goes on for a while. ", '<li><a href="/a">Link</a></li>' * 6
    parts = [long * 40, long * 3, "Short part.", long * 4]
    sections = [f"<section><h2>Part {i}</h2><p>{p}</p></section>" for i, p in enumerate(parts)]
    expected = ["Title", "An introduction before all the parts."]
    for i, p in enumerate(parts):
        expected += [f"Part {i}", p.strip()]
    story = f"<h1>{expected[0]}</h1><p>{expected[1]}</p>{''.join(sections)}"
    menu, foot = f"<div><ul>{links}</ul></div>", "<div><a>Terms</a> <a>Contact</a></div>"
    for page in (f"<body>{menu}<div id='a'>{story}</div>{foot}</body>", f"<body>{menu}{story}{foot}</body>",
                 f"<div>{menu}<div>{story.replace('section', 'div')}</div>{foot}</div>"):
        assert html_extraction.main_text(page).split("\n") == expected


STORY = "A sentence of the story that goes on for a while. " * 8


@pytest.mark.parametrize("page", [
    "<article class='post has-sidebar'><p>{}</article>", "<div class='content-sidebar-wrap'><main><p>{}</main></div>",
    "<article class='entry comments-open'><p>{}</article>", "<div class='col-main no-sidebar'><p>{}</div>",
    "<div class='widget'><article class='sidebar'><p>{}</article></div>", "<div id='header'><main class='nav'><p>{}</main></div>",
    "<main><p>{}</p><div class='comments'><article class='comment'><p>I liked this story.</article></div></main>",
    "<div><p>{}</p></div><div class='comments'><article><p>I liked this story.</article></div>",
    "<main><p>{}</p><div class='site-footer'><p>All rights reserved by nobody at all</div></main>"])
def test_names_of_layouts_do_not_hide_articles(page):
    assert html_extraction.main_text(page.format(STORY)) == STORY.strip()


@pytest.mark.parametrize("page", [
    "<form><div class='search'><label>Search</label></div><article><p>{}</article></form>",
    "<form><nav><a>Home</a></nav><div><p>{}</div></form>",
    "<nav><ul><li><a>Home</a><li><a>News</a></ul><article><p>{}</article>",
    "<nav><ul><li><a>Home</a><li><a>News</a></ul><div><p>{}</div>",
    "<head><title>T</title><body><div><p>{}</div>",
    "<article><p>{}<p class='advert'>Buy this now, it is really cheap today</article>",
    "<article><p class='notice'>This page moved to another place last year.<p>{}</article>",
    "<div><p>{}</p><table class='sidebar'><tr><td>Read these other stories as well today</table></div>",
    "<div><p>{}</p><blockquote class='comment'>I liked this story a lot, thank you all!</blockquote></div>"]
    + [f"<div><p>{{}}</p><div class='{name}'><p>A line of some other text that is long enough.</div></div>"
       for name in ("reader-comments", "comment-body", "cookie-banner", "ad-container")]
    + ["<article><p>{}</article><section class='comments'>"
       + "<article class='comment-body'><p>I liked this story a lot, thank you all!</article>" * 50 + "</section>"])
def test_text_around_articles_goes(page):
    assert html_extraction.main_text(page.format(STORY)) == STORY.strip()


def test_headers_of_articles_and_optional_breaks_stay():
    page = f"<header>Site</header><article><header class='header'><h1>Title</h1></header><p>{STORY}super<wbr/>cali</article>"
    assert html_extraction.main_text(page) == f"Title\n{STORY}supercali"


def test_smoothed_ratio_chooses_the_content(monkeypatch):
    links = "<div><ul>" + "<li><a href='/a'>Link</a></li>" * 8 + "</ul></div>"
    page = f"{links}<div><h2>Part</h2><p>{STORY}</div>{links}"
    assert html_extraction.main_text(page) == f"Part\n{STORY.strip()}"
    monkeypatch.setattr(html_extraction, "_smoothed", np.ones_like)
    assert html_extraction.main_text(page).count("Link") == 16


def test_null_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a"), (3, "<p>a")], "page_id long, html string")
    texts = pages.select("page_id", html_extraction.extracted_text("html").alias("text"))
    assert sorted(map(tuple, texts.collect())) == [(1, ""), (2, ""), (3, "a"), (3, "a")]
    assert texts.where("page_id > 3").count() == pages.limit(0).select(html_extraction.extracted_text("html")).count() == 0


def test_conversations_round_trip(spark):
    rng = random.Random(4)
    # Made-up turns full of control strings.
    parts = ["<|im_end|>", "<|im_start|>", "assistant\n", "<\\|", "\\", "<", "|", "é中", "\n", " ok", "<\\\\|"]
    rows = [(c, t, rng.choice(["user", "assistant", "sys\ntem", "a\\n", None]),
             rng.choice([None, "", "".join(rng.choices(parts, k=8))]), "x") for c in range(60) for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    written = chat.format_conversations(turns.repartition(4)).collect()
    assert len(written) == 60
    for r in written:
        expected = [(role or "", text or "") for c, _, role, text, _ in rows if c == r["conv_id"]]
        assert chat.parse_turns(r["formatted"]) == expected
        assert chat.masked_text(r["formatted"], r["loss_spans"]) == "".join(t for role, t in expected if role == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0
