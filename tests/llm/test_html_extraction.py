"""Tests for main text extraction on unseen pages. All pages are synthetic."""

import numpy as np
import pytest

from millrace.llm.dom import Page
from millrace.llm.html_extraction import extract_main_text, fit_page_model
from millrace.llm.page_features import PageTrees
from millrace.llm.page_layouts import generate_labelled_pages, generate_labelled_page
from tests.llm.corpus import with_conflicting_columns
from tests.support.plans import get_query_plan
from tests.support.tables import rows, table

FIRST_PARAGRAPH = "The mill by the river ground flour for three villages until the flood took its wheel away."
SECOND_PARAGRAPH = "Volunteers have now rebuilt it from drawings that were found in the attic of the school."
READER_COMMENT = (
    "I remember this place from my childhood and have a great deal more to say about it. "
    * 6
)
ARTICLE_HTML = f"<h1>The mill turns</h1><p>{FIRST_PARAGRAPH}</p><p>At last.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"The mill turns {FIRST_PARAGRAPH} At last. {SECOND_PARAGRAPH}"
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href=/a>About us</a></ul>'

LAYOUTS = {
    "semantic tags": f"""<header><h1>Valley Post</h1><nav>{NAV_HTML}</nav></header><main>
        <article>{ARTICLE_HTML}</article><aside><p>{READER_COMMENT}</p></aside></main><footer>Imprint</footer>""",
    "class names": f"""<div id="siteHeader">Valley Post</div><div class="cookie-banner"><p>We use
        cookies.</p></div><div class="page has-sidebar"><div class="entry-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><div class="footer">Imprint</div>""",
    "no telling markup": f"""<div class="x1">{NAV_HTML}</div><div class="x2">Buy two, pay one.</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4"><h3>More</h3>{NAV_HTML}</div>
        <div>Imprint</div>""",
    "layout table": f"""<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<td>Buy two, pay one.
        <tr><td colspan=3>Imprint</table>""",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>Replies</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section>""",
    "unnamed comments": f"""<article>{ARTICLE_HTML}</article><div><h3>Replies</h3>
        <div><b>reader</b><p>{READER_COMMENT}</p></div><div><b>other</b><p>{READER_COMMENT}</p></div></div>""",
    "boilerplate in the article": f"""<article><header><h1>The mill turns</h1></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy two, pay one.</div><p>At last.</p><form><p>Get our
        letter</p><button>Send</button></form><p>{SECOND_PARAGRAPH}</p><p hidden>Secret</p>
        <footer>Filed under mills</footer><div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "a form around it all": f"<form><div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div></form>",
    "no container": f"<body><nav>{NAV_HTML}</nav>{ARTICLE_HTML}<footer>Imprint</footer>",
    "scripts": f"""<!DOCTYPE html><TITLE>Tab</TITLE><style>p>b{{}}</style><!-- <p>note</p> -->
        <ARTICLE data-x="a>b"><script>var end = "</p></article>";</script>{ARTICLE_HTML}""",
}
MARKUP_CASES = {
    "<p>a&amp;b &lt;i&gt; &#233;&#xE9; &copy;": "a&b <i> éé ©",
    "<p> one \n\t two&nbsp;three </p><p>four</p>": "one two three four",
    "<p>un<b>bro</b>ken<br>line, <a href=x>link</a>.": "unbroken line, link.",
    "<p><b>open<br><p>next</b> word</i></div>": "open next word",
    "<p>1 < 2 > 0</p><ul><li>x<li>y</ul><table><tr><td>3<td>4</table>": "1 < 2 > 0 x y 3 4",
    '<pre>f() <span class="comment"># why</span></pre>': "f() # why",
    f"<p>&#{'9' * 5000};": "�",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_page_model(generate_labelled_pages(spark))


def extract_texts(model, pages) -> list[str]:
    extracted = extract_main_text(table("n int, html string", *enumerate(pages)), model)
    assert "Exchange" not in get_query_plan(extracted)
    return [text for _, text in rows(extracted, "n", "text")]


def test_extracts_article_from_each_layout(model):
    assert dict(zip(LAYOUTS, extract_texts(model, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_decodes_entities_and_normalizes_whitespace(model):
    assert extract_texts(
        model, [f"<article>{markup}" for markup in MARKUP_CASES]
    ) == list(MARKUP_CASES.values())


def test_handles_edge_case_pages(model):
    expected = {
        None: "",
        "": "",
        "<script>never closed": "",
        f"<nav>{NAV_HTML}</nav><footer>Imprint</footer>": "",
        "no markup": "no markup",
        "<p>cut in a tag<a href='": "cut in a tag",
        "<div>" * 3000 + ARTICLE_HTML: ARTICLE_TEXT,
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: " ".join([FIRST_PARAGRAPH] * 20_000),
    }
    assert extract_texts(model, expected) == list(expected.values())


def test_duplicate_rows_match_and_other_columns_are_preserved(model):
    pages = with_conflicting_columns(
        table("html string", ARTICLE_HTML, ARTICLE_HTML), "text", "nodes"
    )
    assert (
        rows(extract_main_text(pages, model), "text", "nodes")
        == [(ARTICLE_TEXT, "own")] * 2
    )


def test_text_weighted_accuracy_on_held_out_pages(model):
    trees = PageTrees(
        [Page(generate_labelled_page(seed)) for seed in range(5000, 5300)]
    )
    is_correct = (model.marginals(trees.forest()) >= 0.5) == trees.labels()
    assert np.average(is_correct, weights=trees.plain + trees.linked) > 0.98


def test_training_labels_determine_extracted_content():
    def make_page(label_attribute: str) -> str:
        return f"<article>{ARTICLE_HTML}</article><aside {label_attribute}>Margin note</aside>"

    model = fit_page_model(table("html string", make_page('data-main-text="yes"')))
    assert extract_texts(model, [make_page("")]) == ["Margin note"]
    with pytest.raises(ValueError, match="labelled"):
        fit_page_model(table("html string", None, "no markup"))
