"""Tests for HTML extraction. Apart from the sample, all pages are synthetic and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from orderloom.llm.html_extraction import extract_article_text, extract_pages
from orderloom.llm.queries import page_texts
from tests.llm.support import prose, with_conflicting_columns

A, B, C, NOISE = (" ".join(prose(seed, 70).split()) for seed in range(4))
MENU_HTML = "<ul>" + '<li><a href="/a">Section</a></li>' * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><h2>Part</h2><p>{B}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{A}\nYes.\nPart\n{B}\nEnd."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section><h3>Replies</h3><article><p>{NOISE}</p></article></section></main><aside><p>{C}</p></aside>"
    f"<footer>{NOISE}</footer>",
    "outweighed": f"<main><article>{ARTICLE_HTML}</article><section>{f'<div><p>{NOISE}</p></div>' * 4}</section></main>",
    "named divs": f'<div id="cookieBanner">{NOISE}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="side sidebar"><p>{C}</p></div><div id="comments">{f"<p>{NOISE}</p>" * 9}</div>',
    "unnamed divs": f"<div>We use cookies on this site.</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div><p>A teaser of some length.</p></div><div>{MENU_HTML}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td>Imprint</table>",
    "wrapped in a form": f'<body class="sidebar"><form><div class="has-sidebar">{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="ad">{NOISE}</div><form><label>Mail<button>Go</button></form><h2>',
    )
    + f'<p><a href="/next">Read another story</a></p>{MENU_HTML}<div hidden>{C}</div></article>',
    "described": f'<article class="post tag-social has-comments">{ARTICLE_HTML}</article>'
    f'<div class="comments">{f"<p>{NOISE}</p>" * 4}</div>',
    "comment list": f'<div><div>{ARTICLE_HTML}</div><ol class="commentlist">{f"<li><p>{NOISE}</p>" * 4}</ol></div>',
    "inline adverts": f'<article>{ARTICLE_HTML}<ins class="adsbygoogle">{C}</ins> <span class="ad"><b>{NOISE}</b></span>',
    "custom element": f"<article>{ARTICLE_HTML}<cookie-banner><p>{NOISE}</p></cookie-banner></article>",
    "anchored heading": "<article>"
    + ARTICLE_HTML.replace("<h2>", '<h2 id="related-work">'),
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><script>let a = '<p>no</p>'</script></head>{LAYOUTS[layout]}"
    assert extract_article_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "unclosed",
    [
        "<span hidden>x",
        "<button><div>Go</div>",
        "<select><option>a",
        "<svg><path/>",
        '<span class="ad">x',
    ],
)
def test_unclosed_element_ends_with_parent_block(unclosed):
    assert (
        extract_article_text(f"<div>{unclosed}</div><article>{ARTICLE_HTML}</article>")
        == ARTICLE_TEXT
    )


def test_article_role_is_treated_as_article_tag():
    page = f'<div><div role="article">{ARTICLE_HTML}</div><div>{f"<div><p>{NOISE}</p></div>" * 4}</div></div>'
    assert extract_article_text(page) == ARTICLE_TEXT


def test_keeps_spans_with_boilerplate_classes_inside_sentences_and_code():
    page = f'<article><p>{A} <span class="social">too</span></p><pre><span class="comment"># why</span></pre></article>'
    assert extract_article_text(page) == f"{A} too\n# why"


def test_link_only_page_yields_empty_text():
    assert (
        extract_article_text(
            '<div><a href="/">Home</a> | <a href="/about">About</a></div>'
        )
        == ""
    )


def test_finds_article_by_density_without_semantic_markup():
    page = f"<div>Welcome</div>{MENU_HTML}<div>{A}</div><div>Yes.</div><div>{B}</div>{MENU_HTML}<div>Open on all weekdays</div>"
    assert extract_article_text(page) == f"{A}\nYes.\n{B}"


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> Caf&eacute; &amp;amp;\n\t<b>b</b>ar &#x1F600; "
    page += '<a href="/">a link</a>&nbsp;in text<br>x &lt;y&gt;'
    assert extract_article_text(page) == "Café &amp; bar 😀 a link in text\nx <y>"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article_text("<div>" * 20_000 + f"<p>{A}" * 5000) == "\n".join(
        [A] * 5000
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div <nav> <![ <!-- &# &#xD800; <a href <script> ' x \x00".split()
        )
    )
)
def test_malformed_markup_does_not_raise(parts):
    assert all(
        line == line.strip()
        for line in extract_article_text("".join(parts)).encode().split(b"\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_with_regex(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_with_regex(page.html),
            len(extract_with_regex(page.html)),
        )
        for page in pages
    ]
    assert sorted(map(tuple, page_texts(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav>"),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, TABLE_SCHEMAS["pages"]), "text", "n_chars"
    )
    expected = [("", 0)] * 3 + [(ARTICLE_TEXT, len(ARTICLE_TEXT))] * 2
    assert [
        (row.text, row.n_chars) for row in extract_pages(pages_df).collect()
    ] == expected
    assert extract_pages(pages_df.where("page_id < 0")).collect() == []
