"""Tests for article extraction. The HTML pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offermill.llm.main_text import extract_main_text, extract_page_text
from offermill.llm.queries import page_main_texts
from offermill.session import create_small_dataframe
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows

FIRST_PARAGRAPH = "The harbour opened at dawn, and the boats, heavy with nets, left one after the other."
SECOND_PARAGRAPH = "By noon the wind had turned, so most crews came back early, tired, with little to sell."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_TEXT = "Well, I must say, having read it all, that I disagree, and strongly. "
COMMENTS_HTML = f"<p>{COMMENT_TEXT * 4}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long, long headline, number {n}</a>' for n in range(20)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Legal</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML * 5}</div>',
        f"<div>{ARTICLE_HTML}</div><section><h3>12 Comments</h3>{COMMENTS_HTML * 5}</section>",
        f'<article>{ARTICLE_HTML}<section class="comments"><article>{COMMENTS_HTML * 5}</article></section>',
        f'<div class="cookie-bar">{COMMENTS_HTML}</div><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside>',
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy, buy!</div><p>{SECOND_PARAGRAPH}</p></article>',
        f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><form><label>Your name</label></form></article>",
        f'<form id="page"><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div></form>',
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>anna, 3 May</b>{COMMENTS_HTML}</div>' * 5}</div>",
        f'<div class="sidebar-left"><div id="content">{ARTICLE_HTML}</div></div>',
        f'<div class="c3ad9f">{ARTICLE_HTML}</div><div><p>We use cookies, like most sites.</p></div>',
        f"<main><div id=story>{ARTICLE_HTML}</div><div>{f'<div><p>{COMMENT_TEXT}</div>' * 4}</div></main>",
        f"<div>{ARTICLE_HTML}</div><p>© 2024 Harbour News</p><table><td>Imprint</table>",
        f'<div class="has-sidebar">{ARTICLE_HTML}</div>',
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div><hr><div class="part"><p>{SECOND_PARAGRAPH}</p></div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>",
        f'<title>T</title><script>var p = "<p>x, y</p>";</script><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<!-- z -->',
        f'<div>{ARTICLE_HTML}<p hidden>No</p><p style="display: none">No</p><button>Share</button></div>',
        f'<div>{ARTICLE_HTML}<![unknown]><a href="/cut',
        f"<article>{ARTICLE_HTML}<div>{f'<article>{COMMENTS_HTML}</article>' * 3}</div></article>",
        f"<article>{ARTICLE_HTML}<ol>{f'<li><p>anna wrote:</p>{COMMENTS_HTML}' * 3}</ol></article>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><h4>anna</h4>{COMMENTS_HTML}</div>' * 5}</div>",
        f'<article class="comments-open">{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML * 5}</div>',
        f"<form><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></form>",
        f"<head><noscript><img></head><body><article>{ARTICLE_HTML}<label>Your name</label></article>",
        f"<font><aside><p>Also</font>{COMMENTS_HTML}</aside><div>{ARTICLE_HTML}</div>",
        f"<p>We use cookies, like most sites.</p><div>{ARTICLE_HTML}</div>",
        f"<div>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div><div>© 2024 Harbour News</div>",
        f"<div>{ARTICLE_HTML}<h3>Related articles</h3><ul>{LINKS_HTML}</ul></div>",
        f"<article>{ARTICLE_HTML}<a href=1>Older stories</a> | <a href=2>Newer stories</a></article>",
        f"<article>{ARTICLE_HTML}<table><td><a href=1>Older</a><td><a href=2>Newer</a></table></article>",
    ],
    ids=lambda page: page[:30],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_preserves_all_article_elements_in_document_order():
    page = f"""<article><header><h1>Title</h1></header><p>{FIRST_PARAGRAPH}</p><h2>Short</h2>
        <ul><li>one<li>two</ul><blockquote>Said <a href="/x">so</a>.</blockquote>
        <table><tr><td>a<td>b</table><pre>x\n\t= 1</pre>bare</article>"""
    assert (
        extract_page_text(page)
        == f"Title {FIRST_PARAGRAPH} Short one two Said so. a b x = 1 bare"
    )


@pytest.mark.parametrize(
    "part",
    [
        "<ul><li>Fish<ul><li>cod</ul><li>Boats<ul><li>cutter</ul></ul>",
        f"<ol><li><p>Leave</p><p>{FIRST_PARAGRAPH}</p><li><p>Return</p><p>{SECOND_PARAGRAPH}</p></ol>",
        f"<div><div><h4>Step 1</h4><p>{FIRST_PARAGRAPH}</div><div><h4>Step 2</h4><p>{SECOND_PARAGRAPH}</div></div>",
        f"<div><div><b>When?</b><p>{FIRST_PARAGRAPH}</div><div><b>Why?</b><p>{SECOND_PARAGRAPH}</div></div>",
        f'<h2 id="side-effects">Side effects</h2><p>{FIRST_PARAGRAPH}</p>',
        f'<section id="social-history"><h2>Social history</h2><p>{FIRST_PARAGRAPH}</p></section>',
        f"<h2>Comments</h2><p>{FIRST_PARAGRAPH}</p>",
        "Copyright lasts for seventy years.",
    ],
    ids=lambda part: part[:30],
)
def test_preserves_article_content_that_resembles_boilerplate(part):
    words = re.sub("<[^>]*>", " ", part).split()
    assert extract_page_text(f"<article>{ARTICLE_HTML}{part}</article>") == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, *words]
    )


def test_includes_sibling_element_with_similar_content():
    sections = f'<div class="a"><h1>Title</h1>{ARTICLE_HTML * 3}</div><div class="b"><div>{ARTICLE_HTML * 2}'
    page = f"{sections}</div></div><div>{f'<div>{COMMENT_TEXT}</div>' * 3}</div>"
    assert extract_page_text(page) == " ".join(
        ["Title", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5]
    )


def test_html_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> caf&eacute;&nbsp; &#x1F600; &amp;lt; un<b>bro</b>ken &lt;p&gt; R&D"
    assert extract_page_text(page) == "café 😀 &lt; unbroken <p> R&D"
    assert extract_page_text(f"<p>&#{'0' * 5_000}65;&#{'9' * 5_000};") == "A\ufffd"


def test_page_with_only_boilerplate_or_links_returns_empty_text():
    assert (
        extract_page_text(
            f"<nav>Home</nav><ul>{LINKS_HTML}</ul><footer>{COMMENTS_HTML}</footer>"
        )
        == ""
    )
    assert extract_page_text(f'<div class="cookie-bar">{COMMENTS_HTML}</div>') == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_page_text("<div>" * 20_000 + ARTICLE_HTML)
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert extract_page_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    many_siblings = (
        f"<div>{ARTICLE_HTML * 10_000}</div>" + "<div><p>x</p></div>" * 5_000
    )
    assert extract_page_text(many_siblings) == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a href=x> </a> <article> <nav> <svg> <!-- <![ & < x,"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(re.split(" (?!href)", HTML_FRAGMENTS)), max_size=25))
def test_malformed_html_returns_whitespace_normalised_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_rows_for_null_empty_and_duplicate_pages(spark):
    rows = [(1, None, "old"), (2, "", "old"), *[(None, "<p>😀</p>", None)] * 2]
    pages_df = create_small_dataframe(
        spark, rows, "computed long, html string, text string"
    )
    result_df = extract_main_text(pages_df).select("computed", "text", "n_chars")
    assert_same_rows(
        result_df, [(1, "", 0), (2, "", 0), (None, "😀", 1), (None, "😀", 1)]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_invalid_utf8_is_replaced(spark):
    pages_df = create_small_dataframe(spark, [(b"<p>caf\xe9</p>",)], "html binary")
    assert extract_main_text(pages_df).first().text == "caf\ufffd"


def test_query_returns_article_text_for_every_page(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    texts = [
        (page, extract_article_text(page["html"]))
        for page in read_table_rows(medium_dir, "pages")
    ]
    expected = [(page["page_id"], page["url"], text, len(text)) for page, text in texts]
    assert_same_rows(page_main_texts(spark, medium_dir), expected)
