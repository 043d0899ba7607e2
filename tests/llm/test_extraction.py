"""Test main-text extraction on synthetic HTML pages, some deliberately malformed."""

import html
import random
import re

import pytest

from daybeam.llm.extraction import extract_main_text
from daybeam.llm.queries import page_texts
from daybeam.llm.tables import read_table
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import collect_column

LONG_TEXT = " ".join(
    ["The panels on the roof of the station were cleaned in the spring."] * 4
)
GERMAN_TEXT = " ".join(
    ["Die Anlage auf dem Dach ist seit dem Winter nicht mehr in Betrieb."] * 4
)
MEDIUM_TEXT = "The output of the station rose by a tenth after the work, as it had the year before."
KEYWORD_SPAM = (
    "solar panels cheap inverters batteries cables mounts discount warehouse delivery "
    * 3
)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> | <a href='/news'>News</a></div>"

CASES = {
    "short blocks between good ones stay, those at the edges go": (
        f"{NAV_LINKS_HTML}<div>Today</div><p>{LONG_TEXT}<p>So it goes.<p>{GERMAN_TEXT}<div>Imprint</div>",
        [LONG_TEXT, "So it goes.", GERMAN_TEXT],
    ),
    "a short block follows a good one in its own container": (
        f"<div><p>Today</div><div><p>Lead.<p>{LONG_TEXT}<ul><li>Item</ul></div><div><p>© {LONG_TEXT}</div>",
        ["Lead.", LONG_TEXT, "Item"],
    ),
    "the headline's element is the article, whatever stands beside it": (
        f"<div>{GERMAN_TEXT}</div><div><h1>Title</h1><p>{LONG_TEXT}<p>{KEYWORD_SPAM}</div><div>{GERMAN_TEXT}</div>",
        ["Title", LONG_TEXT, KEYWORD_SPAM.strip()],
    ),
    "a wrapper of the headline alone is not the article": (
        f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>Today</div><div><p>{LONG_TEXT}<p>{GERMAN_TEXT}</div>",
        ["Title", LONG_TEXT, GERMAN_TEXT],
    ),
    "nor is a wrapper of the whole page": (
        f"<div>{NAV_LINKS_HTML}<p>Welcome{NAV_LINKS_HTML}<h1>Title</h1><p>{LONG_TEXT}{NAV_LINKS_HTML}<p>{KEYWORD_SPAM}</div>",
        ["Title", LONG_TEXT],
    ),
    "of several articles the one with the headline stays": (
        f"<article><h1>Title</h1><p>{LONG_TEXT}</article><article><p>{MEDIUM_TEXT}</article>",
        ["Title", LONG_TEXT],
    ),
    "a heading follows the next decided block": (
        f"{NAV_LINKS_HTML}<h2>Cleaning</h2><p>{LONG_TEXT}</p><h3>More</h3>{NAV_LINKS_HTML}",
        ["Cleaning", LONG_TEXT],
    ),
    "a middling block needs a good neighbour": (
        f"<p>{MEDIUM_TEXT} One.</p>{NAV_LINKS_HTML}<p>{LONG_TEXT}</p><p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}",
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "a page of middling blocks keeps them": (
        f"{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}",
        [MEDIUM_TEXT],
    ),
    "long blocks without stop words or full of links go": (
        f"<p>{KEYWORD_SPAM}<p><a href=x>{LONG_TEXT}</a><p>{LONG_TEXT} <a href=x>Source</a>",
        [f"{LONG_TEXT} Source"],
    ),
    "a marked article keeps its lists and loses all around it": (
        f"<div>{LONG_TEXT}</div><main><article><h1>Parts</h1><ul><li>One<li>Two</ul><p>{KEYWORD_SPAM}"
        f"{NAV_LINKS_HTML}</article><p>{GERMAN_TEXT}</main>",
        ["Parts", "One", "Two", KEYWORD_SPAM.strip()],
    ),
    "furniture goes however fluent it is": (
        f"<header>{GERMAN_TEXT}</header><div id=cookieNotice>{GERMAN_TEXT}</div><p>{LONG_TEXT}</p>"
        f"<div class='box ad'>{GERMAN_TEXT}</div><p>Yes.</p><aside><article>{GERMAN_TEXT}</article></aside>"
        f"<p>{LONG_TEXT}</p><section class=user-comments><p>{GERMAN_TEXT}</section><form>{GERMAN_TEXT}</form>"
        f"<div role=contentinfo>{GERMAN_TEXT}</div>",
        [LONG_TEXT, "Yes.", LONG_TEXT],
    ),
    "wrappers of the article are no furniture": (
        "<form><div class='has-sidebar'><main><article class='tag-cookies'><header><h1>Title</h1>"
        "</header><p>Body</p><footer>Share</footer></article></main></div></form>",
        ["Title", "Body"],
    ),
    "what no reader sees is left out": (
        "<title>T</title><article><script>'</p>x'</script><style>p{}</style><!-- <p>no -->"
        "<p hidden>no</p><p style='display: none'>no</p><p>seen<button>no</button></article>",
        ["seen"],
    ),
    "references are decoded once and white space is one space": (
        "<article><p> A&amp;B\n\t&lt;b&gt; &amp;lt; &#233;&#x1F642; <b>in</b>line<br>break"
        "<br> <br>next </p>",
        ["A&B <b> &lt; é🙂 inline break", "next"],
    ),
    "stray and missing tags do no harm": (
        "</div><![odd]><article><p><b>one<p><a name=x>two</i></span><p>three",
        ["one", "two", "three"],
    ),
    "a page that is cut off inside a tag shows no markup": (
        '<article>one<a href="/tw',
        ["one"],
    ),
    "a page of menus has no text": (f"<nav>{LONG_TEXT}</nav>{NAV_LINKS_HTML}", []),
    "null has no text": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = make_df(
        spark, "name string, html string", [(name, CASES[name][0]) for name in CASES]
    )
    return {row.name: row for row in extract_main_text(pages).collect()}


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_blocks(extracted, name):
    expected = "\n".join(CASES[name][1])
    assert (extracted[name].text, extracted[name].n_chars) == (expected, len(expected))


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    html_docs = [
        f"<p>{LONG_TEXT}" * 20_000,
        "<div>" * 50_000 + LONG_TEXT + "</span>" * 50_000,
    ]
    pages = make_df(spark, "doc_id long, html string", list(enumerate(html_docs)))
    lengths = collect_column(extract_main_text(pages), "n_chars")
    assert lengths == [20_000 * (len(LONG_TEXT) + 1) - 1, len(LONG_TEXT)]


def test_fuzzed_markup_does_not_raise(spark):
    rng = random.Random(21)
    markup = "< > </ <p> </p> <![ <!-- --> <? & &# &#x ; <a href> <br/> <svg/> <main> <h1> ' = a"
    fragments = markup.split()
    html_docs = [
        "".join(rng.choices([*fragments, " ", "\x00", "9" * 5000], k=30))
        for _ in range(1500)
    ]
    pages = make_df(spark, "html string", [(page_html,) for page_html in html_docs])
    assert len(collect_sorted_rows(extract_main_text(pages), "text")) == len(html_docs)


def test_preserves_duplicates_and_overwrites_existing_text_column(spark):
    pages = make_df(
        spark, "url string, html string, text int", [(None, LONG_TEXT, 1)] * 2
    )
    assert (
        collect_sorted_rows(extract_main_text(pages), "url", "text")
        == [(None, LONG_TEXT)] * 2
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    html_docs = collect_column(
        read_table(spark, sample_dir, "pages"), "html", "page_id"
    )
    assert collect_column(page_texts(spark, sample_dir), "text", "page_id") == [
        *map(extract_article, html_docs)
    ]
