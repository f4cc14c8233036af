"""Tests for extracting the full article, without boilerplate, from various synthetic layouts."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxfield.llm.html_text import (
    find_dense_regions,
    extract_main_text,
    extract_page_text,
)
from rxfield.llm.queries import main_texts
from tests.support import create_df

BODY = "A long paragraph that carries the story along. " * 5 + "End."
LINKS = '<a href="/a">Home</a> | <a href="/b">All other stories</a>'


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><div class="cookie-notice">{BODY}</div><main><article>
        <header><h1>Title</h1><p>By someone</p></header><p>{BODY}<div id=adSlot>Buy</div><p>Short.
        <section class="comments"><article><p>{BODY}</article></section></article></main>
        <aside><article>{BODY}</article></aside><footer>Legal</footer>""",
        f"""<div>{LINKS}</div><div><h2>Title</h2><div>{BODY}</div><div>Short.</div></div>
        <div><p>Nice one</p><p>I agree</p></div><div>All rights reserved</div>""",
        f"""<form><table><tr><td>{LINKS}<br>Hello<td><H1>Title</H1>{BODY}<br>Short.</table></form>
        <script>document.write("<p>{BODY}</p>")</script><!-- <p>{BODY}</p> -->""",
        f"""<div class="has-sidebar"><h2 title="a > b">Ti<b>tle</h2><p hidden>{BODY}<p>{BODY}
        <p>Short.<button>Share</button></div><div class="sidebar">{BODY}""",
    ],
    ids=["marked article", "plain boxes", "table in a form", "broken markup"],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"Title {BODY} Short."


def wrap_in_div(*paragraphs: str) -> str:
    return f"<div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "lengths", [(600, 250), (50_000, 250), (250, 20, 600), (20, 600, 20)]
)
def test_untagged_article_keeps_headline_and_uneven_sections(heading, lengths):
    sections = [letter * length for letter, length in zip("abc", lengths)]
    divs = "".join(wrap_in_div(text, text) for text in sections)
    page = f"<div>{LINKS}</div><{heading}>Title</{heading}>{divs}<div>All rights reserved</div>"
    assert extract_page_text(page) == " ".join(
        ["Title", *(f"{text} {text}" for text in sections)]
    )


def test_drops_only_boilerplate_between_headline_and_last_dense_region():
    advert = '<div class="ad"><p>Buy<p>this<p>now</div>'
    parts = [
        "<h1>Title</h1>",
        wrap_in_div(BODY * 9),
        wrap_in_div("See <a>the whole report</a>."),
        wrap_in_div(BODY),
    ]
    assert (
        extract_page_text(advert.join(parts))
        == f"Title {BODY * 9} See the whole report. {BODY}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{story}</div>{teaser}",
        "{teaser}<div>{story}</div>",
        "<main>{story}</main>{teaser}",
        "<main>{story}{teaser}</main>",
    ],
)
def test_prefers_long_story_over_short_article_teaser(layout):
    story = f"<h2>Title</h2><p>{BODY}</p><p>{BODY}</p>"
    teaser = f"<article><h2>Next</h2><p>{'Another story begins. ' * 6}</p></article>"
    assert (
        extract_page_text(layout.format(story=story, teaser=teaser))
        == f"Title {BODY} {BODY}"
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_text_outside_tagged_article_is_filtered_by_window_sum(tag):
    tagged_article = f"<{tag}><h1>Title</h1><p>{BODY * 9}</p></{tag}>"
    note = "A short note. " * 7 + "End."
    assert (
        extract_page_text(tagged_article + wrap_in_div(BODY, BODY))
        == f"Title {BODY * 9} {BODY} {BODY}"
    )
    assert extract_page_text(tagged_article + wrap_in_div(note)) == f"Title {BODY * 9}"
    assert (
        extract_page_text(tagged_article + wrap_in_div(note), prose_chars=20)
        == f"Title {BODY * 9} {note}"
    )


def test_keeps_short_article_with_headline_next_to_denser_text():
    page = f"<article><h1>Title</h1><p>Short.</p></article>{wrap_in_div(BODY, BODY)}"
    assert extract_page_text(page) == f"Title Short. {BODY} {BODY}"


def test_decodes_entities_once_and_collapses_whitespace():
    assert (
        extract_page_text("<p> 1 < 2 &amp;lt;\n\t&lt;b&gt; &#x1F600;&nbsp; </p>")
        == "1 < 2 &lt; <b> 😀"
    )


def test_dense_region_requires_peak_and_ends_at_gap():
    lengths = [9, 0, 0, 0, 5, 80, 0, 0, 90, 3, 0, 0, 0, 20]
    assert list(find_dense_regions(lengths, window=3, surge=0.5)) == [(4, 12)]


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <article> <nav> </div> <a <!-- " = x &#'.split()
        )
    )
)
def test_handles_malformed_markup(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 20_000 + "<p>word" * 20_000
    rows = [(None, None, None, 0), (1, "u", "", 0), *[(2, "u", long_page, 0)] * 2]
    pages_df = create_df(
        spark, rows, "page_id BIGINT, url STRING, html STRING, text INT"
    )
    expected = [
        (None, None, ""),
        (1, "u", ""),
        *[(2, "u", " ".join(["word"] * 20_000))] * 2,
    ]
    assert extract_main_text(pages_df).collect() == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_typical_page_text_matches_article_element(spark, typical):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages_pdf = pd.read_parquet(f"{typical}/pages.parquet").set_index("page_id")
    actual = dict(main_texts(spark, typical).select("page_id", "text").collect())
    assert actual == pages_pdf.html.map(extract_article_text).to_dict()
