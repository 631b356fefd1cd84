"""Tests for HTML main-text extraction. All pages in this file are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelloom.llm import queries
from pixelloom.llm.html_blocks import parse_blocks
from pixelloom.llm.html_extraction import (
    UNTRAINED_CLASSIFIER,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from pixelloom.llm.min_cut import find_source_side
from tests.llm.corpus import sorted_rows, documents, random_text

FIRST = random_text(1, 50)
SECOND = random_text(2, 40)
OTHER = random_text(3, 45)
ARTICLE = f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
BODY = f"<p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a>' * 4 + "</ul>"

LAYOUTS = {
    "tags": f"""<title>No</title><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<form><label>{OTHER}</label></form></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer><script>a = "<p>no</p>"</script>""",
    "classes": f"""<body class="sidebar"><div class="cookieNotice">{OTHER}</div>
        <div class="wrap has-sidebar"><div class="post"><h2>Title</h2><p>{FIRST}</p>
        <div class="ad">{OTHER}</div><p>Yes.</p><span class="sponsored">{OTHER}</span>
        <p>{SECOND}</p>{LINKS}<p style="display: none">{OTHER}</p></div>
        <div class="post-comments">{OTHER}</div>""",
    "no hints": f"""<div>{LINKS}</div><h1>Title</h1><div>{BODY}</div>
        <div>{LINKS}<p>&copy; Someone</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>All rights reserved</table>",
    "one form": f"""<form><div id="menu">{LINKS}</div>
        <div id="content"><h1>Title</h1>{BODY}</div></form>""",
    "wrapper named after its parts": f"""<div class="content-sidebar-wrap">
        <article><h1>Title</h1>{BODY}</article><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "switches on the article": f"""<article class="post comments-open format-aside">
        <h1>Title</h1>{BODY}</article><article class="comment"><p>{OTHER}</p></article>""",
    "headline in a named header": f"""<div class="header"><h1>Site</h1></div><article>
        <div class="entry-header"><h1>Title</h1></div>{BODY}
        <div class="comments-header"><h2>Three replies</h2></div></article>""",
    "headline above the body": f"""<nav>{LINKS}</nav><main><h1>Title</h1>
        <div class="article-body">{BODY}</div></main>""",
    "teasers": f"""<article><h1>Title</h1>{BODY}</article>
        <section><article class="teaser"><h3>Next</h3><p>{OTHER}</p></article></section>""",
    "names run together": f"""<div id="mainmenu"><p>{OTHER}</p></div><div id="maincontent">
        <h1>Title</h1>{BODY}<div class="commentlist"><p>{OTHER}</p></div>
        <div class="adbox">{OTHER}</div></div><div id="sitefooter"><p>{OTHER}</p></div>""",
}
HTML_FRAGMENTS = (
    "<|</|>|<!|[|--|&|#|;|p|a|tr|div|script|hidden|9| |<li>|<p>|</p>|<td>|<a class=ad>"
)


def pages(spark, rows):
    renamed_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "lang": "url"}
    )
    return renamed_df.withColumn("html", renamed_df["text"])


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return fit_block_classifier(queries.table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, trained):
    assert trained != UNTRAINED_CLASSIFIER
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], trained)
        == ARTICLE
    )


def test_adjacent_blocks_override_classifier_prediction():
    page = f'<article><p>{FIRST}</p><p><a href="/s">Source</a></p><p>{SECOND}</p></article>'
    assert list(UNTRAINED_CLASSIFIER.log_odds(parse_blocks(page)))[1] < 0
    assert extract_page_text(page) == f"{FIRST}\n\nSource\n\n{SECOND}"


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b\n\t&#233;&#x1F600;<br>wo<b>rd</b><!-- no --> &lt;p&gt;&nbsp;"
    assert extract_page_text(page) == "a&b é😀 word <p>"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split("|"))))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 7)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(terminals, edges):
    def cut_cost(labels) -> int:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminals, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert cut_cost(find_source_side(terminals, edges)) == min(
        map(cut_cost, product([False, True], repeat=6))
    )


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    sample_pages = queries.table(spark, sample_dir, "pages").collect()
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in sample_pages
    ]
    assert sorted_rows(queries.main_texts(spark, sample_dir)) == sorted_rows(expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav>", ""),
        (None, LAYOUTS["tags"], ARTICLE),
        (None, LAYOUTS["tags"], ARTICLE),
        (4, "plain words", "plain words"),
        (5, "<article>" + "<div>" * 5000 + f"<![x]>&#{'9' * 5000};", "�"),
        (
            6,
            "<article>" + f"{BODY}<aside>no</aside>" * 2000,
            "\n\n".join([FIRST, "Yes.", SECOND] * 2000),
        ),
    ]
    for batch in (cases, []):
        pages_df = pages(spark, [case[:2] for case in batch])
        result_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
        assert sorted_rows(result_df) == sorted_rows(
            (page_id, None, text) for page_id, _, text in batch
        )
