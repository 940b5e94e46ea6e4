"""Test main-text extraction on synthetic pages, and the minimum cut against brute force."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries
from linkrank.llm.block_classifier import PRIOR_WEIGHTS, train_block_weights
from linkrank.llm.main_text import BlockModel, extract_main_text, extract_page_text
from linkrank.llm.min_cut import min_cut_source_side
from tests.helpers import make_df, collect_rows, read_table_rows
from tests.llm.corpora import generate_prose, add_conflicting_columns

ONE, TWO, THREE, OTHER = (generate_prose(seed, 45) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nPart\n\n{TWO}\n\nEnd."
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>user{n}</b><p>{generate_prose(n + 9, 70)}</p></div>" for n in range(6)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{OTHER}</aside></main><footer><p>{OTHER}</footer>"
    ),
    "named": (
        f"<div id=top-menu>{NAV_LINKS_HTML}</div><div class='cookieNotice'><p>{OTHER}</div>"
        f"<div class='post-body'>{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML}</div>"
    ),
    "anonymous": (
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}<p>{OTHER}</div></div>"
        "<div>© Site. All rights reserved.</div>"
    ),
    "anonymous comments": f"<div>{ARTICLE_HTML}</div><div><h3>6 comments</h3>{COMMENTS_HTML}</div>",
    "unannounced comments": f"<main><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></main>",
    "title apart": (
        f"<div class=a1><h1>Title</h1></div><div class=a2>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}"
        f"</div><div class=a3><p>{OTHER}<p>{THREE}<p>{OTHER}</div>"
    ),
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now!<tr><td>© Site</table>",
    "wrapped": (
        f"<body class='nav-open'><form><div class='layout sidebar-right'><div>{ARTICLE_HTML}</div>"
        f"<div class=sidebar>{NAV_LINKS_HTML}</div></div><button>Send</button></form>"
    ),
    "interrupted": (
        f"<article class='post tag-social'><header><h1>Title</h1></header><p>{ONE}"
        f"<div class='ad-slot'><p>{OTHER}</div><h2>Part</h2><div>Advertisement</div><p>{TWO}"
        f"<form><label>Your address</label></form><p>End.{NAV_LINKS_HTML}<footer>Filed under</footer>"
        f"<section class=comments><article>{COMMENTS_HTML}</article></section></article>"
    ),
    "teasers": f"<div class=story>{ARTICLE_HTML}</div><div>{f'<article><p>{OTHER}</article>' * 3}</div>",
    "hidden": (
        f"<title>Tab</title><style>p {{}}</style><script>a = '</p><p>{OTHER}'</script><!-- <p>x -->"
        f"<div>{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>{OTHER}</p><svg><text>x</svg></div>"
    ),
}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(terminals, edges):
    def compute_cost(labels) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            gain for gain, label in zip(terminals, labels) if label
        ), sum(labels)

    assert tuple(min_cut_source_side(terminals, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_neighbour_smoothing_retains_block_rejected_by_classifier():
    page = f"<div><p>{ONE}<p><a href=x>The report</a><p>{TWO}</div>"
    assert extract_page_text(page) == f"{ONE}\n\nThe report\n\n{TWO}"
    unsmoothed_model = BlockModel(adjacent_edge=0, sibling_edge=0, cousin_edge=0)
    assert extract_page_text(page, unsmoothed_model) == f"{ONE}\n\n{TWO}"


def test_training_on_semantic_markup_generalises_to_plain_pages(spark):
    # In these training pages, each article ends with a list of source links.
    training_rows = [
        (f"<div>Site {n}</div><article>{ARTICLE_HTML}{NAV_LINKS_HTML}</article>",)
        for n in range(40)
    ]
    weights = train_block_weights(
        make_df(spark, [*training_rows, (None,), ("<article>",)], "html STRING")
    )
    plain_page = f"<div>Other site</div><div>{ARTICLE_HTML}{NAV_LINKS_HTML}</div>"
    assert extract_page_text(plain_page) == ARTICLE_TEXT
    link_texts = [f"Section {n}" for n in range(5)]
    assert extract_page_text(plain_page, BlockModel(weights)) == "\n\n".join(
        [ARTICLE_TEXT, *link_texts]
    )
    assert train_block_weights(make_df(spark, [], "html STRING")) == PRIOR_WEIGHTS


def test_weights_trained_on_one_template_generalise_to_other_layouts(
    spark, medium_crawl
):
    model = BlockModel(
        train_block_weights(queries.load_table(spark, medium_crawl, "pages"))
    )
    assert [
        name
        for name, page in LAYOUTS.items()
        if extract_page_text(page, model) != ARTICLE_TEXT
    ] == []


def test_normalises_html_entities_whitespace_and_inline_markup():
    paragraph = " A&amp;B &lt;i&gt;\n\t caf&eacute; &#x1F600;<br>un<b>bold</b> 1 < 2"
    page = f"<article><p>{paragraph}<li>x<li>y"
    assert extract_page_text(page) == "A&B <i> café 😀 unbold 1 < 2\n\nx\n\ny"


def test_handles_edge_cases_and_conflicting_column_names(spark):
    # The markup is intentionally malformed.
    cases = [
        *[
            (None, ""),
            ("", ""),
            ("<", "<"),
            ("<p><![x><a href='", ""),
            ("</div></p>text", "text"),
        ],
        *[
            (
                f"<nav>{NAV_LINKS_HTML}</nav><article></article><div class=ad>{OTHER}</div>",
                "",
            )
        ],
        *[(ARTICLE_HTML, ARTICLE_TEXT)] * 2,
        ("<div>" * 20_000 + ONE, ONE),
        (f"<p>{THREE}" * 20_000, "\n\n".join([THREE] * 20_000)),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, cases, "html STRING, text STRING")
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert Counter(collect_rows(result_df.select("html", "text"))) == Counter(cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_matches_reference_on_sample_data(spark, medium_crawl):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_crawl, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(queries.main_texts(spark, medium_crawl))) == sorted(
        expected
    )
