"""Tests for HTML parsing, boosted trees and main-text decoding. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from barloom.llm.extraction.boosting import BoostedTrees
from barloom.llm.extraction.dom import DomForest
from barloom.llm.extraction.layouts import generate_synthetic_pages
from barloom.llm.extraction.main_text import Extractor, decode, with_main_text
from barloom.llm.training import sigmoid
from tests.compare import to_sorted_records
from tests.llm.corpus import build_partitioned_df, with_conflicting_columns

SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = (
    "The harbour wall was mended last spring, after two stormy winters had worn it thin. "
    * 3
)
SECOND_PARAGRAPH = (
    "Boats came back within a week, and the fish market opened again on the quay. " * 2
)
COMMENT_TEXT = (
    "I grew up there and remember the old wall well, it was a fine place to sit. " * 4
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}<p>Yes.<h2>Boats</h2><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Harbour opens {FIRST_PARAGRAPH}Yes. Boats {SECOND_PARAGRAPH}".strip()
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Coast Post</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h3>Comments</h3>
        <article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer><p>All rights kept.</p></footer>""",
    "named": f"""<div class="cookie-banner">We use cookies. <button>Fine</button></div>
        <div id="mainNav">{NAV_LINKS_HTML}</div><div class="wrap has-sidebar"><div class="post">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div class="comment-list">
        <div class="comment-body"><p>{COMMENT_TEXT}</p></div></div><div id="footer">Coast Post</div>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Coast Post, since 1901</div>",
    "inserts": f"""<article><h1>Harbour opens</h1><div class="share">{NAV_LINKS_HTML}</div><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy a boat today, at half the price.</div><p>Yes.</p><h2>Boats</h2>
        <aside><p>{COMMENT_TEXT}</p></aside><p>{SECOND_PARAGRAPH}</p><form><p>Get our letter.</p><input></form>
        <div class="comments"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></article>""",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div class=legal>Coast Post</div>",
    "unnamed prose around": f"""<header><h1>Coast Post</h1><p>News from the shore</p></header>
        <div><p>{COMMENT_TEXT}</p></div><article>{ARTICLE_HTML}</article><div><b>Kim</b><p>{COMMENT_TEXT}</div>""",
    "no paragraph tags": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>Harbour opens</h1><div>{FIRST_PARAGRAPH}</div>
        <div>Yes.</div><h2>Boats</h2>{SECOND_PARAGRAPH}</article>""",
    "blog": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post has-comments author-kim tag-social">
        <header class="entry-header"><h1><a href=/harbour>Harbour opens</a></h1></header>
        <div class="entry-content"><p>{FIRST_PARAGRAPH}<p>Yes.<h2>Boats</h2><p>{SECOND_PARAGRAPH}</div></article>""",
    "in two parts": f"""<nav>{NAV_LINKS_HTML}</nav><div class="story"><h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</div>
        <div class="ad">Buy a boat.</div><div class="story"><p>Yes.<h2>Boats</h2><p>{SECOND_PARAGRAPH}""",
    "endless thread": f"""<article>{ARTICLE_HTML}</article>
        <div id="comments">{f'<div><b>Kim</b><p>{COMMENT_TEXT}</p></div>' * 2_000}</div>""",
    "alone": ARTICLE_HTML,
    "unwrapped": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>Coast Post</footer>",
}


@pytest.fixture(scope="module")
def extractor():
    return Extractor.fit()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d<p> e \n f </p>g", "abc d e f g"),
        ("x &amp;lt; &eacute;&#233;&#x1F600; &am 1 < 2", "x &lt; éé😀 &am 1 < 2"),
        (
            "<title>t</title><SCRIPT>'</p>'</script >a<!-- <p>b -->c<style>p{}</style>",
            "ac",
        ),
        (
            "<p title='a>b' class=c>d</p><p hidden>e<p style='display: none'>f<p>g",
            "d g",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></span><svg><text>d</text></svg>e",
            "a b c e",
        ),
        ("a<span class=ad>b</span>c<div><span class=ad>d</span></div>e<p", "abc d e"),
        ("a<script>never closed <p>b", "a"),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd", id="endless numbers"
        ),
    ],
)
def test_visible_text_matches_browser_rendering(page, text):
    forest = DomForest([page])
    assert forest.page_texts(np.ones(len(forest.parent), bool)) == [text]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    model = BoostedTrees.fit(features[:5_000], labels[:5_000], trees=20, depth=3)
    assert ((model.margins(features[5_000:]) > 0) == labels[5_000:]).mean() > 0.96


@pytest.mark.parametrize("seed", range(20))
def test_decode_minimises_expected_error_over_consistent_labellings(seed):
    rng = np.random.default_rng(seed)
    parents, depths = [0], [0]
    for node in range(1, 9):
        parents.append(int(rng.integers(node)))
        depths.append(depths[parents[-1]] + 1)
    margins = rng.normal(1, 2, size=9)
    labellings = np.array(list(product([False, True], repeat=9)))
    labellings = labellings[(labellings <= labellings[:, parents]).all(axis=1)]
    is_reachable = labellings[:, parents] | (np.array(depths) == 0)
    probabilities = np.where(
        is_reachable, sigmoid(np.where(labellings, margins, -margins)), 1
    ).prod(axis=1)
    expected = min(
        labellings,
        key=lambda candidate: probabilities @ (labellings != candidate).sum(axis=1),
    )
    assert (
        decode(np.array(parents), np.array(depths), margins).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout]]) == [MAIN_TEXT]


def test_exact_match_rate_is_high_on_held_out_synthetic_pages(extractor):
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    assert np.mean([a == b for a, b in zip(extractor.main_texts(pages), texts)]) > 0.9


def test_learns_site_specific_layout_from_labelled_pages():
    def make_page(n):
        return f"<article><p>{'filler ' * n}</article><aside><p>{'story ' * n}</aside>"

    site_extractor = Extractor.fit(
        [(make_page(n), "story " * n) for n in range(5, 60)], composed=0
    )
    assert site_extractor.main_texts([make_page(3)]) == ["story story story"]


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{SECOND_PARAGRAPH}' * 5_000}<p>The end 😀</article>"
    nested_page = f"{'<div>' * 3_000}<article>{ARTICLE_HTML}"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        nested_page,
        '<a b="' * 30_000,
    ]
    pages_df = build_partitioned_df(
        spark, [*enumerate(pages), (None, ARTICLE_HTML), (None, ARTICLE_HTML)], SCHEMA
    )
    result = to_sorted_records(
        with_main_text(
            with_conflicting_columns(pages_df, "text", "n_chars"), extractor
        ),
        "page_id",
    )
    expected = [
        "",
        "",
        "",
        "",
        f"{SECOND_PARAGRAPH * 5_000}The end 😀",
        MAIN_TEXT,
        "",
        MAIN_TEXT,
        MAIN_TEXT,
    ]
    assert [row["n_chars"] for row in result] == list(map(len, expected))
    assert [row["text"] for row in result] == expected
    assert (
        with_main_text(build_partitioned_df(spark, [], SCHEMA), extractor).collect()
        == []
    )
