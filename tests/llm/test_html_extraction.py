"""Tests for extracting main text from HTML. All pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termstar.llm.html_extraction import WEIGHTS, extract_main_text, fit_weights
from termstar.llm.min_cut import find_source_side
from tests.llm.pages import LAYOUTS, TRAINING_LAYOUTS, UNSEEN_LAYOUTS, generate_page
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset


def labelled_pages(spark, layouts, seeds):
    rows = [generate_page(layout, seed) for layout in layouts for seed in seeds]
    return table(spark, "html string, text string", rows)


def exact_match_rate(labelled_df, **options) -> float:
    extracted_df = extract_main_text(
        labelled_df.withColumnRenamed("text", "truth"), **options
    )
    return extracted_df.selectExpr("avg(int(text = truth))").first()[0]


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert compute_cost(find_source_side(scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(spark, layout):
    assert exact_match_rate(labelled_pages(spark, [layout], range(100, 200))) >= 0.98


def test_fitted_weights_match_defaults_and_generalise_to_unseen_layouts(spark):
    weights = fit_weights(labelled_pages(spark, TRAINING_LAYOUTS, range(50)))
    assert tuple(weights) == pytest.approx(tuple(WEIGHTS), abs=0.1)
    held_out_df = labelled_pages(spark, UNSEEN_LAYOUTS, range(1000, 1100))
    assert exact_match_rate(held_out_df, weights=weights) >= 0.98


def test_smoothing_retains_link_block_rejected_by_classifier(spark):
    paragraph = "word " * 40 + "end."
    page = (
        f"<article><p>{paragraph}<p><a href=x>Source</a><p>{paragraph}",
        f"{paragraph}\n\nSource\n\n{paragraph}",
    )
    labelled_df = table(spark, "html string, text string", [page])
    assert (
        exact_match_rate(labelled_df),
        exact_match_rate(labelled_df, smoothness=0),
    ) == (1, 0)


@pytest.mark.parametrize(
    "frame",
    [
        "<div><h1>Top</h1>{}</div><div>{}</div>",
        "<main><h1>Top</h1><div>{}</div><div>{}</div></main>",
        "<div class=a><h1>Top</h1>{}</div><div class=ad>Buy it.</div><section><div>{}</section>",
    ],
)
def test_extracts_full_article_split_across_different_containers(spark, frame):
    pages = []
    for sizes in product([1, 2, 6, 200], repeat=2):
        parts = [[f"{'word ' * 45}{i}." for i in range(size)] for size in sizes]
        article = frame.format(
            *("".join(map("<p>{}</p>".format, part)) for part in parts)
        )
        html = (
            f"<div><a href=x>Home</a></div>{article}<div><p>All rights reserved.</div>"
        )
        pages.append((html, "\n\n".join(["Top", *parts[0], *parts[1]])))
    assert exact_match_rate(table(spark, "html string, text string", pages)) == 1


def test_edge_case_pages(spark):
    sections_text = "Top\n\nOne, two.\n\nThree."
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Only a menu</a></nav>", ""),
        ("no markup at all", "no markup at all"),
        ("<p>a", "a"),
        ("<div><p>One.<p><a href=x>Source</a><p>Two.</div>", "One.\n\nSource\n\nTwo."),
        (
            "<p>a &lt; b&amp;c &#233;&#x1F600;\n\t<i>it</i>alic<br>on",
            "a < b&c é😀 italic on",
        ),
        (
            "<div><h1>Top</h1><section><p>One, two.</section><section><p>Three.",
            sections_text,
        ),
        (
            "<script>'<p>no</p>'</script><![odd]><p>Seen.<!-- no --><p hidden>No.</b>",
            "Seen.",
        ),
        (
            "<article><header><h1>Title</h1></header><p><b>One.<br><p>Two.",
            "Title\n\nOne.\n\nTwo.",
        ),
        ("<div>" * 20_000 + "Deep down.", "Deep down."),
        ("<p>Again and again." * 20_000, "\n\n".join(["Again and again."] * 20_000)),
    ]
    pages_df = table(
        spark, "page_id long, html string", [(None, html) for html, _ in cases * 2]
    )
    assert to_multiset(
        extract_main_text(with_conflicting_columns(pages_df, "text")), "html", "text"
    ) == to_multiset(cases * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
