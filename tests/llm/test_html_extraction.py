"""Tests for HTML parsing, CRF message passing against brute-force enumeration, and extraction from held-out pages."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from devtide.llm.dom import parse
from devtide.llm.html_extraction import extract_main_text, fit_content_model
from devtide.llm.page_features import node_features
from devtide.llm.tree_crf import Forest, TreeModel, marginals
from tests.llm.support import make_documents_df, make_text


def blocks(html):
    return [node.text for node in parse(html) if node.text]


def labelled_page(seed, paragraphs=4):
    """Return (html, main_text) for a synthetic page whose ad and reader comments resemble the article text."""
    rng = Random(seed)
    texts = (
        make_text(rng.getrandbits(32), rng.randint(3, 50))
        for _ in range(paragraphs + 3)
    )
    title, advert, comment, *body = texts
    parts = [f"<p>{text}" for text in body]
    parts.insert(
        rng.randrange(len(parts)),
        f'<div class="{rng.choice(["ad", "promo"])}">{advert}</div>',
    )
    article = f"<article><h1>{title}</h1>{''.join(parts)}</article><section id=comments><p>{comment}</p></section>"
    wrapped = rng.choice(["{}", "<div>{}</div>"]).format(article)
    html = f'<nav><a href="/">home</a></nav>{wrapped}<footer>end</footer>'
    return html, "\n".join([title, *body])


def make_pages_df(spark, html_pages):
    return make_documents_df(spark, list(enumerate(html_pages))).selectExpr(
        "*", "text AS html"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_page, range(60)),
        labelled_page(0),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    return fit_content_model(
        spark.createDataFrame(rows, "html string, main_text string")
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a\n b<b>c</b><br>d<p>e &amp;lt; &#233;&copy;", ["a bc d", "e &lt; é©"]),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</STYLE>one<!-- <p>x --> line',
            ["one line"],
        ),
        ('<div title="a>b">1 < 2</span></div></div>tail<p class="', ["1 < 2", "tail"]),
        ("<div>before<ul><li>x<li>y</ul>after</div>", ["before", "x", "y", "after"]),
        (
            '<div hidden><p>no</p></div><p style="display: none">no<p>yes<script>never closed',
            ["yes"],
        ),
    ],
)
def test_parses_visible_text_blocks(html, expected):
    assert blocks(html) == expected


def test_omitted_end_tags_produce_sibling_nodes():
    nodes = parse("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><p>e<p>f")
    assert {node.text: node.depth for node in nodes if node.text} == dict(
        a=3, b=5, c=5, d=3, e=2, f=2
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&; !-x",
                "<p",
                "</p>",
                "<li>",
                "<td>",
                "<a href",
                "<script>",
                "&#9999999",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse("".join(fragments))
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])
    assert nodes[0].chars == sum(len(node.text) for node in nodes)
    assert len(list(node_features(nodes))) == len(nodes)


def get_tag_features(html, tag):
    nodes = parse(html)
    return [
        features
        for node, features in zip(nodes, node_features(nodes))
        if node.tag == tag
    ]


@pytest.mark.parametrize(
    "frame", ["<form>", '<div class="has-sidebar">', '<div id="sidebar-layout">']
)
def test_layout_wrapper_does_not_mark_article_as_boilerplate(frame):
    article = "<article><h1>title</h1><p>text</p></article>"
    assert get_tag_features(frame + article, "p") == get_tag_features(
        "<div>" + article, "p"
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 2, -1])
    depths = np.array([0, 1, 2, 2, 1, 3, 0])
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[depths > 0]], states[depths > 0]
        weight = np.exp(
            model.weights[range(7), states].sum() + model.transitions[edge_states].sum()
        )
        node_beliefs[range(7), states] += weight
        np.add.at(edge_beliefs, edge_states, weight)
    actual = marginals(model, Forest(parents, depths, np.arange(7), np.arange(7)))
    assert actual[0] == pytest.approx(node_beliefs / node_beliefs[0].sum())
    assert actual[1] == pytest.approx(edge_beliefs / node_beliefs[0].sum())


def test_extracts_main_text_from_held_out_pages(spark, model):
    html_pages, expected = zip(
        *map(labelled_page, range(100, 140)), labelled_page(1, paragraphs=5_000)
    )
    result = extract_main_text(make_pages_df(spark, html_pages), model).collect()
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected
    ]


def test_extraction_handles_edge_cases(spark, model):
    html_pages = [
        None,
        "",
        "<",
        '<nav><a href="/">home</a></nav>',
        "<div>" * 20_000,
        "<p>&#" + "1" * 5_000 + ";<nav>",
    ]
    texts = [
        row.text
        for row in extract_main_text(make_pages_df(spark, html_pages), model).collect()
    ]
    assert texts[:-1] == [""] * 5
    assert texts[-1] in ("", "�")


def test_empty_tables(spark, model):
    assert extract_main_text(make_pages_df(spark, []), model).collect() == []
    untrained_model = fit_content_model(
        spark.createDataFrame([], "html string, main_text string")
    )
    assert (
        extract_main_text(make_pages_df(spark, [labelled_page(0)[0]]), untrained_model)
        .first()
        .text
        == ""
    )
