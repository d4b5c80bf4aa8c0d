"""Extract the main text of web pages with a tree-structured CRF over the DOM.

Each node is classified as boilerplate, an article wrapper, or content. Parent-child potentials propagate evidence in
both directions, so a short line inside an article counts as content while long prose in the comments section does not.
The main text consists of the text blocks whose marginal probability of being content exceeds 0.5.
"""

from itertools import chain, islice
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.llm.batches import to_utf8, with_columns_from_text
from devtide.llm.dom import Node, parse
from devtide.llm.learning import sample_labelled_rows
from devtide.llm.page_features import node_features
from devtide.llm.tree_crf import Forest, TreeModel, fit_tree_model, marginals

_STATES = _BOILERPLATE, _WRAPPER, _CONTENT = range(3)
_FEATURE_BUCKETS = 2**18


def fit_content_model(
    labelled_pages: DataFrame, max_rows: int = 2_000, max_bytes: int = 32 * 2**20
) -> TreeModel:
    """Train the content model on `html` and its ground-truth `main_text` (one block per line).

    Rows where either column is null are ignored. The training sample is limited to `max_rows` pages and roughly
    `max_bytes` bytes. With no training pages, the model classifies nothing as content.
    """
    valid_df = labelled_pages.select("html", "main_text").dropna()
    sample = sample_labelled_rows(
        valid_df.select(to_utf8("html"), "main_text").toDF("text", "label"),
        max_rows,
        max_bytes,
    )
    pages = [parse(row.text.decode(errors="replace")) for row in sample]
    states = [
        state
        for nodes, row in zip(pages, sample)
        for state in _label_nodes(nodes, row.label)
    ]
    return fit_tree_model(
        _build_forest(pages), np.array(states, int), _FEATURE_BUCKETS, len(_STATES)
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add `text` (the content blocks of the full `html`, one per line in document order) and its length `n_chars`.

    Character references are decoded, whitespace within a block (including `<br>`) is collapsed to a single space, and
    malformed markup is repaired. Null or empty pages and pages with no article yield an empty string. Existing output
    columns are overwritten, and duplicate rows are preserved.
    """

    def extract_batch(html_docs: list[bytes]) -> list[tuple[str]]:
        trees = [parse(html.decode(errors="replace")) for html in html_docs]
        node_marginals, _ = marginals(model, _build_forest(trees))
        content_mask = iter((node_marginals[:, _CONTENT] > 0.5).tolist())
        predictions = (zip(nodes, islice(content_mask, len(nodes))) for nodes in trees)
        return [
            (
                "\n".join(
                    node.text for node, is_content in page if is_content and node.text
                ),
            )
            for page in predictions
        ]

    extracted_df = with_columns_from_text(
        pages, "text string", extract_batch, column="html"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _build_forest(pages: list[list[Node]]) -> Forest:
    parents, depths, features = [], [], []
    for nodes in pages:
        offset = len(parents)
        parents += [offset + node.parent for node in nodes]
        depths += [node.depth for node in nodes]
        features += node_features(nodes)
    feature_ids = (
        np.fromiter(map(crc32, map(str.encode, chain.from_iterable(features))), int)
        % _FEATURE_BUCKETS
    )
    feature_nodes = np.repeat(
        np.arange(len(features)), np.fromiter(map(len, features), int)
    )
    return Forest(
        np.array(parents, int), np.array(depths, int), feature_nodes, feature_ids
    )


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Label nodes containing main text as content up to their lowest common container, and as wrappers above it."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    match_counts = [int(node.text in lines) for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[idx].parent] += match_counts[idx]
    paragraphs = {
        node.parent for node in nodes if node.text and nodes[node.parent].blocks == 1
    }
    containers = (
        idx for idx, node in enumerate(nodes) if not node.text and idx not in paragraphs
    )
    wrappers = {
        nodes[idx].parent for idx in containers if match_counts[idx] == match_counts[0]
    }
    candidate_states = (
        _WRAPPER if idx in wrappers else _CONTENT for idx in range(len(nodes))
    )
    return [
        state if count else _BOILERPLATE
        for state, count in zip(candidate_states, match_counts)
    ]
