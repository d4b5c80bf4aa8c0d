"""Test language model scores against reference implementations that use exact rational arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from devtide.llm.lm_scoring import score_texts
from devtide.llm.queries import language_model_scores
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def get_binary_decisions(text, depth):
    """Yield (bit prefix, context, bit) for each bit of a text. The context is the preceding bytes, most recent first."""
    padded = b"\xff" * depth + b" ".join(tokenize(text)[:-1]) + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:n], padded[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def context_tree_probability(events, depth):
    """Return the context tree weighting probability of a sequence of (context, bit) events."""
    kt_probability = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_probability *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    return (
        (
            kt_probability
            + math.prod(
                context_tree_probability(child, depth - 1)
                for child in children.values()
            )
        )
        / 2
        if depth
        else kt_probability
    )


@pytest.mark.parametrize(("depth", "head_keys"), [(2, 0), (4, 12), (6, 10_000)])
def test_score_matches_context_tree_weighting(spark, depth, head_keys):
    rows = [
        (1, "the cat sat"),
        *[(2, "The  mat\nthe cat")] * 2,
        (3, None),
        (-1, "that rat é"),
        (-2, ""),
    ]
    events_by_prefix = defaultdict(list)
    for prefix, context, bit in (
        decision
        for doc_id, text in rows
        if doc_id > 0
        for decision in get_binary_decisions(text, depth)
    ):
        events_by_prefix[prefix].append((context, bit))

    @cache
    def log_probability(prefix, context, bit):
        return math.log10(
            context_tree_probability([*events_by_prefix[prefix], (context, bit)], depth)
            / context_tree_probability(events_by_prefix[prefix], depth)
        )

    expected = []
    for doc_id, text in rows:
        decisions = list(get_binary_decisions(text, depth))
        score = sum(log_probability(*decision) for decision in decisions)
        expected.append((doc_id, score, -score * math.log2(10) / (len(decisions) / 8)))
    result = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") > 0, depth, head_keys
    )
    assert_same_rows(result.select("doc_id", "score", "bits_per_byte"), expected)


def test_unigram_baseline_handles_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (doc_id, make_text(doc_id, 30) + " " + "y" * (63 + doc_id % 3))
        for doc_id in range(20)
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is not None and doc_id % 2
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in rows
        )
    ]
    result = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") % 2 == 1, head_keys=50
    ).collect()
    assert_same_rows((row[:5] for row in result), expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_texts(make_documents_df(spark, [(1, "ab c")]), F.lit(False))
    assert_same_rows(result, [(1, 3, 0, 0, 0.0, -40 * math.log10(2), 8.0)])


def test_held_out_text_has_low_bits_per_byte(spark, sample_dir):
    result = language_model_scores(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        *["double"] * 3,
    ]
    assert result.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.5


def test_empty_table(spark):
    assert score_texts(make_documents_df(spark, []), F.lit(True)).collect() == []
