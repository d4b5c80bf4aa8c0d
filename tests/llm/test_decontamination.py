"""Tests for benchmark decontamination against a brute-force comparison of all document-item pairs."""

import re
from fractions import Fraction
from random import Random

import pytest

from devtide.llm import corpus
from devtide.llm.decontamination import drop_contaminated, find_contamination
from devtide.llm.queries import benchmark_contamination
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, read_table_rows


def make_shingles(words, width):
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def reference_contamination(rows, items, threshold=Fraction(4, 5)):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    tokenized_items = [
        (item_id, tokenize(text), min(len(tokenize(text)), 5))
        for item_id, text in items
        if tokenize(text)
    ]
    item_shingles = [
        (item_id, make_shingles(words, width), width)
        for item_id, words, width in tokenized_items
    ]
    for doc_id, text in rows:
        doc_shingles = {
            width: make_shingles(tokenize(text), width)
            for width in {width for _, _, width in item_shingles}
        }
        containment_scores = [
            (item_id, Fraction(len(shingles & doc_shingles[width]), len(shingles)))
            for item_id, shingles, width in item_shingles
        ]
        matches = [
            (item_id, score)
            for item_id, score in containment_scores
            if score >= threshold
        ]
        matched_ids = sorted({item_id for item_id, _ in matches} - {None})
        yield doc_id, bool(matches), matched_ids, float(
            max((score for _, score in matches), default=0)
        )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def make_contaminated_corpus():
    """Generate synthetic benchmark items of varying length and documents that embed all or part of one in filler text."""
    rng = Random(0)
    items = [
        (size, make_text(size + 5_000, size))
        for size in (3, 5, 6, 9, 14, 24, 37, 70, 300)
    ]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        excerpt = excerpt.upper().replace(" ", "!!\n") if doc_id % 3 == 0 else excerpt
        rows.append(
            (
                doc_id,
                f"{make_text(doc_id, rng.choice([0, 50, 3_000]))} {excerpt} {make_text(doc_id + 200, 20)}",
            )
        )
    items += [
        items[4],
        (14, make_text(909, 20)),
        (None, make_text(910, 20)),
        (400, None),
        (401, "?!"),
    ]
    return rows + make_edge_case_rows(), items


@pytest.mark.parametrize(
    ("threshold", "max_broadcast"), [(Fraction(4, 5), 10_000), (Fraction(1), 0)]
)
def test_finds_all_contained_benchmark_items(
    spark, monkeypatch, threshold, max_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    rows, items = make_contaminated_corpus()
    contamination_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), threshold
    )
    assert_same_rows(contamination_df, reference_contamination(rows, items, threshold))


def test_drop_contaminated_preserves_clean_rows(spark):
    item_words = make_text(1, 14).split()
    rows = [
        (1, " ".join(item_words[:12])),
        (1, " ".join(item_words[:11])),
        (2, None),
        (2, None),
        (None, " ".join(item_words)),
    ]
    docs = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(7, " ".join(item_words))])
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:4])


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    assert_same_rows(
        benchmark_contamination(spark, sample_dir), reference_contamination(rows, items)
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, False, [], 0.0)],
    )
