"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devtide.llm.anchors import split_segments
from devtide.llm.queries import repeated_passages
from devtide.llm.repeats import find_hot_routes, remove_repeats
from devtide.llm.suffix_index import SuffixIndex
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, read_table_rows


def build_removal_masks(texts, length):
    """Return a mask per text, with a 1 for every byte in a window that occurs more than once."""
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
    return masks


def reference_removals(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, build_removal_masks(texts, length)):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, sum(mask), sum(
            is_removed for is_removed, _ in groupby(mask)
        ), kept_bytes


def assert_equals_brute_force(spark, rows, length, **kwargs):
    actual = remove_repeats(make_documents_df(spark, rows), length, **kwargs).collect()
    assert_same_rows(
        ((r.doc_id, r.n_removed, len(r.spans), bytes(r.kept)) for r in actual),
        reference_removals(rows, length),
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32), st.integers(32, 70), st.integers(1, 30), st.booleans())
def test_suffix_index_matches_brute_force(seed, length, batch_size, all_routes_hot):
    rng = Random(seed)
    source = bytes(rng.choices(b"\0ab", k=150))
    starts_per_text = [rng.sample(range(100), 4) for _ in range(4)]
    texts = [
        b"".join(source[start : start + rng.randint(20, 90)] for start in starts)
        for starts in starts_per_text
    ]
    hot_routes = range(2**63) if all_routes_hot else ()
    segments = [
        (text_idx, *segment[:3])
        for text_idx in range(4)
        for segment in split_segments(texts[text_idx], length, hot_routes)
    ]
    rng.shuffle(segments)
    batch_size *= 10 if all_routes_hot else 1
    index = SuffixIndex(length)
    masks = [bytearray(len(text)) for text in texts]
    for n_batches, batch_start in enumerate(range(0, len(segments), batch_size), 1):
        batch = segments[batch_start : batch_start + batch_size]
        segment_texts = [
            texts[text_idx][start:end] for text_idx, start, end, _ in batch
        ]
        for segment_idx, start, end in index.add(
            segment_texts, [anchor - start for _, start, _, anchor in batch]
        ):
            text_idx, offset, _, _ = segments[segment_idx]
            masks[text_idx][offset + start : offset + end] = b"\1" * (end - start)
        assert (
            sum(
                2**level_idx
                for level_idx, level in enumerate(index.levels)
                if level is not None
            )
            == n_batches
        )
    assert masks == build_removal_masks(texts, length)


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    shared_passages = [make_text(size, 200)[:size] for size in (399, 400, 401, 900)]
    rows = [
        (i, f"{make_text(i + 20, 40)}{i}{passage}{i}")
        for i, passage in enumerate(shared_passages * 2)
    ]
    full_text = make_text(7, 200)[:500]
    rows += [(50, full_text), (51, full_text[:250]), (52, full_text[250:])]
    rows += [(53, "ab" * 201), (54, "z" * 400), (55, make_text(8, 90) * 2)]
    assert_equals_brute_force(
        spark, rows + make_edge_case_rows(), 400, batch_size=5, shard_bytes=2**14
    )


def test_splits_hot_routes_to_reduce_skew(spark):
    passage = make_text(0, 12)
    rows = [
        (i, f"{make_text(i + 1, 8)} {passage} {make_text(-i - 9_000, 8)}")
        for i in range(2_500)
    ]
    texts = [text.encode() for _, text in rows]
    hot_routes = find_hot_routes(
        spark.createDataFrame([(text,) for text in texts], "text binary"), 64, 300
    )

    def max_route_size(hot_routes):
        distinct_segments = {
            (route, text[start:end])
            for text in texts
            for start, end, _, route in split_segments(text, 64, hot_routes)
        }
        return max(Counter(route for route, _ in distinct_segments).values())

    assert max_route_size(hot_routes) < 600 < 1_200 < max_route_size(())
    assert_equals_brute_force(spark, rows, 64)


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = make_text(1, 20)
    result = remove_repeats(
        make_documents_df(spark, [(1, f"one {passage}é"), (2, f"two-{passage}è")]), 40
    )
    assert_same_rows(
        result.select("kept_text", "row"), [("one ", "row"), ("two-", "row")]
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_removed, n_spans, kept_bytes in reference_removals(rows, 400)
    ]
    result = repeated_passages(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert_same_rows(result, expected)


def test_handles_empty_table_and_rejects_length_below_minimum(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(make_documents_df(spark, []), length=8)
