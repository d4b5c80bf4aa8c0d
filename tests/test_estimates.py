"""Tests comparing approximate queries with exact results."""

import math

import pytest

from devtide.plans.languages.trends import approx_active_developers
from devtide.plans.qa.joins import approx_askers_by_location_tag
from devtide.plans.qa.tags import approx_view_quantiles
from devtide.specs import load_exact_sql, load_spec_sql
from devtide.streaming.counts import stream_tag_counts
from devtide.streaming.leaders import stream_heavy_tags
from tests.support import get_latest_rows_by_id, run_sql, split_tags


@pytest.fixture(params=["large_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows):
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows}


def compute_exact_results(data_dir, statement):
    return index_by_first_two_columns(
        row.values() for row in run_sql(data_dir, statement).to_pylist()
    )


def assert_estimates_within_tolerance(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_asker_counts_are_within_tolerance_and_occurrences_are_exact(spark, tables):
    expected = compute_exact_results(
        tables, load_exact_sql(approx_askers_by_location_tag)
    )
    actual = index_by_first_two_columns(
        approx_askers_by_location_tag(spark, tables).collect()
    )
    assert {key: row[0] for key, row in actual.items()} == {
        key: row[0] for key, row in expected.items()
    }
    assert_estimates_within_tolerance(
        [(actual[key][1], expected[key][1]) for key in expected]
    )


def test_monthly_and_yearly_author_counts_are_within_tolerance(spark, tables):
    expected = compute_exact_results(tables, load_exact_sql(approx_active_developers))
    actual = index_by_first_two_columns(
        approx_active_developers(spark, tables).collect()
    )
    assert actual.keys() == expected.keys()
    assert_estimates_within_tolerance(
        [pair for key in expected for pair in zip(actual[key], expected[key])]
    )


def test_view_quantile_rank_error_is_within_half_a_percent(spark, tables):
    views_by_tag = {}
    for post in get_latest_rows_by_id(tables, "qa_posts").values():
        if post["post_type_id"] == 1 and post["view_count"] is not None:
            for tag in set(split_tags(post["tags"])):
                views_by_tag.setdefault(tag, []).append(post["view_count"])

    rows = approx_view_quantiles(spark, tables).collect()
    assert {row.tag: row.questions for row in rows} == {
        tag: len(counts) for tag, counts in views_by_tag.items()
    }
    for row in rows:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * row.questions)
            max_rank = math.ceil((quantile + 0.005) * row.questions)
            assert (
                estimate
                in sorted(views_by_tag[row.tag])[max(min_rank, 1) - 1 : max_rank]
            )


def test_all_heavy_hitters_are_reported_within_error_bound(spark, tables):
    exact_counts = {
        pair: row[0]
        for pair, row in compute_exact_results(
            tables, load_spec_sql(stream_tag_counts)
        ).items()
    }
    total = sum(exact_counts.values())
    actual = index_by_first_two_columns(stream_heavy_tags(spark, tables).collect())
    assert {
        pair for pair, count in exact_counts.items() if count >= total / 500
    } <= actual.keys()
    for pair, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert exact_counts[pair] >= total / 1000 >= abs(exact_counts[pair] - estimate)
