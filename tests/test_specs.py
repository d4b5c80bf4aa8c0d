"""Test each query against its SQL spec, expected schema and empty input tables.

Physical plans must not contain Cartesian products, nested loop joins or Python UDFs.
"""

import re

import pytest

from devtide.catalog import QUERIES
from devtide.specs import load_spec_sql
from tests.awkward_tables import make_edge_case_tables
from tests.result_columns import RESULT_COLUMNS
from tests.support import assert_matches_spec, physical_plan, write_tables


def run_and_check_plan(query_name, spark, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        physical_plan(result_df),
    )
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[query_name]
    return result_df


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_spec_sql(query)]
)
def test_query_matches_sql_spec(spark, data_dir, name):
    assert_matches_spec(
        run_and_check_plan(name, spark, data_dir), QUERIES[name], data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert run_and_check_plan(name, spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with enough records for the hot user key to trigger tree-based join counting."""
    users = [
        user for seed in range(10) for user in make_edge_case_tables(seed)["qa_users"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        **make_edge_case_tables() | {"qa_users": users}
    )


@pytest.mark.parametrize(
    "name",
    [
        "location_counts",
        "tag_location_counts",
        "join_coverage",
        "active_users_by_location",
        "question_location_asof",
        "user_location_history",
        "tag_answer_stats",
        "tag_top_answerers",
        "post_link_audit",
        "language_commit_trend",
        "follow_reciprocity",
        "similar_developers",
    ],
)
def test_query_matches_sql_spec_with_skew_handling(
    spark, crowded_dir, monkeypatch, name
):
    # Lower the thresholds so that every key in the small test tables is salted.
    monkeypatch.setattr("devtide.operators.skew_join._MIN_HOT_ROWS", 1)
    monkeypatch.setattr("devtide.operators.skew_join._SAMPLED_PER_HOT_KEY", 1)
    monkeypatch.setattr(
        "devtide.operators.skew_join.shuffle_partitions", lambda _: 2000
    )
    assert_matches_spec(
        run_and_check_plan(name, spark, crowded_dir), QUERIES[name], crowded_dir
    )
