"""Test physical plans for column pruning, predicate pushdown, and redundant parsing or shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from devtide.catalog import QUERIES
from devtide.functions.mercator import Viewport
from devtide.plans.maps.grid import with_pixels
from devtide.plans.maps.heat import viewport_filter
from devtide.sources.tables import read_table
from tests.support import physical_plan


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_tag_counts_push_down_question_filter_and_prune_columns(spark, sample_dir):
    plan = physical_plan(QUERIES["tag_location_counts"](spark, sample_dir))
    assert "EqualTo(post_type_id,1)" in plan
    assert get_scanned_columns(plan) == {
        "id",
        "record_ts",
        "location",
        "post_type_id",
        "owner_user_id",
        "tags",
    }


@pytest.mark.parametrize(
    "name",
    [
        "language_share_by_year",
        "language_commit_trend",
        "developer_cohort_retention",
        "profile_counter_audit",
        "users_flatten",
        "sql_answer_as_json",
    ],
)
def test_unused_nested_fields_are_pruned(spark, sample_dir, name):
    assert not get_scanned_columns(physical_plan(QUERIES[name](spark, sample_dir))) & {
        "description",
        "repo_description",
    }


@pytest.mark.parametrize(
    "name", ["posts_xml_scan", "profile_json_scan", "joined_from_json"]
)
def test_scans_parse_once_and_never_shuffle(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    plan = physical_plan(result_df.dropna(subset=result_df.columns[2:5]))
    assert len(re.findall(r"from_xml\(StructField\(@|from_json\(", plan)) == 1
    assert "Exchange" not in plan


def test_zoomed_in_viewport_pushes_down_bounds(spark, sample_dir):
    viewport = Viewport(lat=50.0, lng=10.0, zoom=6)
    visible_df = viewport_filter(spark, sample_dir, viewport)
    assert re.search(
        r"GreaterThanOrEqual\(lat,45\.\d+\), LessThanOrEqual\(lat,53\.",
        physical_plan(visible_df),
    )
    all_points_df = with_pixels(
        read_table(spark, sample_dir, "map_points"), viewport.zoom
    )
    assert (
        visible_df.count()
        == all_points_df.filter(viewport.shows(F.col("x"), F.col("y"), 40)).count()
    )


def test_cells_are_not_shuffled_after_exploding_zoom_levels(spark, sample_dir):
    plan_tree = physical_plan(QUERIES["heat_grid"](spark, sample_dir)).split("\n\n")[0]
    operator_initials = "".join(
        operator[0] for operator in re.findall("Generate|Exchange", plan_tree)
    )
    assert operator_initials == "GEEGEEE"
