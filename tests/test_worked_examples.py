"""Small test cases with hand-calculated expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from devtide.functions.dates import leading_date, millisecond_time
from devtide.functions.text import decimal_integer, stated_country, tag_occurrences
from devtide.plans.maps.heat import HeatStyle, build_world_heat_cells
from devtide.plans.qa.history import LocationHistory
from devtide.plans.qa.joins import (
    join_coverage,
    location_counts,
    tag_location_counts,
    user_question_join,
)
from devtide.plans.qa.tags import frequent_tag_sets
from devtide.schemas import TABLES
from tests.support import assert_same_rows, make_timestamp, write_tables

USERS = [
    (1, "DK", 0),
    (2, "US", 0),
    (2, "US", 1),
    (3, None, 0),
    (4, "BR", 0),
    (0, "Zero", 0),
]
QUESTIONS = [
    (10, 1, make_timestamp(7), "|python|spark|"),
    (11, 1, make_timestamp(7, microseconds=1), "|go|"),
    (12, 1, make_timestamp(-7), "|python|python|"),
    (13, 2, make_timestamp(2), "<java><sql>"),
    (14, 3, make_timestamp(0), "|go|"),
    (15, None, make_timestamp(0), "|c|"),
    (16, 1, make_timestamp(0), None),
    (17, 9, make_timestamp(0), "|c|"),
]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    users = [
        {"seq": seq, "id": id_, "location": location, "record_ts": make_timestamp(days)}
        for seq, (id_, location, days) in enumerate(USERS)
    ]
    posts = [
        {
            "seq": id_,
            "id": id_,
            "post_type_id": 1,
            "owner_user_id": owner_id,
            "record_ts": record_ts,
            "tags": tags,
        }
        for id_, owner_id, record_ts, tags in QUESTIONS
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"), qa_users=users, qa_posts=posts
    )


def test_join_window_is_inclusive_and_matches_each_user_record(spark, feeds):
    pairs_df = user_question_join(spark, feeds).select("user_id", "question_id")
    assert_same_rows(pairs_df, [(1, 10), (1, 12), (1, 16), (2, 13), (2, 13), (3, 14)])


def test_null_location_has_zero_record_count_but_nonzero_tag_count(spark, feeds):
    assert_same_rows(location_counts(spark, feeds), [("DK", 3), ("US", 2), (None, 0)])
    expected_tag_counts = [
        ("DK", "python", 3),
        ("DK", "spark", 1),
        ("US", "<java><sql>", 2),
        (None, "go", 1),
    ]
    assert_same_rows(tag_location_counts(spark, feeds), expected_tag_counts)


def test_join_coverage_reports_reason_for_each_unmatched_question(spark, feeds):
    outcomes_df = (
        join_coverage(spark, feeds).groupBy("outcome").sum("question_rows", "pairs")
    )
    expected_unmatched = [
        (reason, 1, 0) for reason in ("no_owner", "unknown_user", "outside_window")
    ]
    assert_same_rows(outcomes_df, [("matched", 5, 6), *expected_unmatched])


@pytest.mark.parametrize(
    "total, with_pair, frequent",
    [(1, 1, False), (2, 2, True), (3000, 3, True), (3001, 3, False)],
)
def test_frequent_tag_sets_require_minimum_count_and_support(
    spark, tmp_path, total, with_pair, frequent
):
    posts = [
        {
            "seq": i,
            "id": i,
            "post_type_id": 1,
            "tags": "|b|a|" if i < with_pair else "|c|",
        }
        for i in range(total)
    ]
    result_rows = frequent_tag_sets(
        spark, write_tables(tmp_path, qa_posts=posts)
    ).collect()
    assert ("a|b" in {row.tag_set for row in result_rows}) == frequent


def test_late_records_split_and_merge_validity_periods(spark, tmp_path):
    history = LocationHistory(str(tmp_path))

    def merge_and_read_periods(load_id, *records):
        rows = [
            {
                "seq": seq,
                "id": 1,
                "record_ts": make_timestamp(days),
                "location": location,
            }
            for seq, days, location in records
        ]
        history.merge(spark.createDataFrame(rows, TABLES["qa_users"]), load_id)
        return history.periods.read(spark).drop("user_id")

    assert_same_rows(
        merge_and_read_periods(0, (1, 0, "A"), (2, 2, "A")),
        [(1, "A", make_timestamp(0), None, 2)],
    )
    split_periods = [
        (1, "A", make_timestamp(0), make_timestamp(1), 1),
        (2, None, make_timestamp(1), make_timestamp(2), 1),
        (3, "A", make_timestamp(2), None, 1),
    ]
    assert_same_rows(merge_and_read_periods(1, (3, 1, None)), split_periods)
    assert_same_rows(
        merge_and_read_periods(2, (4, 1, "A")), [(1, "A", make_timestamp(0), None, 3)]
    )


def test_heat_cell_has_weighted_centroid_and_capped_intensity(spark):
    degrees_per_pixel = 360 / 2**27
    rows = [
        (0.0, -180 + 2 * degrees_per_pixel, 1.0),
        (0.0, -180 + 10 * degrees_per_pixel, 3.0),
    ]
    points_df = spark.createDataFrame(rows, "lat double, lng double, weight double")

    def build_max_zoom_cells(style):
        return (
            build_world_heat_cells(points_df, style)
            .filter("zoom = 19")
            .select("pixel_x", "weight_sum", "heat")
        )

    assert_same_rows(build_max_zoom_cells(HeatStyle()), [(8, 4.0, 1.0)])
    assert_same_rows(
        build_max_zoom_cells(HeatStyle(radius=6, blur=4, cap=2)),
        [(2, 1.0, 1.0), (10, 3.0, 2.0)],
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            leading_date,
            {
                "2024-02-29T23:00:00-08:00": date(2024, 2, 29),
                "2023-02-29": None,
                "0000-01-01": None,
            },
        ),
        (
            millisecond_time,
            {
                "2024-03-10T02:30:00.250": datetime(2024, 3, 10, 2, 30, 0, 250_000),
                "2024-03-10": None,
            },
        ),
        (
            decimal_integer,
            {
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                " 1": None,
                "1.0": None,
            },
        ),
        (
            stated_country,
            {"a, b,\t c d\r\n": "c d", "c": "c", "a,": "", "\xa0c": "\xa0c"},
        ),
        (tag_occurrences, {"|a|| B|a|": ["a", " B", "a"], "": [], None: None}),
    ],
)
def test_text_functions(spark, function, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_same_rows(input_df.select("text", function(F.col("text"))), cases.items())
