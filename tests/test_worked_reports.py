"""Test every report against hand-calculated results on a small dataset with ties and nulls."""

from datetime import date

import pytest

from devtide.catalog import QUERIES
from tests.support import assert_same_rows, make_timestamp, write_tables


def make_repo(id_, language, created_at, pushed_at=None, **extra_fields):
    return {
        "id": id_,
        "language": language,
        "created_at": created_at,
        "pushed_at": pushed_at,
        **extra_fields,
    }


def make_commit(repo_id, author_id, commit_at):
    return {"repo_id": repo_id, "author_id": author_id, "commit_at": commit_at}


GO_REPO_1 = make_repo(
    1,
    "Go",
    "2020-01-05",
    "2020-01-15",
    stargazers_count=5,
    full_name="a/one",
    license="MIT",
    size=10,
)
GO_REPO_2 = make_repo(2, "Go", "2021-01-05", "2023-01-05", stargazers_count=5, size=30)
C_REPO_3 = make_repo(
    3, "C", "2020-01-09", "2022-01-05", stargazers_count=1, license="MIT"
)
C_REPO_4 = make_repo(4, "C", "2021-02-01", "2021-01-01")
FORKED_REPO = make_repo(5, "Zig", "2021-02-30", fork=True, stargazers_count=9, size=1)
MONDAY_COMMIT = make_commit(1, 1, "2021-03-01T09:00:00+08:00")

# Profile 1 follows 2, and 2 follows 1 and 3. The first row is a superseded version, and the last has no id.
PROFILES = [
    {"id": 1, "location": "Norland", "repo_list": [make_repo(9, "Old", "2019-01-01")]},
    {
        "id": 1,
        "location": "Oby, midland ",
        "created_at": "2020-01-01",
        "public_repos": 2,
        "repo_list": [GO_REPO_1, GO_REPO_1, C_REPO_3, GO_REPO_2],
        "commit_list": [
            MONDAY_COMMIT,
            MONDAY_COMMIT,
            make_commit(7, None, "2019-03-01T10:00:00Z"),
        ],
        "following_list": ["2", "2", "1", None],
        "follower_list": ["2"],
    },
    {
        "id": 2,
        "location": "Midland",
        "created_at": "2020-06-01",
        "public_repos": 3,
        "repo_list": [GO_REPO_1, C_REPO_4, FORKED_REPO],
        "following_list": ["3"],
    },
    {
        "id": 3,
        "location": "Oby",
        "public_repos": 1,
        "commit_list": [make_commit(1, 3, "2021-03-06T12:00:00Z")],
    },
    {"location": "Norland", "public_repos": 4, "repo_list": []},
]


def make_post(id_, post_type_id, days, creation_date=None, **extra_fields):
    return {
        "id": id_,
        "post_type_id": post_type_id,
        "record_ts": make_timestamp(days),
        "creation_date": creation_date,
        **extra_fields,
    }


POSTS = [
    make_post(
        10,
        1,
        0,
        "2020-01-01T00:00:00.000",
        tags="|go|go|c|",
        owner_user_id=1,
        accepted_answer_id=20,
    ),
    make_post(
        11,
        1,
        100,
        "2020-03-01T00:00:00.000",
        tags="|go|",
        owner_user_id=2,
        accepted_answer_id=21,
    ),
    make_post(12, 1, 100, "2020-03-02", accepted_answer_id=99),
    make_post(
        20, 2, 1, "2020-01-01T00:00:03.000", parent_id=10, owner_user_id=2, score=4
    ),
    make_post(
        21, 2, 2, "2020-01-01T00:00:01.000", parent_id=10, owner_user_id=1, score=4
    ),
    make_post(22, 2, 99, "2020-03-01T00:00:02.000", parent_id=11, owner_user_id=8),
    make_post(23, 2, 3, parent_id=20, owner_user_id=8),
]
USERS = [
    {"id": 1, "record_ts": make_timestamp(-1), "location": "Nowhere", "reputation": 1},
    {
        "id": 1,
        "record_ts": make_timestamp(-1),
        "location": "Midland",
        "reputation": 6,
        "display_name": "one",
    },
    {"id": 2, "record_ts": make_timestamp(101), "location": "x, norland"},
    {"id": 3, "record_ts": make_timestamp(0)},
    {"id": 4, "record_ts": make_timestamp(0), "location": "Midland", "reputation": 100},
]
MESSAGES = [
    (make_timestamp(2), "{}"),
    (make_timestamp(0), "{}"),
    (make_timestamp(0), "{}"),
    (make_timestamp(2), None),
    (make_timestamp(2), "[]"),
]
POINTS = [(1, 0.0, 0.0, "Go")] * 2 + [
    (2, 0.0, 0.0, None),
    (3, 0.0, 10.0, "C"),
    (4, None, 5.0, "C"),
    (5, 9.0, 9.0, "C"),
]

JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)

EXPECTED_RESULTS = {
    "language_share_by_year": [
        (2020, "Go", 1, 2, 0.5, None, 1),
        (2020, "C", 1, 1, 0.5, None, 1),
        (2021, "Go", 1, 1, 0.5, 0.5, 1),
        (2021, "C", 1, 1, 0.5, 0.5, 1),
    ],
    "language_migration": [(2021, "C", "Go", 1, 1.0), (2021, "Go", "C", 1, 1.0)],
    "language_commit_trend": [
        (date(2021, 3, 1), "Go", 2, 2, 1),
        (date(2019, 3, 1), None, 1, 0, 1),
    ],
    "language_commit_rhythm": [("Go", 2, 0.5, 0.5)],
    "language_code_vs_questions": [
        ("go", JANUARY, 1, 1),
        ("go", MARCH, 0, 1),
        ("go", date(2021, 1, 1), 1, 0),
        ("c", JANUARY, 1, 1),
        ("c", date(2021, 2, 1), 1, 0),
    ],
    "language_pairs": [
        ("C", "Go", 2, 1.0, 1.0),
        ("C", "Zig", 1, 0.5, 1.0),
        ("Go", "Zig", 1, 0.5, 1.0),
    ],
    "language_peer_adoption": [("C", 2021, 1, 1, 1, 1.0)],
    "language_repo_survival": [
        ("Go", 10, 2, 1, 0, 0.5),
        ("Go", 730, 1, 0, 1, 0.5),
        ("C", 727, 1, 0, 1, 1.0),
    ],
    "language_license_rollup": [
        ("both", "Go", "MIT", 1, 0, 5, 10.0),
        ("both", "Go", None, 1, 0, 5, 30.0),
        ("both", "C", "MIT", 1, 0, 1, None),
        ("both", "C", None, 1, 0, 0, None),
        ("both", "Zig", None, 1, 1, 9, 1.0),
        ("language", "Go", None, 2, 0, 10, 20.0),
        ("language", "C", None, 2, 0, 1, None),
        ("language", "Zig", None, 1, 1, 9, 1.0),
        ("license", None, "MIT", 2, 0, 6, 10.0),
        ("license", None, None, 3, 1, 14, 15.5),
        ("all", None, None, 5, 1, 20, 10.0),
    ],
    "top_repos_by_language": [
        ("Go", 1, 1, "a/one", 5),
        ("Go", 2, 2, None, 5),
        ("C", 1, 3, None, 1),
    ],
    "repo_contributor_concentration": [(1, 2, 2, 1, 0.5, 2)],
    "developer_cohort_retention": [(2020, 2021, 2, 1, 0.5)],
    "follow_reciprocity": [(1, 1, 1, 1.0), (2, 2, 1, 0.5)],
    "profile_counter_audit": [
        *(
            (counter, "no_counter", 5, None, None)
            for counter in ("followers", "following", "commits")
        ),
        ("public_repos", "no_counter", 1, None, None),
        ("public_repos", "no_list", 1, None, None),
        ("public_repos", "equal", 1, 0, 0),
        ("public_repos", "list_longer", 1, 2, 2),
        ("public_repos", "list_shorter", 1, 4, 4),
    ],
    "tag_monthly_trend": [
        ("go", JANUARY, 1, 1.0, 0, 1),
        ("c", JANUARY, 1, 1.0, 0, 1),
        ("go", MARCH, 1, 0.5, 0, 2),
    ],
    "rising_tags": [(1, "go", 1, 1, 1.0)],
    "tag_answer_stats": [("go", 2, 2, 1, 1500.0), ("c", 1, 1, 1, 1000.0)],
    "tag_top_answerers": [
        *((tag, 1, 1, 1, 4, "one", "Midland") for tag in ("go", "c")),
        *((tag, 2, 2, 1, 4, None, "x, norland") for tag in ("go", "c")),
        ("go", 3, 8, 1, 0, None, None),
    ],
    "post_link_audit": [
        ("accepted_answer", "sound", 1, 10),
        ("accepted_answer", "other_thread", 1, 11),
        ("accepted_answer", "missing", 1, 12),
        ("parent", "sound", 3, 20),
        ("parent", "wrong_type", 1, 23),
    ],
    "stream_question_threads": [
        (10, "|go|go|c|", 2, 2, 8, 20, True, make_timestamp(2)),
        (11, "|go|", 1, 1, 0, 22, False, make_timestamp(100)),
        (12, None, 0, 0, 0, None, False, make_timestamp(100)),
    ],
    "active_users_by_location": [
        ("Midland", 2, 1, 0.5, 6.0),
        ("x, norland", 1, 1, 1.0, None),
        (None, 1, 0, 0.0, None),
    ],
    "question_location_asof": [
        (0, 10, 1, 1, "Midland", 6, 86_400),
        (1, 11, 2, *[None] * 4),
        (2, 12, *[None] * 5),
    ],
    "topic_health": [
        ("t", make_timestamp(0).date(), 2, 0, 1, 2, 2, 172_800),
        ("t", make_timestamp(2).date(), 3, 2, 0, 0, 0, 0),
    ],
    "country_tag_specialities": [
        ("Midland", "go", 1, 0.75),
        ("Midland", "c", 1, 1.5),
        ("Norland", "go", 1, 1.5),
    ],
    "country_language_trend": [
        ("Midland", 2020, "Go", 2, 2 / 3),
        ("Midland", 2020, "C", 1, 1 / 3),
        ("Midland", 2021, "Go", 1, 0.5),
        ("Midland", 2021, "C", 1, 0.5),
    ],
    "country_summary": [("Midland", 2, "C;Go;Zig")],
    "country_geocode": [("Midland", 2, 0.0, 45.0), ("norland", 1, None, None)],
    "country_heat_layer": [("Midland", 0.0, 45.0, 640.0, 512.0, 2, 1.0)],
    "location_resolution": [
        ("Midland", 3, "Midland", "stated"),
        ("Oby, midland ", 1, "Midland", "stated"),
        ("x, norland", 1, "Norland", "stated"),
        ("Oby", 1, "Midland", "by_city"),
    ],
    "region_tag": [
        (*point, region)
        for point, region in zip(POINTS, ["West", "West", "West", "East", None, "West"])
    ],
    "region_language_mix": [
        ("West", "Go", 2, 2 / 3),
        ("West", "C", 1, 1 / 3),
        ("East", "C", 1, 1.0),
    ],
    "map_hotspots": [(0, 0, 1, 3, 0.0, 0.0)],
}


@pytest.fixture(scope="module")
def small_world(tmp_path_factory):
    def make_region_box(name, lng_low):
        return {
            "region_name": name,
            "lat_low": 0.0,
            "lat_high": 10.0,
            "lng_low": lng_low,
            "lng_high": lng_low + 10,
        }

    return write_tables(
        tmp_path_factory.mktemp("small-world"),
        dev_profiles=[
            {"line_no": line_no, **row} for line_no, row in enumerate(PROFILES)
        ],
        qa_posts=[{"seq": seq, **row} for seq, row in enumerate(POSTS)],
        qa_users=[{"seq": seq, **row} for seq, row in enumerate(USERS)],
        topic_messages=[
            {"seq": seq, "topic": "t", "record_ts": record_ts, "msg_value": value}
            for seq, (record_ts, value) in enumerate(MESSAGES)
        ],
        map_points=[
            dict(zip(("point_id", "lat", "lng", "language"), point)) for point in POINTS
        ],
        countries=[
            {"country": "Midland", "lat": 0.0, "lng": 45.0},
            {"country": "Norland", "lat": 60.0, "lng": 0.0},
        ],
        region_boxes=[make_region_box("West", 0.0), make_region_box("East", 10.0)],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, small_world, name):
    assert_same_rows(QUERIES[name](spark, small_world), EXPECTED_RESULTS[name])
