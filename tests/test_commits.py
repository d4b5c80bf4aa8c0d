"""Tests for commit deduplication and commit message hashing."""

from datetime import date
from hashlib import sha256

from pyspark.sql import functions as F

from devtide.functions.text import digest_if_long
from devtide.plans.languages.trends import language_commit_trend
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    physical_plan,
    write_tables,
)

# Synthetic commit messages on either side of the hashing threshold (the 32-byte digest size).
SHORT_MESSAGES = ["", " ", "fix", "Fix", "fix\0", "x" * 31, "é" * 15]
LONG_MESSAGES = [
    "x" * 32,
    "x" * 33,
    "é" * 16,
    "x" * 500 + "a",
    "x" * 500 + "b",
    sha256(b"fix").hexdigest(),
]


def test_only_long_strings_are_hashed(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [None, *SHORT_MESSAGES, *LONG_MESSAGES]], "text string"
    )
    expected = {None: None} | {text: text.encode() for text in SHORT_MESSAGES}
    expected |= {text: sha256(text.encode()).digest() for text in LONG_MESSAGES}
    assert (
        dict(texts_df.select("text", digest_if_long(F.col("text"))).collect())
        == expected
    )


def test_short_messages_are_not_hashed_before_first_shuffle(spark, empty_dir):
    plan_details = physical_plan(language_commit_trend(spark, empty_dir)).split(
        "\n\n", 1
    )[1]
    assert "octet_length" in plan_details.partition("Exchange")[0]


def test_commit_trend_handles_duplicate_and_malformed_commits(spark, tmp_path):
    commit = {"repo_id": 1, "author_id": 5, "commit_at": "2024-03-05T10:00:00Z"}
    commits = [
        commit | {"message": message}
        for message in [None, *SHORT_MESSAGES, *LONG_MESSAGES]
    ]
    malformed_commits = [
        None,
        {},
        commit | {"commit_at": "2024-02-30"},
        commit | {"repo_id": None, "author_id": None},
    ]
    stale_commits = [commit | {"message": "outdated"}]
    crawl_records = [
        (1, stale_commits),
        (1, commits * 2 + malformed_commits),
        (2, commits + malformed_commits),
        (None, stale_commits),
        (3, []),
        (4, None),
    ]
    profiles = [
        {
            "line_no": line_no,
            "id": id_,
            "commit_list": commit_list,
            "repo_list": [{"id": 1, "language": "Go"}],
        }
        for line_no, (id_, commit_list) in enumerate(crawl_records)
    ]
    data_dir = write_tables(tmp_path, dev_profiles=profiles)
    trend_df = language_commit_trend(spark, data_dir)
    assert_same_rows(
        trend_df,
        [
            (date(2024, 3, 1), "Go", len(commits), 1, 1),
            (date(2024, 3, 1), None, 1, 0, 0),
        ],
    )
    assert_matches_spec(trend_df, language_commit_trend, data_dir)
