"""Tests for model quality on held-out data, data leakage, and prediction coverage."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from devtide.operators.topic_model import with_topic_distribution
from devtide.plans.models.forecast import tag_volume_forecast
from devtide.plans.models.profiles import repo_language_model, suspicious_profile_model
from devtide.plans.models.questions import accepted_answer_model, question_tag_model
from devtide.plans.models.recommendations import language_recommendations
from devtide.plans.models.segments import developer_segments
from devtide.plans.models.themes import question_topics
from tests.awkward_tables import make_edge_case_tables
from tests.plain_python import get_repos_with_language
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_latest_rows_by_id,
    write_tables,
)


def area_under_roc(rows, label_col):
    held_out_pdf = pd.DataFrame(
        [
            (row[label_col], row.score)
            for row in rows
            if row.held_out and row[label_col] is not None
        ]
    )
    num_positives = held_out_pdf[0].sum()
    num_negatives = (~held_out_pdf[0]).sum()
    return (
        held_out_pdf[1].rank()[held_out_pdf[0]].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def question_rows(rows):
    return [
        {"seq": i, "id": i, "post_type_id": 1, "record_ts": make_timestamp(), **row}
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "model, label, least",
    [
        (suspicious_profile_model, "is_suspicious", 0.75),
        (accepted_answer_model, "accepted", 0.65),
    ],
)
def test_held_out_auc_meets_threshold(spark, large_dir, model, label, least):
    rows = model(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.held_out == (row.id % 5 == 0) for row in rows
    )
    assert area_under_roc(rows, label) >= least


@pytest.mark.parametrize(
    "model, least", [(question_tag_model, 0.5), (repo_language_model, 0.45)]
)
def test_held_out_accuracy_meets_threshold(spark, large_dir, model, least):
    rows = (
        model(spark, large_dir).toDF("id", "held_out", "label", "predicted").collect()
    )
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if not row.held_out
    } - {None}
    assert (
        np.mean(
            [
                row.predicted == row.label
                for row in rows
                if row.held_out and row.label is not None
            ]
        )
        >= least
    )


@pytest.fixture(scope="module")
def relabelled_dir(tmp_path_factory):
    """Write the edge-case tables with the labels of all held-out rows overwritten."""
    tables = make_edge_case_tables()
    for post in tables["qa_posts"]:
        if post["id"] % 5 == 0:
            post.update(accepted_answer_id=1, score=100)
    for profile in tables["dev_profiles"]:
        if profile["id"] is not None and profile["id"] % 5 == 0:
            profile["is_suspicious"] = True
        for repo in filter(None, profile["repo_list"] or []):
            if repo["id"] is not None and repo["id"] % 5 == 0:
                repo["language"] = "Leaked"
    return write_tables(tmp_path_factory.mktemp("relabelled"), **tables)


@pytest.mark.parametrize(
    "model", [suspicious_profile_model, accepted_answer_model, repo_language_model]
)
def test_held_out_labels_do_not_affect_predictions(
    spark, awkward_dir, relabelled_dir, model
):
    before, after = (
        [(row[0], row[3]) for row in model(spark, data_dir).collect()]
        for data_dir in (awkward_dir, relabelled_dir)
    )
    assert before and all(prediction is not None for _, prediction in before)
    assert_same_rows(after, before, tolerance=1e-6)


def test_held_out_tags_do_not_leak_into_training(spark, tmp_path):
    bodies = ["goroutine", "goroutine leak", None, "", "goroutine", "goroutine"]
    tags = ["|leaked|", "|go|sql|", "|go|", None, "|go|", "|leaked|"]
    data_dir = write_tables(
        tmp_path,
        qa_posts=question_rows({"body": b, "tags": t} for b, t in zip(bodies, tags)),
    )
    assert [
        row.predicted_tag for row in question_tag_model(spark, data_dir).collect()
    ] == ["go"] * 6


def test_models_return_defaults_for_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, qa_posts=question_rows([{"tags": "|go|"}]))
    assert_same_rows(question_tag_model(spark, data_dir), [(0, True, "go", None)])
    assert_same_rows(accepted_answer_model(spark, data_dir), [(0, True, False, 0.5)])


def split_known_and_held_out_languages(data_dir):
    known, held_out = {}, {}
    for id_, profile in get_latest_rows_by_id(data_dir, "dev_profiles").items():
        repos = sorted(
            (-repo["id"], repo["language"])
            for repo in get_repos_with_language(profile)
            if repo["id"] is not None
        )
        if repos:
            known[id_] = {language for _, language in repos}
            if id_ % 5 == 0 and len(known[id_]) > 1:
                held_out[id_] = repos[0][1]
                known[id_].remove(held_out[id_])
    return known, held_out


def get_recommendations_by_developer(spark, data_dir):
    by_developer = {}
    for row in sorted(language_recommendations(spark, data_dir).collect()):
        by_developer.setdefault(row.id, []).append(row)
    return by_developer


def test_recommends_top_three_unseen_languages_per_developer(spark, data_dir):
    known, _ = split_known_and_held_out_languages(data_dir)
    training_languages = set().union(*known.values())
    recommendations = get_recommendations_by_developer(spark, data_dir)
    for id_, developer_languages in known.items():
        rows = recommendations.get(id_, [])
        assert [row.place for row in rows] == [1, 2, 3][
            : len(training_languages - developer_languages)
        ]
        assert len(
            {row.language for row in rows} & (training_languages - developer_languages)
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendation_hit_rate_meets_threshold(spark, large_dir):
    _, held_out = split_known_and_held_out_languages(large_dir)
    recommendations = get_recommendations_by_developer(spark, large_dir)
    assert (
        np.mean(
            [
                language in {row.language for row in recommendations[id_]}
                for id_, language in held_out.items()
            ]
        )
        >= 0.45
    )


def get_language_shares_and_segments(spark, data_dir):
    counts = {
        id_: Counter(r["language"] for r in get_repos_with_language(p))
        for id_, p in get_latest_rows_by_id(data_dir, "dev_profiles").items()
    }
    counts = (
        pd.DataFrame.from_dict(
            {id_: c for id_, c in counts.items() if c}, orient="index"
        )
        .fillna(0)
        .sort_index()
    )
    segments_pdf = (
        developer_segments(spark, data_dir).toPandas().set_index("id").sort_index()
    )
    assert segments_pdf["repos"].to_dict() == counts.sum(axis=1).to_dict()
    return counts.div(counts.sum(axis=1), axis=0), segments_pdf


def test_segment_distances_match_recomputed_centroids(spark, data_dir):
    language_shares, segments_pdf = get_language_shares_and_segments(spark, data_dir)
    assert segments_pdf["segment"].between(0, 7).all()
    assert (
        segments_pdf["segment"]
        .groupby(language_shares.apply(tuple, axis=1))
        .nunique()
        .max()
        == 1
    )
    distances = np.linalg.norm(
        language_shares
        - language_shares.groupby(segments_pdf["segment"]).transform("mean"),
        axis=1,
    )
    np.testing.assert_allclose(segments_pdf["distance"], distances, atol=1e-9)


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    language_shares, segments_pdf = get_language_shares_and_segments(spark, large_dir)
    assert (segments_pdf["distance"] ** 2).sum() <= 0.75 * (
        (language_shares - language_shares.mean()) ** 2
    ).to_numpy().sum()
    centroids = language_shares.groupby(segments_pdf["segment"]).mean().to_numpy()
    min_distances = np.linalg.norm(
        language_shares.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.mean(segments_pdf["distance"] <= min_distances + 1e-9) >= 0.95


def test_high_volume_tag_forecasts_are_within_tolerance(spark, large_dir):
    rows = tag_volume_forecast(spark, large_dir).collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    high_volume_rows = [row for row in rows if row.history_questions >= 200]
    assert sum(
        abs(row.forecast - row.actual) for row in high_volume_rows
    ) <= 0.25 * sum(row.actual for row in high_volume_rows)


def test_forecast_excludes_last_three_months_from_training(spark, tmp_path):
    baseline_rows = [
        {"record_ts": make_timestamp().replace(month=month), "tags": "|go|go|"}
        for month in range(5, 11)
        for _ in range(2)
    ]
    spike_rows = [
        {"record_ts": make_timestamp().replace(year=2025, month=1), "tags": "|go|new|"}
    ] * 50
    forecast_df = tag_volume_forecast(
        spark,
        write_tables(tmp_path, qa_posts=question_rows(baseline_rows + spike_rows)),
    )
    expected = [
        ("go", "2024-11-01", 12, 0, 2.0),
        ("go", "2024-12-01", 12, 0, 2.0),
        ("go", "2025-01-01", 12, 50, 2.0),
    ]
    assert_same_rows(
        [(row.tag, str(row.month_start), *row[2:]) for row in forecast_df.collect()],
        expected,
    )


def test_topic_shares_account_for_every_question(spark, data_dir):
    topics_pdf = question_topics(spark, data_dir).toPandas()
    assert topics_pdf["questions"].sum() == sum(
        p["post_type_id"] == 1
        for p in get_latest_rows_by_id(data_dir, "qa_posts").values()
    )
    np.testing.assert_allclose(
        topics_pdf.groupby("month_start")["month_share"].sum(), 1.0
    )


@pytest.mark.parametrize("size", [2, 6000])
def test_topic_distributions_match_mllib_lda(spark, size):
    words_expr = "slice(transform(sequence(0, 20), i -> string(id % 4 * 9 + pmod(hash(id, i), 14))), 1, id % 20) AS words"
    documents_df = spark.range(0, size, 1, 2).selectExpr("id", words_expr)
    documents_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=64
    ).transform(documents_df)
    lda = LDA(
        k=4,
        maxIter=4,
        subsamplingRate=1,
        learningOffset=1,
        optimizeDocConcentration=False,
        seed=7,
    )
    expected = [
        row.topicDistribution.toArray()
        for row in lda.fit(documents_df).transform(documents_df).collect()
    ]
    actual = [
        row.mix
        for row in with_topic_distribution(
            documents_df, "features", topics=4, passes=4, seed=7
        ).collect()
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_recovers_synthetic_topic_for_each_month(spark, tmp_path):
    rng = random.Random(3)
    prefix_by_month = {1: "index", 2: "pixel", 3: "socket"}
    questions = [
        {
            "record_ts": make_timestamp().replace(month=month),
            "body": " ".join(f"the {prefix}{rng.randrange(30)}" for _ in range(10)),
        }
        for _ in range(200)
        for month, prefix in prefix_by_month.items()
    ]
    rows = question_topics(
        spark, write_tables(tmp_path, qa_posts=question_rows(questions)), themes=6
    ).collect()
    for month, prefix in prefix_by_month.items():
        topic_rows = [
            row
            for row in rows
            if all(word.startswith(prefix) for word in row.top_words.split())
        ]
        assert (
            sum(row.month_share for row in topic_rows if row.month_start.month == month)
            > 0.8
        )


def test_frequent_topic_terms_are_retained_with_large_vocabulary(spark, tmp_path):
    prefix_by_month = {1: "index", 2: "pixel", 3: "socket"}

    def make_body(question_index, prefix):
        return " ".join(
            [
                *(f"{prefix}{i}" for i in range(30)),
                *(f"rare{prefix}{question_index}x{i}" for i in range(3)),
            ]
        )

    questions = [
        {
            "record_ts": make_timestamp().replace(month=month),
            "body": make_body(question_index, prefix),
        }
        for question_index in range(2300)
        for month, prefix in prefix_by_month.items()
    ]
    questions.append({"record_ts": make_timestamp().replace(month=4), "body": "unique"})
    rows = question_topics(
        spark, write_tables(tmp_path, qa_posts=question_rows(questions))
    ).collect()
    assert None not in {row.theme for row in rows}
    for month, prefix in prefix_by_month.items():
        topic_rows = [
            row
            for row in rows
            if row.top_words.startswith(prefix) and row.month_start.month == month
        ]
        assert sum(row.questions for row in topic_rows) > 0.9 * 2300


@pytest.mark.parametrize("width", [4000, 5000])
def test_segments_separate_rare_languages_at_high_cardinality(spark, tmp_path, width):
    language_lists = [[f"common{i}" for i in range(width)]] * 11 + [
        [f"rare{i % 4}"] for i in range(40)
    ]
    profiles = [
        {
            "line_no": id_,
            "id": id_,
            "repo_list": [{"language": language} for language in languages],
        }
        for id_, languages in enumerate(language_lists)
    ]
    rows = developer_segments(
        spark, write_tables(tmp_path, dev_profiles=profiles)
    ).collect()
    assert sorted(Counter(row.segment for row in rows).values()) == [10, 10, 10, 10, 11]
    assert max(row.distance for row in rows) < 1e-9
