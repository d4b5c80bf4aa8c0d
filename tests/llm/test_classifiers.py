"""Tests for the quality and language classifiers on held-out and edge-case rows."""

from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from devtide.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from devtide.llm.learning import sample_labelled_rows, softmax
from devtide.llm.quality import fit_quality, score_quality
from devtide.llm.queries import document_languages, quality_scores
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, read_table_rows

SYLLABLES = {"xa": "ka lo mi ne su", "xb": "sch ung ei ö tz", "xc": "да ни ко ле"}


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return (
        make_text(seed, 80).replace(" ", " $$$ ")
        if seed % 2
        else f"{make_text(seed, 1)} " * 80
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [(i, make_text(i, 80)) for i in range(100)] + [
        (i, make_corrupted_text(i)) for i in range(100, 160)
    ]
    labels = [(i, int(i < 100)) for i in range(160)]
    labels += [(0, 1), (1, 0), (2, None), (None, 0), (3, 7), (901, 1), (5_000, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, label int").withColumn(
        "text", F.lit("extra")
    )
    return fit_quality(
        make_documents_df(spark, rows + make_edge_case_rows()), labels, steps=3_000
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (i, make_text(i, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(["xa"] * 200 + ["xb"] * 20 + ["xc"] * 5)
    ]
    rows += [
        (None, None, "xa"),
        (1, "", "xb"),
        (2, "123", "digits"),
        (3, "no label", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return fit_languages(docs, max_rows=60, steps_per_language=60)


def test_quality_score_uses_full_text(spark, quality_model):
    rows = [
        (1, make_text(300, 80)),
        (2, make_corrupted_text(301)),
        (3, make_corrupted_text(302)),
        (4, f"{make_text(303, 3_000)} {make_corrupted_text(305) * 1_000}"),
    ]
    assert [
        row.score > 0.5
        for row in score_quality(
            make_documents_df(spark, rows), quality_model
        ).collect()
    ] == [1, 0, 0, 0]


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    scored = score_quality(
        make_documents_df(spark, make_edge_case_rows()), quality_model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored] == make_edge_case_rows()
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored[:3]] == pytest.approx(
        [softmax(quality_model.bias)[1]] * 3
    )


def test_quality_score_is_half_without_training_data(spark):
    model = fit_quality(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, label int"),
    )
    assert (
        score_quality(make_documents_df(spark, [(1, "any text")]), model).first().score
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_predicts_dominant_language(spark, language_model):
    rows = [(1, make_text(500, 3, syllables)) for syllables in SYLLABLES.values()]
    rows.append(
        (
            2,
            f"{make_text(1, 5_000, SYLLABLES['xa'])} {make_text(2, 20_000, SYLLABLES['xb'])}",
        )
    )
    predictions = identify_languages(
        make_documents_df(spark, rows), language_model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["xa", "xb", "xc", "xb"]
    assert 0.7 < predictions[-1].score < 0.9


def test_language_score_matches_reference_convolution(spark, language_model):
    text = "kaung да"
    one_hot = np.eye(256)[list(text.encode().ljust(128, b"\xff"))]
    pooled = [
        np.max(
            [
                np.tensordot(one_hot[i : i + len(filter_bank)], filter_bank)
                for i in range(129 - len(filter_bank))
            ],
            axis=0,
        ).clip(0)
        for filter_bank in language_model.banks
    ]
    expected = softmax(
        np.concatenate(pooled) @ language_model.output + language_model.bias
    ).max()
    assert identify_languages(
        make_documents_df(spark, [(1, text)]), language_model
    ).first().score == pytest.approx(expected)


def test_language_identification_handles_edge_cases(spark, language_model):
    docs = make_documents_df(spark, make_edge_case_rows())
    predictions = identify_languages(docs, language_model).collect()
    assert [
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ] == [901, 902, 903, -(2**62)]
    assert all(
        row.lang_pred in {*SYLLABLES, "und"} and 0 <= row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs, language_model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in make_edge_case_rows()[3:-1] if set(row[1]) != {"x"}],
    )


def test_high_threshold_filters_out_mixed_language_text(spark, language_model):
    rows = [
        (1, make_text(1, 90, SYLLABLES["xa"])),
        (2, " ".join(make_text(2, 90, syllables) for syllables in SYLLABLES.values())),
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(
            make_documents_df(spark, rows), language_model, 0.6
        ).collect()
    ] == [1]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", F.lit("xa"))
    model = fit_languages(empty_df)
    docs = make_documents_df(spark, [(1, "text"), (2, "42")])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    rows = [
        (make_text(i, 20), "common" if i >= 10 else "rare") for i in range(2_000)
    ] + [("copied", "common")] * 1_000
    examples = spark.createDataFrame(rows, "text string, label string")
    sample = sample_labelled_rows(examples, 100, 10**9, per_label=True)
    assert len(set(sample)) == len(sample) <= 100
    assert Counter(row.label for row in sample)["rare"] == 10
    assert sample == sample_labelled_rows(
        examples.repartition(5), 100, 10**9, per_label=True
    )
    assert (
        5_000
        < sum(len(row.text) for row in sample_labelled_rows(examples, 1_000, 10_000))
        < 15_000
    )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "fold", "wrong_label"),
    [
        (quality_scores, "labels", "quality", "predicted", (0, 5), 0),
        (document_languages, "documents", "lang", "lang_pred", (1, 3), "xx"),
    ],
)
def test_predicts_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path, query, table, label, prediction, fold, wrong_label
):
    tables = {
        name: read_table_rows(sample_dir, name) for name in ("documents", "labels")
    }
    true_labels = {}
    for row in tables[table]:
        if crc32(str(row["doc_id"]).encode()) % fold[1] == fold[0]:
            true_labels[row["doc_id"]], row[label] = row[label], wrong_label
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    result = {row.doc_id: row for row in query(spark, str(tmp_path)).collect()}
    assert len(result) == len(tables["documents"])
    assert all(
        result[row["doc_id"]].held_out == (row["doc_id"] in true_labels)
        for row in tables[table]
    )
    assert (
        mean(
            result[doc_id][prediction] == value for doc_id, value in true_labels.items()
        )
        >= 0.97
    )
