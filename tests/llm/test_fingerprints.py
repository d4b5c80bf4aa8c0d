"""Tests for MinHash fingerprints against exact Jaccard similarity."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from devtide.llm.fingerprints import MinHash, with_fingerprints
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import physical_plan


def jaccard(left, right):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=32)]
)
def test_similarity_estimate_is_unbiased_even_with_mostly_empty_bins(spark, minhash):
    pairs = []
    for size in (8, 20, 100, 1_500):
        for seed in range(40):
            text = make_text(size + 10_000 * seed, size)
            pairs.append(
                (
                    size,
                    text,
                    f"{' '.join(text.split()[: size * 3 // 4])} {make_text(-seed - 1, size // 4)}",
                )
            )
    pairs_df = spark.createDataFrame(pairs, "size int, a string, b string")
    pairs_df = with_fingerprints(
        with_fingerprints(pairs_df, minhash, "a", "of_a"), minhash, "b", "of_b"
    )
    rows = pairs_df.withColumn(
        "likeness", minhash.likeness(F.col("of_a"), F.col("of_b"))
    ).collect()
    for size in {row.size for row in rows}:
        errors = [
            row.likeness - jaccard(row.a, row.b) for row in rows if row.size == size
        ]
        assert abs(mean(errors)) < 0.025
        assert mean(map(abs, errors)) < 0.06


def test_similarity_corrects_for_random_collisions(spark):
    minhash = MinHash(bins=16, bits=4)
    fingerprints = [
        "0123456789abcdef",
        "0123456700000000",
        "0000000000000000",
        "1000000000000000",
        None,
    ]
    columns = (
        minhash.likeness(F.lit(fingerprints[0]), F.lit(other).cast("string"))
        for other in fingerprints
    )
    assert list(spark.range(1).select(*columns).first()) == [
        1.0,
        pytest.approx(7 / 15),
        0.0,
        0.0,
        None,
    ]


def test_fingerprints_match_iff_normalized_words_match(spark):
    rows = [*make_edge_case_rows(), (1, "a b c d e f"), (2, " A\tb c\nd  e F")]
    result = with_fingerprints(make_documents_df(spark, rows), MinHash()).collect()
    pairs = {
        (tuple((row.text or "").lower().split()), row.fingerprint) for row in result
    }
    assert len(result) == len(rows)
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(len(bytes.fromhex(fingerprint)) == 128 for _, fingerprint in pairs)


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = with_fingerprints(make_documents_df(spark, []), MinHash())
    assert not any(
        operator in physical_plan(result) for operator in ("EvalPython", "Exchange")
    )
    assert result.collect() == []


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        MinHash(bins=100)
