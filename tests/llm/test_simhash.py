"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from devtide.llm.queries import simhash_groups
from devtide.llm.simhash import (
    _shared_cells,
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import (
    assert_same_rows,
    max_task_row_fraction,
    physical_plan,
    read_table_rows,
    create_cluster_like_session,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (row[0], group) for row, group in zip(rows, groups) if row[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return [
        (row[0], fingerprint, min_id_by_group.get(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


def make_near_duplicate_chains():
    """Build rows in which consecutive texts differ by one word, so the first and last texts are far apart."""
    words, rows = make_text(1, 700).split(), []
    for doc_id in range(60, 0, -1):
        words[doc_id * 11] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_groups_match_brute_force(spark):
    rows = (
        make_near_duplicate_chains()
        + make_edge_case_rows()
        + [(100 + i, make_text(2, 30).upper()) for i in range(40)]
    )
    actual = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    expected = reference_groups(rows)
    assert_same_rows(
        ((doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual),
        expected,
    )
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected[:60], 2)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_range_join_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = Random(distance)
    centres = [0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)]
    bit_positions = [0, 1, 2, 3, 30, 31, 32, 33, 60, 61, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 3)))
        for _ in range(50)
    )
    fingerprints = sorted(
        {
            ((centre ^ mask) + 2**63) % 2**64 - 2**63
            for mask in flip_masks
            for centre in centres
        }
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert_same_rows(find_similar_fingerprints(fingerprints_df, distance), expected)


def test_salts_skewed_cell_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr("devtide.llm.simhash._MEASURED_SHARE", 1.0)
    # Each of ten segments has one bit set, so all these fingerprints map to the same cell.
    fingerprints = [
        sum((1 + (choice >> i & 1)) << 2 * i for i in range(10))
        for choice in range(2**10)
    ]
    pairs_df = find_similar_fingerprints(
        create_cluster_like_session(spark).createDataFrame(
            [(value,) for value in fingerprints], "fingerprint long"
        )
    )
    assert "_cell" in physical_plan(pairs_df)
    assert_same_rows(
        pairs_df,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def flip_bits(value, positions):
    return ((value ^ sum(1 << pos for pos in positions)) + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("partitions", [8, 600])
def test_finds_all_one_and_two_bit_flips_regardless_of_segment_blocking(
    spark, partitions
):
    rng = Random(partitions)
    bit_flips = [*combinations(range(64), 1), *combinations(range(64), 2)]
    base_fingerprints = [rng.getrandbits(64) - 2**63 for _ in bit_flips]
    pairs = [
        sorted((base, flip_bits(base, positions)))
        for base, positions in zip(base_fingerprints, bit_flips)
    ]
    fingerprints_df = make_fingerprints_df(
        create_cluster_like_session(spark, partitions),
        [value for pair in pairs for value in pair],
    )
    assert_same_rows(find_similar_fingerprints(fingerprints_df), pairs)


def test_singleton_cells_are_not_shuffled(spark):
    rng = Random(0)
    fingerprints_df = make_fingerprints_df(
        create_cluster_like_session(spark),
        [0, 1, *(rng.getrandbits(63) for _ in range(500))],
    )
    assert (
        spark.read.parquet(
            *find_similar_fingerprints(fingerprints_df).inputFiles()
        ).count()
        == 4
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        physical_plan(_shared_cells(fingerprints_df)),
    )
    assert [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs] == [
        ["fingerprint", "way"]
    ]


def test_near_duplicate_cluster_is_distributed_across_tasks(spark):
    rng = Random(0)
    centre = rng.getrandbits(63)
    near_duplicates = {
        flip_bits(centre, rng.sample(range(64), rng.randint(1, 4))) for _ in range(3000)
    }
    assert (
        max_task_row_fraction(
            _shared_cells(
                make_fingerprints_df(
                    create_cluster_like_session(spark), near_duplicates
                )
            )
        )
        < 0.125
    )


def test_ignores_null_and_duplicate_fingerprints(spark):
    assert_same_rows(
        find_similar_fingerprints(
            make_fingerprints_df(spark, [None, None, 0, 0, 3, -1, -1])
        ),
        [(0, 3)],
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text_a = make_text(1, 50)
    text_b = make_text(2, 50)
    text_c = make_text(3, 50)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        *[(3, text_b), (None, text_c)] * 2,
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text_a.upper()), (3, text_b), (None, text_c), (8, None)],
    )


def test_query_returns_hexadecimal_fingerprints(spark, sample_dir):
    result = simhash_groups(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    expected = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    assert_same_rows(
        result,
        (
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ),
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
