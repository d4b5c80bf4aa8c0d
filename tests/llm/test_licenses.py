"""Tests for patience alignment against a dynamic programming LCS, and for license detection on synthetic notices."""

from functools import cache
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from devtide.llm.license_templates import Template, default_templates
from devtide.llm.licenses import scan_licenses
from devtide.llm.patience import align
from devtide.llm.queries import document_licenses
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.support import read_table_rows


def longest_common_length(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            lcs_length(i + 1, j + 1) + 1
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    return lcs_length(0, 0)


def scan_texts(spark, texts, templates=None):
    return scan_licenses(
        make_documents_df(spark, list(enumerate(texts))),
        templates or default_templates(),
    ).collect()


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_a_common_subsequence(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(left, left)) == len(left)


@given(st.permutations("abcdefghij"), st.permutations("defghijklm"))
def test_alignment_of_unique_words_is_optimal(left, right):
    assert len(align(left, right)) == longest_common_length(left, right)


def test_every_template_matches_its_own_text(spark):
    templates = default_templates()
    rows = scan_texts(
        spark,
        [
            f"é {make_text(1, 50)}\n{template.text}\n{make_text(2, 50)}"
            for template in templates
        ],
    )
    for template, row in zip(templates, rows, strict=True):
        (match,) = row.matches
        assert (match.license, match.coverage, row.strictest) == (
            template.license,
            1.0,
            template.family,
        )
        assert row.text[match.start : match.end] == template.text.rstrip(".")


def test_detects_edited_and_repeated_notices_in_long_text(spark):
    edited_notice = (
        default_templates()[0]
        .text.replace("any person", "anyone")
        .replace("\n", " word\n# ")
        .upper()
    )
    repeated_notice = "Licensed under CC BY-NC 4.0. " * 2
    (row,) = scan_texts(
        spark,
        [
            f"{make_text(1, 30_000)} {edited_notice} {make_text(2, 30_000)} {repeated_notice}"
        ],
    )
    assert [match.license for match in row.matches] == [
        "MIT",
        "CC-BY-NC-4.0",
        "CC-BY-NC-4.0",
    ]
    assert 0.95 < row.matches[0].coverage < 1
    assert (row.licenses, row.strictest) == (["CC-BY-NC-4.0", "MIT"], "restricted")


def test_detects_notices_with_inserted_words(spark):
    # Synthetic license notices.
    notices = [
        ("Distributed under the terms of the MIT License", "MIT", "permissive"),
        ("Licensed under the terms of the MIT License", "MIT", "permissive"),
        ("Released under the terms of the ISC License", "ISC", "permissive"),
        ("Licensed under the terms of the CC BY-NC 4.0", "CC-BY-NC-4.0", "restricted"),
        (
            "Licensed under the terms and conditions of the Apache License, Version 2.0",
            "Apache-2.0",
            "permissive",
        ),
        (
            "Available under the terms of the GNU Lesser General Public License, version 3",
            "LGPL-3.0",
            "copyleft",
        ),
        (
            "Released to you, free of any charge, under the terms of the MIT open source license",
            "MIT",
            "permissive",
        ),
        (
            "All other rights are reserved",
            "LicenseRef-All-Rights-Reserved",
            "restricted",
        ),
    ]
    rows = scan_texts(
        spark,
        [
            f"{make_text(1, 50)} {notice} license. {make_text(2, 50)}"
            for notice, _, _ in notices
        ],
    )
    for (notice, license_id, family), row in zip(notices, rows, strict=True):
        assert (row.licenses, row.strictest) == ([license_id], family)
        assert [
            (row.text[match.start : match.end], match.coverage) for match in row.matches
        ] == [(notice, 1.0)]


def test_gap_limit_applies_per_gap_not_cumulatively(spark):
    # Create gaps by inserting filler words between the words of each notice.
    notice = "Released under the MIT License"
    grant = default_templates()[0].text
    cases = [(notice, 9), (notice, 10), (grant, 20), ("All rights reserved", 4)]
    rows = scan_texts(
        spark, [f" {'word ' * gap}".join(text.split()) for text, gap in cases]
    )
    assert [row.licenses for row in rows] == [["MIT"], [], ["MIT"], []]


def test_adjacent_notices_match_separately(spark):
    # Synthetic license notices.
    adjacent_notices = [
        ["Licensed under the terms of the CC BY-NC 4.0", "Licensed under CC BY-SA 4.0"],
        [
            "This work is licensed under the MIT License",
            "Licensed under the terms of the CC BY-NC 4.0",
        ],
        ["Distributed under the terms of the MIT License"] * 3,
    ]
    rows = scan_texts(spark, [". ".join(notices) for notices in adjacent_notices])
    assert [
        [row.text[match.start : match.end] for match in row.matches] for row in rows
    ] == adjacent_notices


def test_detects_two_licenses_in_one_sentence(spark):
    # Synthetic license notice.
    (row,) = scan_texts(
        spark, ["Licensed under the terms of the MIT License and CC BY-NC 4.0."]
    )
    assert (row.licenses, row.strictest) == (["CC-BY-NC-4.0", "MIT"], "restricted")


def test_scattered_reordered_or_unrelated_words_do_not_match(spark):
    texts = [
        f" {make_text(1, 10)} ".join("Released under the MIT License".split()),
        "License MIT the under released",
        "Released under the Sample License. She studied at MIT.",
        *(text for _, text in make_edge_case_rows()),
    ]
    assert {
        (len(row.matches), len(row.licenses), row.strictest)
        for row in scan_texts(spark, texts)
    } == {(0, 0, None)}


def test_supports_custom_templates(spark):
    templates = [
        Template("House", "restricted", "", "for use in this house only"),
        Template("Blank", "", "", ""),
    ]
    assert [
        row.licenses
        for row in scan_texts(spark, ["For use in the house only."], templates)
    ] == [["House"]]


def test_query_detects_declared_licenses(spark, sample_dir):
    licenses_by_doc_id = {
        row.doc_id: row.licenses
        for row in document_licenses(spark, sample_dir).collect()
    }
    for row in read_table_rows(sample_dir, "documents"):
        assert ("MIT" in licenses_by_doc_id[row["doc_id"]]) == (
            "under the mit license" in row["text"].lower()
        )


def test_empty_table(spark):
    assert scan_texts(spark, []) == []
