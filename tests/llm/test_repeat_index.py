"""Test incremental substring deduplication against a brute-force window count over all batches added so far."""

import pytest

from devtide.cli import main
from devtide.llm.commands import COMMANDS
from devtide.llm.repeat_index import RepeatIndex, level_batches
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text
from tests.llm.test_repeats import reference_removals
from tests.support import assert_same_rows


def collect_removals(deduplicated_df):
    return [
        (row.doc_id, row.n_removed, len(row.spans), bytes(row.kept))
        for row in deduplicated_df.collect()
    ]


def test_levels_partition_batches_into_descending_powers_of_two():
    for n_batches in range(70):
        levels = level_batches(n_batches)
        sizes = list(map(len, levels))
        assert [batch for level in levels for batch in level] == list(range(n_batches))
        assert sizes == sorted(set(sizes), reverse=True) and all(
            size.bit_count() == 1 for size in sizes
        )


def test_deduplicates_each_batch_against_previous_batches(spark, tmp_path):
    passage = make_text(1, 300)
    non_ascii_text = make_text(2, 150, "é ü 日 本 ka")
    batches = [
        [(1, passage), (2, non_ascii_text), *make_edge_case_rows()],
        [],
        [
            (3, f"<{passage[:399]}>"),
            (4, f"<{passage[500:900]}>"),
            (5, make_text(5, 100)),
        ],
        [
            (6, non_ascii_text[7:]),
            (None, make_text(5, 100)),
            (7, "x" * 400),
            (8, make_text(8, 100)),
            (9, None),
            (1, passage),
        ],
    ]
    seen_rows, expected = [], []
    for batch_id, rows in enumerate(batches):
        expected.append(
            list(reference_removals(seen_rows + rows, 400))[len(seen_rows) :]
        )
        seen_rows += rows
        deduplicated_df = RepeatIndex(spark, str(tmp_path)).add(
            batch_id, make_documents_df(spark, rows)
        )
        assert_same_rows(collect_removals(deduplicated_df), expected[batch_id])
    assert [n_removed for _, n_removed, _, _ in expected[2]] == [0, 400, 0]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "row") for row in batches[-1]],
    )

    level_paths = sorted(tmp_path.glob("*/*"))
    assert [path.stem for path in level_paths] == [
        "batches-0-to-0",
        "batches-0-to-1",
        "batches-0-to-3",
        "batches-2-to-2",
    ]
    assert_same_rows(
        collect_removals(
            RepeatIndex(spark, str(tmp_path)).add(
                2, make_documents_df(spark, batches[2])
            )
        ),
        expected[2],
    )
    assert sorted(tmp_path.glob("*/*")) == level_paths


def test_add_batch_command_persists_index_that_rejects_invalid_batches(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, make_text(1, 30)), (2, make_text(1, 30))])
    docs_df.write.parquet(str(tmp_path / "docs"))
    command = (
        "add-batch --docs ~/docs --index ~/index --batch 0 --length 64 --out ~/out"
    )
    assert main(command.replace("~", str(tmp_path)).split(), spark, COMMANDS) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "kept_text"),
        [(1, ""), (2, "")],
    )
    for length, batch_id in [(64, 2), (64, -1), (400, 1), (8, 0)]:
        with pytest.raises(ValueError):
            RepeatIndex(spark, str(tmp_path / "index"), length).add(batch_id, docs_df)
