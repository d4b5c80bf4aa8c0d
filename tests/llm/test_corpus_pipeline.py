"""Tests for the corpus pipeline, with one synthetic case targeting each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, tokenization
from devtide.llm.bpe import read_vocabulary
from devtide.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import make_documents_df, make_edge_case_rows, make_text

LEAKED_ITEM = make_text(50, 30)


def write_folder(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") % 2 == 1, "xa"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return docs


def test_removes_targeted_content_and_keeps_clean_documents(spark, tmp_path):
    repeated_passage = make_text(60, 55)
    rows = [
        (1, make_text(1, 3_000)),
        (2, make_text(1, 3_000)),
        (3, make_text(1, 3_000) + " edited"),
        (4, "1234 5678"),
        (5, f"{make_text(5, 40)}({repeated_passage})"),
        (6, f"[{repeated_passage}]{make_text(6, 40)}"),
        (7, f"{make_text(7, 400)} {LEAKED_ITEM}"),
        (8, make_text(8, 5)),
        (9, repeated_passage),
    ]
    write_folder(spark, tmp_path, rows)
    vocabulary = read_vocabulary()
    texts = {
        row.doc_id: vocabulary.decode(row.token_ids).decode()
        for row in run(spark, str(tmp_path)).collect()
    }
    assert texts == {
        1: make_text(1, 3_000),
        5: f"{make_text(5, 40)}()",
        6: f"[]{make_text(6, 40)}",
        8: make_text(8, 5),
    }


def test_every_stage_handles_edge_cases(spark, tmp_path):
    docs = write_folder(spark, tmp_path, make_edge_case_rows())
    results = {
        name: stage(spark, docs, str(tmp_path)).collect() for name, stage in STAGES
    }
    assert [len(rows) for rows in results.values()] == [9, 10, 10, 13, 13]
    for name, _ in STAGES[:-1]:
        assert all(tuple(row.asDict()) == DOCUMENT_COLUMNS for row in results[name])
        assert all(
            row.n_chars == len(row.text)
            for row in results[name]
            if row.text is not None
        )


def test_tokenization_sets_round_trip_flag(spark, tmp_path):
    docs = write_folder(spark, tmp_path, make_edge_case_rows())
    assert [
        row.round_trip for row in tokenization(spark, docs, str(tmp_path)).collect()
    ] == [True] * len(make_edge_case_rows())

    # Synthetic invalid UTF-8. It is encoded with a replacement character, so the round trip fails.
    corrupted_df = docs.limit(1).withColumn(
        "text", F.lit(b"cut \xff off").cast("string")
    )
    assert [
        row.round_trip
        for row in tokenization(spark, corrupted_df, str(tmp_path)).collect()
    ] == [False]


def test_empty_table(spark, tmp_path):
    write_folder(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).collect() == []
