"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and `benchmark`
tables. Every stage except the last returns only the `documents` columns. Edge cases (nulls in any column, empty or
very long text, duplicate rows and empty tables) behave as documented by the stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.llm.batches import to_utf8
from devtide.llm.bpe import decode_tokens, encode_texts, read_vocabulary
from devtide.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from devtide.llm.decontamination import drop_contaminated
from devtide.llm.language import fit_languages, filter_by_language_score
from devtide.llm.repeats import remove_repeats
from devtide.llm.simhash import drop_near_duplicates
from devtide.sources.scratch import Scratch, materialize

# Low enough to catch 50 words of prose, the usual threshold for a memorised passage.
MIN_REPEAT_BYTES = 200


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on `docs` and drop rows whose text is null, has no letters or clearly matches no model."""
    return filter_by_language_score(docs.select(*DOCUMENT_COLUMNS), fit_languages(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, update `n_chars` and drop rows that become blank. Other rows are unchanged."""
    is_unchanged = F.col("n_removed") == 0
    return (
        remove_repeats(docs.select(*DOCUMENT_COLUMNS), MIN_REPEAT_BYTES)
        .withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
        )
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text")),
        )
        .filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(*DOCUMENT_COLUMNS)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as byte-level BPE ids. `round_trip` is true if decoding restores the text, treating null as empty."""
    vocabulary = read_vocabulary()
    tokens_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    round_trip = F.col("decoded").eqNullSafe(to_utf8())
    return tokens_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with Scratch(spark, "corpus") as scratch:
        for stage_index, (_, stage) in enumerate(cleaning_stages):
            previous_docs, docs = docs, scratch.save(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
