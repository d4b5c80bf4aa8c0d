"""CLI commands for the LLM operators. Each reads Parquet tables by path and writes to a new Parquet directory."""

from fractions import Fraction

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from devtide.llm import (
    bpe,
    decontamination,
    html_extraction,
    language,
    licenses,
    lm_scoring,
    quality,
    repeats,
    simhash,
)
from devtide.llm.fingerprints import MinHash, with_fingerprints
from devtide.llm.license_templates import default_templates
from devtide.llm.repeat_index import RepeatIndex


def score_quality(
    spark: SparkSession, docs: str, labels: str, out: str, label: str = "quality"
) -> None:
    """Train a classifier on a label column and add each document's predicted probability of label 1."""
    docs_df = spark.read.parquet(docs)
    model = quality.fit_quality(
        docs_df, spark.read.parquet(labels).withColumn("label", F.col(label))
    )
    quality.score_quality(docs_df, model).write.parquet(out)


def drop_near_duplicates(
    spark: SparkSession, docs: str, out: str, max_distance: int = 2
) -> None:
    """Deduplicate documents with SimHash, keeping one per group of near-duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), max_distance=max_distance
    ).write.parquet(out)


def fingerprint(
    spark: SparkSession,
    docs: str,
    out: str,
    bins: int = MinHash.bins,
    bits: int = MinHash.bits,
) -> None:
    """Add each document's MinHash fingerprint."""
    with_fingerprints(spark.read.parquet(docs), MinHash(bins, bits)).write.parquet(out)


def identify_languages(spark: SparkSession, docs: str, labelled: str, out: str) -> None:
    """Predict each document's language using a model trained on documents with a lang label."""
    model = language.fit_languages(spark.read.parquet(labelled))
    language.identify_languages(spark.read.parquet(docs), model).write.parquet(out)


def score_texts(
    spark: SparkSession, docs: str, out: str, training: str = "true", depth: int = 4
) -> None:
    """Score all documents with a language model trained on those that match a SQL predicate."""
    lm_scoring.score_texts(
        spark.read.parquet(docs), F.expr(training), depth
    ).write.parquet(out)


def remove_repeats(spark: SparkSession, docs: str, out: str, length: int = 400) -> None:
    """Add each document's duplicate spans and its text with those spans removed."""
    repeats.remove_repeats(spark.read.parquet(docs), length).drop("kept").write.parquet(
        out
    )


def add_batch(
    spark: SparkSession, docs: str, index: str, batch: int, out: str, length: int = 400
) -> None:
    """Incrementally deduplicate spans in batch 0, 1, 2, ..., within the batch and against an index of earlier ones."""
    RepeatIndex(spark, index, length).add(batch, spark.read.parquet(docs)).drop(
        "kept"
    ).write.parquet(out)


def scan_licenses(
    spark: SparkSession, docs: str, out: str, min_coverage: float = 0.8
) -> None:
    """Add the licenses detected in each document."""
    licenses.scan_licenses(
        spark.read.parquet(docs), default_templates(), min_coverage
    ).write.parquet(out)


def extract_text(spark: SparkSession, pages: str, labelled: str, out: str) -> None:
    """Replace each page's HTML with its main text using a model trained on pages with a main_text label."""
    model = html_extraction.fit_content_model(spark.read.parquet(labelled))
    html_extraction.extract_main_text(spark.read.parquet(pages), model).drop(
        "html"
    ).write.parquet(out)


def encode(spark: SparkSession, docs: str, ranks: str, out: str) -> None:
    """Replace each text with its token IDs using a local BPE rank file."""
    bpe.encode_texts(spark.read.parquet(docs), bpe.read_vocabulary(ranks, ".")).drop(
        "text"
    ).write.parquet(out)


def decode(spark: SparkSession, tokens: str, ranks: str, out: str) -> None:
    """Replace token IDs with their decoded bytes using a local BPE rank file."""
    bpe.decode_tokens(spark.read.parquet(tokens), bpe.read_vocabulary(ranks, ".")).drop(
        "token_ids"
    ).write.parquet(out)


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    out: str,
    threshold: Fraction = Fraction(4, 5),
) -> None:
    """Drop documents that contain any benchmark item."""
    clean_df = decontamination.drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark), threshold
    )
    clean_df.write.parquet(out)


COMMANDS = [
    score_quality,
    drop_near_duplicates,
    fingerprint,
    identify_languages,
    score_texts,
    remove_repeats,
    add_batch,
    scan_licenses,
    extract_text,
    encode,
    decode,
    decontaminate,
]
