"""Queries that run each operator with production settings on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.llm.bpe import decode_tokens, encode_texts, read_vocabulary
from devtide.llm.corpus import in_fold, read_corpus
from devtide.llm.decontamination import find_contamination
from devtide.llm.language import fit_languages, identify_languages
from devtide.llm.license_templates import default_templates
from devtide.llm.licenses import scan_licenses
from devtide.llm.lm_scoring import score_texts
from devtide.llm.quality import fit_quality, score_quality
from devtide.llm.repeats import remove_repeats
from devtide.llm.simhash import near_duplicate_groups


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, folds=5)
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(docs, fit_quality(docs, labels))
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, holding out a third for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree and unigram models, holding out a tenth."""
    held_out = in_fold(0, folds=10)
    scores = score_texts(read_corpus(spark, data_dir), training=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte repeats and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, the strictest family among them, and the match locations."""
    scanned = scan_licenses(read_corpus(spark, data_dir), default_templates())
    return scanned.select("doc_id", "licenses", "strictest", "matches")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = read_vocabulary()
    tokens = decode_tokens(
        encode_texts(read_corpus(spark, data_dir), vocabulary), vocabulary
    )
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, if any."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
