"""Helpers for reading document tables (`doc_id`, `text`, ...) and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MAX_BROADCAST_ROWS = 500_000


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the decimal `doc_id` modulo `folds` equals `fold`, or null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_key() -> Column:
    """Build the `document` join key from `doc_id` and a text hash, to distinguish rows with null or duplicate IDs."""
    # Make the fields nullable to match keys read back from a table. Otherwise the join adds a cast and another shuffle.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("document")
    )


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest the original columns in a `row` struct to avoid name collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames of any size, salting the hot keys in `left_df`."""
    return skew_join(
        left_df, right_df, key, how=how, hot=find_hot_keys(left_df.select(key))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table, broadcasting it if it has at most `MAX_BROADCAST_ROWS` rows."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)
