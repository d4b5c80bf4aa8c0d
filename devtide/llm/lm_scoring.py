"""Score documents with a context-tree weighting language model and a smoothed unigram baseline.

Both models are corpus-wide lookup tables, keyed by byte n-gram and by token respectively. A document's score is the
sum of its keys' values. A bounded set of the most frequent keys (the head) is broadcast and summed map-side. Only
occurrences of the remaining keys (the tail) are joined. These are rare, so the join is small and has no hot keys.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.llm.batches import (
    HASH_MULTIPLIER,
    iter_rows,
    chunk_by_size,
    use_small_batches,
    to_utf8,
    with_columns_from_text,
)
from devtide.llm.context_tree import DEPTHS, with_code_lengths, text_grams
from devtide.sources.scratch import Scratch, materialize

_SMOOTHING = 0.1
# Words are never empty and contain no spaces, so neither the end token nor a hashed long word can collide with one.
_END_TOKEN = b""
_MAX_WORD_BYTES = 64
_COUNT_CHUNK_BYTES = 2**22
_SLOT_BITS = 20


def score_texts(
    docs: DataFrame, training: Column, depth: int = 4, head_keys: int = 500_000
) -> DataFrame:
    """Train on the rows where `training` is true and score every row, using contexts of up to `depth` bytes.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null text is treated as
    empty, so it has only the end token. Duplicate rows are trained on and scored once per occurrence, IDs may be null
    or duplicated, and other columns are ignored. With no training data, the context tree assigns 8 bits per byte. At
    most `head_keys` tokens and `head_keys` n-grams are broadcast.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    of the tokens under a unigram model with add-0.1 smoothing), `score` (log10 probability of the space-joined words
    and end marker under the context tree) and `bits_per_byte` (the corresponding code length per byte).
    """
    if depth not in DEPTHS:
        raise ValueError(f"The depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes.")
    use_small_batches(docs.sparkSession)
    texts_df = docs.select(
        to_utf8(), F.coalesce(training, F.lit(False)).alias("training")
    )
    with Scratch(docs.sparkSession, "lm-scoring") as scratch:
        tokens_df = scratch.save(
            _aggregate_counts(
                texts_df.mapInArrow(
                    _count_tokens, "key binary, seen long, training boolean"
                )
            )
        )
        gram_counts_df = texts_df.mapInArrow(
            lambda batches: _count_grams(batches, depth),
            "key long, seen long, training boolean",
        )
        grams_df = scratch.save(
            with_code_lengths(scratch.save(_aggregate_counts(gram_counts_df)), depth)
        )
        vocab_df = tokens_df.filter(F.col("count") > 0)
        train_tokens, vocab_size = vocab_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()

        head_df = _sum_head_scores(
            docs,
            _collect_frequent_keys(tokens_df, "count", head_keys),
            _collect_frequent_keys(grams_df, "bits", head_keys),
            depth,
        )
        # Materialize the row IDs so they stay stable across reads and task retries.
        head_df = scratch.save(
            head_df.withColumn("row", F.monotonically_increasing_id())
        )
        totals_df = _add_tail_scores(head_df, tokens_df, grams_df)
        log_total = math.log10(train_tokens + _SMOOTHING * (vocab_size + 1))
        scores_df = totals_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
            (-F.col("bits") * math.log10(2)).alias("score"),
            (F.col("bits") / F.col("n_grams")).alias("bits_per_byte"),
        )
        return materialize(scores_df, "lm-scores")


def _words_to_tokens(words: list[bytes]) -> list[bytes]:
    """Return the words plus the end token, hashing long words to bound the key size."""
    if words and max(map(len, words)) > _MAX_WORD_BYTES:
        words = [
            (
                word
                if len(word) <= _MAX_WORD_BYTES
                else b" " + hashlib.sha256(word).digest()
            )
            for word in words
        ]
    return [*words, _END_TOKEN]


def _chunk_texts_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, Iterator[list[bytes]]]]:
    """Yield chunks of texts as word lists, grouped by their training flag."""
    for chunk in chunk_by_size(
        iter_rows(batches), lambda row: len(row[0]), _COUNT_CHUNK_BYTES
    ):
        for is_train_split in {training for _, training in chunk}:
            yield is_train_split, (
                text.lower().split()
                for text, training in chunk
                if training == is_train_split
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for training, texts in _chunk_texts_by_split(batches):
        counts: Counter[bytes] = Counter()
        for words in texts:
            counts.update(_words_to_tokens(words))
        yield pa.record_batch(
            {
                "key": list(counts),
                "seen": list(counts.values()),
                "training": [training] * len(counts),
            }
        )


def _count_grams(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for training, texts in _chunk_texts_by_split(batches):
        grams = np.concatenate([text_grams(b" ".join(words), depth) for words in texts])
        keys, counts = np.unique(grams, return_counts=True)
        yield pa.record_batch(
            {"key": keys, "seen": counts, "training": np.full(len(counts), training)}
        )


def _aggregate_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Aggregate each `key`'s total frequency (`seen`) and training frequency (`count`)."""
    train_count = F.when(F.col("training"), F.col("seen")).otherwise(0)
    return partial_counts_df.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum(train_count).alias("count")
    )


def _collect_frequent_keys(
    lookup_df: DataFrame, value_col: str, limit: int
) -> pa.Table:
    """Collect up to `limit` of the most frequent keys and their values, taking only whole frequency buckets."""
    frequency_bucket = F.floor(2 * F.log2("seen"))
    bucket_sizes = sorted(
        lookup_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    head_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= limit
    ]
    return (
        lookup_df.filter(frequency_bucket.isin(head_buckets))
        .select("key", "seen", value_col)
        .toArrow()
    )


def _build_gram_lookup(
    head_grams: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted keys plus an upper sentinel, their code lengths, and each hash slot's most frequent key index."""
    keys, counts, bits = (
        column.to_numpy() for column in head_grams.sort_by("key").columns
    )
    frequency_order = np.argsort(counts)
    slots = np.zeros(2**_SLOT_BITS, np.int32)
    slots[_hash_slots(keys[frequency_order])] = frequency_order
    return np.append(keys, 2**62), np.append(bits, 0.0), slots


def _hash_slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


def _find_grams(
    grams: np.ndarray, keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index in `keys` and the positions of those not found. Only hash misses use binary search."""
    key_indices = slots.take(_hash_slots(grams))
    misses = np.flatnonzero(keys.take(key_indices) != grams)
    key_indices[misses] = np.searchsorted(keys, grams[misses])
    return key_indices, misses[keys[key_indices[misses]] != grams[misses]]


def _sum_head_scores(
    docs: DataFrame, head_tokens: pa.Table, head_grams: pa.Table, depth: int
) -> DataFrame:
    """Compute each row's partial sums from the broadcast head keys, and list its remaining tail keys."""
    counts_by_token = dict(
        zip(head_tokens["key"].to_pylist(), head_tokens["count"].to_pylist())
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (counts_by_token, *_build_gram_lookup(head_grams))
    )

    def score_text(text: bytes) -> tuple:
        token_counts, gram_keys, gram_bits, slots = broadcast_lookups.value
        words = text.lower().split()
        tokens = _words_to_tokens(words)
        grams = text_grams(b" ".join(words), depth)
        counts = np.fromiter(
            map(token_counts.get, tokens, repeat(-1)), np.int64, len(tokens)
        )
        key_indices, tail_positions = _find_grams(grams, gram_keys, slots)
        return (
            len(tokens),
            np.count_nonzero(counts > 0),
            np.log10(counts[counts >= 0] + _SMOOTHING).sum(),
            len(grams),
            gram_bits.take(key_indices).sum()
            - gram_bits[key_indices[tail_positions]].sum(),
            list(compress(tokens, (counts < 0).tolist())),
            grams[tail_positions],
        )

    schema = (
        "n_tokens long, n_known long, log_counts double, n_grams long, bits double, "
        "tail_tokens array<binary>, tail_grams array<long>"
    )
    return with_columns_from_text(
        docs.select("doc_id", "text"),
        schema,
        lambda texts: list(map(score_text, texts)),
    ).drop("text")


def _add_tail_scores(
    head_df: DataFrame, tokens_df: DataFrame, grams_df: DataFrame
) -> DataFrame:
    """Join the tail keys to the lookup tables and add their values to each row's partial sums."""

    def join_tail(tail_col: str, lookup_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: the planner underestimates the exploded row count and might choose a broadcast.
        return head_df.select("row", F.explode(tail_col).alias("key")).join(
            lookup_df.hint("merge"), "key"
        )

    is_known = (F.col("count") > 0).cast("long")
    log_count = F.log10(F.col("count") + _SMOOTHING)
    tail_tokens_df = join_tail("tail_tokens", tokens_df).select(
        "row", is_known.alias("n_known"), log_count.alias("log_counts")
    )
    tail_grams_df = join_tail("tail_grams", grams_df).select("row", "bits")
    combined_df = head_df.unionByName(
        tail_tokens_df, allowMissingColumns=True
    ).unionByName(tail_grams_df, allowMissingColumns=True)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "log_counts", "n_grams", "bits")
    )
    return combined_df.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
