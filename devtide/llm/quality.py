"""A quality classifier on supervised subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that to the probabilities of the labels 0 and 1.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from devtide.llm.batches import HASH_MULTIPLIER, to_utf8, with_columns_from_text
from devtide.llm.corpus import lookup_join
from devtide.llm.learning import sample_labelled_rows, softmax
from devtide.sources.scratch import Scratch

_MAX_NGRAM_LENGTH = 5
_WORDS_PER_CHUNK = 20_000


class QualityModel(NamedTuple):
    """An embedding per hash bucket, and the softmax layer applied to a document's mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 12 * 2**20,
    bucket_bits: int = 18,
    dimensions: int = 16,
    steps: int = 12_000,
) -> QualityModel:
    """Train the classifier on the full text of the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    The training sample is capped at `max_rows` documents and about `max_bytes` bytes. Null ids and other labels are
    ignored, duplicate labels count once, and a document with both labels is an example of each. With no training
    examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .dropna()
    )
    # Downsample the labels first so they can be broadcast, which avoids shuffling the texts.
    stride = max(valid_labels.count() // (8 * max_rows), 1)
    with Scratch(docs.sparkSession, "quality") as scratch:
        sampled_labels = scratch.save(
            valid_labels.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0
            ).distinct()
        )
        sample = sample_labelled_rows(
            lookup_join(docs.select("doc_id", to_utf8()), sampled_labels, "doc_id"),
            max_rows,
            max_bytes,
        )
    examples = [(*_bag_of_ngrams(row.text, bucket_bits), row.label) for row in sample]
    return _train_sgd(examples, 2**bucket_bits, dimensions, steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1 given the full text, replacing any existing column of that name.

    Rows are scored independently, so duplicate rows are preserved. A text that is null or has no words is scored from
    the model's bias alone.
    """
    # Both layers are linear, so tasks only need each bucket's contribution to each logit.
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    bias = model.bias
    bucket_bits = len(model.embeddings).bit_length() - 1

    def score_text(text: bytes) -> tuple[float]:
        logit_sum, n_ngrams = np.zeros(2), 0
        for buckets in _ngram_buckets(text, bucket_bits):
            logit_sum += bucket_logits.take(buckets, axis=1).sum(axis=1)
            n_ngrams += len(buckets)
        return (softmax(logit_sum / max(n_ngrams, 1) + bias)[1],)

    return with_columns_from_text(
        docs, "score double", lambda texts: [score_text(text) for text in texts]
    )


def _ngram_buckets(text: bytes, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's word and character n-grams, one chunk of words at a time."""
    words = text.split()
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = words[start : start + _WORDS_PER_CHUNK]
        hashes = np.concatenate([*_word_ngrams(chunk), *_character_ngrams(chunk)])
        yield (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)


def _word_ngrams(words: list[bytes]) -> list[np.ndarray]:
    """Hash word unigrams and bigrams. All bigram repeats share one hash, so the mean can capture repetition."""
    unigrams = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    bigrams = np.sort(
        (unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:]) * HASH_MULTIPLIER
    )
    bigrams[1:][bigrams[1:] == bigrams[:-1]] = 0
    return [unigrams, bigrams]


def _character_ngrams(words: list[bytes]) -> Iterator[np.ndarray]:
    """Yield hashes of the character n-grams within each word, using spaces as word boundary markers."""
    padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    is_word_char = code_points != ord(" ")
    hashes = (code_points[:-1] * HASH_MULTIPLIER + code_points[1:]) * HASH_MULTIPLIER
    within_word = np.ones(len(hashes), bool)
    for size in range(3, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * HASH_MULTIPLIER
        within_word = within_word[:-1] & is_word_char[size - 2 : -1]
        yield hashes.compress(within_word)


def _bag_of_ngrams(text: bytes, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their relative frequencies."""
    all_buckets = np.concatenate(
        [np.empty(0, np.int64), *_ngram_buckets(text, bucket_bits)]
    )
    buckets, counts = np.unique(all_buckets.astype(np.int32), return_counts=True)
    return buckets, (counts / max(len(all_buckets), 1)).astype(np.float32)


def _train_sgd(
    examples: Sequence[tuple], n_buckets: int, dimensions: int, steps: int
) -> QualityModel:
    """Minimise cross-entropy with SGD, using one example per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = (rng.permutation(len(examples)) for _ in range(steps))
    for step, index in zip(range(steps), chain.from_iterable(epochs)):
        buckets, frequencies, label = examples[index]
        learning_rate = 0.1 * (1 - step / steps)
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = softmax(mean @ output + bias)
        error[label] -= 1
        # A mean over thousands of vectors barely changes, so scale the update to be independent of document length.
        embedding_rate = learning_rate / (float(frequencies @ frequencies) + 1e-4)
        embeddings[buckets] = vectors - np.outer(
            embedding_rate * frequencies, output @ error
        )
        output -= learning_rate * np.outer(mean, error)
        bias -= learning_rate * error
    return QualityModel(embeddings, output, bias)
