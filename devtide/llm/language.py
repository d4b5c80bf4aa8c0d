"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of one-hot encoded bytes, followed by max pooling, ReLU and a
softmax over the languages. Each document is split into fixed-length windows whose probabilities are averaged.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.llm.batches import to_utf8, with_columns_from_text
from devtide.llm.learning import Adam, sample_labelled_rows, softmax

UNDETERMINED = "und"

_WINDOW = 128
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Small enough for the activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 48


class LanguageModel(NamedTuple):
    """Language labels, one filter bank of shape (position, byte, filter) per width, and the softmax layer."""

    languages: list[str]
    banks: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def fit_languages(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 * 2**20,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps_per_language: int = 400,
) -> LanguageModel:
    """Train a language classifier on documents that have a non-null `lang` and contain at least one letter.

    The sample budget of `max_rows` documents and roughly `max_bytes` bytes is split equally across languages. Training
    windows are drawn at random offsets. If no documents qualify, the model has no languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    examples_df = labelled_df.select("doc_id", to_utf8(), F.col("lang").alias("label"))
    texts_by_lang: dict[str, list[bytes]] = {}
    for row in sample_labelled_rows(examples_df, max_rows, max_bytes, per_label=True):
        texts_by_lang.setdefault(row.label, []).append(row.text)

    rng = np.random.default_rng(0)
    banks = [
        rng.normal(0, 0.1, (width, 256, filters_per_width)).astype(np.float32)
        for width in widths
    ]
    output_weights = rng.normal(
        0, 0.1, (len(widths) * filters_per_width, len(texts_by_lang))
    ).astype(np.float32)
    model = LanguageModel(
        sorted(texts_by_lang),
        banks,
        output_weights,
        np.zeros(len(texts_by_lang), np.float32),
    )
    optimiser = Adam([*model.banks, model.output, model.bias])
    num_steps = steps_per_language * len(texts_by_lang)
    for step in range(num_steps):
        labels = rng.integers(len(texts_by_lang), size=_WINDOWS_PER_BATCH)
        windows = _sample_windows(
            [texts_by_lang[model.languages[label]] for label in labels], rng
        )
        optimiser.step(
            _gradients(model, windows, labels), rate=0.02 * (1 - step / num_steps)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full text as the only input.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Existing output columns are overwritten, and duplicate rows are preserved.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    scored_df = with_columns_from_text(
        docs, "lang_pred string, score double", lambda texts: _predict(model, texts)
    )
    return scored_df.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least `min_score`, without modifying them.

    The default requires the predicted language to be at least as likely as all others combined. If the model has no
    languages, there is no meaningful score to filter on, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(_has_letter() & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict(model: LanguageModel, texts: list[bytes]) -> list[tuple[str, float]]:
    n_windows = [max(-(-len(text) // _WINDOW), 1) for text in texts]
    windows = _as_windows(
        [text.ljust(count * _WINDOW, _PADDING) for text, count in zip(texts, n_windows)]
    )
    batches = (
        windows[start : start + _WINDOWS_PER_BATCH]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    pooled = np.concatenate([_max_pool(_convolve(model, batch)) for batch in batches])
    weights = np.maximum((windows != _PADDING[0]).sum(axis=1, keepdims=True), 1)
    prob_sums = np.add.reduceat(
        softmax(pooled @ model.output + model.bias) * weights,
        np.cumsum(n_windows) - n_windows,
    )
    scores = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
    return [
        (model.languages[lang_idx], score)
        for lang_idx, score in zip(prob_sums.argmax(axis=1), scores)
    ]


def _as_windows(padded_texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(padded_texts), np.uint8).reshape(-1, _WINDOW)


def _convolve(model: LanguageModel, windows: np.ndarray) -> list[np.ndarray]:
    """Return each bank's activations (position, window, filter). One-hot input reduces this to summed table lookups."""
    bytes_by_position = windows.T.astype(np.intp, order="C")
    activations = []
    for bank in model.banks:
        output_length = _WINDOW - len(bank) + 1
        activation = bank[0].take(bytes_by_position[:output_length], axis=0)
        for offset in range(1, len(bank)):
            activation += bank[offset].take(
                bytes_by_position[offset : offset + output_length], axis=0
            )
        activations.append(activation)
    return activations


def _max_pool(activations: list[np.ndarray]) -> np.ndarray:
    return np.maximum(
        np.hstack([activation.max(axis=0) for activation in activations]), 0
    )


def _sample_windows(
    text_groups: list[list[bytes]], rng: np.random.Generator
) -> np.ndarray:
    """Sample one window from each list of texts. About half are truncated to mimic a document's final window."""
    windows = []
    for texts, (text_frac, start_frac, length_frac) in zip(
        text_groups, rng.random((len(text_groups), 3)).tolist()
    ):
        text = texts[int(text_frac * len(texts))]
        length = min(8 + int(length_frac * 2 * _WINDOW), _WINDOW, len(text))
        start = int(start_frac * (len(text) - length + 1))
        windows.append(text[start : start + length].ljust(_WINDOW, _PADDING))
    return _as_windows(windows)


def _gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the mean cross-entropy loss for each filter bank, the output weights and the bias."""
    row_idx = np.arange(len(windows))
    activations = _convolve(model, windows)
    pooled = _max_pool(activations)
    logit_grad = softmax(pooled @ model.output + model.bias)
    logit_grad[row_idx, labels] -= 1
    logit_grad /= len(windows)

    pooled_grads = np.hsplit(
        (logit_grad @ model.output.T) * (pooled > 0), len(model.banks)
    )
    bank_grads = [np.zeros_like(bank) for bank in model.banks]
    for bank_grad, activation, pooled_grad in zip(
        bank_grads, activations, pooled_grads
    ):
        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        max_positions = activation.argmax(axis=0)
        filter_idx = np.arange(activation.shape[2])
        for offset, table_grad in enumerate(bank_grad):
            np.add.at(
                table_grad,
                (windows[row_idx[:, None], max_positions + offset], filter_idx),
                pooled_grad,
            )
    return [*bank_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]
