"""Shared training utilities for the NumPy models: bounded sampling of labelled rows, softmax and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 2**53


def sample_labelled_rows(
    examples: DataFrame, max_rows: int, max_bytes: int, per_label: bool = False
) -> list[Row]:
    """Collect a deterministic sample of distinct rows (`text`, `label`, ...), up to `max_rows` and roughly `max_bytes`.

    With `per_label`, both limits are split equally across labels so that rare labels stay represented. Rows are never
    truncated. They are filtered by hash on the executors, so only sampled rows are shuffled and collected.
    """
    stratum = F.col("label") if per_label else F.lit(True)
    total_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    strata = (
        examples.groupBy(stratum.alias("stratum"))
        .agg(F.count("*"), total_bytes)
        .take(max_rows + 1)
    )
    if len(strata) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold an example of every label."
        )
    if not strata:
        return []

    fractions = [
        (name, min(max_rows / n_rows, max_bytes / n_bytes) / len(strata))
        for name, n_rows, n_bytes in strata
    ]
    fraction = F.create_map(*(F.lit(value) for pair in fractions for value in pair))[
        stratum
    ]
    sample_key = (
        F.pmod(F.xxhash64(*examples.columns), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        / fraction
    )
    return (
        examples.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
        .collect()
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one gradient update to each parameter array with learning rate `rate`."""
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
