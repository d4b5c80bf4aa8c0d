"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is modeled as eight binary decisions. Each decision has a tree whose nodes are the contexts of 0 to `depth`
preceding bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of
its children's weighted probabilities, which gives a mixture over all depths. An n-gram is packed into an integer as
`depth` context bytes, oldest first, followed by the predicted byte. Training needs only n-gram counts, so the model is
independent of input order and partitioning.

A node is also packed into an integer: its context bytes, then its decision, encoded as a 1 followed by the bits
decided so far.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.session import shuffle_partitions

DEPTHS = range(2, 7)

# This byte never occurs in valid UTF-8, so it serves as both start-of-text padding and the end-of-text symbol.
_BOUNDARY_BYTE = b"\xff"
# Subtrees rooted at this depth are weighted in parallel. There are at most 257 * 255 nodes above them.
_SPLIT_DEPTH = 2
_GRAMS_PER_TASK = 500_000


class _Level(NamedTuple):
    """The sorted nodes at one tree depth, with their bit counts and weighted log probabilities."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def text_grams(text: bytes, depth: int) -> np.ndarray:
    """Return the packed n-gram for each byte of the text and for the end-of-text symbol."""
    padded = _BOUNDARY_BYTE * 7 + text + _BOUNDARY_BYTE
    return np.ndarray(len(text) + 1, ">i8", padded, strides=(1,)) & _gram_mask(depth)


def with_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Add `bits` to a materialized table of distinct n-grams (`key`) and their training `count`, which may be 0.

    `bits` is the code length of the n-gram's last byte given its context, under the mixture fit on all training data.
    """
    num_buckets = max(
        math.ceil(ngrams_df.count() / _GRAMS_PER_TASK),
        shuffle_partitions(ngrams_df.sparkSession),
    )
    context = F.shiftright(F.col("key").bitwiseAND(_gram_mask(_SPLIT_DEPTH)), 8)
    subtrees = ngrams_df.groupBy(F.pmod(F.xxhash64(context), F.lit(num_buckets)))

    def compute_roots(table: pa.Table) -> pa.Table:
        root_levels = [levels[-1] for _, _, levels in _build_subtrees(table, depth)]
        fields = ("nodes", "zeros", "ones", "log_weighted")
        return pa.table(
            {
                name: np.concatenate([getattr(level, name) for level in root_levels])
                for name in fields
            }
        )

    root_totals = (
        subtrees.applyInArrow(
            compute_roots, "nodes long, zeros double, ones double, log_weighted double"
        )
        .groupBy(F.col("nodes").bitwiseAND(_gram_mask(_SPLIT_DEPTH - 1)))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    upper_levels = _compute_weighted_levels(
        range(_SPLIT_DEPTH - 1, -1, -1),
        *(column.to_numpy() for column in root_totals.columns),
    )

    def append_code_lengths(table: pa.Table) -> pa.Table:
        decisions = _build_subtrees(table, depth)
        bits = -sum(
            np.log2(_predict(levels + upper_levels, leaves, is_one))
            for leaves, is_one, levels in decisions
        )
        return table.append_column("bits", pa.array(bits))

    return subtrees.applyInArrow(
        append_code_lengths,
        ngrams_df.withColumn("bits", F.lit(None).cast("double")).schema,
    )


def _gram_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1


def _build_subtrees(
    table: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each of the eight bit positions, yield the n-grams' leaves and bit values, and the subtree levels."""
    ngrams = table["key"].to_numpy()
    counts = table["count"].to_numpy()
    for remaining_bits in range(8, 0, -1):
        leaves = ngrams & ~0xFF | (ngrams & 0xFF | 0x100) >> remaining_bits
        is_one = ngrams >> (remaining_bits - 1) & 1
        yield leaves, is_one, _compute_weighted_levels(
            range(depth, _SPLIT_DEPTH - 1, -1),
            leaves,
            counts * (1 - is_one),
            counts * is_one,
        )


def _compute_weighted_levels(
    depths: range,
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_weighted: np.ndarray | None = None,
) -> list[_Level]:
    """Compute tree levels bottom-up for descending `depths`, starting from leaf counts or weighted child nodes."""
    levels = []
    for depth in depths:
        nodes, parent_idx = np.unique(nodes & _gram_mask(depth), return_inverse=True)
        zeros = np.bincount(parent_idx, zeros)
        ones = np.bincount(parent_idx, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_weighted is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(parent_idx, log_weighted))
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        levels.append(_Level(depth, nodes, zeros, ones, log_weighted, kt_weight))
    return levels


def _predict(
    levels: list[_Level], leaves: np.ndarray, is_one: np.ndarray
) -> np.ndarray:
    """Return each decision's probability, mixing KT estimates from leaf to root by their posterior weights."""
    probability = np.zeros(len(leaves))
    for level in levels:
        node_idx = np.searchsorted(level.nodes, leaves & _gram_mask(level.depth))
        zeros = level.zeros[node_idx]
        ones = level.ones[node_idx]
        weight = level.own_share[node_idx]
        probability = (
            weight * (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * probability
        )
    return probability


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_idx = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[
        inverse_idx
    ]
