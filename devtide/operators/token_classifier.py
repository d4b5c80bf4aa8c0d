"""Naive Bayes classifier that stores its model as a table to support any number of labels and tokens.

A common token has weights for thousands of labels, so the score contributions far outnumber the tokens and must never
be materialized as rows. Examples are hash-partitioned into blocks and labels into slices. Each task takes one block and
its tokens' weights for one slice, scores one example at a time, and emits only the best label.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from devtide.operators.ranking import earliest_per_key
from devtide.operators.skew_join import skew_join
from devtide.sources.scratch import materialize

# These limit per-task memory use and do not affect results.
_TOKENS_PER_BLOCK = 2**20
_EVIDENCE_PER_SLICE = 2**21


def predict_labels(
    training: DataFrame, examples: DataFrame, smoothing: float = 10.0
) -> DataFrame:
    """Train on `training` (`tokens`, `label`) and return `id` and `predicted` for `examples` (`id`, `tokens`).

    Tokens must be distinct within a row. A token's weight for a label is the log of its lift, P(label | token) / P(label),
    smoothed towards the prior with a pseudocount of `smoothing` rows. The model is sparse: it only stores weights where
    the lift exceeds 1. Examples with no matching weights get the most frequent label, and predictions are null if
    `training` is empty.
    """
    label_counts = (
        training.groupBy("label").agg(F.count("*").alias("label_rows")).orderBy("label")
    )
    priors = materialize(
        label_counts.withColumn("code", F.monotonically_increasing_id()), "priors"
    )
    total_rows, majority_label = priors.agg(
        F.sum("label_rows"), F.max(F.struct("label_rows", "code"))
    ).first()
    if not total_rows:
        return examples.select(
            "id", F.lit(None).cast(training.schema["label"].dataType).alias("predicted")
        )

    model = materialize(
        _compute_token_weights(training, priors, total_rows, smoothing), "model"
    )
    defaults = examples.select(
        "id",
        F.lit(majority_label.code).alias("code"),
        F.log(F.lit(majority_label.label_rows)).alias("score"),
    )
    # Round so that floating-point summation order cannot change ties between runs. Codes follow label sort order.
    sort_key = F.struct(-F.round("score", 9), "code")
    predictions = earliest_per_key(
        _best_label_per_slice(examples, model).unionByName(defaults),
        ["id"],
        sort_key,
        ["code"],
    )
    return skew_join(predictions, priors, "code").select(
        "id", F.col("label").alias("predicted")
    )


def _compute_token_weights(
    training: DataFrame, priors: DataFrame, total_rows: int, smoothing: float
) -> DataFrame:
    """Build the model table: the log lift of each token-label pair whose lift exceeds 1."""
    counts = (
        training.select("label", F.explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    token_counts = counts.groupBy("token").agg(F.sum("count").alias("token_rows"))
    prior = F.col("label_rows") / total_rows
    lift = (
        (F.col("count") + smoothing * prior) / (F.col("token_rows") + smoothing) / prior
    )
    return (
        skew_join(counts, token_counts, "token")
        .transform(skew_join, priors, "label")
        .filter(lift > 1)
        .select("token", "code", "label_rows", F.log(lift).alias("evidence"))
    )


def _best_label_per_slice(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return `id`, `code` and `score` of each example's best label in every slice where its tokens have weights."""
    num_tokens = examples.agg(F.sum(F.array_size("tokens"))).first()[0] or 0
    num_blocks = max(
        math.ceil(num_tokens / _TOKENS_PER_BLOCK),
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    num_slices = model.count() // _EVIDENCE_PER_SLICE + 1

    def group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
        cell = (F.col("block") * num_slices + F.col("slice")).cast("int").alias("cell")
        return (
            df.select(cell, *columns)
            .repartitionById(num_blocks * num_slices, "cell")
            .groupBy("cell")
        )

    blocked_examples = examples.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    )
    token_weights = model.groupBy(
        "token", F.pmod(F.xxhash64("code"), F.lit(num_slices)).alias("slice")
    ).agg(F.collect_list(F.struct("code", "label_rows", "evidence")).alias("votes"))
    block_weights = (
        blocked_examples.select("block", F.explode("tokens").alias("token"))
        .distinct()
        .join(token_weights, "token")
    )
    replicated_examples = blocked_examples.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    )
    return (
        group_by_cell(replicated_examples, "id", "tokens")
        .cogroup(
            group_by_cell(
                block_weights,
                "token",
                "votes.code",
                "votes.label_rows",
                "votes.evidence",
            )
        )
        .applyInArrow(
            _best_label_in_cell,
            f"id {examples.schema['id'].dataType.simpleString()}, code long, score double",
        )
    )


def _best_label_in_cell(examples: pa.Table, model: pa.Table) -> pa.Table:
    def flatten(name: str) -> np.ndarray:
        return pc.list_flatten(model[name]).to_numpy()

    codes, first_indices, label_indices = np.unique(
        flatten("code"), return_index=True, return_inverse=True
    )
    log_priors = np.log(flatten("label_rows")[first_indices])
    weight_sums = np.zeros(len(codes))
    offsets = np.cumsum(pc.list_value_length(model["code"]).to_numpy())
    by_token = dict(
        zip(
            model["token"].to_pylist(),
            zip(
                np.split(label_indices, offsets), np.split(flatten("evidence"), offsets)
            ),
        )
    )
    weights_by_id = defaultdict(list)
    for batch in examples.to_batches(1024):
        for id_, tokens in zip(batch["id"].to_pylist(), batch["tokens"].to_pylist()):
            if token_weights := [
                by_token[token] for token in tokens or () if token in by_token
            ]:
                weights_by_id[id_] += token_weights

    best_indices = np.zeros(len(weights_by_id), np.int64)
    best_scores = np.zeros(len(weights_by_id))
    for row, token_weights in enumerate(weights_by_id.values()):
        candidates, weights = map(np.concatenate, zip(*token_weights))
        np.add.at(weight_sums, candidates, weights)
        if len(candidates) > len(weight_sums):
            candidates = np.flatnonzero(weight_sums > 0)
        scores = (log_priors[candidates] + weight_sums[candidates]).round(9)
        weight_sums[candidates] = 0
        best_scores[row] = scores.max()
        best_indices[row] = candidates[scores == best_scores[row]].min()
    return pa.table(
        {
            "id": pa.array(list(weights_by_id), examples["id"].type),
            "code": codes[best_indices],
            "score": best_scores,
        }
    )
