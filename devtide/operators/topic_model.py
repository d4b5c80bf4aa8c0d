"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Each pass is one job: tasks infer their documents' topics, and a shuffle aggregates the expected counts per feature.
Inference is vectorized over hundreds of documents, because a per-document loop is nearly all overhead on short texts.
Random sampling matches `pyspark.ml.clustering.LDA`, so the same seed gives the same topics with the same indices.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_LEARNING_DECAY = 0.51
_CONVERGENCE_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# A trained MLlib model uses this seed for inference, regardless of its training seed.
_INFERENCE_SEED = 1421925485
# The bytes a task buffers at once, and the documents per inference batch (sized to fit in the CPU cache).
# Neither affects results.
_CHUNK_BYTES = 2**24
_INFERENCE_BATCH_SIZE = 768


def with_topic_distribution(
    df: DataFrame, features_col: str, topics: int, passes: int, seed: int
) -> DataFrame:
    """Replace the sparse vectors in `features_col` with `mix`, the row's topic distribution (all 0 for a zero vector).

    `df` must not be empty. Each pass samples with replacement about as many rows as `df` contains.
    """
    vector = F.unwrap_udt(features_col)
    term_columns = {"_terms": vector["indices"], "_weights": vector["values"]}
    initial_model = LDA(featuresCol=features_col, k=topics, maxIter=0, seed=seed).fit(
        df.select(features_col).limit(1)
    )
    documents = (
        df.withColumns(term_columns)
        .select(F.monotonically_increasing_id().alias("row"), *term_columns)
        .persist()
    )
    try:
        model = _train_model(
            documents, initial_model.topicsMatrix().toArray(), passes, seed
        )
    finally:
        documents.unpersist()
    likelihoods_bc = df.sparkSession.sparkContext.broadcast(_term_likelihoods(model))
    initial_gamma = _init_topic_weights(df.sparkSession, topics, _INFERENCE_SEED)

    def add_distributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            distributions = np.zeros((len(chunk), topics))
            for doc_indices, term_ids, weights in _iter_padded_batches(chunk):
                gamma = _infer_topic_weights(
                    likelihoods_bc.value, term_ids, weights, initial_gamma
                )
                distributions[doc_indices] = gamma / gamma.sum(axis=1, keepdims=True)
            column = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * topics, distributions.ravel()
            )
            yield from chunk.drop_columns(["_terms", "_weights"]).append_column(
                "mix", column
            ).to_batches()

    schema = StructType(
        [*df.drop(features_col).schema, StructField("mix", ArrayType(DoubleType()))]
    )
    return (
        df.withColumns(term_columns)
        .drop(features_col)
        .mapInArrow(add_distributions, schema)
    )


def _train_model(
    documents: DataFrame, model: np.ndarray, passes: int, seed: int
) -> np.ndarray:
    """Train the features-by-topics matrix `model` for `passes` passes and return the updated matrix."""
    spark = documents.sparkSession
    topics = model.shape[1]
    num_partitions = documents.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which was used to initialize the model.
    rng.nextLong()
    steps = 0
    for _ in range(passes):
        sample = documents.sample(True, 1.0, rng.nextLong())
        if sample.isEmpty():
            continue
        steps, base_seed = steps + 1, rng.nextLong()
        initial_gammas = [
            _init_topic_weights(spark, topics, base_seed + partition)
            for partition in range(num_partitions)
        ]
        counts = _expected_counts(sample, _term_likelihoods(model), initial_gammas)
        if counts.any():
            learning_rate = (1 + steps) ** -_LEARNING_DECAY
            model = (1 - learning_rate) * model + learning_rate * (counts + 1 / topics)
    return model


def _init_topic_weights(spark: SparkSession, topics: int, seed: int) -> np.ndarray:
    """Sample near-uniform initial topic weights for inference."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = (
        ((seed >> shift) + 2**31) % 2**32 - 2**31 for shift in (32, 0)
    )
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_ints)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma_dist = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis
    )
    return np.array([gamma_dist.draw() for _ in range(topics)])


def _expected_counts(
    documents: DataFrame, likelihoods: np.ndarray, initial_gammas: list[np.ndarray]
) -> np.ndarray:
    """Compute the expected weight of each feature assigned to each topic, summed over the documents."""
    likelihoods_bc = documents.sparkSession.sparkContext.broadcast(likelihoods)
    num_features, topics = likelihoods.shape
    topic_columns = [f"topic_{topic}" for topic in range(topics)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics, num_features))
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        for chunk in _iter_chunks(batches):
            _, first_indices, sample_counts = np.unique(
                chunk["row"].to_numpy(), return_index=True, return_counts=True
            )
            for doc_indices, term_ids, weights in _iter_padded_batches(
                chunk.take(first_indices)
            ):
                gamma = _infer_topic_weights(
                    likelihoods_bc.value, term_ids, weights, initial_gamma
                )
                _add_counts(
                    sums,
                    likelihoods_bc.value,
                    term_ids,
                    sample_counts[doc_indices, None] * weights,
                    gamma,
                )
        feature_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [feature_ids, *sums[:, feature_ids]], names=["feature", *topic_columns]
        )

    partial_sums = documents.mapInArrow(
        count_partition,
        ", ".join(["feature long", *(f"{name} double" for name in topic_columns)]),
    )
    feature_ids, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("feature")
        .sum(*topic_columns)
        .toArrow()
        .columns
    )
    likelihoods_bc.destroy()
    counts = np.zeros_like(likelihoods)
    counts[feature_ids] = np.column_stack(totals) * likelihoods[feature_ids]
    return counts


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_padded_batches(
    documents: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield each bucket's row indices, with term IDs and weights padded to equal width."""
    terms = documents["_terms"].combine_chunks()
    lengths = terms.value_lengths().to_numpy()
    term_ids = terms.flatten().to_numpy()
    weights = documents["_weights"].combine_chunks().flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    length_buckets = np.ceil(2 * np.log2(np.maximum(lengths, 8)))
    for bucket in np.unique(length_buckets):
        doc_indices = np.flatnonzero(length_buckets == bucket)
        columns = np.arange(lengths[doc_indices].max())
        term_mask = columns < lengths[doc_indices, None]
        flat_indices = (offsets[doc_indices, None] + columns) * term_mask
        padded_weights = weights[flat_indices] * term_mask
        is_nonzero = padded_weights.any(axis=1)
        yield doc_indices[is_nonzero], term_ids[
            flat_indices[is_nonzero]
        ], padded_weights[is_nonzero]


def _infer_topic_weights(
    likelihoods: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Iterate each document's topic weights (gamma) to convergence, refilling freed batch slots with pending documents."""
    topics = len(initial_gamma)
    num_started = min(len(term_ids), _INFERENCE_BATCH_SIZE)
    final_gamma, doc_indices = np.empty((len(term_ids), topics)), np.arange(num_started)
    doc_likelihoods, doc_weights, gamma = (
        likelihoods[term_ids[doc_indices]],
        weights[doc_indices],
        np.tile(initial_gamma, (num_started, 1)),
    )
    while len(doc_indices):
        exp_elog_theta = _exp_digamma(gamma)
        ratios = doc_weights / (doc_likelihoods @ exp_elog_theta[:, :, None])[:, :, 0]
        prev_gamma, gamma = (
            gamma,
            exp_elog_theta * (ratios[:, None] @ doc_likelihoods)[:, 0] + 1 / topics,
        )
        is_active = (
            np.einsum("dt->d", np.abs(gamma - prev_gamma))
            > _CONVERGENCE_TOLERANCE * topics
        )
        converged = np.flatnonzero(~is_active)
        if not len(converged):
            continue
        final_gamma[doc_indices[converged]] = gamma[converged]
        slots = converged[: len(term_ids) - num_started]
        next_docs = np.arange(num_started, num_started + len(slots))
        num_started = num_started + len(slots)
        doc_indices[slots], doc_likelihoods[slots], doc_weights[slots] = (
            next_docs,
            likelihoods[term_ids[next_docs]],
            weights[next_docs],
        )
        gamma[slots], is_active[slots] = initial_gamma, True
        if len(slots) < len(converged):
            doc_indices, doc_likelihoods, doc_weights, gamma = (
                arr[is_active]
                for arr in (doc_indices, doc_likelihoods, doc_weights, gamma)
            )
    return final_gamma


def _add_counts(
    sums: np.ndarray,
    likelihoods: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
    gamma: np.ndarray,
) -> None:
    """Add each term's expected count per topic, divided by its likelihood, to the topics-by-features matrix `sums`."""
    for start in range(0, len(term_ids), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        exp_elog_theta = _exp_digamma(gamma[batch])
        ratios = (
            weights[batch]
            / (likelihoods[term_ids[batch]] @ exp_elog_theta[:, :, None])[:, :, 0]
        )
        for topic_sums, topic_factors in zip(sums, exp_elog_theta.T):
            np.add.at(
                topic_sums,
                term_ids[batch].ravel(),
                (ratios * topic_factors[:, None]).ravel(),
            )


def _term_likelihoods(model: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(_exp_digamma(model) / _exp_digamma(model.sum(axis=0)))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for x > 0 from the asymptotic series at x + 6 and six recurrence terms, combined in pairs."""
    shifted = x + 6
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    exponent = inverse_squared * (-1 / 12)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        exponent += coefficient
        exponent *= inverse_squared
    product = x * (x + 5)
    exponent -= 0.5 * inverse
    exponent -= (
        (2 * x + 5)
        * ((3 * product + 20) * product + 24)
        / (((product + 10) * product + 24) * product)
    )
    return shifted * np.exp(exponent, out=exponent)
