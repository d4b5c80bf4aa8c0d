"""PageRank, iterated to convergence."""

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.sources.scratch import Scratch, materialize

_STEPS_PER_PASS = 6
_PASS_HISTORY_SIZE = 6


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Return `id` and PageRank `score` for `nodes` (`id`), given distinct `edges` (`src`, `dst`). Scores sum to 1.

    Dangling nodes distribute their score uniformly. This only rescales the solution of
    rank = 1 + damping * (incoming contributions), so that equation is iterated without tracking a global total.

    Each pass runs several steps in one job, starting from the linear combination of recent results that minimises the
    residual (Anderson acceleration). This halves the steps needed when closed cycles slow convergence.
    Iteration stops when no rank's relative change in a pass exceeds `tolerance`.
    """
    with Scratch(nodes.sparkSession, "ranking") as scratch:
        hot_keys = find_hot_keys(edges.select("src"))
        out_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
        weighted_edges = scratch.save(
            skew_join(edges, out_weights, "src", hot=hot_keys)
        )
        base_ranks = scratch.save(nodes.select("id", F.lit(1.0).alias("rank")))

        def propagate_ranks(ranks: DataFrame) -> DataFrame:
            # A hash join avoids sorting the edges; their shuffle is reused by every step in a pass.
            joined = skew_join(
                weighted_edges,
                ranks.toDF("src", "rank").hint("shuffle_hash"),
                "src",
                hot=hot_keys,
            )
            contributions = joined.select("dst", F.col("share") * F.col("rank"))
            return (
                base_ranks.union(contributions)
                .groupBy("id")
                .agg(F.sum("rank").alias("rank"))
            )

        state, start, pass_ids = base_ranks, F.col("rank"), []
        for pass_id in range(max_passes):
            pass_ids = [*pass_ids, pass_id][-_PASS_HISTORY_SIZE:]
            previous_state, state = state, scratch.save(
                _run_pass(state, start, pass_ids, propagate_ranks)
            )
            metrics = _measure_convergence(state, pass_ids)
            if previous_state is not base_ranks:
                scratch.release(previous_state)
            if (metrics["worst"] or 0.0) <= tolerance:
                score = F.col(f"rank_{pass_id}") / (metrics["total"] or 1.0)
                return materialize(state.select("id", score.alias("score")), "pagerank")
            start = _extrapolate_ranks(pass_ids, metrics)
    raise RuntimeError(f"PageRank did not settle within {max_passes} passes.")


def _run_pass(
    state: DataFrame,
    start: Column,
    pass_ids: list[int],
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the last pass in `pass_ids` and return a state with rank and residual columns for every listed pass."""
    *previous_ids, current_id = pass_ids
    ranks = state.select("id", start.alias("rank"))
    for _ in range(_STEPS_PER_PASS):
        ranks = step(ranks)
    joined = state.withColumn("start", start).join(ranks.toDF("id", "result"), "id")
    return joined.select(
        "id",
        *(
            f"{prefix}_{pass_id}"
            for pass_id in previous_ids
            for prefix in ("rank", "change")
        ),
        F.col("result").alias(f"rank_{current_id}"),
        (F.col("result") - F.col("start")).alias(f"change_{current_id}"),
    )


def _measure_convergence(state: DataFrame, pass_ids: list[int]) -> Row:
    """Return the last pass's `total` rank and maximum relative change (`worst`), plus all residual inner products."""
    last_id = pass_ids[-1]
    pass_pairs = combinations_with_replacement(pass_ids, 2)
    scaled = state.withColumn("scale", F.greatest(f"rank_{last_id}", F.lit(1.0)))
    return scaled.selectExpr(
        f"sum(rank_{last_id}) AS total",
        f"max(abs(change_{last_id}) / scale) AS worst",
        *(
            f"sum(change_{a} * change_{b} / scale) AS product_{a}_{b}"
            for a, b in pass_pairs
        ),
    ).first()


def _extrapolate_ranks(pass_ids: list[int], metrics: Row) -> Column:
    """Combine the passes' ranks using weights that sum to 1 and minimise the combined residual."""
    gram_matrix = np.array(
        [
            [metrics[f"product_{min(a, b)}_{max(a, b)}"] for b in pass_ids]
            for a in pass_ids
        ]
    )
    norms = np.sqrt(np.diag(gram_matrix))
    weights = (
        np.linalg.lstsq(gram_matrix / np.outer(norms, norms), 1 / norms, rcond=1e-12)[0]
        / norms
    )
    weights /= weights.sum()
    return reduce(
        add,
        (
            F.col(f"rank_{pass_id}") * float(weight)
            for pass_id, weight in zip(pass_ids, weights)
        ),
    )
