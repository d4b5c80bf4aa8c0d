"""A tree-structured conditional random field, with exact marginals computed by sum-product message passing.

Each node has a unary potential per state, derived from its features, and each parent-child edge has a pairwise
potential per pair of states. Trees are batched into one forest, so message passing is vectorised over all nodes at the
same depth.
"""

from typing import NamedTuple

import numpy as np

from devtide.llm.learning import Adam, softmax


class Forest(NamedTuple):
    """Each node's parent (arbitrary for a root) and depth, and the active features as parallel node and id arrays."""

    parents: np.ndarray
    depths: np.ndarray
    feature_nodes: np.ndarray
    feature_ids: np.ndarray


class TreeModel(NamedTuple):
    """Log potentials: `weights` indexed by (feature, state) and `transitions` by (parent state, child state)."""

    weights: np.ndarray
    transitions: np.ndarray


def marginals(model: TreeModel, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal state probabilities and the expected edge count for each pair of states."""
    nodes_by_depth = np.split(
        np.argsort(forest.depths, kind="stable"),
        np.cumsum(np.bincount(forest.depths))[:-1],
    )
    edge_potentials = np.exp(model.transitions)
    log_inside = _sum_by_group(
        forest.feature_nodes, model.weights, forest.feature_ids, len(forest.parents)
    )
    for children in nodes_by_depth[:0:-1]:
        np.add.at(
            log_inside,
            forest.parents[children],
            np.log(softmax(log_inside[children]) @ edge_potentials.T),
        )

    beliefs = softmax(log_inside)
    edge_counts = np.zeros_like(edge_potentials)
    for children in nodes_by_depth[1:]:
        inside = beliefs[children]
        # Divide this child's upward message out of the parent's belief.
        outside = beliefs[forest.parents[children]] / (inside @ edge_potentials.T)
        beliefs[children] = inside * (outside @ edge_potentials)
        edge_counts += edge_potentials * (outside.T @ inside)
    return beliefs, edge_counts


def fit_tree_model(
    forest: Forest,
    states: np.ndarray,
    n_features: int,
    n_states: int,
    steps: int = 80,
    l2_penalty: float = 0.1,
) -> TreeModel:
    """Fit the model by maximising the conditional likelihood of the nodes' true `states`, with L2 regularisation."""
    used_features, dense_ids = np.unique(forest.feature_ids, return_inverse=True)
    forest = forest._replace(feature_ids=dense_ids)
    model = TreeModel(
        np.zeros((len(used_features), n_states)), np.zeros((n_states, n_states))
    )
    targets = np.eye(n_states)[states]
    is_child = forest.depths > 0
    observed_counts = targets[forest.parents[is_child]].T @ targets[is_child]
    optimiser = Adam(model)
    for step in range(steps):
        beliefs, expected_counts = marginals(model, forest)
        grads = (
            _sum_by_group(
                dense_ids, beliefs - targets, forest.feature_nodes, len(used_features)
            ),
            expected_counts - observed_counts,
        )
        optimiser.step(
            [grad + l2_penalty * params for grad, params in zip(grads, model)],
            0.5 * (1 - step / steps),
        )
    weights = np.zeros((n_features, n_states))
    weights[used_features] = model.weights
    return model._replace(weights=weights)


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, indices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `rows[indices]` by group, one column at a time."""
    return np.stack(
        [np.bincount(group_ids, column.take(indices), n_groups) for column in rows.T],
        axis=1,
        dtype=float,
    )
