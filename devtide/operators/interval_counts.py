"""Count interval join matches without materialising the pairs.

A key's pair count is quadratic in its row count, so dense (key, time bucket) cells are split with a segment tree.
The part of a window inside a bucket decomposes into at most one fully covered node per level and one partially covered
leaf. Both sides are pre-aggregated by node and label before the join, so a fully covered node costs one multiplication
per label pair regardless of its row count, and timestamps are only compared within leaves.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.functions.dates import duration_to_micros
from devtide.operators.interval_join import (
    Side,
    window_bucket,
    interval_join,
    window_bounds,
)
from devtide.operators.skew_join import skew_join
from devtide.sources.scratch import materialize

# Up to this many windows per cell, pairwise comparison is cheaper than building a tree.
DENSE_CELL_THRESHOLD = 128

_SAMPLES_PER_DENSE_CELL = 16
_WINDOWS_PER_LEAF = 16
_CELL_KEYS = ["_key", "_bucket"]


def count_interval_pairs(
    left: Side,
    right: Side,
    within: timedelta,
    labels: Sequence[str],
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the `labels` columns of `interval_join`, plus `pairs`, the number of matches each row represents."""
    bounds = F.posexplode(F.array(*window_bounds(left.micros(), within))).alias(
        "_closes", "_point"
    )
    windows = _assign_buckets(left, bounds, labels, within)
    unit_count = F.lit(1).cast("long").alias("pairs")
    # Both plans produce the same counts, so it is safe to choose between them from a sample.
    fraction = min(_SAMPLES_PER_DENSE_CELL / max(dense_threshold, 1), 1.0)
    if _find_dense_cells(
        windows.sample(fraction, seed=0), fraction * dense_threshold
    ).isEmpty():
        return interval_join(left, right, within).select(*labels, unit_count)

    dense_cells = materialize(
        _find_dense_cells(windows, dense_threshold), "crowded-buckets"
    )
    points = _assign_buckets(right, right.micros().alias("_point"), labels, within)

    # A window covers the right siblings along its lower bound's path and the left siblings along its upper bound's.
    boundary_nodes = F.filter("_path", lambda node: node % 2 == F.col("_closes"))
    window_counts = _count_per_node(
        windows,
        dense_cells,
        F.transform(boundary_nodes, lambda n: n.bitwiseXOR(1)),
        labels,
    )
    point_counts = _count_per_node(points, dense_cells, F.col("_path"), labels)
    point_counts = point_counts.withColumnsRenamed(
        {"_at": "_right_at", "count": "_right_count"}
    )
    # Force a sort-merge join: the planner misses the per-level fan-out on both sides and might broadcast one of them.
    dense_counts = (
        window_counts.join(point_counts.hint("merge"), [*_CELL_KEYS, "_node"])
        .filter(F.abs(F.col("_at") - F.col("_right_at")) <= duration_to_micros(within))
        .groupBy(*labels)
        .agg(F.sum(F.col("count") * F.col("_right_count")).alias("pairs"))
    )

    sparse_windows, sparse_points = (
        skew_join(df, dense_cells.select(*_CELL_KEYS), *_CELL_KEYS, how="left_anti")
        for df in (windows, points)
    )
    sparse_pairs = sparse_windows.join(
        sparse_points.withColumnRenamed("_time", "_right_time"), _CELL_KEYS
    ).filter(F.abs(F.col("_time") - F.col("_right_time")) <= duration_to_micros(within))
    return dense_counts.unionByName(sparse_pairs.select(*labels, unit_count))


def _find_dense_cells(windows: DataFrame, cutoff: float) -> DataFrame:
    extent = F.min("_point").alias("_low"), F.max("_point").alias("_high")
    return (
        windows.groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("_windows"), *extent)
        .filter(F.col("_windows") > cutoff)
    )


def _assign_buckets(
    side: Side, point: Column, labels: Sequence[str], within: timedelta
) -> DataFrame:
    side_labels = [name for name in labels if name in side.rows.columns]
    df = side.keyed_rows().select(
        *side_labels, F.col(side.key).alias("_key"), side.micros().alias("_time"), point
    )
    return df.withColumn("_bucket", window_bucket(F.col("_point"), within))


def _count_per_node(
    df: DataFrame, dense_cells: DataFrame, covered_nodes: Column, labels: Sequence[str]
) -> DataFrame:
    """Count rows per node in `covered_nodes` (derived from the leaf-to-root `_path`), and per leaf and timestamp.

    Nodes use binary heap indexing. Leaf entries used for timestamp comparison have a negated index. Entries for fully
    covered nodes use timestamp 0, so they always match.
    """
    depth = F.greatest(
        F.ceil(F.log2(F.col("_windows") / _WINDOWS_PER_LEAF)), F.lit(0)
    ).cast("int")
    num_leaves = F.pow(2.0, depth).cast("long")
    relative_pos = (F.col("_point") - F.col("_low")) / (
        F.col("_high") - F.col("_low") + 1
    )
    leaf = F.col("_leaf")
    path = F.transform(
        F.array_repeat(leaf, depth),
        lambda node, level: F.call_function("shiftright", node, level),
    )
    node_entries = F.array_append(
        F.transform(
            covered_nodes,
            lambda node: F.struct(
                node.alias("_node"), F.lit(0).cast("long").alias("_at")
            ),
        ),
        F.struct((-leaf).alias("_node"), F.col("_time").alias("_at")),
    )
    return (
        skew_join(df, dense_cells, *_CELL_KEYS)
        .withColumn(
            "_leaf",
            num_leaves
            + F.greatest(
                F.least(F.floor(relative_pos * num_leaves), num_leaves - 1), F.lit(0)
            ),
        )
        .withColumn("_path", path)
        .select("*", F.inline(node_entries))
        .groupBy(
            *_CELL_KEYS,
            "_node",
            "_at",
            *(name for name in labels if name in df.columns)
        )
        .count()
    )
