"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.operators.skew_join import HotKeys, find_hot_keys, skew_join
from devtide.sources.scratch import Scratch, materialize


def remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace values in `column` using `mapping` (`node` to `target`), leaving unmapped values unchanged."""
    joined = skew_join(
        df,
        mapping.select(F.col("node").alias(column), "target"),
        column,
        how="left",
        hot=hot,
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes` (`id`, ...): one member's id, shared by all nodes connected by `edges` (`src`, `dst`).

    Each iteration maps every node to the minimum of itself and its neighbours under a new pseudo-random order, and
    applies that mapping twice. This removes a constant fraction of the nodes in expectation, so even a long chain
    needs few iterations.
    """
    with Scratch(nodes.sparkSession, "contraction") as scratch:
        mappings = []
        edges = scratch.save(_to_undirected(edges))
        while not edges.isEmpty():
            mapping = scratch.save(_build_node_mapping(edges, seed=len(mappings)))
            mappings.append(mapping)
            hot_keys = find_hot_keys(edges.select(F.explode(F.array("src", "dst"))))
            remapped_edges = remap_nodes(
                remap_nodes(edges, "src", mapping, hot_keys), "dst", mapping, hot_keys
            )
            contracted = scratch.save(_to_undirected(remapped_edges))
            scratch.release(edges)
            edges = contracted

        labelled = nodes.withColumn("component", F.col("id"))
        if mappings:
            # Compose in reverse, smallest mapping first, so each join is only as large as that iteration's mapping.
            final_mapping = mappings.pop()
            for mapping in reversed(mappings):
                final_mapping = _compose_mappings(mapping, final_mapping)
            labelled = remap_nodes(labelled, "component", final_mapping)
        return materialize(labelled, "components")


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _build_node_mapping(edges: DataFrame, seed: int) -> DataFrame:
    src_has_lower_hash = F.xxhash64(F.lit(seed), "src") < F.xxhash64(F.lit(seed), "dst")
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.when(src_has_lower_hash, F.col("src")).otherwise(F.col("dst")).alias("offer"),
    )
    mapping = candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("target")
    )
    return _compose_mappings(mapping, mapping)


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    return remap_nodes(mapping.toDF("start", "step"), "step", next_mapping).toDF(
        "node", "target"
    )
