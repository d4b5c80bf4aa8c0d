"""Community detection by parallel greedy modularity optimisation (based on Clauset, Newman and Moore, 2004)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.operators.components import remap_nodes
from devtide.operators.ranking import latest_per_key
from devtide.operators.skew_join import skew_join
from devtide.sources.scratch import Scratch, materialize


def modularity_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `community` column to `nodes` (`id`, ...), identifying each community by the id of one of its members.

    `edges` must contain `src`, `dst` and `weight` in both directions. Communities only merge along an edge, so
    disconnected nodes stay separate. Iterates until no merge of two communities would increase modularity.
    """
    with Scratch(nodes.sparkSession, "merging") as scratch:
        members, edges = scratch.save(
            nodes.withColumn("community", F.col("id"))
        ), scratch.save(edges)
        total_weight = edges.agg(F.sum("weight")).first()[0] or 1
        for seed in count():
            merges = scratch.save(_select_merges(edges, total_weight, seed))
            if merges.isEmpty():
                return materialize(members, "communities")
            remapped_edges = remap_nodes(
                remap_nodes(edges, "src", merges), "dst", merges
            )
            stale_tables = members, edges, merges
            members = scratch.save(remap_nodes(members, "community", merges))
            edges = scratch.save(
                remapped_edges.groupBy("src", "dst").agg(
                    F.sum("weight").alias("weight")
                )
            )
            scratch.release(*stale_tables)


def _select_merges(edges: DataFrame, total_weight: int, seed: int) -> DataFrame:
    """Map each community to its highest-gain neighbour, if that neighbour ranks higher and proposes no merge itself.

    Rank is volume times a random factor from 1 to 4, so a hub absorbs all its leaves at once and a chain shrinks by a
    constant fraction. The two communities with the highest gain overall select each other, which guarantees at least
    one merge while any positive gain remains.
    """

    def rank(endpoint: str) -> Column:
        factor = 1 + 3 * F.pmod(F.xxhash64(F.lit(seed), endpoint), F.lit(2**20)) / 2**20
        return F.struct(
            (F.col(f"{endpoint}_volume") * factor).alias("rank"),
            F.col(endpoint).alias("id"),
        )

    volumes = edges.groupBy("src").agg(F.sum("weight").cast("double"))
    gains = (
        edges.filter(F.col("src") != F.col("dst"))
        .transform(skew_join, volumes.toDF("dst", "dst_volume"), "dst")
        .transform(skew_join, volumes.toDF("src", "src_volume"), "src")
        .withColumn(
            "gain",
            F.col("weight") - F.col("src_volume") * F.col("dst_volume") / total_weight,
        )
        .filter(F.col("gain") > 0)
    )
    best_neighbours = latest_per_key(gains, ["src"], F.struct("gain", "dst"))
    proposals = best_neighbours.filter(rank("src") < rank("dst")).select("src", "dst")
    accepted = skew_join(
        proposals, proposals.select(F.col("src").alias("dst")), "dst", how="left_anti"
    )
    return accepted.select(F.col("src").alias("node"), F.col("dst").alias("target"))
