"""Bit-parallel breadth-first search (BFS) for multiple sets of target nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.operators.skew_join import HotKeys, find_hot_keys, skew_join
from devtide.sources.scratch import Scratch, materialize

_BITS_PER_WORD = 64
# Compact the visited set into one table at this interval so deep searches do not progressively slow down.
_HOPS_PER_MERGE = 6


def count_nodes_by_distance(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Count `nodes` by their shortest-path distance (`hops`) to any target with each `label`.

    `targets` has `id` and `label`; `edges` has `src` and `dst`. Each label is one bit in a bitmask, so a row tracks 64
    searches and the edges are read once per hop rather than once per label and hop. Stops when the frontier is empty.
    """
    with Scratch(targets.sparkSession, "search") as scratch:
        # These ids are consecutive within each partition, which packs the bitmasks densely without a global sort.
        label_ids = (
            targets.select("label")
            .distinct()
            .withColumn("number", F.monotonically_increasing_id())
        )
        bit = (F.col("number") % _BITS_PER_WORD).cast("int")
        label_bits = scratch.save(label_ids).select(
            "label", (F.col("number") - bit).alias("word"), bit.alias("bit")
        )

        target_bits = skew_join(targets, label_bits, "label")
        frontier = target_bits.groupBy("id", "word").agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS bits")
        )
        levels, seen, hot_keys = [], [], find_hot_keys(edges.select("dst"))
        while True:
            level = scratch.save(frontier.withColumn("hops", F.lit(len(levels))))
            levels.append(level)
            if level.isEmpty():
                break
            seen.append(level)
            if len(seen) > _HOPS_PER_MERGE:
                seen = [
                    scratch.save(
                        scratch.together(seen)
                        .groupBy("id", "word")
                        .agg(F.bit_or("bits").alias("bits"))
                    )
                ]
            frontier = _expand_frontier(level, scratch.together(seen), edges, hot_keys)

        bits = scratch.together(levels).withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1)))
        )
        counts = (
            bits.filter(F.getbit("bits", "bit") == 1)
            .groupBy("word", "bit", "hops")
            .count()
        )
        label_counts = counts.join(label_bits, ["word", "bit"]).select(
            "label", "hops", F.col("count").alias("nodes")
        )
        return materialize(label_counts, "distances")


def _expand_frontier(
    frontier: DataFrame, seen: DataFrame, edges: DataFrame, hot: HotKeys
) -> DataFrame:
    candidates = skew_join(
        edges, frontier.withColumnRenamed("id", "dst"), "dst", hot=hot
    ).select(
        F.col("src").alias("id"),
        "word",
        F.col("bits").alias("offered"),
        F.lit(0).cast("long").alias("known"),
    )
    visited = seen.select(
        "id",
        "word",
        F.lit(0).cast("long").alias("offered"),
        F.col("bits").alias("known"),
    )
    new_bits = F.bit_or("offered").bitwiseAND(F.bitwise_not(F.bit_or("known")))
    return (
        candidates.unionByName(visited)
        .groupBy("id", "word")
        .agg(new_bits.alias("bits"))
        .filter(F.col("bits") != 0)
    )
