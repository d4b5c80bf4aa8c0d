"""Exact Jaccard similarity join with prefix, length and position filters (Xiao, Wang, Lin and Yu, 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devtide.operators.grid_salting import grid_join
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.sources.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of rows (`id`, `items`) whose non-empty sets have a Jaccard similarity of at least `threshold`.

    Returns `id_a` < `id_b`, `shared` (intersection size) and `jaccard`. Identical sets are deduplicated for the search.
    """
    sorted_sets = materialize(
        sets.select("id", F.sort_array("items").alias("items")), "sets"
    )
    distinct_sets = materialize(
        sorted_sets.groupBy("items").agg(F.min("id").alias("set"), F.count("*")),
        "distinct-sets",
    )
    distinct_sets = distinct_sets.toDF("items", "set", "copies")
    set_items = distinct_sets.select("set", "items")
    self_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        F.col("set").alias("set_a"), F.col("set").alias("set_b")
    )

    intersection_size = F.size(F.array_intersect("items_a", "items_b")).cast("long")
    union_size = F.size("items_a") + F.size("items_b") - F.col("shared")
    matches = (
        _find_candidates(set_items, threshold)
        .unionByName(self_pairs)
        .transform(skew_join, set_items.toDF("set_a", "items_a"), "set_a")
        .transform(skew_join, set_items.toDF("set_b", "items_b"), "set_b")
        .withColumn("shared", intersection_size)
        .filter(_meets_threshold(F.col("shared"), threshold, union_size))
        .select(
            "set_a", "set_b", "shared", (F.col("shared") / union_size).alias("jaccard")
        )
    )
    members = materialize(
        skew_join(sorted_sets, set_items, "items").select("set", "id"), "set-members"
    )
    matches_with_id_a = materialize(
        skew_join(matches, members.toDF("set_a", "a"), "set_a"), "set-matches"
    )
    return (
        grid_join(matches_with_id_a, members.toDF("set_b", "b"), "set_b")
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("id_a"),
            F.greatest("a", "b").alias("id_b"),
            "shared",
            "jaccard",
        )
    )


def _find_candidates(set_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that could meet the threshold, as `set_a` (the smaller) and `set_b`.

    With items sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting at
    their first common item, so similar sets must share a prefix item. A frequent item only appears in the prefix of
    sets that lack rarer items, and the join on such items is distributed across all tasks.
    """
    items = set_items.select(
        "set", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    item_frequencies = items.groupBy("item").agg(F.count("*").alias("popularity"))
    suffix_length = F.row_number().over(
        Window.partitionBy("set").orderBy(F.desc("popularity"), "item")
    )
    items_with_frequency = skew_join(
        items, item_frequencies, "item", hot=find_hot_keys(items.select("item"))
    )
    ranked = items_with_frequency.select(
        "item", "set", "size", suffix_length.alias("left")
    )

    # A Jaccard similarity of t requires an overlap of t / (1 + t) times the sum of the two set sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(
        ranked.filter(_meets_threshold(F.col("left"), threshold, F.col("size"))),
        "prefixes",
    )
    index_prefixes = prefixes.filter(
        _meets_threshold(F.col("left"), min_overlap_ratio, 2 * F.col("size"))
    )
    prefix_matches = grid_join(
        index_prefixes.toDF("item", "set_a", "size_a", "left_a"),
        prefixes.toDF("item", "set_b", "size_b", "left_b"),
        "item",
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    passes_position_filter = _meets_threshold(
        F.least("left_a", "left_b"), min_overlap_ratio, size_a + size_b
    )
    return (
        prefix_matches.filter(is_ordered & passes_position_filter)
        .select("set_a", "set_b")
        .distinct()
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return (
        count.cast("long") * threshold.denominator
        >= total.cast("long") * threshold.numerator
    )
