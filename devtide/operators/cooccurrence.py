"""Co-occurrence counts for items in an array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.operators.grid_salting import repartition_by_keys

_ITEMS_PER_CHUNK = 128


def count_pairs(df: DataFrame, items_col: str) -> DataFrame:
    """Return each item pair (`a`, `b`) with `together`, the number of rows whose array contains both.

    Arrays must not contain duplicates. Pairs satisfy `a <= b`, and rows with `a == b` hold single-item counts.
    Identical sets are aggregated before being exploded, and pairs are only generated within an array, never across
    rows. Long arrays are chunked across tasks, with each chunk supplying a subset of the items as `a`.
    """
    distinct_sets = df.groupBy(F.sort_array(items_col).alias("items")).count()
    is_long = F.size("items") > _ITEMS_PER_CHUNK
    chunks = (
        distinct_sets.filter(is_long)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(_ITEMS_PER_CHUNK))),
        )
        .select(
            F.slice("items", F.col("start"), F.size("items")).alias("items"), "count"
        )
    )
    chunked = distinct_sets.filter(~is_long).unionByName(
        repartition_by_keys(chunks, "items")
    )
    exploded = chunked.select(
        "items",
        "count",
        F.posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias("pos", "a"),
    )
    suffix = F.slice("items", F.col("pos") + 1, F.size("items"))
    pairs = exploded.select("a", F.explode(suffix).alias("b"), "count")
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("together"))


def single_item_counts(pairs: DataFrame, item_col: str, count_col: str) -> DataFrame:
    """Extract single-item counts from `count_pairs` output, using the given column names."""
    return pairs.filter(F.col("a") == F.col("b")).select(
        F.col("a").alias(item_col), F.col("together").alias(count_col)
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert `count_pairs` output to edges (`src`, `dst`, `weight`) in both directions, excluding self-loops."""
    edges = F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
    )
    return pairs.filter(F.col("a") != F.col("b")).select(
        F.inline(edges), F.col("together").alias("weight")
    )
