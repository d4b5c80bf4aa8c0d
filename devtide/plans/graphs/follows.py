"""Construction and analysis of the developer follow graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.components import connected_components
from devtide.operators.pagerank import pagerank
from devtide.operators.reach import count_nodes_by_distance
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.plans.profiles.crawl import get_latest_profiles, get_profile_languages
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table


def developer_nodes(profiles: DataFrame) -> DataFrame:
    """Return the graph nodes, one per distinct non-null profile `id`."""
    return profiles.select("id").dropna().distinct()


def follow_edges(profiles: DataFrame) -> DataFrame:
    """Return edges where `src` follows `dst` per either profile, ignoring entries that aren't another crawled profile's ID."""
    profile_id = F.col("profile_id")
    other_id = F.col("other_id")
    hot_keys = find_hot_keys(_explode_follow_lists(profiles).select(other_id))
    valid_follows = (
        _explode_follow_lists(
            get_latest_profiles(profiles, "follower_list", "following_list"),
            "profile_id",
        )
        .filter(other_id != profile_id)
        .transform(
            skew_join,
            developer_nodes(profiles).toDF("other_id"),
            "other_id",
            how="left_semi",
            hot=hot_keys,
        )
    )
    return valid_follows.select(
        F.when(F.col("outgoing"), profile_id).otherwise(other_id).alias("src"),
        F.when(F.col("outgoing"), other_id).otherwise(profile_id).alias("dst"),
    ).distinct()


def _explode_follow_lists(profiles: DataFrame, *columns: str) -> DataFrame:
    """Explode both follow lists into `columns`, `outgoing` and `other_id`, keeping only canonical decimal integers."""
    follow_lists = [
        F.struct(
            F.col(name).alias("items"),
            F.lit(name == "following_list").alias("outgoing"),
        )
        for name in ("following_list", "follower_list")
    ]
    items = profiles.select(*columns, F.inline(F.array(*follow_lists))).withColumn(
        "item", F.explode("items")
    )
    parsed_id = F.col("item").try_cast("long")
    return items.filter(parsed_id.cast("string") == F.col("item")).select(
        *columns, "outgoing", parsed_id.alias("other_id")
    )


def follower_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each developer's follower count, following count and PageRank in the follow graph."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    edges = materialize(follow_edges(profiles), "follows")
    return (
        pagerank(developer_nodes(profiles), edges)
        .join(edges.groupBy("dst").count().toDF("id", "follower_count"), "id", "left")
        .join(edges.groupBy("src").count().toDF("id", "following_count"), "id", "left")
        .fillna(0, ["follower_count", "following_count"])
        .select("id", "follower_count", "following_count", "score")
    )


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follow graph, each labeled by its minimum developer ID."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    members = connected_components(developer_nodes(profiles), follow_edges(profiles))
    components = members.groupBy("component").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(
        members, components, "component", hot=find_hot_keys(members.select("component"))
    ).drop("component")


def language_follow_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count developers by follow distance from the nearest user of each language; `hops` is null if unreachable."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    latest_profiles = materialize(
        get_latest_profiles(profiles, get_profile_languages().alias("languages")),
        "language-users",
    )
    users = latest_profiles.select(
        F.col("profile_id").alias("id"), F.explode("languages").alias("label")
    )
    reachable = count_nodes_by_distance(
        users, materialize(follow_edges(profiles), "follows")
    )
    unreachable = reachable.groupBy("label").agg(
        (latest_profiles.count() - F.sum("nodes")).alias("nodes")
    )
    distance_counts = reachable.unionByName(
        unreachable.filter(F.col("nodes") > 0), allowMissingColumns=True
    )
    return distance_counts.toDF("language", "hops", "developers")


def follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each developer's reciprocated follows. A high following count with low reciprocity indicates follow spam."""
    edges = follow_edges(read_table(spark, data_dir, "dev_profiles"))
    undirected_edges = edges.groupBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).agg(F.array_distinct(F.array(F.min("src"), F.max("src"))).alias("followers"))
    mutual_count = F.count_if(F.size("followers") == 2)
    return (
        undirected_edges.withColumn("id", F.explode("followers"))
        .groupBy("id")
        .agg(
            F.count("*").alias("following_count"),
            mutual_count.alias("returned"),
            (mutual_count / F.count("*")).alias("reciprocity"),
        )
    )
