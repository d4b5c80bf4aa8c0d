"""Developer similarity based on shared repositories."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.set_similarity import find_similar_sets
from devtide.plans.profiles.crawl import get_latest_profiles
from devtide.sources.tables import read_table

MIN_REPOS = 3
MIN_SIMILARITY = Fraction(1, 2)


def similar_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all developer pairs with a Jaccard similarity of at least 0.5 over the repositories they commit to."""
    repo_ids = F.array_distinct(F.array_compact(F.col("commit_list.repo_id"))).alias(
        "items"
    )
    repo_sets = get_latest_profiles(
        read_table(spark, data_dir, "dev_profiles"), repo_ids
    ).withColumnRenamed("profile_id", "id")
    pairs = find_similar_sets(
        repo_sets.filter(F.size("items") >= MIN_REPOS), MIN_SIMILARITY
    )
    return pairs.withColumnRenamed("shared", "shared_repos")
