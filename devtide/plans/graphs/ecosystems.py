"""Community detection on the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.text import tag_set
from devtide.operators.communities import modularity_communities
from devtide.operators.cooccurrence import (
    count_pairs,
    to_bidirectional_edges,
    single_item_counts,
)
from devtide.operators.skew_join import skew_join
from devtide.plans.qa.feeds import get_latest_questions
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag to a community of tags that often co-occur on questions, labeled by the tag that sorts first."""
    questions = get_latest_questions(read_table(spark, data_dir, "qa_posts"), "tags")
    pairs = materialize(
        count_pairs(questions.select(tag_set(F.col("tags")).alias("tags")), "tags"),
        "tag-pairs",
    )
    members = modularity_communities(
        single_item_counts(pairs, "id", "questions"), to_bidirectional_edges(pairs)
    )
    communities = members.groupBy("community").agg(
        F.min("id").alias("name"), F.count("*").alias("community_size")
    )
    return skew_join(members, communities, "community").select(
        F.col("id").alias("tag"),
        "questions",
        F.col("name").alias("community"),
        "community_size",
    )
