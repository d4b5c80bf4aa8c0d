"""Developer segmentation by language distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.k_means import k_means
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.plans.profiles.crawl import get_latest_repos
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

NUM_SEGMENTS = 8


def developer_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster developers by language distribution with k-means, returning each one's segment and centroid distance."""
    developers = materialize(
        _compute_language_distributions(read_table(spark, data_dir, "dev_profiles")),
        "language-mixes",
    )
    # Collapse identical distributions into one weighted point, so they share a segment and duplicates add no cost.
    points = developers.groupBy("point", "mix").agg(F.count("*").alias("weight"))
    clusters = k_means(points.select("point", "weight", F.inline("mix")), segments)
    assignments = skew_join(
        developers.drop("mix"),
        clusters,
        "point",
        hot=find_hot_keys(developers.select("point")),
    )
    return assignments.select(
        "id", "repos", F.col("cluster").alias("segment"), "distance"
    )


def _compute_language_distributions(profiles: DataFrame) -> DataFrame:
    """Return each developer's count of `repos` with a language, language distribution (`mix`) and its hash (`point`)."""
    counts = (
        get_latest_repos(profiles, "language")
        .dropna()
        .groupBy("profile_id", "language")
        .count()
    )
    distribution = F.transform(
        "uses",
        lambda x: F.struct(
            x["language"].alias("dimension"),
            (x["count"] / F.col("repos")).alias("value"),
        ),
    )
    return (
        counts.groupBy(F.col("profile_id").alias("id"))
        .agg(
            F.sum("count").alias("repos"),
            F.sort_array(F.collect_list(F.struct("language", "count"))).alias("uses"),
        )
        .select("id", "repos", distribution.alias("mix"))
        .withColumn("point", F.sha2(F.to_json("mix"), 256))
    )
