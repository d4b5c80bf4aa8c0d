"""Language co-occurrence and developer cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import leading_year
from devtide.operators.cooccurrence import count_pairs, single_item_counts
from devtide.plans.profiles.crawl import get_latest_profiles, get_profile_languages
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of languages used by the same developers, with their Jaccard similarity and lift."""
    profiles = get_latest_profiles(
        read_table(spark, data_dir, "dev_profiles"),
        get_profile_languages().alias("languages"),
    )
    language_sets = materialize(
        profiles.filter(F.size("languages") > 0).select("languages"), "language-sets"
    )
    pairs = materialize(count_pairs(language_sets, "languages"), "language-pairs")
    pair_count = F.col("together")
    count_a = F.col("with_a")
    count_b = F.col("with_b")
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .join(single_item_counts(pairs, "a", "with_a"), "a")
        .join(single_item_counts(pairs, "b", "with_b"), "b")
        .select(
            F.col("a").alias("language_a"),
            F.col("b").alias("language_b"),
            pair_count.alias("developers"),
            (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
            (
                pair_count
                * float(language_sets.count())
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
        )
    )


def developer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup-year cohort that commits in each year from signup onwards."""
    profiles = get_latest_profiles(
        read_table(spark, data_dir, "dev_profiles"),
        leading_year(F.col("created_at")).alias("cohort_year"),
        F.array_distinct(F.transform("commit_list.commit_at", leading_year)).alias(
            "years"
        ),
    ).filter(F.col("cohort_year").isNotNull())
    cohort_sizes = profiles.groupBy("cohort_year").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts = (
        profiles.withColumn("active_year", F.explode("years"))
        .filter(F.col("active_year") >= F.col("cohort_year"))
        .groupBy("cohort_year", "active_year")
        .agg(F.count("*").alias("active_developers"))
    )
    retention = (F.col("active_developers") / F.col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_year").select(
        "cohort_year", "active_year", "cohort_size", "active_developers", retention
    )
