"""Language adoption across the follow graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import leading_year
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.plans.graphs.follows import follow_edges
from devtide.plans.profiles.crawl import get_non_fork_repos
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

_ADOPTION_KEYS = ["language", "adoption_year"]
_COUNT_COLUMNS = ("candidates", "adopters")


def language_peer_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adoption rates by language, year and number of peers (followed developers who already use the language).

    Candidates are developers who used some language before that year, but not this one. They are never enumerated per
    language: counts with peers come from the follow graph, and are subtracted from the totals to get the zero-peer counts.
    """
    profiles = read_table(spark, data_dir, "dev_profiles")
    adoptions = materialize(_get_adoption_years(profiles), "adoptions")
    totals = _count_adoption_totals(adoptions)
    with_peers = _count_adoptions_by_peers(
        materialize(follow_edges(profiles), "follows"),
        adoptions,
        totals.select(*_ADOPTION_KEYS),
    )
    zero_peers = F.lit(0).cast("long").alias("peers")
    negated_counts = with_peers.select(
        *_ADOPTION_KEYS,
        zero_peers,
        *((-F.col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return (
        with_peers.unionByName(negated_counts)
        .unionByName(totals.select("*", zero_peers))
        .groupBy(*_ADOPTION_KEYS, "peers")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(F.col("candidates") > 0)
        .withColumn("adoption_rate", F.col("adopters") / F.col("candidates"))
    )


def _get_adoption_years(profiles: DataFrame) -> DataFrame:
    """Return the year each developer first used each `language`, and their `first_year` across all languages."""
    repos = get_non_fork_repos(profiles, "created_at").withColumn(
        "year", leading_year(F.col("created_at"))
    )
    adoptions = (
        repos.dropna(subset="year")
        .groupBy("profile_id", "language")
        .agg(F.min("year").alias("adoption_year"))
    )
    return adoptions.withColumn(
        "first_year", F.min("adoption_year").over(Window.partitionBy("profile_id"))
    )


def _count_adoption_totals(adoptions: DataFrame) -> DataFrame:
    """Count total `candidates` and `adopters` for each language and year with at least one adoption."""
    prior_years = Window.orderBy("adoption_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_first_year = F.col("adoption_year") == F.col("first_year")
    # There is one row per year, so the unpartitioned window is small.
    cohorts = adoptions.groupBy("adoption_year").agg(
        F.count_distinct(F.when(is_first_year, F.col("profile_id"))).alias("new")
    )
    prior_developers = cohorts.select(
        "adoption_year",
        F.coalesce(F.sum("new").over(prior_years), F.lit(0)).alias("started"),
    )
    language_years = adoptions.groupBy(*_ADOPTION_KEYS).agg(
        F.count("*").alias("new"), F.count_if(~is_first_year).alias("adopters")
    )
    prior_users = F.coalesce(
        F.sum("new").over(prior_years.partitionBy("language")), F.lit(0)
    )
    counts = language_years.withColumn("users", prior_users).join(
        F.broadcast(prior_developers), "adoption_year"
    )
    return counts.select(
        *_ADOPTION_KEYS,
        (F.col("started") - F.col("users")).alias("candidates"),
        "adopters"
    )


def _count_adoptions_by_peers(
    edges: DataFrame, adoptions: DataFrame, language_years: DataFrame
) -> DataFrame:
    """Count candidates and adopters with `peers` >= 1. Years with the same peer count are aggregated as one interval."""
    followee_adoptions = adoptions.select(
        F.col("profile_id").alias("dst"),
        "language",
        F.col("adoption_year").alias("since"),
    )
    exposures = skew_join(
        edges, followee_adoptions, "dst", hot=find_hot_keys(edges.select("dst"))
    )
    exposure_window = Window.partitionBy("profile_id", "language").orderBy("since")
    intervals = (
        exposures.groupBy(F.col("src").alias("profile_id"), "language", "since")
        .count()
        .withColumns(
            {
                "peers": F.sum("count").over(exposure_window),
                "next": F.lead("since").over(exposure_window),
            }
        )
        .join(adoptions.drop("first_year"), ["profile_id", "language"], "left")
        .transform(
            skew_join,
            adoptions.select("profile_id", "first_year").distinct(),
            "profile_id",
        )
        .groupBy(
            "language",
            "peers",
            F.greatest("since", "first_year").alias("after"),
            F.least("next", "adoption_year").alias("until"),
            F.col("adoption_year").alias("own_year"),
        )
        .count()
    )
    year = F.col("adoption_year")
    adopter_count = F.when(F.col("own_year") == year, F.col("count")).otherwise(0)
    return (
        skew_join(intervals, language_years, "language")
        .filter((year > F.col("after")) & (year <= F.coalesce("until", year)))
        .groupBy(*_ADOPTION_KEYS, "peers")
        .agg(F.sum("count").alias("candidates"), F.sum(adopter_count).alias("adopters"))
    )
