"""Reports on repositories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.operators.medians import with_median
from devtide.operators.ranking import top_per_group
from devtide.plans.profiles.crawl import get_latest_repos, get_distinct_commits
from devtide.schemas import REPO
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

REPOS_PER_LANGUAGE = 10
# Aggregation levels of the language and license cube, indexed by Spark's grouping ID.
CUBE_LEVELS = ["both", "language", "license", "all"]


def top_repos_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories per language, excluding forks."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    repos = (
        get_latest_repos(
            profiles, "id", "language", "stargazers_count", "fork", "full_name"
        )
        .filter(~F.col("fork").eqNullSafe(True))
        .dropna(subset=["id", "language", "stargazers_count"])
        .groupBy("language", F.col("id").alias("repo_id"))
        .agg(
            F.min("full_name").alias("full_name"),
            F.max("stargazers_count").alias("stars"),
        )
    )
    top_repos = top_per_group(
        repos, ["language"], [F.desc("stars"), "repo_id"], REPOS_PER_LANGUAGE
    )
    return top_repos.select("language", "place", "repo_id", "full_name", "stars")


def language_license_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories, forks, stars and median size by language and license, with subtotals and a grand total."""
    repos = get_latest_repos(
        read_table(spark, data_dir, "dev_profiles"), *REPO.names
    ).drop("profile_id")
    preaggregated = (
        repos.dropna(subset="id")
        .distinct()
        .groupBy("size", "language", "license")
        .agg(
            F.count("*").alias("repos"),
            F.count_if("fork").alias("forks"),
            F.sum(F.coalesce("stargazers_count", F.lit(0))).alias("stars"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("repos", "forks", "stars")]
    grouping_sets = [
        ["size", "language", "license"],
        ["size", "language"],
        ["size", "license"],
        ["size"],
    ]
    level = F.get(F.lit(CUBE_LEVELS), F.grouping_id().cast("int")).alias("grouped_by")
    histogram = materialize(
        preaggregated.groupingSets(grouping_sets, *grouping_sets[0]).agg(level, *sums),
        "repo-sizes",
    )

    group_keys = ["grouped_by", "language", "license"]
    return with_median(
        histogram.groupBy(*group_keys).agg(*sums),
        histogram,
        group_keys,
        "size",
        "repos",
        "median_size",
    )


def repo_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top author and the minimum number of authors who account for over half of its commits."""
    commits = get_distinct_commits(read_table(spark, data_dir, "dev_profiles")).dropna(
        subset=["repo_id", "author_id"]
    )
    commits_by_author = commits.groupBy("repo_id", "author_id").agg(
        F.count("*").alias("each")
    )

    # Group authors into tiers by commit count. n commits give at most sqrt(2n) tiers, so the window stays small.
    tiers = commits_by_author.groupBy("repo_id", "each").agg(
        F.count("*").alias("authors"), F.min("author_id").alias("first")
    )
    tier_commits = F.col("each") * F.col("authors")
    window = Window.partitionBy("repo_id")
    cumulative_tiers = tiers.withColumns(
        {
            "commits": F.sum(tier_commits).over(window),
            "above": F.sum(tier_commits).over(window.orderBy(F.desc("each")))
            - tier_commits,
        }
    )
    commits_to_majority = F.floor(F.col("commits") / 2) + 1 - F.col("above")
    authors_needed = F.greatest(
        F.lit(0), F.least("authors", F.ceil(commits_to_majority / F.col("each")))
    )
    return cumulative_tiers.groupBy("repo_id", "commits").agg(
        F.sum("authors").alias("authors"),
        F.max_by("first", "each").alias("top_author_id"),
        (F.max("each") / F.col("commits")).alias("top_share"),
        F.sum(authors_needed).alias("core_authors"),
    )
