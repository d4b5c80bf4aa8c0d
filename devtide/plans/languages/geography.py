"""Language usage by country and commit time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import leading_date
from devtide.plans.languages.trends import get_created_repos
from devtide.plans.maps.countries import count_by_country
from devtide.plans.profiles.crawl import (
    get_latest_profiles,
    get_distinct_commits,
    get_repo_languages,
)
from devtide.sources.tables import read_table

# Start (inclusive) and end (exclusive) hours in local time, Monday to Friday.
OFFICE_HOURS = (9, 18)
_SATURDAY = 5


def country_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of developers who created a non-fork repository in each language, by country and year."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    repo_creators = (
        get_created_repos(profiles)
        .select("profile_id", "created_year", "language")
        .distinct()
    )
    with_location = repo_creators.join(
        get_latest_profiles(profiles, "location"), "profile_id"
    )
    counts = count_by_country(
        with_location,
        read_table(spark, data_dir, "countries"),
        "created_year",
        "language",
    )
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("country", "created_year")
    )
    return counts.withColumn("country_share", share).withColumnRenamed(
        "count", "developers"
    )


def language_commit_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of office-hour and weekend commits (local time), a proxy for work vs. hobby use."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    is_weekend = F.weekday(leading_date(F.col("commit_at"))) >= _SATURDAY
    hour = F.regexp_extract("commit_at", r"\A.{10}[T ]([01]\d|2[0-3]):", 1).try_cast(
        "int"
    )
    commit_times = (
        get_distinct_commits(profiles)
        .select("repo_id", is_weekend.alias("weekend"), hour.alias("hour"))
        .dropna()
    )
    in_office_hours = (
        ~F.col("weekend")
        & (F.col("hour") >= OFFICE_HOURS[0])
        & (F.col("hour") < OFFICE_HOURS[1])
    )
    repo_counts = commit_times.groupBy("repo_id").agg(
        F.count("*").alias("commits"),
        F.count_if(in_office_hours).alias("office"),
        F.count_if("weekend").alias("weekend"),
    )
    return (
        repo_counts.join(get_repo_languages(profiles), "repo_id")
        .groupBy("language")
        .agg(
            F.sum("commits").alias("commits"),
            *(
                (F.sum(name) / F.sum("commits")).alias(f"{name}_share")
                for name in ("office", "weekend")
            ),
        )
    )
