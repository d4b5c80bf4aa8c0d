"""Survival analysis of repository maintenance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import leading_date
from devtide.plans.profiles.crawl import get_non_fork_repos
from devtide.sources.tables import read_table

INACTIVITY_DAYS = 365


def language_repo_survival(
    spark: SparkSession, data_dir: str, quiet_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Compute each language's Kaplan-Meier curve: the share of its repositories still maintained at each age.

    A repository is abandoned if its last push is more than `quiet_days` before the latest push in the dataset. All
    others are still active and are right-censored, so they only count towards the ages they have reached.
    """
    repo_records = get_non_fork_repos(
        read_table(spark, data_dir, "dev_profiles"), "id", "created_at", "pushed_at"
    )
    repo_dates = repo_records.withColumns(
        {name: leading_date(F.col(f"{name}_at")) for name in ("created", "pushed")}
    )
    repo_dates = repo_dates.filter(
        F.col("id").isNotNull() & (F.col("pushed") >= F.col("created"))
    )
    repos = repo_dates.groupBy("language", "id").agg(
        F.min("created").alias("created"), F.max("pushed").alias("pushed")
    )
    is_abandoned = (
        F.date_diff(repo_dates.agg(F.max("pushed")).scalar(), "pushed") > quiet_days
    )
    # Pre-aggregate so the windows process one row per day of age, regardless of a language's repository count.
    counts_by_age = (
        repos.withColumn("quiet", is_abandoned)
        .groupBy("language", F.date_diff("pushed", "created").alias("age_days"))
        .agg(
            F.count_if("quiet").alias("abandoned"),
            F.count_if(~F.col("quiet")).alias("still_active"),
        )
    )
    window = Window.partitionBy("language")
    at_risk = F.sum(F.col("abandoned") + F.col("still_active")).over(
        window.orderBy(F.desc("age_days"))
    )
    survival = F.product(1 - F.col("abandoned") / F.col("at_risk")).over(
        window.orderBy("age_days")
    )
    curves = counts_by_age.withColumn("at_risk", at_risk).withColumn(
        "survival", survival
    )
    return curves.select(
        "language", "age_days", "at_risk", "abandoned", "still_active", "survival"
    )
