"""Language usage trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import parse_leading_month, leading_year, month_number
from devtide.functions.sketches import distinct_sketch
from devtide.operators.ranking import most_frequent
from devtide.plans.profiles.crawl import (
    get_latest_commits,
    get_latest_repos,
    get_distinct_commits,
    get_non_fork_repos,
    with_repo_language,
)
from devtide.plans.qa.feeds import explode_distinct_tags, get_latest_questions
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table


def get_created_repos(profiles: DataFrame) -> DataFrame:
    """Return `profile_id`, `repo_id`, `language` and `created_year` for non-fork repos, dropping rows with nulls."""
    repos = get_non_fork_repos(profiles, "id", "created_at")
    year = leading_year(F.col("created_at")).alias("created_year")
    return repos.select(
        "profile_id", F.col("id").alias("repo_id"), "language", year
    ).dropna()


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of new repositories per year, with its rank and previous-year share."""
    counts = (
        get_created_repos(read_table(spark, data_dir, "dev_profiles"))
        .groupBy("created_year", "language")
        .agg(
            F.count_distinct("repo_id").alias("repos"),
            F.count_distinct("profile_id").alias("developers"),
        )
    )
    year_window = Window.partitionBy("created_year")
    previous_year_window = (
        Window.partitionBy("language").orderBy("created_year").rangeBetween(-1, -1)
    )
    return (
        counts.withColumn(
            "repo_share", F.col("repos") / F.sum("repos").over(year_window)
        )
        .withColumn("year_rank", F.rank().over(year_window.orderBy(F.desc("repos"))))
        .withColumn("previous_share", F.max("repo_share").over(previous_year_window))
        .select(*counts.columns, "repo_share", "previous_share", "year_rank")
    )


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count developers per year and primary-language transition, including those whose language did not change."""
    primary_languages = (
        get_created_repos(read_table(spark, data_dir, "dev_profiles"))
        .groupBy("profile_id", "created_year", "language")
        .agg(F.count_distinct("repo_id").alias("repos"))
        .groupBy("profile_id", F.col("created_year").alias("to_year"))
        .agg(most_frequent(F.col("language"), F.col("repos")).alias("to_language"))
    )
    previous_language = F.lag("to_language").over(
        Window.partitionBy("profile_id").orderBy("to_year")
    )
    transitions = (
        primary_languages.withColumn("from_language", previous_language)
        .dropna(subset="from_language")
        .groupBy("to_year", "from_language", "to_language")
        .agg(F.count("*").alias("developers"))
    )
    from_language_total = F.sum("developers").over(
        Window.partitionBy("to_year", "from_language")
    )
    return transitions.withColumn(
        "move_share", F.col("developers") / from_language_total
    )


def language_commit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, authors and active repositories per month and language (null if unknown)."""
    profiles = read_table(spark, data_dir, "dev_profiles")
    commits = (
        get_distinct_commits(profiles)
        .withColumn("month_start", parse_leading_month(F.col("commit_at")))
        .dropna(subset="month_start")
        .transform(with_repo_language, profiles, how="left")
    )
    return commits.groupBy("month_start", "language").agg(
        F.count("*").alias("commits"),
        F.count_distinct("author_id").alias("authors"),
        F.count_distinct("repo_id").alias("repos"),
    )


def build_monthly_author_sketches(profiles: DataFrame) -> DataFrame:
    """Build `authors`, a bounded-size HyperLogLog sketch of commit authors, per `language` and `month_start`."""
    commits = get_latest_commits(profiles, "repo_id", "author_id", "commit_at")
    author_months = commits.select(
        "repo_id",
        "author_id",
        parse_leading_month(F.col("commit_at")).alias("month_start"),
    ).dropna()
    return (
        with_repo_language(author_months.distinct(), profiles)
        .groupBy("language", "month_start")
        .agg(distinct_sketch(F.col("author_id")).alias("authors"))
    )


def estimate_rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct author counts using only the monthly sketches."""
    rolling_window = (
        Window.partitionBy("language")
        .orderBy(month_number(F.col("month_start")))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "language",
        "month_start",
        F.hll_sketch_estimate("authors").alias("month_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(rolling_window)).alias(
            "year_authors"
        ),
    )


def approx_active_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate monthly and rolling 12-month distinct authors per language."""
    sketch_dir = new_folder(spark, "author-sketches")
    build_monthly_author_sketches(
        read_table(spark, data_dir, "dev_profiles")
    ).write.parquet(sketch_dir)
    return estimate_rolling_authors(spark.read.parquet(sketch_dir))


def language_code_vs_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new repositories and questions per month and language, matching tags on the lowercase language slug."""
    repos = get_latest_repos(
        read_table(spark, data_dir, "dev_profiles"), "id", "language", "created_at"
    )
    slug = F.translate(F.lower("language"), " ", "-").alias("slug")
    repo_counts = (
        repos.filter(F.col("language") != "")
        .groupBy(slug, parse_leading_month(F.col("created_at")).alias("month_start"))
        .agg(F.count_distinct("id").alias("repos"))
    )
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"),
        F.lower("tags").alias("tags"),
        parse_leading_month(F.col("creation_date")).alias("month_start"),
    )
    question_counts = (
        explode_distinct_tags(questions)
        .groupBy(F.col("tag").alias("slug"), "month_start")
        .agg(F.count("*").alias("questions"))
    )

    # Filter null months only after this check: undated repositories still identify a tag as a language.
    is_language = F.count("repos").over(Window.partitionBy("slug")) > 0
    combined_counts = repo_counts.unionByName(
        question_counts, allowMissingColumns=True
    ).withColumn("is_language", is_language)
    return (
        combined_counts.filter(F.col("is_language") & F.col("month_start").isNotNull())
        .groupBy("slug", "month_start")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("repos", "questions")
            )
        )
        .filter(F.col("repos") + F.col("questions") > 0)
    )
