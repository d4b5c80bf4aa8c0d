"""The nested profile crawl and the base views that reports build on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.text import digest_if_long
from devtide.operators.ranking import latest_per_key
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.sources.dumps import parse_profiles
from devtide.sources.tables import read_table

LIST_SEPARATOR = ";"
# Maps each profile counter to the list column whose length it should equal.
COUNTED_LISTS = {
    "followers": "follower_list",
    "following": "following_list",
    "commits": "commit_list",
    "public_repos": "repo_list",
}


def project_list_fields(list_column: str, *fields: str) -> Column:
    """Select `fields` from an array of structs in a form that lets the Parquet scan prune the other fields."""
    return F.arrays_zip(*(F.col(list_column)[field].alias(field) for field in fields))


def get_latest_profiles(profiles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `profile_id` and `columns` from the latest record of each profile with a non-null id."""
    profiles_with_id = profiles.filter(F.col("id").isNotNull()).withColumn(
        "profile_id", F.col("id")
    )
    return latest_per_key(profiles_with_id, ["profile_id"], "line_no", columns)


def get_latest_repos(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return `profile_id` and `fields` for each repository entry in the latest profiles."""
    latest_profiles = get_latest_profiles(
        profiles, project_list_fields("repo_list", *fields).alias("entries")
    )
    return latest_profiles.select("profile_id", F.inline("entries"))


def get_non_fork_repos(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return `profile_id`, `language` and `fields` from `get_latest_repos`, excluding forks and null languages."""
    repos = get_latest_repos(profiles, "language", "fork", *fields)
    return repos.filter(
        F.col("language").isNotNull() & ~F.col("fork").eqNullSafe(True)
    ).drop("fork")


def get_latest_commits(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return `profile_id` and `fields` for each commit entry in the latest profiles."""
    latest_profiles = get_latest_profiles(
        profiles, project_list_fields("commit_list", *fields).alias("entries")
    )
    return latest_profiles.select("profile_id", F.inline("entries"))


def get_distinct_commits(profiles: DataFrame) -> DataFrame:
    """Return `repo_id`, `author_id` and `commit_at` for the deduplicated commits.

    Commits have no id, so the key is those three fields plus the message. Long messages are hashed before the shuffle.
    """
    commit_keys = F.transform(
        project_list_fields(
            "commit_list", "repo_id", "author_id", "commit_at", "message"
        ),
        lambda commit: commit.withField("message", digest_if_long(commit["message"])),
    )
    commits = get_latest_profiles(profiles, commit_keys.alias("entries")).select(
        F.inline("entries")
    )
    return commits.distinct().drop("message")


def get_repo_languages(profiles: DataFrame) -> DataFrame:
    """Return `repo_id` and `language` for each repository with a language, taking the minimum if entries conflict."""
    repos = get_latest_repos(profiles, "id", "language").dropna()
    return repos.groupBy(F.col("id").alias("repo_id")).agg(
        F.min("language").alias("language")
    )


def with_repo_language(
    commits: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the repository's `language` to commits taken from `profiles`."""
    hot_repos = find_hot_keys(profiles.select(F.explode("commit_list.repo_id")))
    return skew_join(
        commits, get_repo_languages(profiles), "repo_id", how=how, hot=hot_repos
    )


def get_profile_languages() -> Column:
    """Return the distinct languages of a profile's repositories."""
    return F.array_distinct(F.array_compact(F.col("repo_list.language")))


def profile_json_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the main fields from each line of the profile dump. Malformed lines are flagged, or fail the job if `strict`."""
    return parse_profiles(read_table(spark, data_dir, "profile_lines"), strict).select(
        "line_no",
        "status",
        "id",
        "login",
        "location",
        "hirable",
        "followers",
        F.array_join("follower_list", LIST_SEPARATOR).alias("follower_items"),
        F.array_size("repo_list").alias("repo_entries"),
        F.array_size("commit_list").alias("commit_entries"),
    )


def profile_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit crawl completeness: report how often each counter matches its list's length, and by how much they differ."""
    # An array of structs has the same length as any one of its fields, so the scan only needs to read one.
    pruned_columns = {"commit_list": "commit_list.repo_id", "repo_list": "repo_list.id"}
    checks = F.array(
        *(
            F.struct(
                F.lit(counter).alias("counter_name"),
                F.col(counter).alias("stated"),
                F.array_size(pruned_columns.get(list_column, list_column)).alias(
                    "listed"
                ),
            )
            for counter, list_column in COUNTED_LISTS.items()
        )
    )
    expected_count = F.col("stated")
    actual_count = F.col("listed")
    status = (
        F.when(expected_count.isNull(), "no_counter")
        .when(actual_count.isNull(), "no_list")
        .when(actual_count == expected_count, "equal")
        .when(actual_count < expected_count, "list_shorter")
        .otherwise("list_longer")
    )
    abs_diff = F.abs(expected_count - actual_count)
    return (
        read_table(spark, data_dir, "dev_profiles")
        .select(F.inline(checks))
        .groupBy("counter_name", status.alias("verdict"))
        .agg(
            F.count("*").alias("profile_rows"),
            F.sum(abs_diff).alias("total_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
