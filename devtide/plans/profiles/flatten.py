"""Flattening of nested profiles into users, repos and commits tables. None of these transformations shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from devtide.plans.profiles.crawl import LIST_SEPARATOR
from devtide.schemas import PROFILE, TEXT, get_field_types, build_struct
from devtide.sources.tables import read_table

PLACEHOLDER_LOCATION = "Danma"
PREVIEW_ROWS = 10

LIST_COLUMNS = [
    field.name for field in PROFILE if isinstance(field.dataType, ArrayType)
]
FLAT_USER = build_struct(**get_field_types(PROFILE) | dict.fromkeys(LIST_COLUMNS, TEXT))


def serialize_follow_lists(profiles: DataFrame) -> DataFrame:
    """Replace both follow lists with their non-null items joined by ';'. A null list stays null."""
    list_columns = ("follower_list", "following_list")
    return profiles.withColumns(
        {name: F.array_join(name, LIST_SEPARATOR) for name in list_columns}
    )


def serialize_child_ids(
    profiles: DataFrame,
    commit_field: str = "committer_id",
    repo_field: str = "owner_id",
) -> DataFrame:
    """Serialize the commit and repo lists as one ';'-prefixed id per entry, e.g. ';7;8'. Null ids are skipped."""

    def serialize_ids(ids: Column) -> Column:
        return F.array_join(
            F.transform(
                ids, lambda id_: F.concat(F.lit(LIST_SEPARATOR), id_.cast("string"))
            ),
            "",
        )

    id_fields = {"commit_list": commit_field, "repo_list": repo_field}
    return profiles.withColumns(
        {name: serialize_ids(F.col(name)[field]) for name, field in id_fields.items()}
    )


def flatten_users(profiles: DataFrame) -> DataFrame:
    """Return one row per profile, with its four list columns serialized as strings."""
    return serialize_child_ids(serialize_follow_lists(profiles))


def parse_list_columns(users: DataFrame) -> DataFrame:
    """Split the four serialized list columns back into arrays, so that SQL can explode them."""
    return users.withColumns(
        {
            name: F.array_remove(F.split(name, LIST_SEPARATOR), "")
            for name in LIST_COLUMNS
        }
    )


def explode_child_rows(
    profiles: DataFrame, list_column: str, numbered: bool = True
) -> DataFrame:
    """Explode a nested list into rows of the profile's `line_no` (if any) and id, `pos` if `numbered`, and entry fields.

    Spark can prune unused nested fields only when `numbered` is false.
    """
    lineage_columns = [name for name in profiles.columns if name == "line_no"]
    entry = (
        F.posexplode(list_column).alias("pos", "entry")
        if numbered
        else F.explode(list_column).alias("entry")
    )
    return (
        profiles.select(*lineage_columns, F.col("id").alias("user_id"), entry)
        .select("*", "entry.*")
        .drop("entry")
    )


def flatten_profiles(
    profiles: DataFrame, numbered: bool = False
) -> dict[str, DataFrame]:
    """Flatten profiles into the users, repos and commits tables, keyed by table name."""
    return {
        "users": flatten_users(profiles),
        "repos": explode_child_rows(profiles, "repo_list", numbered),
        "commits": explode_child_rows(profiles, "commit_list", numbered),
    }


def override_location(profiles: DataFrame, location: str) -> DataFrame:
    """Set every profile's location to `location`, leaving other columns unchanged."""
    return profiles.withColumn("location", F.lit(location))


def users_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table: one flat row per crawled profile."""
    return flatten_users(read_table(spark, data_dir, "dev_profiles"))


def repos_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repos table: one row per repository of each crawled profile, linked to that profile."""
    return explode_child_rows(read_table(spark, data_dir, "dev_profiles"), "repo_list")


def commits_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits table: one row per commit of each crawled profile, linked to that profile."""
    return explode_child_rows(
        read_table(spark, data_dir, "dev_profiles"), "commit_list"
    )


def location_override(
    spark: SparkSession, data_dir: str, location: str = PLACEHOLDER_LOCATION
) -> DataFrame:
    """Return the profiles as they appear in an export that masks real locations."""
    masked = override_location(read_table(spark, data_dir, "dev_profiles"), location)
    return masked.select("line_no", "id", "login", "company", "location")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten users in load order, without their list columns."""
    return (
        read_table(spark, data_dir, "dev_profiles")
        .drop(*LIST_COLUMNS)
        .orderBy("line_no")
        .limit(PREVIEW_ROWS)
    )
