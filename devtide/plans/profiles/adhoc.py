"""Ad-hoc SQL over the users, repos and commits tables.

Statements run with the session's full privileges, so this is for trusted callers and must not be exposed on an open port.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.plans.profiles.exports import LINKED_EXPORT_SCHEMAS, SQL_COLUMN_ALIASES
from devtide.plans.profiles.flatten import (
    PREVIEW_ROWS,
    flatten_profiles,
    parse_list_columns,
)
from devtide.sources.tables import read_table

DEFAULT_STATEMENT = f"SELECT * FROM users LIMIT {PREVIEW_ROWS}"

# Count child rows by a single field to allow nested schema pruning: count(*) would read every field of the arrays.
ACTIVITY_BY_STATUS_SQL = """
SELECT hirable,
       is_suspicious,
       count(*) AS users,
       coalesce(sum(repo_rows), 0) AS repos,
       coalesce(sum(commit_rows), 0) AS commits,
       max(followers) AS max_followers
FROM users
LEFT JOIN (
    SELECT profile_key, count(id) + count_if(id IS NULL) AS repo_rows FROM repos GROUP BY profile_key
) USING (profile_key)
LEFT JOIN (
    SELECT profile_key, count(repo_id) + count_if(repo_id IS NULL) AS commit_rows FROM commits GROUP BY profile_key
) USING (profile_key)
GROUP BY hirable, is_suspicious
"""


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register temp views for users, repos and commits, plus `users_with_lists`, whose list columns are arrays.

    The views have the same columns for every source. `profile_key` is the join key from child rows to users: the
    line number for a loaded crawl, which may contain duplicate ids, and the profile id otherwise.
    """
    views = {}
    for name, schema in LINKED_EXPORT_SCHEMAS.items():
        join_key = next(
            column
            for column in ("line_no", "user_id", "id")
            if column in tables[name].columns
        )
        columns = (SQL_COLUMN_ALIASES.get(column, column) for column in schema.names)
        views[name] = (
            tables[name]
            .withColumnsRenamed(SQL_COLUMN_ALIASES)
            .select(*columns, F.col(join_key).alias("profile_key"))
        )
    for name, df in {
        **views,
        "users_with_lists": parse_list_columns(views["users"]),
    }.items():
        df.createOrReplaceTempView(name)


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to `json_row`, a JSON object keyed by column name that includes null fields."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json_row")
    )


def run_sql(
    spark: SparkSession,
    statement: str | None = None,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run a statement, binding `args` to its `:name` parameters, and return JSON rows. The default selects ten users.

    If the statement fails, Spark's exception propagates with the cause and position of the error.
    """
    return to_json_rows(spark.sql(statement or DEFAULT_STATEMENT, args))


def sql_answer_as_json(
    spark: SparkSession, data_dir: str, statement: str | None = ACTIVITY_BY_STATUS_SQL
) -> DataFrame:
    """Run a statement over the crawled profiles. The default aggregates activity by `hirable` and `is_suspicious`."""
    register_tables(flatten_profiles(read_table(spark, data_dir, "dev_profiles")))
    return run_sql(spark, statement)
