"""A table of current users, kept up to date from the user feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.schemas import LONG, TABLES, UTC_TIME, get_field_types, build_struct
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.tables import stream_table
from devtide.streaming.runner import StreamRun, run_to_table


def current_users_table(folder: str) -> KeyedTable:
    """Return the table holding each user's latest full record, first-seen timestamp and record count."""
    return KeyedTable(
        folder,
        build_struct(
            **get_field_types(TABLES["qa_users"]), first_seen=UTC_TIME, records=LONG
        ),
        ("id",),
    )


def keep_current_users(users: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Start a query that upserts each user's latest record by `record_ts`, so late rows never overwrite newer ones."""
    user_struct = F.struct(*(name for name in users.columns if name != "id"))
    aggregated = users.groupBy("id").agg(
        F.max_by(user_struct, F.struct("record_ts", "seq")).alias("winner"),
        F.min("record_ts").alias("first_seen"),
        F.count("*").alias("records"),
    )
    current_users = aggregated.select("id", "winner.*", "first_seen", "records")
    return run.for_each_batch(current_users, current_users_table(folder).upsert)


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full user feed into the current users table and return its main columns."""
    users = run_to_table(
        stream_table(spark, data_dir, "qa_users"),
        keep_current_users,
        current_users_table,
    )
    return users.select(
        "id",
        "seq",
        "record_ts",
        "reputation",
        "display_name",
        "last_access_date",
        "location",
        "first_seen",
        "records",
    )
