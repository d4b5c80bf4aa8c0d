"""Ingest the user and question topics into typed Parquet tables that can be queried without parsing JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from devtide.plans.qa.messages import decode_leniently
from devtide.schemas import (
    ARRIVAL,
    JOIN_QUESTION,
    JOIN_USER,
    get_field_types,
    build_struct,
)
from devtide.sources.scratch import new_folder
from devtide.sources.topics import (
    QUESTIONS_TOPIC,
    USERS_TOPIC,
    Topic,
    open_archived_topic,
)
from devtide.streaming.runner import StreamRun, await_all


def land_records(
    messages: DataFrame, folder: str, run: StreamRun, schema: StructType
) -> StreamingQuery:
    """Start a query that appends `seq`, `record_ts` and the `schema` fields of each JSON object message to `folder`."""
    return run.append(decode_leniently(messages, schema), folder)


def read_landed_records(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the records written by `land_records`."""
    return spark.read.schema(
        build_struct(**get_field_types(ARRIVAL), **get_field_types(schema))
    ).parquet(folder)


def questions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the question topic and return the six fields used by the join for each message."""
    return _land_and_read(
        spark, open_archived_topic(data_dir, QUESTIONS_TOPIC), JOIN_QUESTION
    )


def users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topic and return the four fields used by the join for each message."""
    return _land_and_read(spark, open_archived_topic(data_dir, USERS_TOPIC), JOIN_USER)


def _land_and_read(spark: SparkSession, topic: Topic, schema: StructType) -> DataFrame:
    folder = new_folder(spark, "landed-topic")
    await_all(
        [
            land_records(
                topic.subscribe(spark),
                f"{folder}/table",
                StreamRun(f"{folder}/checkpoint"),
                schema,
            )
        ]
    )
    return read_landed_records(spark, f"{folder}/table", schema)
