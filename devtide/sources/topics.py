"""Topics: named message logs backed by Parquet folders or Kafka.

Both stores read and write rows of `schemas.MESSAGE`, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devtide.functions.dates import as_utc_time
from devtide.functions.json_values import map_from_entries_keep_last
from devtide.schemas import MESSAGE
from devtide.session import shuffle_partitions
from devtide.sources.files import make_folder, stream_parquet, write_batch
from devtide.sources.tables import table_path

# Default topic names, which external consumers subscribe to.
USERS_TOPIC = "Users"
QUESTIONS_TOPIC = "Question"
POSTS_TOPIC = "Post"
JOINED_TOPIC = "JOINED_STREAM"
LOCATION_COUNTS_TOPIC = "UserLocation_Counts"
TAG_COUNTS_TOPIC = "TagLocation_Counts"
LOGS_TOPIC = "flume-logs"
QUARANTINE_TOPIC = "Quarantine"

# Sort order for previewing and replaying a topic. Messages in the same batch with no `seq` are sorted by content.
PUBLISH_SORT_COLUMNS = ("seq", "record_ts", "msg_key", "msg_value")

_KAFKA_SCHEME = "kafka://"
_BATCH_MESSAGES_PER_TASK = 1_000_000


def to_messages(df: DataFrame, **fields: Column) -> DataFrame:
    """Project rows to `MESSAGE` using the given expressions. `record_ts` defaults to now and other fields to null."""
    fields = {"record_ts": as_utc_time(F.current_timestamp()), **fields}
    return df.select(
        *(
            fields.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
            for f in MESSAGE
        )
    )


class TopicStore(Protocol):
    """A storage backend for topics."""

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read the topics' current messages as a batch."""

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read the topics as a stream, starting from the earliest message."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each message to the topic in its `topic` column."""

    def changelog_publisher(self, totals: DataFrame, topic: str) -> DataStreamWriter:
        """Return a stream writer for the updated rows of a streaming aggregate. `seq` increases within each group."""


class Topic(NamedTuple):
    """A single topic in a store."""

    store: TopicStore
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return self.store.read(spark, self.name)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self.store.subscribe(spark, self.name)


@dataclass(frozen=True)
class FolderTopics:
    """A topic store for one publishing job, backed by Parquet files partitioned by topic. Appends are exactly-once.

    Spark's file sink requires exclusive use of its folder, so each publishing job needs a separate one.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return (
            spark.read.schema(MESSAGE)
            .parquet(self.path)
            .filter(F.col("topic").isin(*topics))
        )

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE, self.files_per_batch).filter(
            F.col("topic").isin(*topics)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def changelog_publisher(self, totals: DataFrame, topic: str) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            messages = batch_df.drop("topic").withColumn(
                "seq", F.lit(batch_id).cast("long")
            )
            write_batch(messages, f"{self.path}/topic={topic}/batch-{batch_id:012d}")

        make_folder(totals.sparkSession, self.path)
        return totals.writeStream.outputMode("update").foreachBatch(publish_batch)


@dataclass(frozen=True)
class KafkaTopics:
    """A topic store backed by a Kafka cluster. Requires Spark's Kafka connector; publishing is at-least-once.

    `client_options` are Kafka client settings, such as `security.protocol`. They may contain credentials.
    """

    servers: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self._subscription(topics))
        )

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", _BATCH_MESSAGES_PER_TASK * shuffle_partitions(spark)
        )
        return from_kafka_records(
            reader.load(format="kafka", **self._subscription(topics))
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._client())
        )

    def changelog_publisher(self, totals: DataFrame, topic: str) -> DataStreamWriter:
        return self.publisher(totals.withColumn("topic", F.lit(topic))).outputMode(
            "update"
        )

    def _client(self) -> dict[str, str]:
        settings = {**self.client_options, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _subscription(self, topics: tuple[str, ...]) -> dict[str, str]:
        return {
            **self._client(),
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages. Duplicate header names keep their last value."""
    return to_messages(
        records,
        seq=F.col("offset"),
        record_ts=as_utc_time(F.col("timestamp")),
        msg_key=F.col("key").cast("string"),
        msg_value=F.col("value").cast("string"),
        headers=map_from_entries_keep_last(F.col("headers")).cast("map<string,string>"),
        topic=F.col("topic"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. The broker assigns the offset and timestamp."""
    return messages.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.map_entries(F.col("headers").cast("map<string,binary>")).alias("headers"),
    )


def open_topics(uri: str) -> TopicStore:
    """Open a topic store from `kafka://host:port[,host:port][?client.option=value&...]` or a folder path."""
    if uri.startswith(_KAFKA_SCHEME):
        servers, _, options = uri.removeprefix(_KAFKA_SCHEME).partition("?")
        return KafkaTopics(servers, dict(parse_qsl(options)))
    return FolderTopics(uri)


def open_archived_topic(data_dir: str, name: str) -> Topic:
    """Open a topic stored in the data folder's `topic_messages` table."""
    return Topic(FolderTopics(table_path(data_dir, "topic_messages")), name)
