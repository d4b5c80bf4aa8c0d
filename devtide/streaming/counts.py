"""All-time counts over the joined topic, published as changelogs: each micro-batch emits the totals it updated."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.functions.json_values import to_json_object
from devtide.operators.ranking import latest_per_key
from devtide.plans.qa.joins import count_by_location, count_by_location_and_tag
from devtide.plans.qa.messages import decode_joined
from devtide.schemas import LONG, TEXT, build_struct, rename_fields
from devtide.session import shuffle_partitions
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.topics import (
    JOINED_TOPIC,
    LOCATION_COUNTS_TOPIC,
    TAG_COUNTS_TOPIC,
    FolderTopics,
    Topic,
    TopicStore,
    open_archived_topic,
    to_messages,
)
from devtide.streaming.runner import StreamRun, await_all, start_all

# Maps each column to its JSON key in count messages.
_MESSAGE_KEYS = {
    "user_location": "USERLOCATION",
    "tag": "Tag",
    "location_count": "LocationCount",
    "tag_count": "TagCountByLocation",
}


@dataclass(frozen=True)
class RunningCount:
    """A streaming count over joined records, defined by its aggregation, output columns and message key column."""

    topic: str
    aggregate: Callable[[DataFrame], DataFrame]
    groups: tuple[str, ...]
    total: str
    message_key: str

    def start(
        self, joined_messages: DataFrame, store: TopicStore, run: StreamRun
    ) -> StreamingQuery:
        """Start publishing updated totals, using a separate checkpoint under the checkpoint of `run`."""
        totals = to_messages(
            self.aggregate(decode_joined(joined_messages)),
            msg_key=F.col(self.message_key),
            msg_value=to_json_object([*self.groups, self.total], _MESSAGE_KEYS.get),
        )
        return run.part(self.topic).start(
            totals.sparkSession, store.changelog_publisher(totals, self.topic)
        )

    def latest(self, messages: DataFrame) -> DataFrame:
        """Return the latest decoded changelog message per group. The message key alone does not identify a group."""
        schema = build_struct(**dict.fromkeys(self.groups, TEXT), **{self.total: LONG})
        parsed = messages.withColumn(
            "json", F.from_json("msg_value", rename_fields(schema, _MESSAGE_KEYS.get))
        )
        totals = parsed.withColumns(
            {name: F.col("json")[_MESSAGE_KEYS[name]] for name in schema.names}
        )
        return latest_per_key(
            totals, self.groups, "seq", [self.total, "msg_key", "msg_value"]
        )

    def current(self, spark: SparkSession, store: TopicStore) -> DataFrame:
        """Return the latest published total for each group."""
        return self.latest(store.read(spark, self.topic))


LOCATION_COUNT = RunningCount(
    LOCATION_COUNTS_TOPIC,
    count_by_location,
    ("user_location",),
    "location_count",
    message_key="user_location",
)
TAG_COUNT = RunningCount(
    TAG_COUNTS_TOPIC,
    count_by_location_and_tag,
    ("user_location", "tag"),
    "tag_count",
    message_key="tag",
)


def start_counts(
    spark: SparkSession, joined_topic: Topic, store: TopicStore, run: StreamRun
) -> list[StreamingQuery]:
    """Start both count queries concurrently. Pass the result to `await_all` so that a failure in either stops both."""
    return start_all(
        lambda: LOCATION_COUNT.start(joined_topic.subscribe(spark), store, run),
        lambda: TAG_COUNT.start(joined_topic.subscribe(spark), store, run),
    )


def read_current_totals(spark: SparkSession, store: TopicStore) -> DataFrame:
    """Return `topic`, `user_location`, `tag` and `total` per group for both counts. Location counts have a null tag."""

    def read_totals(count: RunningCount) -> DataFrame:
        current = count.current(spark, store)
        return current.select(
            F.lit(count.topic).alias("topic"),
            *count.groups,
            F.col(count.total).alias("total"),
        )

    return read_totals(TAG_COUNT).unionByName(
        read_totals(LOCATION_COUNT), allowMissingColumns=True
    )


def run_count_on_archive(
    spark: SparkSession, data_dir: str, count: RunningCount
) -> TopicStore:
    """Run a count over the archived joined topic and return the store containing its changelog."""
    folder = new_folder(spark, "running-count")
    store = FolderTopics(f"{folder}/topics")
    joined_messages = open_archived_topic(data_dir, JOINED_TOPIC).subscribe(spark)
    await_all([count.start(joined_messages, store, StreamRun(f"{folder}/checkpoint"))])
    return store


def stream_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming count of joined records per location and return the latest message for each location."""
    return LOCATION_COUNT.current(
        spark, run_count_on_archive(spark, data_dir, LOCATION_COUNT)
    )


def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming count of tags per location and return the latest message for each (location, tag) pair."""
    return TAG_COUNT.current(spark, run_count_on_archive(spark, data_dir, TAG_COUNT))


def stream_counts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery: stop both counts partway through the input, restart them, and return the totals."""
    folder = new_folder(spark, "restart-drill")
    store = FolderTopics(f"{folder}/topics")
    checkpoint = f"{folder}/checkpoint"
    with Scratch(spark, "segments") as scratch:
        joined_topic = _split_into_batches(
            spark, open_archived_topic(data_dir, JOINED_TOPIC), scratch
        )
        # A daily trigger runs its first batch immediately and then idles, so the queries stop after one batch.
        initial_queries = start_counts(
            spark, joined_topic, store, StreamRun(checkpoint, every="1 day")
        )
        await_all(
            initial_queries,
            until=lambda: all(query.lastProgress for query in initial_queries),
        )
        await_all(start_counts(spark, joined_topic, store, StreamRun(checkpoint)))
    return read_current_totals(spark, store)


def _split_into_batches(spark: SparkSession, topic: Topic, scratch: Scratch) -> Topic:
    """Open a stored topic in place with a batch size limit. Batches are whole files, so a single file is split in two."""
    messages = topic.read(spark)
    path = topic.store.path
    num_files = len(messages.inputFiles())
    if num_files == 1:
        path = scratch.new_folder()
        messages.write.option("maxRecordsPerFile", (messages.count() + 1) // 2).parquet(
            path
        )
    return Topic(
        FolderTopics(path, max(min(num_files // 2, shuffle_partitions(spark)), 1)),
        topic.name,
    )
