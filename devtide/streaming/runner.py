"""Utilities for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from devtide.functions.dates import as_instant
from devtide.session import default_settings, is_local, shuffle_partitions
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.scratch import new_folder
from devtide.sources.topics import TopicStore

# Unbounded state outgrows the heap, so use the RocksDB state store unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    If `every` is set (e.g. "1 minute"), the job runs until stopped. Otherwise, it processes available data and exits.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer` with this run's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with stream_settings(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def publish(self, messages: DataFrame, store: TopicStore) -> StreamingQuery:
        """Start a query that publishes messages to their topics."""
        return self.start(messages.sparkSession, store.publisher(messages))

    def append(self, df: DataFrame, folder: str) -> StreamingQuery:
        """Start a query that appends rows to a Parquet directory with exactly-once semantics."""
        return self.start(
            df.sparkSession, df.writeStream.format("parquet").option("path", folder)
        )

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes new or updated rows to `handler`, which must be idempotent for each batch id."""
        return self.start(
            df.sparkSession, df.writeStream.outputMode("update").foreachBatch(handler)
        )

    def in_stages(
        self, *stages: Callable[["StreamRun"], Sequence[StreamingQuery]]
    ) -> None:
        """Run a pipeline in which each stage consumes the output of the previous one.

        Stages first catch up sequentially, so each starts with its full backlog available. If `every` is set, they
        are then restarted to run concurrently.
        """
        for stage in stages:
            await_all(stage(replace(self, every=None)))
        queries: list[StreamingQuery] = []
        try:
            for stage in stages if self.every else ():
                queries += stage(self)
            await_all(queries)
        finally:
            stop_all(queries)


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[int]:
    """Apply the default streaming settings and yield the number of shuffle partitions a new query will use."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition commits a state store per batch, and Spark's default of 200 is sized for clusters.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        yield shuffle_partitions(spark)


def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already started and re-raise the error."""
    queries: list[StreamingQuery] = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
    except BaseException:
        stop_all(queries)
        raise
    return queries


def await_all(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Block until all queries terminate or `until` returns true. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running and not until():
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop any of the given queries that are still active."""
    for query in queries:
        if query.isActive:
            query.stop()


def with_event_time(
    df: DataFrame, timestamp: Column, lateness: str | None, name: str = "event_time"
) -> DataFrame:
    """Add an event-time column from a UTC timestamp, with a watermark if `lateness` is set (e.g. "4 days")."""
    timestamped_df = df.withColumn(name, as_instant(timestamp))
    return timestamped_df.withWatermark(name, lateness) if lateness else timestamped_df


def run_to_table(
    df: DataFrame,
    job: Callable[[DataFrame, str, StreamRun], StreamingQuery],
    table_fn: Callable[[str], KeyedTable],
) -> DataFrame:
    """Run a streaming job over all available input in a new directory and return the resulting table."""
    folder = new_folder(df.sparkSession, table_fn.__name__)
    await_all([job(df, f"{folder}/table", StreamRun(f"{folder}/checkpoint"))])
    return table_fn(f"{folder}/table").read(df.sparkSession)
