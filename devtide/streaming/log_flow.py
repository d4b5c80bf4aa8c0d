"""End-to-end log pipeline: raw JSON payloads flow from a landing directory to the log topic and the text archive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import as_utc_time
from devtide.sources.files import build_file_stream_reader, to_stream_path
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.tables import read_table
from devtide.sources.topics import LOGS_TOPIC, QUARANTINE_TOPIC, FolderTopics, Topic
from devtide.streaming.logs import (
    archive_events,
    audit_events,
    forward_logs,
    messages_to_events,
)
from devtide.streaming.runner import StreamRun

# A payload may span multiple lines, so payloads in a file are delimited by the byte 0xFF, which never occurs in UTF-8.
# Spark's text format only uses the encoding option to encode the delimiter.
_POST_SEPARATOR = {"lineSep": "\xff", "encoding": "ISO-8859-1"}


def stream_raw_posts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream raw payloads from a landing directory as log requests, timestamped with the file modification time."""
    payloads = (
        build_file_stream_reader(spark)
        .options(**_POST_SEPARATOR)
        .text(to_stream_path(spark, landing_dir))
    )
    return payloads.filter(F.col("value") != "").select(
        F.lit(None).cast("long").alias("seq"),
        as_utc_time(F.col("_metadata.file_modification_time")).alias("record_ts"),
        F.col("value").alias("payload"),
    )


def land_raw_posts(requests: DataFrame, landing_dir: str) -> None:
    """Append the raw payloads of log requests to a landing directory."""
    # Prepend an empty record so that no payload starts a file, where its byte order mark would be stripped.
    records = requests.select(F.explode(F.array(F.lit(""), "payload")))
    records.write.mode("append").options(**_POST_SEPARATOR).text(landing_dir)


@dataclass(frozen=True)
class LogFlow:
    """A log pipeline rooted at `folder`. Reruns resume both stages from their checkpoints and process new files."""

    folder: str

    @property
    def topic(self) -> Topic:
        """The log topic. Its store also holds the quarantine topic."""
        return Topic(FolderTopics(f"{self.folder}/topics"), LOGS_TOPIC)

    @property
    def archive(self) -> str:
        """The path of the text archive."""
        return f"{self.folder}/archive"

    def run(
        self, spark: SparkSession, landing_dir: str, trigger_interval: str | None = None
    ) -> None:
        """Publish events from a landing directory to the log topic, then archive their bodies from the topic."""
        StreamRun(f"{self.folder}/checkpoints", trigger_interval).in_stages(
            lambda run: [
                forward_logs(
                    stream_raw_posts(spark, landing_dir),
                    self.topic,
                    run.part("forward"),
                )
            ],
            lambda run: [
                archive_events(
                    messages_to_events(self.topic.subscribe(spark)),
                    self.archive,
                    run.part("archive"),
                )
            ],
        )

    def account(self, spark: SparkSession) -> DataFrame:
        """Return `records` and `byte_count` per `stage` and `basename`. For the archive, `records` counts lines."""

        def summarize_stage(
            name: str, df: DataFrame, basename: Column, records: Column, size: Column
        ) -> DataFrame:
            totals = df.groupBy(F.lit(name), basename).agg(F.sum(records), F.sum(size))
            return totals.toDF("stage", "basename", "records", "byte_count")

        events = messages_to_events(self.topic.read(spark))
        rejected = self.topic.store.read(spark, QUARANTINE_TOPIC)
        archived = audit_events(events, self.archive)
        basename = F.col("basename")
        one = F.lit(1)
        return (
            summarize_stage("topic", events, basename, one, F.octet_length("body"))
            .union(
                summarize_stage(
                    "archive",
                    archived,
                    basename,
                    F.col("line_count"),
                    F.col("byte_count"),
                )
            )
            .union(
                summarize_stage(
                    "quarantine",
                    rejected,
                    F.lit(None).cast("string"),
                    one,
                    F.octet_length("msg_value"),
                )
            )
        )


def log_landing_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived requests through the log pipeline as raw payloads and return per-stage reconciliation counts."""
    flow = LogFlow(new_folder(spark, "log-flow"))
    with Scratch(spark, "landing") as scratch:
        landing_dir = scratch.new_folder()
        land_raw_posts(read_table(spark, data_dir, "log_requests"), landing_dir)
        flow.run(spark, landing_dir)
    return flow.account(spark)
