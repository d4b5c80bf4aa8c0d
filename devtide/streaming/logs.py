"""Log ingestion: forward, archive and monitor requests that each contain a JSON array of events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType
from pyspark.sql.streaming import StreamingQuery

from devtide.functions.dates import as_utc_time, from_epoch_micros
from devtide.functions.json_values import decoded_json, map_from_entries_keep_last
from devtide.schemas import DOUBLE, LONG, TEXT, UTC_TIME, build_struct
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table, stream_table
from devtide.sources.topics import (
    LOGS_TOPIC,
    QUARANTINE_TOPIC,
    FolderTopics,
    Topic,
    to_messages,
)
from devtide.streaming.runner import StreamRun, await_all, run_to_table, with_event_time

EVENTS_PER_FILE = 10_000

# Variants preserve the JSON type, which a string field would silently coerce.
_POSTED_EVENTS = ArrayType(
    build_struct(headers=MapType(TEXT, VariantType()), body=VariantType())
)
_EVENTS = ArrayType(build_struct(headers=MapType(TEXT, TEXT), body=TEXT))
_KEY_SEPARATOR = "/"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each payload into an `events` array of `headers` and `body` (empty if missing), or null if it is invalid.

    A valid payload is a JSON array of objects whose header values and body, where present, are strings.
    """

    def is_string(value: Column) -> Column:
        return F.schema_of_variant(value) == "STRING"

    def is_valid_event(event: Column) -> Column:
        headers, body = event["headers"], event["body"]
        has_valid_headers = headers.isNull() | F.forall(
            F.map_values(headers), is_string
        )
        return (
            event.isNotNull()
            & has_valid_headers
            & (body.isNull() | F.is_variant_null(body) | is_string(body))
        )

    def normalize_event(event: Column) -> Column:
        headers = event["headers"]
        has_duplicate_keys = F.size(F.array_distinct(F.map_keys(headers))) < F.size(
            headers
        )
        deduplicated = F.when(
            has_duplicate_keys, map_from_entries_keep_last(F.map_entries(headers))
        )
        body = F.coalesce(event["body"], F.lit(""))
        return F.struct(
            F.coalesce(deduplicated, headers, F.create_map()).alias("headers"),
            body.alias("body"),
        )

    decoded = requests.withColumn("json", decoded_json("payload", _POSTED_EVENTS))
    is_valid = F.col("json.exact") & F.forall("json.value", is_valid_event)
    events = F.transform(F.col("json.value").cast(_EVENTS), normalize_event)
    # A single-row generator stops the optimizer from inlining the validation into downstream filters.
    return decoded.withColumn(
        "events", F.explode(F.array(F.when(is_valid, events)))
    ).drop("json")


def extract_log_events(requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per event: the request's `record_ts`, `headers`, `body` and `basename`."""
    return _with_basename(
        parse_requests(requests).select("record_ts", F.inline("events"))
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert log topic messages to the schema returned by `extract_log_events`."""
    return _with_basename(
        messages.select("record_ts", "headers", F.col("msg_value").alias("body"))
    )


def _with_basename(events: DataFrame) -> DataFrame:
    return events.withColumn("basename", F.coalesce(_get_header("basename"), F.lit("")))


def _get_header(name: str) -> Column:
    return F.try_element_at("headers", F.lit(name))


def forward_logs(requests: DataFrame, topic: Topic, run: StreamRun) -> StreamingQuery:
    """Start a query that publishes events keyed by `seq/pos`. Invalid payloads go to the quarantine topic unchanged."""
    is_invalid = F.col("events").isNull()
    raw_payload = F.array(
        F.struct(F.create_map().alias("headers"), F.col("payload").alias("body"))
    )
    routed = parse_requests(requests).select(
        "seq",
        "record_ts",
        F.when(is_invalid, QUARANTINE_TOPIC).otherwise(topic.name).alias("topic"),
        F.coalesce("events", raw_payload).alias("items"),
    )
    messages = to_messages(
        routed.select(
            "seq", "record_ts", "topic", F.posexplode("items").alias("pos", "item")
        ),
        seq=F.col("seq"),
        record_ts=F.col("record_ts"),
        topic=F.col("topic"),
        msg_key=F.concat_ws(_KEY_SEPARATOR, "seq", "pos"),
        msg_value=F.col("item.body"),
        headers=F.col("item.headers"),
    )
    return run.publish(messages, topic.store)


def log_intake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward log events to the log topic and return its messages with their source metadata."""
    folder = new_folder(spark, "log-topic")
    topic = Topic(FolderTopics(f"{folder}/topics"), LOGS_TOPIC)
    await_all(
        [
            forward_logs(
                stream_table(spark, data_dir, "log_requests"),
                topic,
                StreamRun(f"{folder}/checkpoint"),
            )
        ]
    )
    return topic.read(spark).select(
        "seq",
        F.substring_index("msg_key", _KEY_SEPARATOR, -1).cast("int").alias("pos"),
        "topic",
        _get_header("basename").alias("basename"),
        _get_header("host").alias("host"),
        F.size("headers").alias("header_count"),
        F.col("msg_value").alias("body"),
    )


def build_archive_name(basename: Column) -> Column:
    """Build a short, path-safe, unique directory name from a sanitized prefix and a hash of the full basename."""
    prefix = F.regexp_replace(F.substring(basename, 1, 48), "[^A-Za-z0-9._-]", "_")
    return F.concat_ws("-", prefix, F.substring(F.sha2(basename, 256), 1, 24))


def archive_logs(
    requests: DataFrame,
    folder: str,
    run: StreamRun,
    events_per_file: int = EVENTS_PER_FILE,
) -> StreamingQuery:
    """Extract the events from log requests and start archiving them with `archive_events`."""
    return archive_events(extract_log_events(requests), folder, run, events_per_file)


def archive_events(
    events: DataFrame,
    folder: str,
    run: StreamRun,
    events_per_file: int = EVENTS_PER_FILE,
) -> StreamingQuery:
    """Start a query that writes event bodies as text files under `folder/source=NAME`, one partition per basename.

    Events are written without a shuffle, so a high-volume source is not bottlenecked on a single writer task.
    """
    lines = events.select("body", build_archive_name(F.col("basename")).alias("source"))
    writer = lines.writeStream.format("text").partitionBy("source")
    return run.start(
        lines.sparkSession,
        writer.options(path=folder, lineSep="\n", maxRecordsPerFile=events_per_file),
    )


def audit_archive(requests: DataFrame, folder: str) -> DataFrame:
    """Extract the events from log requests and reconcile them with the archive using `audit_events`."""
    return audit_events(extract_log_events(requests), folder)


def audit_events(events: DataFrame, folder: str) -> DataFrame:
    """Return the event count per basename alongside the archive's line, byte and file counts."""
    lines = events.sparkSession.read.schema(build_struct(value=TEXT, source=TEXT)).text(
        folder, lineSep="\n"
    )
    file_stats = lines.groupBy(
        "source", "_metadata.file_path", "_metadata.file_size"
    ).count()
    archived = file_stats.groupBy("source").agg(
        F.sum("count").alias("line_count"),
        F.sum("file_size").alias("byte_count"),
        F.count("*").alias("file_count"),
    )
    ingested = events.groupBy("basename").agg(F.count("*").alias("event_count"))
    return (
        ingested.join(
            archived, build_archive_name(F.col("basename")) == F.col("source"), "left"
        )
        .drop("source")
        .fillna(0)
    )


def log_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive log bodies as rolling text files and return archive statistics per basename."""
    folder = new_folder(spark, "log-archive")
    requests = stream_table(spark, data_dir, "log_requests")
    await_all(
        [archive_logs(requests, f"{folder}/logs", StreamRun(f"{folder}/checkpoint"))]
    )
    return audit_archive(read_table(spark, data_dir, "log_requests"), f"{folder}/logs")


def error_rates_table(folder: str) -> KeyedTable:
    """Return the table of event and error counts per hour and basename."""
    schema = build_struct(
        hour_start=UTC_TIME,
        basename=TEXT,
        event_count=LONG,
        error_count=LONG,
        error_share=DOUBLE,
    )
    return KeyedTable(folder, schema, ("hour_start", "basename"))


def keep_error_rates(
    requests: DataFrame, folder: str, run: StreamRun, lateness: str | None = None
) -> StreamingQuery:
    """Start a query that upserts hourly error counts, using the timestamp header as event time when it is valid.

    If `lateness` is set, windows behind the watermark are evicted from state. Event time is then capped at the request
    time, because a single skewed clock could otherwise advance the watermark past every open window.
    """
    raw_ts = _get_header("timestamp")
    parsed_ts = F.when(
        raw_ts.rlike(r"\A[0-9]{1,13}\z"), from_epoch_micros(raw_ts.cast("long") * 1000)
    )
    event_time = (
        F.least(parsed_ts, "record_ts")
        if lateness
        else F.coalesce(parsed_ts, "record_ts")
    )
    totals = (
        with_event_time(extract_log_events(requests), event_time, lateness)
        .groupBy(F.window("event_time", "1 hour"), "basename")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.upper(_get_header("level")) == "ERROR").alias("error_count"),
        )
        .withColumn("hour_start", as_utc_time(F.col("window.start")))
        .withColumn("error_share", F.col("error_count") / F.col("event_count"))
    )
    return run.for_each_batch(totals, error_rates_table(folder).upsert)


def stream_log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, error count and error rate of ingested logs per hour and source file."""
    return run_to_table(
        stream_table(spark, data_dir, "log_requests"),
        keep_error_rates,
        error_rates_table,
    )
