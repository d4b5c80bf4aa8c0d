"""Typed views of topic messages, plus topic previews and health reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from devtide.functions.dates import epoch_micros, duration_to_micros, micros_to_seconds
from devtide.functions.json_values import (
    decoded_json,
    to_json_object,
    get_member_ignore_case,
)
from devtide.functions.text import decimal_integer, digest
from devtide.operators.scans import ScanSpec, build_quantile_slicer
from devtide.schemas import (
    JOINED,
    LONG,
    TEXT,
    attribute_name,
    joined_key,
    build_struct,
    rename_fields,
)
from devtide.sources.tables import read_table
from devtide.sources.topics import (
    JOINED_TOPIC,
    PUBLISH_SORT_COLUMNS,
    Topic,
    open_archived_topic,
    to_messages,
)

PREVIEW_MESSAGES = 10


def decode_leniently(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages from external producers into `seq`, `record_ts` and the fields of `schema`.

    Keys are case-insensitive and integers may be quoted. Messages that are not JSON objects are skipped.
    """
    members = F.col("json.value")

    def parse_field(field: StructField) -> Column:
        text = get_member_ignore_case(members, attribute_name(field.name))
        return (decimal_integer(text) if field.dataType == LONG else text).alias(
            field.name
        )

    decoded = messages.withColumn(
        "json", decoded_json("msg_value", MapType(TEXT, TEXT))
    )
    return decoded.filter(members.isNotNull()).select(
        "seq", "record_ts", *map(parse_field, schema)
    )


def decode_joined(messages: DataFrame) -> DataFrame:
    """Decode messages into `seq` and the nine joined fields. Keys must match exactly; non-objects yield nulls."""
    decoded = messages.withColumn(
        "json", decoded_json("msg_value", rename_fields(JOINED, joined_key))
    )
    return decoded.select(
        "seq",
        *(F.col("json.value")[joined_key(name)].alias(name) for name in JOINED.names)
    )


def build_joined_messages(joined: DataFrame, topic: str) -> DataFrame:
    """Serialize joined records as unkeyed JSON messages with all nine fields, including nulls."""
    return to_messages(
        joined,
        topic=F.lit(topic),
        msg_value=to_json_object(JOINED.names, joined_key, keep_nulls=True),
    )


def preview_topic(
    spark: SparkSession, topic: Topic, n: int = PREVIEW_MESSAGES
) -> DataFrame:
    """Return the first `n` raw messages of a topic in deterministic order."""
    return (
        topic.read(spark)
        .select(*PUBLISH_SORT_COLUMNS)
        .orderBy(*PUBLISH_SORT_COLUMNS)
        .limit(n)
    )


def topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten messages of the joined topic."""
    return preview_topic(spark, open_archived_topic(data_dir, JOINED_TOPIC))


def joined_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the joined topic as a flat, typed table."""
    return decode_joined(open_archived_topic(data_dir, JOINED_TOPIC).read(spark))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and late messages per topic and day, to help choose watermark delays."""
    messages = read_table(spark, data_dir, "topic_messages")
    group_cols = ["topic", F.to_date("record_ts").alias("sent_date")]

    # Use two passes with fewer columns each, to keep payloads out of the sort that detects late messages.
    decoded = messages.withColumn("json", decoded_json("msg_value", build_struct()))
    message_counts = decoded.groupBy(
        "topic", "record_ts", "msg_key", digest(F.col("msg_value"))
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("json.value").isNull()).alias("malformed"),
    )
    content_stats = message_counts.groupBy(*group_cols).agg(
        F.sum("copies").alias("messages"),
        F.sum("malformed").alias("malformed"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )

    arrival_scan = ScanSpec(
        ["topic"], ["seq"], build_quantile_slicer(messages, F.col("seq"))(F.col("seq"))
    )
    arrivals = arrival_scan.running_max(
        messages.select("topic", "seq", "record_ts"), F.col("record_ts"), "newest"
    )
    lateness = epoch_micros(F.col("newest")) - epoch_micros(F.col("record_ts"))
    lateness_stats = arrivals.groupBy(*group_cols).agg(
        F.count_if(lateness > 0).alias("late"),
        F.count_if(lateness > duration_to_micros(timedelta(days=1))).alias(
            "late_over_day"
        ),
        micros_to_seconds(F.max(lateness)).alias("max_late_seconds"),
    )
    return content_stats.join(lateness_stats, ["topic", "sent_date"])
