"""Deterministic replay of topics from the earliest offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import epoch_micros
from devtide.operators.scans import ScanSpec, build_quantile_slicer
from devtide.sources.message_log import MessageLog
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table
from devtide.sources.topics import PUBLISH_SORT_COLUMNS, TopicStore


def replay(
    spark: SparkSession, store: MessageLog | TopicStore, *topics: str
) -> DataFrame:
    """Return all messages in the topics with a zero-based, per-topic `msg_offset`.

    A message log already stores offsets. For topics published by other jobs, offsets are assigned in publish order.
    """
    messages = store.read(spark, *topics).drop("headers")
    if not isinstance(store, MessageLog):
        sort_key = F.coalesce("seq", epoch_micros(F.col("record_ts")) - 2**62)
        offset_scan = ScanSpec(
            ["topic"],
            PUBLISH_SORT_COLUMNS,
            build_quantile_slicer(messages, sort_key)(sort_key),
        )
        messages = offset_scan.running_sum(messages, F.lit(1), "place").withColumn(
            "seq", F.col("place") - 1
        )
    return messages.select(
        "topic", F.col("seq").alias("msg_offset"), "record_ts", "msg_key", "msg_value"
    )


def topic_replay(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Publish the archived messages to a message log in several loads, then replay every topic from the beginning."""
    messages = read_table(spark, data_dir, "topic_messages")
    log = MessageLog(new_folder(spark, "message-log"))
    upper_bounds = (
        messages.agg(
            F.percentile_approx("seq", [(load + 1) / loads for load in range(loads)])
        ).first()[0]
        or []
    )
    for load, max_seq in enumerate(upper_bounds[:-1]):
        log.append(messages.filter(F.col("seq") <= max_seq), load)
        messages = messages.filter(F.col("seq") > max_seq)
    log.append(messages, loads - 1)
    return replay(spark, log)
