"""Stream-stream join of users and questions."""

import math
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from devtide.functions.dates import epoch_micros
from devtide.operators.grid_salting import Salting, measure_hot_keys
from devtide.operators.interval_join import Side, interval_join
from devtide.plans.qa.joins import JOIN_WINDOW, build_question_side, build_user_side
from devtide.plans.qa.messages import (
    decode_joined,
    decode_leniently,
    build_joined_messages,
)
from devtide.schemas import JOIN_QUESTION, JOIN_USER, attribute_name
from devtide.sources.files import write_once
from devtide.sources.scratch import new_folder
from devtide.sources.topics import (
    JOINED_TOPIC,
    QUESTIONS_TOPIC,
    USERS_TOPIC,
    FolderTopics,
    Topic,
    open_archived_topic,
)
from devtide.streaming.runner import (
    StreamRun,
    await_all,
    stream_settings,
    with_event_time,
)

# The latest 1 in N timestamps may be clock-skew outliers, so a backlog of under N records has no reliable end time.
_OUTLIER_ONE_IN = 1000


class Feed(NamedTuple):
    """A stream of typed records, plus a batch view of those received so far with at least the join key and `record_ts`."""

    stream: DataFrame
    backlog: DataFrame


@dataclass(frozen=True)
class JoinTiming:
    """The join window and allowed lateness.

    When `lateness` is set, e.g. to "4 days", state older than the window plus the lateness is evicted, and records
    behind the watermark are dropped until the next backfill. Otherwise all state is retained and no match is lost.
    """

    within: timedelta = JOIN_WINDOW
    lateness: str | None = None


def open_topic_feed(
    spark: SparkSession, topic: Topic, schema: StructType, join_key: str
) -> Feed:
    """Open a feed from the start of a topic. The backlog is only used for salting, so its key is extracted by regex."""
    raw_key = F.regexp_extract(
        "msg_value", rf'(?i)"{attribute_name(join_key)}"\s*:\s*"?(-?\d+)', 1
    )
    backlog = topic.read(spark).select(
        raw_key.try_cast("long").alias(join_key), "record_ts"
    )
    return Feed(decode_leniently(topic.subscribe(spark), schema), backlog)


def join_feeds(
    users: Feed,
    questions: Feed,
    joined_topic: Topic,
    run: StreamRun,
    timing: JoinTiming = JoinTiming(),
) -> StreamingQuery:
    """Start joining each user record to that user's questions within the join window, publishing a message per match."""

    def apply_event_time(side: Side) -> Side:
        return side.with_rows(
            with_event_time(
                side.rows, F.col(side.time), timing.lateness, name=side.time
            )
        )

    pairs = interval_join(
        apply_event_time(build_user_side(users.stream)),
        apply_event_time(build_question_side(questions.stream)),
        timing.within,
        _get_or_create_salting(users, questions, f"{run.checkpoint}/salting"),
    )
    return run.part("joining").publish(
        build_joined_messages(pairs, joined_topic.name), joined_topic.store
    )


def _get_or_create_salting(users: Feed, questions: Feed, path_prefix: str) -> Salting:
    """Return the salting layout, which is fixed on the first run because the join state is partitioned by it.

    Each hot user in the backlog gets a dedicated salt grid. Other users may become hot later, so after the period
    covered by both backlogs, all users' questions are salted too, by a factor that grows with the square root of the
    partition count. The factor and cutoff are stored under the null key. With no cutoff, all are salted from the start.
    """
    spark = users.backlog.sparkSession
    with stream_settings(spark) as num_partitions:
        hot_key_layout = measure_hot_keys(
            users.backlog.select("id"), questions.backlog.select("owner_user_id")
        )
    backlog_ends = _get_backlog_end(users).union(_get_backlog_end(questions))
    default_layout = backlog_ends.agg(
        F.lit(1).alias("left_ways"),
        F.lit(math.isqrt(2 * num_partitions)).alias("right_ways"),
        F.when(F.count("end") == 2, F.min("end")).alias("measured_until"),
    )
    layout = hot_key_layout.unionByName(default_layout, allowMissingColumns=True)
    stored_layout = spark.read.schema(layout.schema).parquet(
        write_once(layout, path_prefix)
    )
    layout_by_key = {row.key: row for row in stored_layout.collect()}
    hot_keys = (
        stored_layout.select(*hot_key_layout.columns)
        if len(layout_by_key) > 1
        else None
    )
    return Salting(
        hot_keys, layout_by_key[None].right_ways, layout_by_key[None].measured_until
    )


def _get_backlog_end(feed: Feed) -> DataFrame:
    """Return one row with `end`: the backlog's end time in epoch microseconds, or null if it has too few records."""
    end_micros = F.percentile_approx(
        epoch_micros(F.col("record_ts")), 1 - 1 / _OUTLIER_ONE_IN
    )
    return feed.backlog.agg(
        F.when(F.count("record_ts") >= _OUTLIER_ONE_IN, end_micros).alias("end")
    )


def join_topics(
    spark: SparkSession,
    users: Topic,
    questions: Topic,
    joined_topic: Topic,
    run: StreamRun,
    timing: JoinTiming = JoinTiming(),
) -> StreamingQuery:
    """Start joining the user and question topics into the joined topic."""
    feeds = open_topic_feed(spark, users, JOIN_USER, "id"), open_topic_feed(
        spark, questions, JOIN_QUESTION, "owner_user_id"
    )
    return join_feeds(*feeds, joined_topic, run, timing)


def topics_to_joined_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived user and question topics within a seven-day window and return the new topic's records."""
    folder = new_folder(spark, "joined-topic")
    joined_topic = Topic(FolderTopics(f"{folder}/topics"), JOINED_TOPIC)
    users = open_archived_topic(data_dir, USERS_TOPIC)
    questions = open_archived_topic(data_dir, QUESTIONS_TOPIC)
    await_all(
        [
            join_topics(
                spark, users, questions, joined_topic, StreamRun(f"{folder}/checkpoint")
            )
        ]
    )
    return decode_joined(joined_topic.read(spark)).drop("seq")
