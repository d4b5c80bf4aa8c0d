"""Ingest the post and user XML dumps into topics. Malformed records go to the quarantine topic in the same store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from devtide.plans.qa.dumps import (
    build_post_messages,
    build_user_messages,
    fill_defaults,
    zip_locations,
)
from devtide.schemas import (
    MESSAGE,
    POST,
    USER,
    attribute_name,
    select_fields,
    rename_fields,
)
from devtide.sources.dumps import (
    read_archived_lines,
    is_ok,
    parse_xml_records,
    read_lines,
    restored_dump,
    stream_lines,
)
from devtide.sources.files import find_committed_attempt, stream_parquet, write_once
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.topics import (
    POSTS_TOPIC,
    QUESTIONS_TOPIC,
    USERS_TOPIC,
    FolderTopics,
    Topic,
    TopicStore,
)
from devtide.streaming.runner import StreamRun, await_all


def publish_posts(
    spark: SparkSession,
    dump: str,
    store: TopicStore,
    run: StreamRun,
    question_topic: str = QUESTIONS_TOPIC,
    other_topic: str = POSTS_TOPIC,
    fill_absent: bool = False,
) -> StreamingQuery:
    """Start publishing posts from a dump, routed by post type. With `fill_absent`, every message has all 20 keys."""
    records = parse_xml_records(stream_lines(spark, dump), POST)
    if fill_absent:
        records = fill_defaults(records, POST)
    return run.publish(build_post_messages(records, question_topic, other_topic), store)


def publish_users(
    spark: SparkSession, dump: str, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Start publishing users from a dump with their original locations. Missing numeric fields are not filled."""
    return run.publish(
        build_user_messages(
            parse_xml_records(stream_lines(spark, dump), USER), topic.name
        ),
        topic.store,
    )


def publish_users_with_locations(
    spark: SparkSession, dump: str, locations_path: str, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Start publishing users from a dump, enriched with locations matched by position from a sidecar file."""
    return publish_user_lines_with_locations(
        read_lines(spark, dump), read_lines(spark, locations_path), topic, run
    )


def publish_user_lines_with_locations(
    dump: DataFrame, locations: DataFrame, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish users as in `publish_users_with_locations`, given the lines of both files as DataFrames.

    Positions are counted from the end of each file, so the messages are first staged in a single batch to an outbox
    next to the checkpoint. A rerun reuses the outbox and publishes only the remaining messages.
    """
    spark = dump.sparkSession
    outbox = find_committed_attempt(spark, f"{run.checkpoint}/outbox")
    if outbox is None:
        with Scratch(spark, "user-dump") as scratch:
            records = parse_xml_records(dump, USER)
            records = scratch.save(
                records.withColumn("line", F.when(~is_ok(), F.col("line")))
            )
            enriched_users = zip_locations(
                records.filter(is_ok()), scratch.save(locations)
            )
            all_records = fill_defaults(enriched_users, USER).unionByName(
                records.filter(~is_ok())
            )
            outbox = write_once(
                build_user_messages(all_records, topic.name), f"{run.checkpoint}/outbox"
            )
    return run.part("publishing").publish(
        stream_parquet(spark, outbox, MESSAGE), topic.store
    )


def posts_dump_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post dump for consumers that expect type 1 on 'Post' and others on 'Question'; return the messages."""
    folder = new_folder(spark, "post-topics")
    store = FolderTopics(f"{folder}/topics")
    routes = {"question_topic": POSTS_TOPIC, "other_topic": QUESTIONS_TOPIC}
    with restored_dump(spark, data_dir, "post_lines") as dump:
        await_all(
            [
                publish_posts(
                    spark,
                    dump,
                    store,
                    StreamRun(f"{folder}/checkpoint"),
                    **routes,
                    fill_absent=True,
                )
            ]
        )
    messages = store.read(spark, *routes.values()).select(
        "topic", "msg_key", "msg_value"
    )
    return _with_fields(
        messages,
        select_fields(
            POST, "id", "post_type_id", "owner_user_id", "score", "body", "tags"
        ),
    )


def users_dump_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user dump with locations from the sidecar file and return the topic's messages."""
    folder = new_folder(spark, "user-topic")
    topic = Topic(FolderTopics(f"{folder}/topics"), USERS_TOPIC)
    dump, locations = (
        read_archived_lines(spark, data_dir, name)
        for name in ("user_lines", "location_lines")
    )
    await_all(
        [
            publish_user_lines_with_locations(
                dump, locations, topic, StreamRun(f"{folder}/checkpoint")
            )
        ]
    )
    output_fields = select_fields(
        USER,
        "id",
        "reputation",
        "display_name",
        "account_id",
        "website_url",
        "location",
    )
    return _with_fields(topic.read(spark).select("topic", "msg_value"), output_fields)


def _with_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    parsed = messages.withColumn(
        "json", F.from_json("msg_value", rename_fields(schema, attribute_name))
    )
    return parsed.select(
        *messages.columns,
        *(F.col("json")[attribute_name(name)].alias(name) for name in schema.names),
    )
