"""Jobs exposed as CLI subcommands.

Topic store options accept a topic directory or `kafka://host:port[?client.option=value&...]`. Streaming jobs process
all available data and exit, unless `--every` sets a trigger interval (such as "1 minute") to keep them running.
"""

import inspect
import os
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.catalog import QUERIES
from devtide.functions.dates import as_utc_time
from devtide.functions.mercator import Viewport
from devtide.plans.maps import countries
from devtide.plans.maps.grid import publish_layers
from devtide.plans.maps.grid_clusters import build_grid_clusters
from devtide.plans.maps.heat import HeatStyle, build_world_heat_cells
from devtide.plans.maps.radius_clusters import build_radius_clusters
from devtide.plans.profiles import adhoc, exports
from devtide.plans.profiles.flatten import flatten_profiles
from devtide.plans.profiles.flow import OWNED_AND_AUTHORED_SQL, run_profile_flow
from devtide.plans.profiles.store import ProfileStore
from devtide.plans.qa.exports import export_posts
from devtide.plans.qa.history import LocationHistory
from devtide.plans.qa.joins import JOIN_WINDOW
from devtide.plans.qa.messages import PREVIEW_MESSAGES, preview_topic
from devtide.plans.qa.replay import replay
from devtide.schemas import JOIN_QUESTION, JOIN_USER, TABLES
from devtide.sources import jdbc, topics
from devtide.sources.files import stream_parquet
from devtide.sources.message_log import MessageLog
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table
from devtide.sources.topics import Topic, open_topics
from devtide.streaming import heat, intake, leaders, logs, posts, threads, users
from devtide.streaming.counts import start_counts
from devtide.streaming.flows import Flow, open_table_feeds
from devtide.streaming.join import JoinTiming, join_topics
from devtide.streaming.log_flow import LogFlow
from devtide.streaming.runner import StreamRun, await_all
from devtide.streaming.typed_topics import land_records

Choice = TypeVar("Choice")

COMMANDS: list[Callable[..., None]] = []

# Streaming jobs that read a landing directory, each paired with the table that defines its input schema.
FEED_CONSUMERS = {
    "tag-windows": (posts.keep_tag_windows, "qa_posts"),
    "clean-feed": (posts.keep_clean_feed, "qa_posts"),
    "sessions": (posts.keep_sessions, "qa_posts"),
    "unanswered": (posts.keep_unanswered, "qa_posts"),
    "threads": (threads.keep_threads, "qa_posts"),
    "current-users": (users.keep_current_users, "qa_users"),
    "heat-cells": (heat.keep_heat_cells, "map_points"),
    "error-rates": (logs.keep_error_rates, "log_requests"),
}
# Streaming jobs that consume a topic, each paired with its source topic.
TOPIC_CONSUMERS = {
    "top-tags": (leaders.keep_top_tags, topics.TAG_COUNTS_TOPIC),
    "tag-summary": (leaders.keep_tag_summary, topics.JOINED_TOPIC),
    "typed-questions": (
        partial(land_records, schema=JOIN_QUESTION),
        topics.QUESTIONS_TOPIC,
    ),
    "typed-users": (partial(land_records, schema=JOIN_USER), topics.USERS_TOPIC),
}
# Jobs that write a keyed table rather than plain Parquet.
KEYED_TABLES = {
    "tag-windows": posts.tag_windows_table,
    "sessions": posts.sessions_table,
    "unanswered": posts.unanswered_table,
    "threads": threads.threads_table,
    "current-users": users.current_users_table,
    "heat-cells": heat.heat_cells_table,
    "error-rates": logs.error_rates_table,
    "top-tags": leaders.top_tags_table,
    "tag-summary": leaders.tag_summary_table,
    "merge-locations": lambda folder: LocationHistory(folder).periods,
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand. Its first parameter must be the SparkSession."""
    COMMANDS.append(function)
    return function


def _resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show()


def _write_or_print_json(json_df: DataFrame, out: str | None) -> None:
    """Write JSON rows to a new directory, or materialize and print them so a failed query prints no partial output."""
    if out:
        json_df.write.text(out)
        return
    indexed_df = materialize(
        json_df.selectExpr("json_row", "monotonically_increasing_id() AS place"),
        "answer",
    )
    for row in indexed_df.orderBy("place").toLocalIterator():
        print(row.json_row)


@command
def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a named query on a data directory, and write the result to a new Parquet directory or preview it."""
    _write_or_show(_resolve_choice(QUERIES, name)(spark, data), out)


@command
def publish_posts(
    spark: SparkSession,
    dump: str,
    store: str,
    checkpoint: str,
    question_topic: str = topics.QUESTIONS_TOPIC,
    other_topic: str = topics.POSTS_TOPIC,
    fill_absent: bool = False,
    every: str | None = None,
) -> None:
    """Publish an XML dump of posts, routing type 1 to the question topic and everything else to the other topic."""
    run = StreamRun(checkpoint, every)
    await_all(
        [
            intake.publish_posts(
                spark,
                dump,
                open_topics(store),
                run,
                question_topic,
                other_topic,
                fill_absent,
            )
        ]
    )


@command
def publish_users(
    spark: SparkSession,
    dump: str,
    store: str,
    checkpoint: str,
    topic: str = topics.USERS_TOPIC,
    locations: str | None = None,
    every: str | None = None,
) -> None:
    """Publish an XML dump of users, optionally overriding their locations from a separate file."""
    target_topic = Topic(open_topics(store), topic)
    run = StreamRun(checkpoint, every)
    if locations:
        await_all(
            [
                intake.publish_users_with_locations(
                    spark, dump, locations, target_topic, run
                )
            ]
        )
    else:
        await_all([intake.publish_users(spark, dump, target_topic, run)])


@command
def join(
    spark: SparkSession,
    users_store: str,
    questions_store: str,
    joined_store: str,
    checkpoint: str,
    users_topic: str = topics.USERS_TOPIC,
    questions_topic: str = topics.QUESTIONS_TOPIC,
    joined_topic: str = topics.JOINED_TOPIC,
    within_days: float = JOIN_WINDOW.days,
    lateness: str | None = None,
    every: str | None = None,
) -> None:
    """Join the user and question topics within a time window and publish the joined records."""
    user_source = Topic(open_topics(users_store), users_topic)
    question_source = Topic(open_topics(questions_store), questions_topic)
    target_topic = Topic(open_topics(joined_store), joined_topic)
    timing = JoinTiming(timedelta(days=within_days), lateness)
    await_all(
        [
            join_topics(
                spark,
                user_source,
                question_source,
                target_topic,
                StreamRun(checkpoint, every),
                timing,
            )
        ]
    )


@command
def count(
    spark: SparkSession,
    joined_store: str,
    counts_store: str,
    checkpoint: str,
    joined_topic: str = topics.JOINED_TOPIC,
    every: str | None = None,
) -> None:
    """Maintain running counts by location and by (location, tag) from the joined topic."""
    source_topic = Topic(open_topics(joined_store), joined_topic)
    await_all(
        start_counts(
            spark, source_topic, open_topics(counts_store), StreamRun(checkpoint, every)
        )
    )


@command
def run_flow(
    spark: SparkSession,
    post_dump: str,
    user_dump: str,
    out: str,
    lateness: str | None = None,
    every: str | None = None,
) -> None:
    """Run the pipeline from both XML dumps to the running counts, storing topics and checkpoints in one directory."""
    Flow(out).run_dumps(
        spark, post_dump, user_dump, every, JoinTiming(lateness=lateness)
    )


@command
def backfill(
    spark: SparkSession, data: str, out: str, every: str | None = None
) -> None:
    """Backfill the joined topic and both counts into a new directory from a data directory's full feed history."""
    Flow(out).backfill(*open_table_feeds(spark, data), every)


@command
def peek(
    spark: SparkSession,
    store: str,
    topic: str = topics.JOINED_TOPIC,
    limit: int = PREVIEW_MESSAGES,
) -> None:
    """Show the first messages of a topic."""
    preview_topic(spark, Topic(open_topics(store), topic), limit).show(
        limit, truncate=False
    )


@command
def append_log(spark: SparkSession, messages: str, load: int, log: str) -> None:
    """Append a numbered batch of messages from Parquet to the topics in a message log."""
    MessageLog(log).append(
        spark.read.schema(TABLES["topic_messages"]).parquet(messages), load
    )


@command
def replay_topics(
    spark: SparkSession,
    names: str,
    log: str | None = None,
    store: str | None = None,
    out: str | None = None,
) -> None:
    """Export or preview messages and offsets for comma-separated topics in a message log or topic store."""
    if bool(log) == bool(store):
        raise SystemExit("Give either --log or --store.")
    messages_df = replay(
        spark, MessageLog(log) if log else open_topics(store), *names.split(",")
    )
    _write_or_show(messages_df.orderBy("topic", "msg_offset"), out)


@command
def follow_feed(
    spark: SparkSession,
    job: str,
    landing: str,
    out: str,
    checkpoint: str,
    lateness: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Incrementally update a table from Parquet files in a landing directory.

    Jobs that support --lateness: tag-windows, clean-feed and error-rates. Other jobs: sessions, unanswered, threads,
    current-users and heat-cells.
    """
    start_query, table_name = _resolve_choice(FEED_CONSUMERS, job)
    if lateness and "lateness" not in inspect.signature(start_query).parameters:
        raise SystemExit(f"The job {job} accepts rows of any age and has no lateness.")
    options = {"lateness": lateness} if lateness else {}
    stream_df = stream_parquet(spark, landing, TABLES[table_name], files_per_batch)
    await_all([start_query(stream_df, out, StreamRun(checkpoint, every), **options)])


@command
def follow_topic(
    spark: SparkSession,
    job: str,
    store: str,
    out: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update a table from a topic.

    Jobs: top-tags (reads the tag counts topic), tag-summary (reads the joined topic), typed-questions and typed-users.
    """
    start_query, topic = _resolve_choice(TOPIC_CONSUMERS, job)
    await_all(
        [
            start_query(
                open_topics(store).subscribe(spark, topic),
                out,
                StreamRun(checkpoint, every),
            )
        ]
    )


@command
def export_table(
    spark: SparkSession, job: str, folder: str, out: str | None = None
) -> None:
    """Export the current snapshot of a job's keyed table as plain Parquet, or preview it."""
    _write_or_show(_resolve_choice(KEYED_TABLES, job)(folder).read(spark), out)


@command
def alerts(spark: SparkSession, folder: str, out: str | None = None) -> None:
    """Export or preview questions in the `unanswered` job's table that are past their one-day answer deadline."""
    unanswered_df = posts.unanswered_table(folder).read(spark)
    _write_or_show(
        posts.filter_overdue(unanswered_df, now=as_utc_time(F.current_timestamp())), out
    )


@command
def forward_logs(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    topic: str = topics.LOGS_TOPIC,
    every: str | None = None,
) -> None:
    """Read log requests from a landing directory and publish each event to the log topic."""
    requests_df = stream_parquet(spark, landing, TABLES["log_requests"])
    await_all(
        [
            logs.forward_logs(
                requests_df,
                Topic(open_topics(store), topic),
                StreamRun(checkpoint, every),
            )
        ]
    )


@command
def archive_logs(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    events_per_file: int = logs.EVENTS_PER_FILE,
    every: str | None = None,
) -> None:
    """Archive log request bodies from a landing directory as rolling text files."""
    requests_df = stream_parquet(spark, landing, TABLES["log_requests"])
    await_all(
        [
            logs.archive_logs(
                requests_df, out, StreamRun(checkpoint, every), events_per_file
            )
        ]
    )


@command
def run_logs(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> None:
    """Stream raw JSON requests from a landing directory to the log topic and text archive, both in one directory.

    Each input file contains one request, or several delimited by the byte 0xFF.
    """
    LogFlow(out).run(spark, landing, every)


@command
def export_profiles(
    spark: SparkSession,
    dump: str,
    out: str,
    strict: bool = False,
    location: str | None = None,
    linked: bool = False,
) -> None:
    """Export a JSON Lines profile dump to the users, repos and commits CSV tables, overwriting existing ones.

    With --linked, repository and commit rows get a trailing profile id column to use as the join key to users.
    """
    exports.export_dump(spark, dump, out, strict, location, linked)


@command
def run_profiles(
    spark: SparkSession,
    dump: str,
    out: str,
    statement: str | None = None,
    answer: str | None = None,
) -> None:
    """Load a JSON Lines dump into a CSV export and a profile store in one directory, then run SQL on all three."""
    _write_or_show(
        run_profile_flow(spark, dump, out, statement or OWNED_AND_AUTHORED_SQL), answer
    )


@command
def merge_crawl(
    spark: SparkSession, out: str, data: str | None = None, dump: str | None = None
) -> None:
    """Upsert crawled profiles into a profile store from a data directory, a JSON Lines dump, or both in that order."""
    if not data and not dump:
        raise SystemExit("Give --data, --dump or both.")
    if data:
        ProfileStore(out).merge_loaded(read_table(spark, data, "dev_profiles"))
    if dump:
        ProfileStore(out).merge_dump(spark, dump)


@command
def sql(
    spark: SparkSession,
    statement: str | None = None,
    data: str | None = None,
    csv: str | None = None,
    profile_store: str | None = None,
    out: str | None = None,
) -> None:
    """Run SQL on users, repos and commits and output one JSON object per row. The default query returns ten users.

    Tables are read from a data directory, a CSV export or a profile store, falling back to the session catalog.
    """
    if data:
        adhoc.register_tables(flatten_profiles(read_table(spark, data, "dev_profiles")))
    elif csv:
        adhoc.register_tables(exports.register_export_tables(spark, csv))
    elif profile_store:
        adhoc.register_tables(ProfileStore(profile_store).tables(spark))
    _write_or_print_json(adhoc.run_sql(spark, statement), out)


@command
def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    out: str,
    user: str | None = None,
    password_variable: str | None = None,
    readers: int = 1,
    split_by: str | None = None,
) -> None:
    """Import a JDBC table into a new Parquet directory. The password is read from the named environment variable."""
    password = os.environ[password_variable] if password_variable else None
    jdbc.import_table(
        spark, jdbc.Database(url, user, password), table, out, readers, split_by
    )


@command
def export_avro(spark: SparkSession, data: str, out: str) -> None:
    """Export posts from a data directory as Avro files, overwriting any previous export."""
    export_posts(read_table(spark, data, "qa_posts"), out)


@command
def merge_locations(spark: SparkSession, landing: str, load: int, out: str) -> None:
    """Merge a numbered batch of user records from Parquet into the stored location history."""
    LocationHistory(out).merge(
        spark.read.schema(TABLES["qa_users"]).parquet(landing), load
    )


@command
def publish_countries(
    spark: SparkSession,
    data: str,
    out: str,
    lat: float = Viewport.lat,
    lng: float = Viewport.lng,
    zoom: int = Viewport.zoom,
    width: int = Viewport.width,
    height: int = Viewport.height,
) -> None:
    """Overwrite the `summary` and `heat` JSON layers in a directory. The heat layer covers the given viewport."""
    profiles_df = read_table(spark, data, "dev_profiles")
    countries_df = read_table(spark, data, "countries")
    viewport = Viewport(lat, lng, zoom, width, height)
    countries.publish_json(
        countries.summarise_countries(profiles_df, countries_df), f"{out}/summary"
    )
    countries.publish_json(
        countries.build_country_heat_points(profiles_df, countries_df, viewport),
        f"{out}/heat",
    )


@command
def publish_markers(
    spark: SparkSession, data: str, out: str, by_radius: bool = False
) -> None:
    """Overwrite the marker cluster layers for all zoom levels, using grid or radius clustering."""
    points_df = read_table(spark, data, "map_points")
    if by_radius:
        clusters_df = build_radius_clusters(points_df)
    else:
        clusters_df = build_grid_clusters(
            points_df, read_table(spark, data, "region_boxes")
        )
    publish_layers(clusters_df, out)


@command
def publish_heat(
    spark: SparkSession,
    data: str,
    out: str,
    radius: float = HeatStyle.radius,
    blur: float = HeatStyle.blur,
    cap: float = HeatStyle.cap,
) -> None:
    """Overwrite the heatmap cell layers for all zoom levels."""
    cells_df = build_world_heat_cells(
        read_table(spark, data, "map_points"), HeatStyle(radius, blur, cap)
    )
    publish_layers(cells_df, out)
