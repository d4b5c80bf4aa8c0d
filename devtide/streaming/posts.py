"""Streaming jobs on the post feed. Results do not depend on batch boundaries, even with late or duplicate rows."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.functions.dates import (
    as_utc_time,
    epoch_micros,
    from_epoch_micros,
    duration_to_interval,
)
from devtide.functions.text import digest
from devtide.operators.periods import merge_sessions
from devtide.plans.qa.feeds import explode_distinct_tags, is_answer, is_question
from devtide.schemas import (
    DATE,
    LONG,
    POST,
    TEXT,
    UTC_TIME,
    get_field_types,
    build_struct,
)
from devtide.session import shuffle_partitions
from devtide.sources.files import is_file
from devtide.sources.keyed_table import DELETED, KeyedTable
from devtide.sources.scratch import new_folder
from devtide.sources.tables import stream_table
from devtide.streaming.runner import StreamRun, await_all, run_to_table, with_event_time

TAG_WINDOW = "7 days"
TAG_WINDOW_SLIDE = "1 day"
SESSION_GAP = timedelta(minutes=30)
ANSWER_DEADLINE = timedelta(hours=24)

POST_VERSION = build_struct(record_ts=UTC_TIME, **get_field_types(POST))

# A sketch with this many counters detects every id that accounts for more than 1/2,000 of a batch's rows.
_SKETCHED_IDS = 10_000
# Without a minimum, every id in a small batch would qualify as a hot key.
_MIN_HOT_KEY_ROWS = 1000


def tag_windows_table(folder: str) -> KeyedTable:
    """Return the table of question and view counts per tag and sliding window."""
    schema = build_struct(window_start=DATE, tag=TEXT, questions=LONG, total_views=LONG)
    return KeyedTable(folder, schema, ("window_start", "tag"))


def keep_tag_windows(
    posts: DataFrame, folder: str, run: StreamRun, lateness: str | None = None
) -> StreamingQuery:
    """Start a query that upserts tag totals over seven-day sliding windows, one starting at each UTC midnight.

    If `lateness` is set, windows behind the watermark are evicted from state. Otherwise, all late rows are counted.
    """
    questions = with_event_time(
        posts.filter(is_question()), F.col("record_ts"), lateness
    )
    totals = (
        explode_distinct_tags(questions)
        .groupBy(F.window("event_time", TAG_WINDOW, TAG_WINDOW_SLIDE), "tag")
        .agg(
            F.count("*").alias("questions"),
            F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views"),
        )
        .withColumn("window_start", as_utc_time(F.col("window.start")).cast("date"))
    )
    return run.for_each_batch(totals, tag_windows_table(folder).upsert)


def stream_tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question and view counts per tag over seven-day sliding windows of the post feed."""
    return run_to_table(
        stream_table(spark, data_dir, "qa_posts"), keep_tag_windows, tag_windows_table
    )


def read_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all post versions from a deduplicated feed."""
    return spark.read.schema(POST_VERSION).parquet(folder)


def keep_clean_feed(
    posts: DataFrame, folder: str, run: StreamRun, lateness: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated post versions. State holds a fingerprint per version, not its content.

    Streaming deduplication has no map-side combine, so potential hot keys are first salted and partially deduplicated.
    This keeps a heavily duplicated version from overloading a single task. The rest of the backlog is shuffled once.

    If `lateness` is set, fingerprints behind the watermark are evicted, rows behind it are dropped, and all other rows
    go through the salted step. Otherwise, duplicates are detected no matter how late they arrive.
    """
    content = F.to_json(F.struct(epoch_micros(F.col("record_ts")), *POST.names))
    records = with_event_time(posts, F.col("record_ts"), lateness).withColumn(
        "fingerprint", digest(content)
    )
    hot_key_run = run.part("floods")
    is_resuming, has_branches = (
        is_file(posts.sparkSession, f"{r.checkpoint}/metadata")
        for r in (run, hot_key_run)
    )
    # Spark counts each branch as a source, so a resumed query must keep the branches its checkpoint was created with.
    if has_branches or not (is_resuming or lateness):
        # The watermark follows the slower branch. Only a filter on the watermark column lets both see all event times.
        needs_salting = (
            F.isnotnull("event_time")
            if lateness
            else _is_potential_hot_key(posts, hot_key_run)
        )
        pre_deduped = _partially_deduplicate(records.filter(needs_salting)).unionByName(
            records.filter(~needs_salting)
        )
    else:
        pre_deduped = _partially_deduplicate(records)
    versions = pre_deduped.dropDuplicates(["event_time", "fingerprint"])
    return run.append(versions.select(*POST_VERSION.names), folder)


def _partially_deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate on a salted key, leaving at most as many copies of each version as there are shuffle partitions."""
    salt = F.pmod(F.hash("seq"), F.lit(shuffle_partitions(df.sparkSession)))
    return (
        df.withColumn("share", salt)
        .dropDuplicates(["event_time", "fingerprint", "share"])
        .drop("share")
    )


def _is_potential_hot_key(posts: DataFrame, run: StreamRun) -> Column:
    """Return a non-null predicate matching rows that have a hot id or fall outside the current backlog.

    An id is hot if its row count exceeds half the average rows per task in a batch. The backlog is the data received
    since `run` last started. The predicate only affects how rows are routed, never the result.
    """
    sketch_size = F.lit(_SKETCHED_IDS)
    top_ids = F.call_function("approx_top_k", F.col("id"), sketch_size, sketch_size)
    threshold = F.greatest(
        F.count("*") / (2 * shuffle_partitions(posts.sparkSession)),
        F.lit(_MIN_HOT_KEY_ROWS),
    )
    hot_ids_expr = F.filter(top_ids, lambda entry: entry["count"] > threshold)["item"]
    seq_bounds: list[int] = []
    hot_ids: set[int] = set()

    def profile_batch(batch_df: DataFrame, _: int) -> None:
        min_seq, max_seq, batch_hot_ids = batch_df.agg(
            F.min("seq"), F.max("seq"), hot_ids_expr
        ).first()
        if min_seq is not None:
            seq_bounds.extend((min_seq, max_seq))
            hot_ids.update(batch_hot_ids)

    await_all(
        [
            replace(run, every=None).for_each_batch(
                posts.select("seq", "id").dropna(), profile_batch
            )
        ]
    )
    is_profiled = F.col("seq").between(
        min(seq_bounds, default=0), max(seq_bounds, default=-1)
    )
    return F.isnull("seq") | F.isnull("id") | ~is_profiled | F.col("id").isin(hot_ids)


def stream_post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated post feed, retaining every edited version of a post."""
    folder = new_folder(spark, "clean-feed")
    posts = stream_table(spark, data_dir, "qa_posts")
    await_all(
        [keep_clean_feed(posts, f"{folder}/feed", StreamRun(f"{folder}/checkpoint"))]
    )
    deduplicated = read_clean_feed(spark, f"{folder}/feed")
    return deduplicated.select(
        "id", "record_ts", "post_type_id", "owner_user_id", "score", "tags"
    )


def sessions_table(folder: str) -> KeyedTable:
    """Return the posting sessions table. The key includes the end time so that recency filters are pushed down."""
    schema = build_struct(
        user_id=LONG,
        first_ts=UTC_TIME,
        last_ts=UTC_TIME,
        posts=LONG,
        questions=LONG,
        answers=LONG,
    )
    return KeyedTable(folder, schema, ("user_id", "last_ts"))


def keep_sessions(posts: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Start a query that merges posts into per-user sessions, which end after more than 30 minutes of inactivity.

    Spark's session windows would have to drop late posts and would sort a hot key's rows in a single task. Here,
    sessions are never finalized, so a late post can extend one session or merge two.
    """
    table = sessions_table(folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_ts = from_epoch_micros(
            F.lit(batch_df.agg(epoch_micros(F.min("first_ts"))).first()[0]).cast("long")
        )
        existing = table.read(batch_df.sparkSession, before=batch_id)
        recent = existing.filter(
            F.col("last_ts") >= earliest_ts - duration_to_interval(SESSION_GAP)
        )
        affected = recent.join(
            batch_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        merged = merge_sessions(
            batch_df.unionByName(affected),
            "user_id",
            SESSION_GAP,
            ["posts", "questions", "answers"],
        )
        table.replace(affected, merged, batch_id)

    single_post_sessions = posts.dropna(subset="owner_user_id").select(
        F.col("owner_user_id").alias("user_id"),
        F.col("record_ts").alias("first_ts"),
        F.col("record_ts").alias("last_ts"),
        F.lit(1).cast("long").alias("posts"),
        is_question().eqNullSafe(True).cast("long").alias("questions"),
        is_answer().eqNullSafe(True).cast("long").alias("answers"),
    )
    return run.for_each_batch(single_post_sessions, merge_batch)


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's posting sessions with their start time, end time and post counts."""
    return run_to_table(
        stream_table(spark, data_dir, "qa_posts"), keep_sessions, sessions_table
    )


def unanswered_table(folder: str) -> KeyedTable:
    """Return the table of questions that so far have no answer within the deadline."""
    schema = build_struct(
        question_id=LONG, asked_ts=UTC_TIME, owner_user_id=LONG, tags=TEXT
    )
    return KeyedTable(folder, schema, ("question_id",))


def keep_unanswered(posts: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Start a query that lists each question as unanswered until an answer sent within 24 hours of it arrives.

    Using a single aggregation instead of a join keeps the state to one small row per question, regardless of the
    number of answers and duplicates, and lets a late-arriving answer still retract the alert.
    """
    question_struct = F.struct(
        F.col("record_ts").alias("asked_ts"), "seq", "owner_user_id", "tags"
    )
    threads = (
        posts.withColumn(
            "question_id",
            F.when(is_question(), F.col("id")).when(is_answer(), F.col("parent_id")),
        )
        .dropna(subset="question_id")
        .groupBy("question_id")
        .agg(
            F.min(F.when(is_question(), question_struct)).alias("question"),
            F.min(F.when(is_answer(), F.col("record_ts"))).alias("answered_ts"),
        )
        .select("question_id", "question.*", "answered_ts")
        .dropna(subset="asked_ts")
    )
    met_deadline = (
        F.col("answered_ts")
        <= F.col("asked_ts") + duration_to_interval(ANSWER_DEADLINE)
    ).eqNullSafe(True)
    return run.for_each_batch(
        threads.withColumn(DELETED, met_deadline), unanswered_table(folder).upsert
    )


def filter_overdue(unanswered: DataFrame, now: Column) -> DataFrame:
    """Return the unanswered questions whose deadline has passed as of `now`, a UTC timestamp."""
    return unanswered.filter(
        F.col("asked_ts") + duration_to_interval(ANSWER_DEADLINE) < now
    )


def stream_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each question with no answer within 24 hours, as of the end of the feed."""
    return run_to_table(
        stream_table(spark, data_dir, "qa_posts"), keep_unanswered, unanswered_table
    )
