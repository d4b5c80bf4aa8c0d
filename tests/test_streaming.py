"""Tests for streaming jobs with multiple micro-batches, late data, restarts and batch replay."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from devtide.plans.qa.joins import location_counts, tag_location_counts
from devtide.plans.qa.messages import decode_joined
from devtide.sources.tables import read_table, stream_table
from devtide.sources.topics import (
    JOINED_TOPIC,
    QUARANTINE_TOPIC,
    FolderTopics,
    Topic,
    open_archived_topic,
)
from devtide.specs import load_spec_sql
from devtide.streaming import counts, heat, join, leaders, logs, posts, threads, users
from devtide.streaming.flows import Flow, open_table_feeds
from devtide.streaming.runner import StreamRun, await_all
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    make_timestamp,
    append_parquet_file,
    remove_last_checkpoint_commits,
    run_sql,
    create_cluster_like_session,
)


class StreamRecoveryHarness:
    """Appends an edge-case table in three random chunks, restarting the job for each and simulating one crash."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.data = str(folder / "data")
        self.out = str(folder / "out")
        self.run = StreamRun(str(folder / "checkpoint"))

    def feed(self, table, start_job):
        rows = make_edge_case_tables()[table]
        random.Random(9).shuffle(rows)
        for chunk_index in range(3):
            append_parquet_file(Path(self.data), table, rows[chunk_index::3])
            await_all(start_job())
            if chunk_index == 1:
                remove_last_checkpoint_commits(self.folder)
                await_all(start_job())


@pytest.fixture
def drill(tmp_path):
    return StreamRecoveryHarness(tmp_path)


def make_joined_message(seq, location):
    return {
        "seq": seq,
        "record_ts": make_timestamp(),
        "topic": JOINED_TOPIC,
        "msg_value": f'{{"USERLOCATION":"{location}"}}',
    }


@pytest.mark.parametrize(
    "feed, job, table, query",
    [
        (
            "qa_posts",
            posts.keep_tag_windows,
            posts.tag_windows_table,
            posts.stream_tag_windows,
        ),
        (
            "qa_posts",
            posts.keep_sessions,
            posts.sessions_table,
            posts.stream_posting_sessions,
        ),
        (
            "qa_posts",
            posts.keep_unanswered,
            posts.unanswered_table,
            posts.stream_unanswered_questions,
        ),
        (
            "qa_posts",
            threads.keep_threads,
            threads.threads_table,
            threads.stream_question_threads,
        ),
        (
            "qa_users",
            users.keep_current_users,
            users.current_users_table,
            users.stream_users_upsert,
        ),
        (
            "map_points",
            heat.keep_heat_cells,
            heat.heat_cells_table,
            heat.stream_heat_grid,
        ),
        (
            "log_requests",
            logs.keep_error_rates,
            logs.error_rates_table,
            logs.stream_log_error_rates,
        ),
    ],
)
def test_output_table_is_independent_of_batching_and_restarts(
    spark, drill, feed, job, table, query
):
    drill.feed(
        feed, lambda: [job(stream_table(spark, drill.data, feed), drill.out, drill.run)]
    )
    columns = run_sql(drill.data, load_spec_sql(query)).column_names
    assert_matches_spec(
        table(drill.out).read(spark).select(*columns), query, drill.data
    )


def test_clean_feed_deduplicates_across_restarts(spark, drill):
    def start_job():
        return [
            posts.keep_clean_feed(
                stream_table(spark, drill.data, "qa_posts"), drill.out, drill.run
            )
        ]

    drill.feed("qa_posts", start_job)
    distinct_versions = set(
        read_table(spark, drill.data, "qa_posts").drop("seq").collect()
    )
    assert_same_rows(
        posts.read_clean_feed(spark, drill.out).select(*posts.POST_VERSION.names),
        distinct_versions,
    )


def count_shuffled_rows_per_dedup_stage(query):
    """Return the last non-empty batch's shuffled row counts for the salted and final deduplication stages, in order."""
    operators = [
        progress for progress in query.recentProgress if progress["numInputRows"]
    ][-1]["stateOperators"]
    return [
        op["numRowsUpdated"] + op["customMetrics"]["numDroppedDuplicateRows"]
        for op in reversed(operators)
    ]


def run_clean_feed(spark, drill, rows, lateness=None):
    append_parquet_file(
        Path(drill.data),
        "qa_posts",
        [{"record_ts": make_timestamp()} | row for row in rows],
    )
    query = posts.keep_clean_feed(
        stream_table(spark, drill.data, "qa_posts"), drill.out, drill.run, lateness
    )
    await_all([query])
    return query


def test_clean_feed_shuffles_only_hot_keys_twice(spark, drill):
    unskewed_rows = [{"seq": seq, "id": seq % 3000} for seq in range(4000)]
    assert count_shuffled_rows_per_dedup_stage(
        run_clean_feed(spark, drill, unskewed_rows)
    ) == [0, 4000]
    skewed_rows = [
        {"seq": seq, "id": seq if seq % 5 else 7} for seq in range(10_000, 20_000)
    ]
    assert count_shuffled_rows_per_dedup_stage(
        run_clean_feed(spark, drill, skewed_rows)
    ) == [2000, 8000 + 8]
    expected_ids = {(row["id"],) for row in unskewed_rows + skewed_rows}
    assert_same_rows(posts.read_clean_feed(spark, drill.out).select("id"), expected_ids)


def test_clean_feed_salts_key_that_becomes_hot_while_running(spark, drill):
    append_parquet_file(
        Path(drill.data),
        "qa_posts",
        [{"seq": 0, "id": 7, "record_ts": make_timestamp()}],
    )
    append_parquet_file(
        drill.folder,
        "qa_posts",
        [
            {"seq": seq, "id": 7, "record_ts": make_timestamp()}
            for seq in range(1, 2001)
        ],
    )
    (hot_key_file,) = (drill.folder / "qa_posts.parquet").iterdir()
    live_run = StreamRun(drill.run.checkpoint, every="1 second")
    query = posts.keep_clean_feed(
        stream_table(spark, drill.data, "qa_posts"), drill.out, live_run
    )
    try:
        query.processAllAvailable()
        hot_key_file.rename(Path(drill.data, "qa_posts.parquet", hot_key_file.name))
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_shuffled_rows_per_dedup_stage(query) == [2000, 8]
    assert posts.read_clean_feed(spark, drill.out).count() == 1


@pytest.mark.parametrize(
    "before, after, state_rows", [(None, "1 day", 2), ("1 day", None, 4)]
)
def test_clean_feed_allows_adding_or_removing_watermark_on_restart(
    spark, drill, before, after, state_rows
):
    run_clean_feed(spark, drill, [{"seq": 0, "id": 1}], before)
    query = run_clean_feed(
        spark,
        drill,
        [{"seq": 0, "id": 1}, {"seq": 2, "id": 2, "record_ts": make_timestamp(100)}],
        after,
    )
    assert (
        sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])
        == state_rows
    )
    assert_same_rows(posts.read_clean_feed(spark, drill.out).select("id"), [(1,), (2,)])


def test_clean_feed_deduplicates_versions_with_null_or_empty_fields(spark, drill):
    edge_case_rows = [
        {"id": None},
        {"id": 1},
        {"id": 1, "body": ""},
        {"id": 1, "record_ts": None},
    ]
    hot_key_rows = [{"seq": seq, "id": 2} for seq in range(2000)]
    for rows in (
        [],
        [{"id": 3}],
        hot_key_rows
        + [{"id": 4}]
        + [row | {"seq": seq} for row in edge_case_rows for seq in (5, 5, None)],
    ):
        run_clean_feed(spark, drill, rows)
    distinct_versions = set(
        read_table(spark, drill.data, "qa_posts").drop("seq").collect()
    )
    assert len(distinct_versions) == 7
    assert_same_rows(posts.read_clean_feed(spark, drill.out), distinct_versions)


def test_join_emits_each_pair_exactly_once(spark, drill):
    input_topics = open_archived_topic(drill.data, "Users"), open_archived_topic(
        drill.data, "Question"
    )
    joined_topic = Topic(FolderTopics(drill.out), JOINED_TOPIC)
    drill.feed(
        "topic_messages",
        lambda: [join.join_topics(spark, *input_topics, joined_topic, drill.run)],
    )
    assert_matches_spec(
        decode_joined(joined_topic.read(spark)).drop("seq"),
        join.topics_to_joined_stream,
        drill.data,
    )


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_salted_user_joins_all_questions_after_restart(spark, drill, lateness):
    joined_topic = Topic(FolderTopics(drill.out), JOINED_TOPIC)
    for question_count in (5000, 10):
        append_parquet_file(
            Path(drill.data), "qa_users", [{"id": 1, "record_ts": make_timestamp()}]
        )
        question_rows = [
            {"id": i, "owner_user_id": 1, "record_ts": make_timestamp()}
            for i in range(question_count)
        ]
        append_parquet_file(Path(drill.data), "qa_posts", question_rows)
        query = join.join_feeds(
            *open_table_feeds(spark, drill.data),
            joined_topic,
            drill.run,
            join.JoinTiming(lateness=lateness),
        )
        await_all([query])
    assert joined_topic.read(spark).count() == 2 * 5010
    user_state_rows = query.lastProgress["stateOperators"][0]["numRowsTotal"] - 5010
    assert (
        user_state_rows == 2 * 2 * 6
    ), "two user records, each in two buckets and six salts"


def test_join_with_watermark_evicts_old_state(spark, drill):
    joined_topic = Topic(FolderTopics(drill.out), JOINED_TOPIC)
    for seq, days in enumerate([0, 100, 200]):
        append_parquet_file(
            Path(drill.data),
            "qa_users",
            [
                {"id": seq * 50 + i, "record_ts": make_timestamp(days)}
                for i in range(20)
            ],
        )
        append_parquet_file(
            Path(drill.data),
            "qa_posts",
            [
                {
                    "seq": seq,
                    "owner_user_id": seq * 50,
                    "record_ts": make_timestamp(days + 7),
                }
            ],
        )
        query = join.join_feeds(
            *open_table_feeds(spark, drill.data),
            joined_topic,
            drill.run,
            join.JoinTiming(lateness="1 day"),
        )
        await_all([query])
    assert joined_topic.read(spark).count() == 3
    assert (
        query.lastProgress["stateOperators"][0]["numRowsTotal"] == 20 * 2 * 4 + 1
    ), "two buckets and four salts"


@pytest.mark.parametrize("partitions, ways", [(8, 4), (18, 6)])
def test_join_salts_key_that_becomes_hot_after_empty_start(
    spark, drill, partitions, ways
):
    joined_topic = Topic(FolderTopics(drill.out), JOINED_TOPIC)
    batches = [
        (partitions, [], []),
        (
            50,
            [{"id": 1, "record_ts": make_timestamp()}],
            [
                {"id": i, "owner_user_id": 1, "record_ts": make_timestamp()}
                for i in range(3000)
            ],
        ),
    ]
    for shuffle_partitions, user_rows, question_rows in batches:
        append_parquet_file(Path(drill.data), "qa_users", user_rows)
        append_parquet_file(Path(drill.data), "qa_posts", question_rows)
        query = join.join_feeds(
            *open_table_feeds(
                create_cluster_like_session(spark, shuffle_partitions), drill.data
            ),
            joined_topic,
            drill.run,
        )
        await_all([query])
    rows_per_task = [
        row["count"]
        for row in joined_topic.read(spark)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 3000 and len(rows_per_task) > ways / 2
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3000 + 2 * ways


def test_users_are_replicated_across_salts_only_beyond_profiled_backlog(spark, drill):
    joined_topic = Topic(FolderTopics(drill.out), JOINED_TOPIC)

    def run_join_and_get_state_metrics(records):
        append_parquet_file(
            Path(drill.data),
            "qa_users",
            [{"id": id_, "record_ts": make_timestamp(days)} for id_, days in records],
        )
        append_parquet_file(
            Path(drill.data),
            "qa_posts",
            [
                {"owner_user_id": id_, "record_ts": make_timestamp(days)}
                for id_, days in records
            ],
        )
        query = join.join_feeds(
            *open_table_feeds(spark, drill.data), joined_topic, drill.run
        )
        await_all([query])
        return query.lastProgress["stateOperators"][0]

    far_future_record = (-1, 9000)
    state_metrics = run_join_and_get_state_metrics(
        [(id_, 0) for id_ in range(3000)] + [far_future_record]
    )
    assert (
        state_metrics["numRowsTotal"] == 3001 + 3000 * 2 + 2 * 4
    ), "two buckets, and four salts only beyond the backlog"
    run_join_and_get_state_metrics([(-2, days) for days in range(-10, 40)])
    assert joined_topic.read(spark).count() == 3001 + sum(
        abs(a - b) <= 7 for a in range(50) for b in range(50)
    )


@pytest.mark.parametrize(
    "feed, job, row, state_rows",
    [
        ("qa_posts", posts.keep_tag_windows, {"post_type_id": 1, "tags": "|go|"}, 7),
        ("qa_posts", posts.keep_clean_feed, {}, 2),
        ("log_requests", logs.keep_error_rates, {"payload": "[{}]"}, 1),
    ],
)
def test_watermark_evicts_old_state(spark, drill, feed, job, row, state_rows):
    for seq, days in enumerate([0, 100]):
        append_parquet_file(
            Path(drill.data),
            feed,
            [{"seq": seq, "record_ts": make_timestamp(days), **row}],
        )
        query = job(
            stream_table(spark, drill.data, feed),
            drill.out,
            drill.run,
            lateness="1 day",
        )
        await_all([query])
    assert (
        sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])
        == state_rows
    )


def test_far_future_event_timestamp_does_not_close_current_windows(spark, drill):
    far_future_payload = '[{"headers":{"timestamp":"9999999999999"}}]'
    for seq, payload in enumerate([far_future_payload, "[{}]", "[{}]"]):
        append_parquet_file(
            Path(drill.data),
            "log_requests",
            [{"seq": seq, "record_ts": make_timestamp(), "payload": payload}],
        )
        requests_df = stream_table(spark, drill.data, "log_requests")
        await_all(
            [logs.keep_error_rates(requests_df, drill.out, drill.run, lateness="1 day")]
        )
    hourly_counts_df = (
        logs.error_rates_table(drill.out)
        .read(spark)
        .select(F.year("hour_start"), "event_count")
    )
    assert_same_rows(hourly_counts_df, [(2024, 3)])


def test_counts_and_top_tags_resume_after_restarts(spark, drill):
    store = FolderTopics(str(drill.folder / "topics"))

    def start_job():
        await_all(
            counts.start_counts(
                spark, open_archived_topic(drill.data, JOINED_TOPIC), store, drill.run
            )
        )
        changelog_df = store.subscribe(spark, counts.TAG_COUNT.topic)
        return [
            leaders.keep_top_tags(changelog_df, drill.out, drill.run.part("leaders"))
        ]

    drill.feed("topic_messages", start_job)
    assert_matches_spec(
        counts.read_current_totals(spark, store),
        counts.stream_counts_resume,
        drill.data,
    )
    assert_matches_spec(
        leaders.top_tags_table(drill.out).read(spark),
        leaders.stream_top_tags_by_location,
        drill.data,
    )


def test_batch_publishes_only_updated_totals(spark, drill):
    store = FolderTopics(drill.out)
    for messages in (
        [make_joined_message(1, "DK"), make_joined_message(2, "US")],
        [make_joined_message(3, "DK")],
    ):
        append_parquet_file(Path(drill.data), "topic_messages", messages)
        joined_df = open_archived_topic(drill.data, JOINED_TOPIC).subscribe(spark)
        await_all([counts.LOCATION_COUNT.start(joined_df, store, drill.run)])
    published_df = store.read(spark, counts.LOCATION_COUNT.topic)
    totals_df = published_df.select(
        "seq", "msg_key", F.get_json_object("msg_value", "$.LocationCount")
    )
    assert_same_rows(totals_df, [(0, "DK", "1"), (0, "US", "1"), (1, "DK", "2")])


def test_stream_counts_resume_runs_in_two_batches(spark, data_dir):
    batches = {
        Path(file).parent.stem
        for file in counts.stream_counts_resume(spark, data_dir).inputFiles()
    }
    assert len(batches) == 2


def test_tag_summary_respects_size_limit_and_error_bound(spark, drill):
    def start_job():
        joined_df = open_archived_topic(drill.data, JOINED_TOPIC).subscribe(spark)
        return [leaders.keep_tag_summary(joined_df, drill.out, drill.run, counters=20)]

    drill.feed("topic_messages", start_job)
    exact_counts = run_sql(
        drill.data, load_spec_sql(counts.stream_tag_counts)
    ).to_pylist()
    summary_df = leaders.tag_summary_table(drill.out).read(spark)
    approx_counts = {
        (row.user_location, row.tag): row.tag_count for row in summary_df.collect()
    }
    total = approx_counts.pop((None, None))
    assert total == sum(row["tag_count"] for row in exact_counts)
    assert len(approx_counts) <= 20 < len(exact_counts)
    for row in exact_counts:
        assert (
            0
            <= row["tag_count"]
            - approx_counts.get((row["user_location"], row["tag"]), 0)
            <= total / 21
        )


def test_backfill_matches_batch_counts_without_modifying_earlier_run(
    spark, awkward_dir, sample_dir, tmp_path
):
    def get_earlier_run_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "earlier" / "topics").rglob("*")
        }

    Flow(str(tmp_path / "earlier")).backfill(*open_table_feeds(spark, sample_dir))
    mtimes_before = get_earlier_run_mtimes()
    flow = Flow(str(tmp_path / "rebuilt"))
    flow.backfill(*open_table_feeds(spark, awkward_dir))
    assert get_earlier_run_mtimes() == mtimes_before
    for count_job, query in (
        (counts.LOCATION_COUNT, location_counts),
        (counts.TAG_COUNT, tag_location_counts),
    ):
        assert_matches_spec(
            count_job.current(spark, flow.counts).drop("msg_key", "msg_value"),
            query,
            awkward_dir,
        )


def test_forward_logs_publishes_all_events_and_quarantines_invalid_requests(
    spark, drill
):
    topic = Topic(FolderTopics(drill.out), "logs")

    def start_job():
        return [
            logs.forward_logs(
                stream_table(spark, drill.data, "log_requests"), topic, drill.run
            )
        ]

    drill.feed("log_requests", start_job)
    events = run_sql(drill.data, load_spec_sql(logs.log_intake_to_topic)).to_pylist()
    forwarded_df = topic.read(spark).select("msg_key", "msg_value")
    assert_same_rows(
        forwarded_df,
        [(f"{event['seq']}/{event['pos']}", event["body"]) for event in events],
    )

    accepted_seqs = {event["seq"] for event in events}
    requests = make_edge_case_tables()["log_requests"]
    rejected_requests = [
        row
        for row in requests
        if row["seq"] not in accepted_seqs and row["payload"] != "[]"
    ]
    quarantined_df = topic.store.read(spark, QUARANTINE_TOPIC).select(
        "seq", "msg_value"
    )
    assert_same_rows(
        quarantined_df, [(row["seq"], row["payload"]) for row in rejected_requests]
    )


def summarize_archive_files(data_dir):
    event_counts = Counter()
    line_counts = Counter()
    byte_counts = Counter()
    for event in run_sql(data_dir, load_spec_sql(logs.log_intake_to_topic)).to_pylist():
        basename, encoded_body = event["basename"] or "", f"{event['body']}\n".encode()
        event_counts[basename] += 1
        line_counts[basename] += encoded_body.count(b"\n")
        byte_counts[basename] += len(encoded_body)
    return [
        (basename, event_counts[basename], line_counts[basename], byte_counts[basename])
        for basename in event_counts
    ]


def test_archive_preserves_event_line_and_byte_counts(spark, data_dir):
    assert_same_rows(
        logs.log_rolling_files(spark, data_dir).drop("file_count"),
        summarize_archive_files(data_dir),
    )


def test_archive_rolls_files_within_output_dir_without_duplicates(spark, drill):
    def start_job():
        return [
            logs.archive_logs(
                stream_table(spark, drill.data, "log_requests"), drill.out, drill.run, 1
            )
        ]

    drill.feed("log_requests", start_job)
    audit_df = logs.audit_archive(
        read_table(spark, drill.data, "log_requests"), drill.out
    )
    assert_same_rows(
        audit_df, [(*row, row[1]) for row in summarize_archive_files(drill.data)]
    )
    assert {file.parent.parent for file in drill.folder.rglob("*.txt")} == {
        Path(drill.out)
    }


def test_only_questions_older_than_one_day_are_overdue(spark):
    unanswered_df = spark.createDataFrame(
        [(1, make_timestamp(0)), (2, make_timestamp(1))],
        "question_id long, asked_ts timestamp_ntz",
    )
    now = F.lit(str(make_timestamp(2))).cast("timestamp_ntz")
    assert_same_rows(posts.filter_overdue(unanswered_df, now), [(1, make_timestamp(0))])


def test_await_all_stops_other_queries_on_failure(spark, drill):
    append_parquet_file(Path(drill.data), "qa_users", [{"seq": 1}])
    users_df = stream_table(spark, drill.data, "qa_users")
    live_run = StreamRun(drill.run.checkpoint, every="1 second")
    healthy_query = live_run.part("healthy").start(
        spark, users_df.writeStream.format("noop")
    )
    failing_query = live_run.part("failing").start(
        spark,
        users_df.select(F.raise_error(F.lit("broken"))).writeStream.format("noop"),
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive
