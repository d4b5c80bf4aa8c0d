"""Tests for parsing and publishing the XML dumps."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import zip_longest

import pytest
from pyspark.errors import PySparkException

from devtide.plans.qa.dumps import posts_xml_scan, users_xml_scan, zip_locations
from devtide.plans.qa.quality import dump_attribute_quality
from devtide.schemas import LONG, POST, USER, attribute_name
from devtide.session import default_settings
from devtide.sources.dumps import parse_xml_records, read_lines
from devtide.sources.topics import QUARANTINE_TOPIC, FolderTopics, Topic
from devtide.streaming.counts import read_current_totals
from devtide.streaming.flows import Flow, qa_dumps_to_tag_counts
from devtide.streaming.intake import (
    posts_dump_to_topics,
    publish_posts,
    publish_users_with_locations,
    users_dump_to_topic,
)
from devtide.streaming.runner import StreamRun, await_all, stop_all
from tests.plain_python import read_xml_records
from tests.support import (
    assert_same_rows,
    remove_last_checkpoint_commits,
    read_table_rows,
    split_tags,
    write_tables,
)


def read_valid_records(data_dir, table, schema):
    return [
        record
        for record in read_xml_records(data_dir, table, schema).values()
        if record
    ]


def build_message_with_defaults(record, schema):
    return {
        attribute_name(f.name): record[f.name] or (0 if f.dataType == LONG else "")
        for f in schema
    }


@pytest.mark.parametrize(
    "scan, table, schema",
    [(posts_xml_scan, "post_lines", POST), (users_xml_scan, "user_lines", USER)],
)
def test_scan_matches_reference_xml_parser(spark, data_dir, scan, table, schema):
    expected = [
        (
            (line_no, "ok", *record.values())
            if record
            else (line_no, "bad", *[None] * len(schema))
        )
        for line_no, record in read_xml_records(data_dir, table, schema).items()
    ]
    assert_same_rows(scan(spark, data_dir), expected)


def test_long_attributes_are_not_truncated(spark, tmp_path):
    # The malformed suffixes are synthetic.
    text = " a&lt;b&#xA;\t]]>é" * 100_000
    suffixes = [
        '" />',
        '&" />',
        '<" />',
        '" Body="" />',
        f"\" Tags='{text}\"' body='{text}x' />",
        '" Note="&#0;" />',
    ]
    lines = [
        {"line_no": i, "line": f'<row Id="1" Body="{text}{suffix}'}
        for i, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(tmp_path, post_lines=lines)
    expected = {
        line_no: r and (r["id"], r["body"], r["tags"])
        for line_no, r in read_xml_records(data_dir, "post_lines", POST).items()
    }
    rows = posts_xml_scan(spark, data_dir).collect()
    assert [
        r.line_no
        for r in rows
        if expected[r.line_no] != ((r.id, r.body, r.tags) if r.id else None)
    ] == []
    assert sorted(r.line_no for r in rows if r.status == "ok") == [0, 4]


def test_attribute_quality_accounts_for_every_record(spark, data_dir):
    expected = []
    for dump, table, schema in (
        ("posts", "post_lines", POST),
        ("users", "user_lines", USER),
    ):
        records = list(read_xml_records(data_dir, table, schema).values())
        for name in schema.names:
            valid_count = sum(
                record[name] not in (None, "") for record in records if record
            )
            malformed_count = records.count(None)
            expected.append(
                (
                    dump,
                    attribute_name(name),
                    valid_count,
                    len(records) - valid_count - malformed_count,
                    malformed_count,
                )
            )
    rows = dump_attribute_quality(spark, data_dir).collect()
    assert_same_rows(
        [(*r[:3], r.absent + r.empty + r.not_a_number, r.in_bad_record) for r in rows],
        expected,
    )


def test_attribute_quality_counts_each_failure_reason(spark, tmp_path):
    # The truncated record is synthetic.
    variants = [
        '<row Id="1" />',
        "<row />",
        '<row Id="" />',
        '<row Id="x" />',
        '<row Id="',
    ]
    lines = [
        variant for copies, variant in enumerate(variants, 1) for _ in range(copies)
    ]
    data_dir = write_tables(
        tmp_path,
        user_lines=[{"line_no": i, "line": line} for i, line in enumerate(lines)],
    )
    assert_same_rows(
        dump_attribute_quality(spark, data_dir).filter("attribute = 'Id'"),
        [("users", "Id", 1, 2, 3, 4, 5)],
    )


def test_strict_scan_fails_despite_column_pruning(spark, awkward_dir):
    with pytest.raises(PySparkException, match="Bad record"):
        posts_xml_scan(spark, awkward_dir, strict=True).select("line_no").count()


def test_posts_are_routed_by_type_with_all_fields(spark, data_dir):
    messages = [
        build_message_with_defaults(record, POST)
        for record in read_valid_records(data_dir, "post_lines", POST)
    ]
    output_fields = ("Id", "PostTypeId", "OwnerUserId", "Score", "Body", "Tags")
    expected = [
        (
            "Post" if m["PostTypeId"] == 1 else "Question",
            None,
            m,
            *map(m.get, output_fields),
        )
        for m in messages
    ]
    actual = posts_dump_to_topics(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:2], json.loads(row.msg_value), *row[3:]) for row in actual], expected
    )


def test_locations_are_assigned_to_users_by_reverse_position(spark, data_dir):
    users = read_valid_records(data_dir, "user_lines", USER)[::-1]
    locations = [
        row["line"].rstrip("\r\n")
        for row in read_table_rows(data_dir, "location_lines")
    ][::-1]
    optional_fields = ("AccountId", "WebsiteUrl", "Location")
    expected = []
    for user, location in zip_longest(users, locations[: len(users)]):
        full_message = build_message_with_defaults({**user, "location": location}, USER)
        message = {
            key: value
            for key, value in full_message.items()
            if value or key not in optional_fields
        }
        expected.append(
            (
                "Users",
                message,
                *map(
                    message.get, ("Id", "Reputation", "DisplayName", *optional_fields)
                ),
            )
        )
    actual = users_dump_to_topic(spark, data_dir).collect()
    assert_same_rows(
        [(row.topic, json.loads(row.msg_value), *row[2:]) for row in actual], expected
    )


def test_row_positions_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "users.xml").write_text(
        "".join(f'<row Id="{i}" />\n' for i in range(500))
    )
    (tmp_path / "places.txt").write_text(
        "".join(f"place {i}\n" for i in range(100, 500))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        users_df = parse_xml_records(
            read_lines(spark, str(tmp_path / "users.xml")), USER
        )
        zipped_df = zip_locations(
            users_df, read_lines(spark, str(tmp_path / "places.txt"))
        ).select("id", "location")
        assert_same_rows(
            zipped_df, [(i, f"place {i}" if i >= 100 else None) for i in range(500)]
        )


def test_end_to_end_flow_counts_tags_for_every_user_question_pair(spark, data_dir):
    users = read_valid_records(data_dir, "user_lines", USER)
    counts = Counter(
        (user["location"] or None, tag)
        for post in read_valid_records(data_dir, "post_lines", POST)
        if post["post_type_id"] == 1 and post["owner_user_id"] is not None
        for user in users
        if user["id"] == post["owner_user_id"]
        for tag in split_tags(post["tags"])
    )
    assert_same_rows(
        qa_dumps_to_tag_counts(spark, data_dir),
        [(*pair, count) for pair, count in counts.items()],
    )


def test_publish_posts_quarantines_bad_records_and_recovers_from_crash(spark, tmp_path):
    # The truncated record is synthetic.
    xml_text = '<posts>\n<row Id="1" PostTypeId="1" />\n<row Id="2" Body="cu\n<row Id="3" />\n</posts>\n'
    dump_path = tmp_path / "posts [1].xml"
    dump_path.write_text(xml_text)
    store = FolderTopics(str(tmp_path / "topics"))
    run = StreamRun(str(tmp_path / "checkpoint"))
    for _ in range(2):
        await_all([publish_posts(spark, str(dump_path), store, run, "asked", "other")])
        remove_last_checkpoint_commits(tmp_path)

    messages_df = store.read(spark, "asked", "other", QUARANTINE_TOPIC).select(
        "topic", "msg_value"
    )
    assert_same_rows(
        messages_df,
        [
            ("asked", '{"Id":1,"PostTypeId":1}'),
            ("other", '{"Id":3}'),
            (QUARANTINE_TOPIC, '<row Id="2" Body="cu'),
        ],
    )
    assert dump_path.read_text() == xml_text


def test_publish_users_is_idempotent(spark, tmp_path):
    # The record with an unescaped ampersand is synthetic.
    (tmp_path / "users.xml").write_text(
        '<row Id="1" />\n<row Id="&" />\n<row Id="2" Location="own" />\n'
    )
    (tmp_path / "places.txt").write_text("Oby\r\n")
    topic = Topic(FolderTopics(str(tmp_path / "topics")), "people")
    for _ in range(2):
        paths = str(tmp_path / "users.xml"), str(tmp_path / "places.txt")
        await_all(
            [
                publish_users_with_locations(
                    spark, *paths, topic, StreamRun(str(tmp_path / "checkpoint"))
                )
            ]
        )
        remove_last_checkpoint_commits(tmp_path)

    messages = [json.loads(row.msg_value) for row in topic.read(spark).collect()]
    assert_same_rows(
        [(m["Id"], m.get("Location")) for m in messages], [(1, None), (2, "Oby")]
    )
    assert_same_rows(
        topic.store.read(spark, QUARANTINE_TOPIC).select("msg_value"),
        [('<row Id="&" />',)],
    )


def test_flow_resumes_every_stage_without_double_counting(spark, tmp_path):
    posts_dir = tmp_path / "posts"
    users_dir = tmp_path / "users"
    posts_dir.mkdir()
    users_dir.mkdir()
    flow = Flow(str(tmp_path / "flow"))
    question = '<row PostTypeId="1" OwnerUserId="0" Tags="|go|" />\n'
    (posts_dir / "1.xml").write_text(question + '<row PostTypeId="1" Tags="|c|" />')
    (users_dir / "1.xml").write_text(
        '<row Id="0" Location="Oby" />\n<row Location="Anonymous" />'
    )
    flow.run_dumps(spark, str(posts_dir), str(users_dir))
    remove_last_checkpoint_commits(tmp_path)
    (posts_dir / "2.xml").write_text(question + '<row OwnerUserId="0" />')
    for _ in range(2):
        flow.run_dumps(spark, str(posts_dir), str(users_dir))

    expected = [
        ("UserLocation_Counts", "Oby", None, 2),
        ("TagLocation_Counts", "Oby", "go", 2),
    ]
    assert_same_rows(read_current_totals(spark, flow.counts), expected)


def test_streaming_flow_starts_on_empty_directories_and_processes_new_files(
    spark, tmp_path
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not flow_future.done()
            time.sleep(0.2)

    records = {
        "posts": '<row PostTypeId="1" OwnerUserId="4" Tags="|go|" />',
        "users": '<row Id="4" Location="Oby" />',
    }
    for name, record in records.items():
        (tmp_path / name).mkdir()
        (tmp_path / f"{name}.xml").write_text(record)
    flow = Flow(str(tmp_path / "flow"))
    with ThreadPoolExecutor() as pool:
        flow_future = pool.submit(
            flow.run_dumps,
            spark,
            str(tmp_path / "posts"),
            str(tmp_path / "users"),
            "1 second",
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 5)
            for name in records:
                (tmp_path / f"{name}.xml").rename(tmp_path / name / "1.xml")
            wait_until(lambda: read_current_totals(spark, flow.counts).count() == 2)
        finally:
            stop_all(spark.streams.active)
    flow_future.result()


def test_location_file_values_preserve_embedded_newlines_and_bom(spark, tmp_path):
    locations = ["\ufeffOby", "two\nlines\r\n"]
    data_dir = write_tables(
        tmp_path,
        user_lines=[
            {"line_no": line_no, "line": f'<row Id="{line_no}" />'}
            for line_no in range(2)
        ],
        location_lines=[
            {"line_no": line_no, "line": location}
            for line_no, location in enumerate(locations)
        ],
    )
    assert_same_rows(
        users_dump_to_topic(spark, data_dir).select("id", "location"),
        [(0, "\ufeffOby"), (1, "two\nlines")],
    )
