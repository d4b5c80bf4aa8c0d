"""Test stored tables, scratch space, topics, Avro and database imports."""

import uuid
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from devtide.plans.qa.exports import export_posts, read_exported_posts
from devtide.plans.qa.messages import preview_topic
from devtide.plans.qa.replay import replay
from devtide.schemas import LONG, MESSAGE, TEXT, build_struct
from devtide.sources.csv_files import read_csv, write_csv
from devtide.sources.dumps import restored_dump
from devtide.sources.files import replace_output
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.message_log import MessageLog
from devtide.sources.scratch import LOCAL_DIR_ENV_VAR, Scratch, new_folder
from devtide.sources.tables import read_table
from devtide.sources.topics import (
    FolderTopics,
    KafkaTopics,
    Topic,
    from_kafka_records,
    open_topics,
    to_kafka_records,
)
from tests.support import assert_same_rows, make_timestamp

KEY_VALUE_SCHEMA = build_struct(key=TEXT, value=LONG)


def get_input_directories(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",), snapshot_every=3)
    expected = {}
    batches = [
        ({"a": 1, None: 2}, []),
        ({"b": 3}, ["a"]),
        ({None: None}, [None]),
        ({"a": 5}, ["b"]),
        ({"c": 6}, []),
    ]
    for version, (upserts, deleted_keys) in enumerate(batches):
        previous_state = dict(expected)
        deletes_df = spark.createDataFrame(
            [(key, None) for key in deleted_keys], KEY_VALUE_SCHEMA
        )
        table.replace(
            deletes_df,
            spark.createDataFrame(upserts.items(), KEY_VALUE_SCHEMA),
            version,
        )
        expected = {
            key: value
            for key, value in previous_state.items()
            if key not in deleted_keys
        } | upserts
        assert_same_rows(table.read(spark), expected.items())
        assert_same_rows(table.read(spark, before=version), previous_state.items())
    assert len(get_input_directories(table.read(spark))) == 2


def test_keyed_table_ignores_uncommitted_and_duplicate_versions(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    for version, value in ((0, 1), (0, 99), (1, 2)):
        table.upsert(spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA), version)
    next(tmp_path.glob("*1.changes.*/_SUCCESS")).unlink()
    assert_same_rows(table.read(spark), [("a", 1)])
    table.upsert(spark.createDataFrame([("a", 3)], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(table.read(spark), [("a", 3)])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(spark.createDataFrame([("a", 4)], KEY_VALUE_SCHEMA), 0)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_folder(spark, "test").startswith(checkpoint_dir)
    with Scratch(spark, "test") as outer_scratch:
        outer_df = outer_scratch.save(spark.range(3))
        with Scratch(spark, "test") as inner_scratch:
            (inner_dir,) = get_input_directories(inner_scratch.save(spark.range(3)))
        assert not inner_dir.exists()
        assert outer_df.count() == 3


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\r\n\\ #\x00\ufeffa', repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate([None, *texts])]
    schema = build_struct(first=TEXT, number=LONG, last=TEXT)
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), rows)


def test_export_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_posts(read_table(spark, awkward_dir, "qa_posts"), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_open_topics_selects_store_by_uri_scheme():
    assert open_topics("kafka://a:9092,b:9092") == KafkaTopics("a:9092,b:9092")
    assert open_topics("hdfs:///topics") == FolderTopics("hdfs:///topics")


def test_messages_round_trip_through_kafka_records(spark):
    messages = [
        (4, make_timestamp(), "k", "é", {"level": "INFO"}, "logs"),
        (4, make_timestamp(), None, None, None, "logs"),
    ]
    records_df = to_kafka_records(spark.createDataFrame(messages, MESSAGE))
    assert (
        dict(records_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    consumed_df = records_df.withColumns(
        {
            "offset": F.lit(4),
            "timestamp": F.lit(f"{make_timestamp()}Z").cast("timestamp"),
        }
    )
    assert_same_rows(from_kafka_records(consumed_df), messages)


def test_avro_export_uses_schema_names_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    posts_df = read_table(spark, awkward_dir, "qa_posts")
    for _ in range(2):
        export_posts(posts_df, str(tmp_path))
    assert read_exported_posts(spark, str(tmp_path)).count() == posts_df.count()
    avro_bytes = next(tmp_path.glob("*.avro")).read_bytes()
    assert all(
        f'"name":"{name}"'.encode() in avro_bytes
        for name in ("Post", "Id", "postTypeId", "contentLicense", "tags")
    )


def test_replace_output_preserves_data_on_failure_and_recovers_from_interrupted_run(
    spark, tmp_path
):
    def overwrite_output(df):
        replace_output(spark, df.write.format("parquet"), str(tmp_path / "out"))

    overwrite_output(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        overwrite_output(
            spark.range(9).select(
                F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(1)
            )
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["out"]

    # Simulate the staging directory left by a run killed just before swapping in the new output.
    spark.range(4).write.parquet(str(tmp_path / "_out.new-1"))
    overwrite_output(spark.range(5))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_scratch_local_fallback_requires_opt_in_and_local_mode(spark, monkeypatch):
    monkeypatch.setattr("devtide.sources.scratch.shared_folder", lambda _: None)
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(spark, "test")
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "/local")
    assert new_folder(spark, "test").startswith("/local/")
    monkeypatch.setattr("devtide.sources.scratch.is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(spark, "test")


def test_restored_dump_is_deleted_on_context_exit(spark, awkward_dir):
    with restored_dump(spark, awkward_dir, "post_lines") as dump_uri:
        dump_dir = Path(urlparse(dump_uri).path)
        assert list(dump_dir.glob("*.txt"))
    assert not dump_dir.exists()


def test_client_options_are_passed_to_all_kafka_readers_and_writers(
    spark, tmp_path, monkeypatch
):
    # Nothing is loaded or started, so no broker is needed. The URI and password are dummy values.
    store = open_topics(
        "kafka://a:9092?security.protocol=SSL&ssl.key.password=made%26up"
    )
    messages_df = FolderTopics(str(tmp_path)).subscribe(spark, "t")
    records_df = to_kafka_records(messages_df).withColumns(
        {"offset": F.lit(0), "timestamp": F.current_timestamp()}
    )
    captured_options = []
    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            reader_cls,
            "load",
            lambda _, **options: captured_options.append(options) or records_df,
        )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: captured_options.append(options) or writer,
    )

    assert (
        store.read(spark, "t", "u").columns
        == store.subscribe(spark, "t", "u").columns
        == MESSAGE.names
    )
    store.publisher(messages_df)
    store.changelog_publisher(messages_df, "t")
    client_options = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }
    client_options["kafka.ssl.key.password"] = "made&up"
    reader_options = client_options | {
        "format": "kafka",
        "subscribe": "t,u",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert captured_options == [
        reader_options,
        reader_options,
        client_options,
        client_options,
    ]
    assert "made&up" not in repr(store)


def test_preview_and_replay_order_is_deterministic_without_sequence_numbers(
    spark, tmp_path
):
    rows = [
        {"record_ts": make_timestamp(i // 40), "topic": "t", "msg_value": f"{i:03d}"}
        for i in range(100)
    ]
    spark.createDataFrame(rows[::-1], MESSAGE).repartition(5).write.parquet(
        str(tmp_path / "topics")
    )
    store = FolderTopics(str(tmp_path / "topics"))
    assert [
        int(row.msg_value) for row in preview_topic(spark, Topic(store, "t")).collect()
    ] == list(range(10))
    assert_same_rows(
        replay(spark, store, "t").select("msg_offset", "msg_value"),
        [(i, f"{i:03d}") for i in range(100)],
    )


def test_message_log_assigns_consecutive_offsets_and_appends_idempotently(
    spark, tmp_path
):
    def append_batch(batch_id, *messages):
        rows = [
            {"seq": seq, "topic": topic, "msg_value": str(seq)}
            for seq, topic in messages
        ]
        log.append(spark.createDataFrame(rows, MESSAGE), batch_id)

    log = MessageLog(str(tmp_path))
    append_batch(1, (9, "a"), (5, "a"), (7, ""))
    append_batch(3, (20, "a"), (21, "A"))
    next(tmp_path.glob("*3.*/_SUCCESS")).unlink()
    for _ in range(2):
        append_batch(3, (20, "a"), (21, "A"))
    with pytest.raises(ValueError, match="past load 2"):
        append_batch(2, (15, "a"))
    expected = [
        ("a", 0, "5"),
        ("a", 1, "9"),
        ("a", 2, "20"),
        ("", 0, "7"),
        ("A", 0, "21"),
    ]
    assert_same_rows(
        replay(spark, log).select("topic", "msg_offset", "msg_value"), expected
    )
