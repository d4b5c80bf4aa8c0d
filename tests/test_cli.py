"""End-to-end tests for the CLI."""

import json

import pytest
from pyspark.sql import functions as F

from devtide.cli import main
from devtide.plans.maps.countries import country_summary
from devtide.plans.profiles.adhoc import ACTIVITY_BY_STATUS_SQL
from devtide.plans.qa.history import LocationHistory, user_location_history
from devtide.plans.qa.joins import tag_location_counts
from devtide.sources.topics import FolderTopics
from devtide.streaming.counts import TAG_COUNT
from devtide.streaming.flows import Flow
from devtide.streaming.leaders import top_tags_table
from devtide.streaming.posts import stream_tag_windows
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    make_timestamp,
    append_parquet_file,
    remove_last_checkpoint_commits,
)


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands `~` to the temp directory and `DATA` to the edge-case data directory."""

    def run_command(command, *extra_args):
        args = [
            arg.replace("~", str(tmp_path)).replace("DATA", awkward_dir)
            for arg in command.split()
        ]
        return main([*args, *extra_args], spark)

    return run_command


@pytest.fixture
def dumps(tmp_path):
    (tmp_path / "posts.xml").write_text(
        '<row Id="1" PostTypeId="1" OwnerUserId="4" Tags="|go|" />\n'
    )
    (tmp_path / "users.xml").write_text('<row Id="4" Location="Oby" />\n')
    (tmp_path / "places.txt").write_text("Norland\n")
    (tmp_path / "profiles.json").write_text(
        '{"id":1000,"repo_list":[{"language":"Zig"}]}\n'
    )


def test_pipeline_stages_run_from_dumps_to_serving_table(
    spark, run, dumps, tmp_path, capsys
):
    for command in (
        "publish-posts --dump ~/posts.xml --store ~/posts --checkpoint ~/c1",
        "publish-users --dump ~/users.xml --locations ~/places.txt --store ~/users --checkpoint ~/c2",
        "join --users-store ~/users --questions-store ~/posts --joined-store ~/joined --checkpoint ~/c3",
        "count --joined-store ~/joined --counts-store ~/counts --checkpoint ~/c4",
        "follow-topic --job top-tags --store ~/counts --out ~/top --checkpoint ~/c5",
        "peek --store ~/joined",
    ):
        assert run(command) == 0
    assert_same_rows(
        top_tags_table(str(tmp_path / "top")).read(spark), [("Norland", 1, "go", 1)]
    )
    assert '"USERLOCATION":"Norland"' in capsys.readouterr().out


def test_flow_and_backfill(spark, run, dumps, tmp_path, awkward_dir):
    def read_tag_counts(flow_name):
        return TAG_COUNT.current(spark, Flow(str(tmp_path / flow_name)).counts).drop(
            "msg_key", "msg_value"
        )

    assert (
        run(
            "run-flow --post-dump ~/posts.xml --user-dump ~/users.xml --out ~/flow --lateness",
            "1 day",
        )
        == 0
    )
    assert_same_rows(read_tag_counts("flow"), [("Oby", "go", 1)])
    assert run("backfill --data DATA --out ~/rebuilt") == 0
    assert_matches_spec(read_tag_counts("rebuilt"), tag_location_counts, awkward_dir)


def test_jobs_process_landing_directories(spark, run, tmp_path, awkward_dir):
    windows_command = "follow-feed --job tag-windows --landing DATA/qa_posts.parquet --out ~/windows --checkpoint ~/c1"
    assert run(f"{windows_command} --files-per-batch 1 --lateness", "400 days") == 0
    assert run("export-table --job tag-windows --folder ~/windows --out ~/plain") == 0
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "plain")), stream_tag_windows, awkward_dir
    )

    assert (
        run("merge-locations --landing DATA/qa_users.parquet --load 1 --out ~/history")
        == 0
    )
    periods_df = LocationHistory(str(tmp_path / "history")).periods.read(spark)
    assert_matches_spec(periods_df, user_location_history, awkward_dir)

    landing_args = "--landing DATA/log_requests.parquet"
    assert (
        run(f"forward-logs {landing_args} --store ~/logs --topic t --checkpoint ~/c2")
        == 0
    )
    assert (
        run(
            f"archive-logs {landing_args} --out ~/text --events-per-file 1 --checkpoint ~/c3"
        )
        == 0
    )
    assert (
        FolderTopics(str(tmp_path / "logs")).read(spark, "t").count()
        == len(list(tmp_path.glob("text/*/*.txt")))
        > 0
    )


def test_alerts_exclude_questions_not_yet_overdue(spark, run, tmp_path):
    timestamps = [make_timestamp(), make_timestamp().replace(year=2999)]
    append_parquet_file(
        tmp_path,
        "qa_posts",
        [
            {"seq": i, "id": i, "post_type_id": 1, "record_ts": ts}
            for i, ts in enumerate(timestamps)
        ],
    )
    assert (
        run(
            "follow-feed --job unanswered --landing ~/qa_posts.parquet --out ~/open --checkpoint ~/c"
        )
        == 0
    )
    assert run("alerts --folder ~/open --out ~/alerts") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "alerts")).select("question_id"), [(0,)]
    )


def test_sql_supports_each_source_type(run, dumps, capsys):
    assert run("export-profiles --dump ~/profiles.json --out ~/csv --strict") == 0
    assert run("merge-crawl --data DATA --dump ~/profiles.json --out ~/store") == 0
    for source in ("--csv ~/csv", "--profile-store ~/store"):
        assert (
            run(
                f"sql {source} --statement",
                "SELECT language, size FROM repos WHERE language = 'Zig'",
            )
            == 0
        )
        assert capsys.readouterr().out == '{"language":"Zig","size":null}\n'
    assert run("sql --data DATA") == 0
    assert len(capsys.readouterr().out.splitlines()) == 10


def test_sql_output_preserves_sort_order(run, capsys):
    assert run("sql --statement", "SELECT id FROM range(500) ORDER BY id DESC") == 0
    assert [
        json.loads(line)["id"] for line in capsys.readouterr().out.splitlines()
    ] == list(range(499, -1, -1))


@pytest.mark.parametrize(
    "statement", ["SELEKT 1", "SELECT assert_true(id < 99) FROM range(100)"]
)
def test_failing_sql_reports_an_error_and_prints_no_rows(run, capsys, statement):
    assert run("sql --statement", statement) == 1
    captured = capsys.readouterr()
    assert captured.out == ""
    assert json.loads(captured.err.splitlines()[-1])["error"]


def test_map_layers_and_exports_are_overwritten_on_rerun(
    spark, run, tmp_path, awkward_dir
):
    assert run("publish-countries --data DATA --out ~/map") == 0
    assert run("publish-countries --data DATA --out ~/map --lat -85 --zoom 3") == 0
    (point,) = spark.read.json(str(tmp_path / "map" / "heat")).collect()
    assert (point.country, point.lat, point.lng, point.intensity) == (
        "Farpole",
        -90,
        0,
        1,
    ) and point.value > 0
    summary_df = spark.read.json(str(tmp_path / "map" / "summary")).withColumn(
        "languages", F.array_join("languages", ";")
    )
    assert_matches_spec(summary_df, country_summary, awkward_dir)

    assert run("publish-markers --data DATA --out ~/markers --by-radius") == 0
    assert run("publish-markers --data DATA --out ~/markers") == 0
    zoom_partition_df = spark.read.option("mergeSchema", "true").parquet(
        str(tmp_path / "markers" / "zoom=3")
    )
    assert (
        "top_region" in zoom_partition_df.columns
        and "parent_id" not in zoom_partition_df.columns
    )

    assert run("publish-heat --data DATA --out ~/heat --cap 0.5") == 0
    assert (
        spark.read.parquet(str(tmp_path / "heat")).agg(F.max("heat")).first()[0] == 0.5
    )

    assert run("export-avro --data DATA --out ~/avro") == 0
    assert list(tmp_path.glob("avro/*.avro"))


def test_jdbc_import_reads_password_from_environment(spark, run, tmp_path, monkeypatch):
    # Use an in-memory Derby database inside the Spark JVM, with dummy credentials.
    monkeypatch.setenv("SOURCE_PASSWORD", "made-up")
    url = "jdbc:derby:memory:command_line;create=true"
    spark.range(9).write.jdbc(url, "staff", properties={"user": "tester"})
    auth_args = "--user tester --password-variable SOURCE_PASSWORD"
    assert (
        run(
            f"import-table --url {url} {auth_args} --table staff --readers 2 --out ~/copy"
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copy")), [(i,) for i in range(9)]
    )


def test_named_queries_run_and_unknown_names_are_rejected(
    spark, run, tmp_path, awkward_dir
):
    assert run("query --name tag_location_counts --data DATA --out ~/result") == 0
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "result")), tag_location_counts, awkward_dir
    )
    with pytest.raises(SystemExit, match="tag_location_counts"):
        run("query --name nothing --data DATA")


def test_sql_results_are_consistent_across_sources(run, tmp_path, capsys):
    profile = {
        "id": 5,
        "following": 2,
        "repo_list": [{"id": 1}],
        "commit_list": [{"repo_id": 1}],
    }
    (tmp_path / "dump.json").write_text(json.dumps(profile))
    append_parquet_file(tmp_path, "dev_profiles", [{"line_no": 5, **profile}])
    assert run("export-profiles --dump ~/dump.json --out ~/csv --linked") == 0
    assert run("run-profiles --dump ~/dump.json --out ~/flow --answer ~/answer") == 0
    for statement in (
        "SELECT followings, * FROM users, repos, commits",
        ACTIVITY_BY_STATUS_SQL,
    ):
        for source in ("--data ~", "--csv ~/csv", "--profile-store ~/flow/store"):
            assert run(f"sql {source} --statement", statement) == 0
        first, *others = capsys.readouterr().out.splitlines()
        assert others == [first] * 2


def test_raw_log_requests_are_archived_and_can_be_replayed(spark, run, tmp_path):
    # The request payloads are synthetic, including the truncated one.
    (tmp_path / "landing").mkdir()
    for filename, payload in (
        ("1.json", b'[\n{"body": "one"}\n]\n'),
        ("2.json", b'[{"body": "two"}]\xff[{"cut'),
    ):
        (tmp_path / "landing" / filename).write_bytes(payload)
        assert run("run-logs --landing ~/landing --out ~/logs") == 0
        remove_last_checkpoint_commits(tmp_path / "logs")
    assert sorted(
        file.read_text() for file in tmp_path.glob("logs/archive/*/*.txt")
    ) == ["one\n", "two\n"]
    assert (
        run(
            "replay-topics --store ~/logs/topics --names flume-logs,Quarantine --out ~/replayed"
        )
        == 0
    )
    replayed_df = spark.read.parquet(str(tmp_path / "replayed")).select(
        "msg_offset", "msg_value"
    )
    assert_same_rows(replayed_df, [(0, "one"), (1, "two"), (0, '[{"cut')])
