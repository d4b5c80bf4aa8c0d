"""Test parsing, exporting, storing and querying profiles."""

import csv
import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from devtide.plans.profiles import store as store_module
from devtide.plans.profiles.adhoc import run_sql, sql_answer_as_json
from devtide.plans.profiles.crawl import profile_json_scan
from devtide.plans.profiles.exports import (
    register_export_table,
    export_dump,
    profile_dump_to_csv,
)
from devtide.plans.profiles.flatten import FLAT_USER, override_location
from devtide.plans.profiles.flow import profile_dump_to_sql, run_profile_flow
from devtide.plans.profiles.store import ProfileStore, profile_recrawl_upsert
from devtide.schemas import COMMIT, REPO
from devtide.sources.csv_files import register_external_table
from devtide.sources.dumps import parse_profiles
from devtide.sources.files import write_committed
from devtide.sources.tables import read_table
from tests.plain_python import read_crawled_profiles
from tests.support import assert_same_rows, get_latest_rows_by_id, write_tables


def join_non_null_items(items):
    return (
        None if items is None else ";".join(item for item in items if item is not None)
    )


def length_or_none(items):
    return None if items is None else len(items)


def format_record(values):
    return "|".join(
        value if isinstance(value, str) else json.dumps(value) for value in values
    )


def write_dump(path, *profiles):
    path.write_text(
        "".join(f"{p if isinstance(p, str) else json.dumps(p)}\n" for p in profiles)
    )
    return str(path)


def test_scan_matches_python_json_parser(spark, data_dir):
    def build_expected_row(profile):
        scalars = [
            profile[name]
            for name in ("id", "login", "location", "hirable", "followers")
        ]
        list_fields = (
            join_non_null_items(profile["follower_list"]),
            length_or_none(profile["repo_list"]),
            length_or_none(profile["commit_list"]),
        )
        return "ok", *scalars, *list_fields

    expected = [
        (line_no, *(build_expected_row(p) if p else ["bad"] + [None] * 8))
        for line_no, p in read_crawled_profiles(data_dir).items()
    ]
    assert_same_rows(profile_json_scan(spark, data_dir), expected)


def test_parses_string_exceeding_default_json_length_limit(spark):
    lines_df = spark.range(1).selectExpr(
        """concat('{"bio":"', repeat('x', 21000000 + id), '"}') AS line"""
    )
    assert_same_rows(
        parse_profiles(lines_df).selectExpr("status", "length(bio)"),
        [("ok", 21_000_000)],
    )


def test_csv_export_contains_all_records(spark, data_dir):
    def format_ids(children, field):
        return (
            None
            if children is None
            else "".join(f";{c[field]}" for c in children if c and c[field] is not None)
        )

    expected = []
    for profile in filter(None, read_crawled_profiles(data_dir).values()):
        list_fields = {
            "follower_list": join_non_null_items(profile["follower_list"]),
            "following_list": join_non_null_items(profile["following_list"]),
            "commit_list": format_ids(profile["commit_list"], "committer_id"),
            "repo_list": format_ids(profile["repo_list"], "owner_id"),
        }
        expected.append(("users", format_record({**profile, **list_fields}.values())))
        for target, list_field, schema in (
            ("repos", "repo_list", REPO),
            ("commits", "commit_list", COMMIT),
        ):
            children = [
                child or dict.fromkeys(schema.names)
                for child in profile[list_field] or []
            ]
            expected += [(target, format_record(child.values())) for child in children]
    assert_same_rows(profile_dump_to_csv(spark, data_dir), expected)


def test_export_writes_standard_csv_with_headers_and_overwrites_on_rerun(
    spark, tmp_path
):
    output_dir = tmp_path / "csv"
    export_dump(
        spark,
        write_dump(tmp_path / "old.json", {"id": 1, "repo_list": [{"id": 5}]}),
        str(output_dir),
    )
    # The malformed JSON line is synthetic test data.
    dump_path = write_dump(
        tmp_path / "new.json", {"id": 2, "bio": ' a,"b"\nc '}, "no profile"
    )
    export_dump(spark, dump_path, str(output_dir), location="Oby")

    def read_records(table):
        return [
            row
            for file in (output_dir / table).glob("*.csv")
            for row in csv.DictReader(file.open(newline=""))
        ]

    (user,) = read_records("users")
    assert list(user)[:5] == [
        "Hireable",
        "PublicRepos",
        "IsSuspicious",
        "UpdatedAt",
        "ID",
    ]
    assert (user["ID"], user["Bio"], user["Location"], user["RepoList"]) == (
        "2",
        ' a,"b"\nc ',
        "Oby",
        "null",
    )
    assert read_records("repos") == []
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")).select("line"),
        [("no profile",)],
    )

    with pytest.raises(Exception, match="Bad record: no profile"):
        export_dump(spark, dump_path, str(output_dir), strict=True)
    assert read_records("users") == [user]


def test_dropping_external_table_preserves_files(spark, tmp_path):
    export_dump(
        spark,
        write_dump(tmp_path / "dump.json", {"id": 1, "following": 3}),
        str(tmp_path),
    )
    register_export_table(spark, str(tmp_path), "users")
    spark.sql("DROP TABLE default.users")
    assert_same_rows(
        register_export_table(spark, str(tmp_path), "users").select("id", "followings"),
        [(1, 3)],
    )


def test_registering_external_table_preserves_managed_table_data(spark, tmp_path):
    export_dump(spark, write_dump(tmp_path / "dump.json", {"id": 1}), str(tmp_path))
    spark.range(5).write.saveAsTable("people")
    assert (
        register_external_table(
            spark, "people", str(tmp_path / "users"), FLAT_USER
        ).count()
        == 1
    )
    (backup_table,) = spark.catalog.listTables(pattern="people_replaced_*")
    assert spark.table(backup_table.name).count() == 5


def test_location_override_preserves_other_columns(spark, awkward_dir):
    profiles_df = read_table(spark, awkward_dir, "dev_profiles")
    assert_same_rows(
        override_location(profiles_df, "Oby").drop("location"),
        profiles_df.drop("location").collect(),
    )


def test_recrawl_upserts_crawled_profiles_and_retains_others(spark, data_dir):
    stored = get_latest_rows_by_id(data_dir, "dev_profiles")
    crawled = {
        p["id"]: p
        for p in read_crawled_profiles(data_dir).values()
        if p and p["id"] is not None
    }
    expected = [
        (
            *(
                profile[name]
                for name in ("id", "login", "location", "followers", "updated_at")
            ),
            *(len(profile[name] or []) for name in ("repo_list", "commit_list")),
            (
                "kept"
                if id_ not in crawled
                else "replaced" if id_ in stored else "inserted"
            ),
        )
        for id_, profile in {**stored, **crawled}.items()
    ]
    assert_same_rows(profile_recrawl_upsert(spark, data_dir), expected)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def read_stored_ids():
        tables = store.tables(spark)
        return sorted(row.id for row in tables["users"].collect()), sorted(
            row.id for row in tables["repos"].collect()
        )

    def fail_on_commits_write(df, path):
        if path.endswith("commits"):
            raise OSError("disk gone")
        write_committed(df, path)

    store = ProfileStore(str(tmp_path / "store"))
    initial_dump = write_dump(
        tmp_path / "1.json", {"id": 1, "repo_list": [{"id": 10}, {"id": 11}]}, {"id": 2}
    )
    store.merge_dump(spark, initial_dump)
    recrawl_dump = write_dump(
        tmp_path / "2.json", {"id": 1, "repo_list": [{"id": 12}]}, {"id": 3}, {}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store_module, "write_committed", fail_on_commits_write)
        store.merge_dump(spark, recrawl_dump)
    assert read_stored_ids() == ([1, 2], [10, 11])

    for _ in range(2):
        store.merge_dump(spark, recrawl_dump)
        assert read_stored_ids() == ([1, 2, 3], [12])
    assert_same_rows(
        store.quarantine(spark).select("line", "reason"), [("{}", "no id")]
    )


def test_sql_can_explode_array_columns(spark, tmp_path):
    profile = {
        "line_no": 1,
        "following_list": ["7", None, "8"],
        "repo_list": [{"owner_id": 9}],
        "commit_list": [],
    }
    statement = "SELECT explode(following_list) AS id, repo_list, commit_list, follower_list FROM users_with_lists"
    rows = sql_answer_as_json(
        spark, write_tables(tmp_path, dev_profiles=[profile]), statement
    ).collect()
    assert [list(json.loads(row.json_row).values()) for row in rows] == [
        ["7", ["9"], [], None],
        ["8", ["9"], [], None],
    ]


def test_sql_defaults_to_ten_users_binds_parameters_and_reports_errors(
    spark, sample_dir
):
    users = [
        json.loads(row.json_row)
        for row in sql_answer_as_json(spark, sample_dir, None).collect()
    ]
    assert len(users) == 10 and all("hirable" in user for user in users)
    assert (
        run_sql(spark, "SELECT :a AS a, NULL AS b", {"a": "'"}).first().json_row
        == '{"a":"\'","b":null}'
    )
    with pytest.raises(AnalysisException, match="no_such_column"):
        run_sql(spark, "SELECT no_such_column FROM repos")


def test_recrawl_writes_incrementally_between_snapshots(spark, tmp_path):
    store = ProfileStore(str(tmp_path / "store"), snapshot_every=3)
    expected_repos, written_row_counts = {}, []
    for version, user_ids in enumerate([range(20), [3], [3, 20], [4], [20]]):
        expected_repos |= dict.fromkeys(user_ids, version)
        profiles = ({"id": id_, "repo_list": [{"id": version}]} for id_ in user_ids)
        store.merge_dump(spark, write_dump(tmp_path / f"{version}.json", *profiles))
        assert_same_rows(
            store.tables(spark)["repos"].select("user_id", "id"), expected_repos.items()
        )
        written_row_counts.append(
            spark.read.parquet(
                str(max((tmp_path / "store").iterdir()) / "repos")
            ).count()
        )
    assert written_row_counts == [20, 1, 2, 21, 1]


def test_all_flow_routes_return_same_results(spark, data_dir):
    profiles = {
        p["id"]: p
        for p in read_crawled_profiles(data_dir).values()
        if p and p["id"] is not None
    }
    repo_counts, commit_counts = (
        Counter(
            child[id_field]
            for profile in profiles.values()
            for child in profile[list_field] or []
            if child
        )
        for list_field, id_field in (
            ("repo_list", "owner_id"),
            ("commit_list", "author_id"),
        )
    )
    expected = [
        (
            route,
            id_,
            p["following"],
            None if p["location"] == "null" else p["location"],
            repo_counts[id_],
            commit_counts[id_],
        )
        for route in ("dump", "csv", "store")
        for id_, p in profiles.items()
    ]
    assert_same_rows(profile_dump_to_sql(spark, data_dir), expected)


def test_flow_rerun_overwrites_all_tables(spark, tmp_path):
    statement = "SELECT * FROM users JOIN (SELECT profile_key, language FROM repos) USING (profile_key)"
    for id_ in (1, 2):
        dump_path = write_dump(
            tmp_path / f"{id_}.json",
            {"id": id_, "following": 7, "repo_list": [{"language": "Zig"}]},
        )
        result_df = run_profile_flow(spark, dump_path, str(tmp_path / "out"), statement)
    expected = [(route, 2, 7, "Zig") for route in ("dump", "csv", "store")]
    assert_same_rows(
        result_df.select("route", "id", "followings", "language"), expected
    )
