"""Test helpers for building tables and comparing results."""

import io
import math
import uuid
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from devtide.schemas import TABLES
from devtide.specs import load_spec_sql


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from a base date shortly before a daylight saving time transition."""
    return datetime(2024, 3, 5) + timedelta(days=days, **timedelta_kwargs)


def append_parquet_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table under `folder` as a single Parquet file. Missing columns are written as null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Create a data directory with each table split across two files. Unspecified tables are written empty."""
    for name in TABLES:
        rows = tables.get(name, [])
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
    return str(folder)


def remove_last_checkpoint_commits(folder: Path) -> None:
    """Delete the latest commit of each checkpoint under `folder` to simulate a crash just before that commit."""
    for commits_dir in folder.rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Return a table's rows, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def get_latest_rows_by_id(data_dir: str, table: str) -> dict[int, dict]:
    """Return the latest row for each non-null id in a table."""
    return {
        row["id"]: row
        for row in read_table_rows(data_dir, table)
        if row["id"] is not None
    }


def split_tags(text: str | None) -> list[str]:
    """Split a pipe-delimited tag string, dropping empty tags."""
    return [tag for tag in (text or "").split("|") if tag]


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_spec(result: DataFrame, query, data_dir: str | Path) -> None:
    """Assert that a DataFrame has exactly the columns and rows produced by the SQL spec for `query`."""
    expected = run_sql(data_dir, load_spec_sql(query))
    assert result.columns == expected.column_names
    assert_same_rows(result, (row.values() for row in expected.to_pylist()))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that two row collections are equal, ignoring order and comparing floats within a relative tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def create_cluster_like_session(
    spark: SparkSession, num_partitions: int = 32
) -> SparkSession:
    """Create a session that mimics query planning on a cluster: many shuffle partitions and no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def max_task_row_fraction(df: DataFrame) -> float:
    """Measure skew as the largest fraction of a DataFrame's rows produced by a single task."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
