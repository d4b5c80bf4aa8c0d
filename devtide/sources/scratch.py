"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts lineage, and gives the planner true sizes for the next step.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from devtide.session import (
    CHECKPOINT_DIR_KEY,
    default_settings,
    is_local,
    shared_folder,
)
from devtide.sources.files import resolve_hadoop_path

# Fallback for local sessions created without `spark.checkpoint.dir`. Ignored on a cluster.
LOCAL_DIR_ENV_VAR = "DEVTIDE_LOCAL_DIR"


def _get_shared_root(spark: SparkSession) -> str:
    root = shared_folder(spark) or (
        is_local(spark) and os.environ.get(LOCAL_DIR_ENV_VAR)
    )
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage. Cleanup is left to the cluster's retention policy."""
    return f"{_get_shared_root(spark)}/devtide/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    # Upstream shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write `df` and return a DataFrame that reads it back. The files are deleted on application exit."""
    folder = new_folder(df.sparkSession, purpose)
    materialized_df = _write_and_read(df, folder)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


class Scratch:
    """A context manager for a job's intermediate tables. Any remaining tables are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = new_folder(spark, purpose)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._root)

    def new_folder(self) -> str:
        """Return a unique temporary path that is deleted when the context exits."""
        return f"{self._root}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame that reads the stored result."""
        folder = self.new_folder()
        materialized_df = _write_and_read(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """Union saved tables in a single scan, using the schema of the first."""
        return self._spark.read.schema(tables[0].schema).parquet(
            *(self._folders[table] for table in tables)
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete saved tables that are no longer needed, so an iterative job retains only its latest state."""
        for table in tables:
            self._remove(self._folders.pop(table))

    def _remove(self, folder: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, folder)
        fs.delete(hadoop_path, True)
