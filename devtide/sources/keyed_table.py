"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devtide.operators.ranking import latest_per_key
from devtide.schemas import BOOL, LONG, get_field_types, build_struct
from devtide.sources.files import (
    base_name,
    is_committed,
    list_paths_with_prefix,
    write_batch,
)

DELETED = "deleted"

_VERSION_PREFIX = "version-"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Each batch writes only its changed rows to a version folder, and readers keep the latest row per key. A full
    snapshot is written instead every `snapshot_every` versions, so readers can skip all older folders.
    Each version is written once, which makes batch replays idempotent but ties the table to a single checkpoint.
    """

    path: str
    schema: StructType
    keys: tuple[str, ...]
    snapshot_every: int = 20

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version `before`."""
        folders = self._live_folders(spark, before)
        df = self._scan(spark, folders)
        return self._resolve(df) if len(folders) > 1 else df.select(*self.schema.names)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert rows by key. Rows whose optional `deleted` column is true are tombstones that delete their key.

        If a version both deletes and upserts a key, the upsert takes precedence.
        """
        spark = changes.sparkSession
        latest_version, _, _ = next(self._versions(spark), (version, None, None))
        if latest_version > version:
            raise ValueError(
                f"{self.path} is past version {version}; was it written under another checkpoint?"
            )
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        df = changes.select(
            *self.schema.names,
            is_deleted.alias(DELETED),
            F.lit(version).cast("long").alias("version"),
        )
        previous_folders = self._live_folders(spark, version)
        if not previous_folders:
            kind, df = _SNAPSHOT, df.filter(~F.col(DELETED))
        elif len(previous_folders) >= self.snapshot_every:
            snapshot = self._resolve(
                self._scan(spark, previous_folders).unionByName(df)
            )
            kind = _SNAPSHOT
            df = snapshot.withColumns(
                {DELETED: F.lit(False), "version": F.lit(version).cast("long")}
            )
        else:
            kind = _CHANGES
        write_batch(df, f"{self.path}/{_VERSION_PREFIX}{version:012d}.{kind}")

    def replace(self, old_rows: DataFrame, new_rows: DataFrame, version: int) -> None:
        """Delete `old_rows` and upsert `new_rows` in a single version."""
        tombstones = old_rows.select(*self.keys).withColumn(DELETED, F.lit(True))
        upserts = new_rows.withColumn(DELETED, F.lit(False))
        self.upsert(upserts.unionByName(tombstones, allowMissingColumns=True), version)

    def _versions(self, spark: SparkSession) -> Iterator[tuple[int, str, str]]:
        """Yield the number, kind and folder of each committed version, newest first."""
        for folder in list_paths_with_prefix(spark, f"{self.path}/{_VERSION_PREFIX}"):
            if is_committed(spark, folder):
                version, kind, _ = (
                    base_name(folder).removeprefix(_VERSION_PREFIX).split(".")
                )
                yield int(version), kind, folder

    def _live_folders(self, spark: SparkSession, before: int | None) -> list[str]:
        """List version folders back to the latest snapshot, considering only versions below `before` if given."""
        folders = []
        for version, kind, folder in self._versions(spark):
            if before is None or version < before:
                folders.append(folder)
                if kind == _SNAPSHOT:
                    break
        return folders

    def _scan(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        storage_schema = build_struct(
            **get_field_types(self.schema), **{DELETED: BOOL}, version=LONG
        )
        if not folders:
            return spark.createDataFrame([], storage_schema).limit(0)
        return spark.read.schema(storage_schema).parquet(*folders)

    def _resolve(self, df: DataFrame) -> DataFrame:
        latest = latest_per_key(df, self.keys, F.struct("version", ~F.col(DELETED)))
        return latest.filter(~F.col(DELETED)).select(*self.schema.names)
