"""Fault-tolerant writes and file system utilities for any Hadoop-compatible storage."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from devtide.session import shuffle_partitions

# Readers skip names that start with an underscore.
_COMMIT_MARKER = "_SUCCESS"
_REPLACEABLE_MARKER = "_DEVTIDE_OUTPUT"

_BATCH_BYTES_PER_TASK = 256 * 2**20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_paths_with_prefix(spark: SparkSession, prefix: str) -> Iterator[str]:
    """List the files and folders whose path starts with `prefix`, non-recursively, in descending name order."""
    fs, pattern = resolve_hadoop_path(spark, _escape_glob(prefix) + "*")
    matches = fs.globStatus(pattern) or []
    return (matches[i].getPath().toString() for i in reversed(range(len(matches))))


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the commit marker written by `write_committed`."""
    return is_file(spark, f"{folder}/{_COMMIT_MARKER}")


def write_committed(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder and add a commit marker on success."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def find_committed_attempt(spark: SparkSession, prefix: str) -> str | None:
    """Return the folder of the committed `write_once` attempt for `prefix`, or None if there is none."""
    return next(
        (
            folder
            for folder in list_paths_with_prefix(spark, f"{prefix}.")
            if is_committed(spark, folder)
        ),
        None,
    )


def write_once(df: DataFrame, prefix: str) -> str:
    """Write Parquet to `prefix.ATTEMPT` unless an earlier attempt committed, and return the committed folder.

    Each attempt uses a unique folder, so the write is idempotent without overwrites or renames.
    """
    folder = find_committed_attempt(df.sparkSession, prefix)
    if folder is None:
        folder = f"{prefix}.{uuid.uuid4().hex[:12]}"
        write_committed(df, folder)
    return folder


def write_batch(df: DataFrame, prefix: str) -> None:
    """Write a micro-batch with `write_once`. A replayed batch must still be computed to commit its streaming state."""
    if find_committed_attempt(df.sparkSession, prefix):
        df.write.format("noop").mode("append").save()
    else:
        write_once(df, prefix)


def replace_output(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Replace the previous run's output. Raise FileExistsError if the folder contains any other data.

    The output is staged in a sibling folder and renamed only once complete, so a failed or interrupted run leaves the
    previous output readable. The previous output is never deleted: it is kept in a sibling `_NAME.replaced-...` folder.
    """
    fs, target = resolve_hadoop_path(spark, folder)
    has_data = any(
        not base_name(path).startswith(("_", "."))
        for path in list_paths_with_prefix(spark, f"{folder}/")
    )
    if is_file(spark, folder) or (
        has_data and not is_file(spark, f"{folder}/{_REPLACEABLE_MARKER}")
    ):
        raise FileExistsError(
            f"{folder} holds files that are no earlier output of this library."
        )

    def build_sibling_path(label: str) -> str:
        return f"{fs.makeQualified(target).getParent().toString()}/_{target.getName()}.{label}-{uuid.uuid4().hex}"

    def rename(src: str, dst: str) -> None:
        if not fs.rename(
            resolve_hadoop_path(spark, src)[1], resolve_hadoop_path(spark, dst)[1]
        ):
            raise OSError(f"Could not rename {src} to {dst}.")

    staging_folder = build_sibling_path("new")
    try:
        writer.save(staging_folder)
        fs.createNewFile(
            resolve_hadoop_path(spark, f"{staging_folder}/{_REPLACEABLE_MARKER}")[1]
        )
        if fs.exists(target):
            rename(folder, build_sibling_path("replaced"))
        rename(staging_folder, folder)
    finally:
        fs.delete(resolve_hadoop_path(spark, staging_folder)[1], True)
    spark.catalog.refreshByPath(folder)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file stream sources accept only folders and globs."""
    if not is_file(spark, path):
        return path
    parent, separator, name = _escape_glob(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(to_stream_path(spark, path))
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that also picks up files moved in with old timestamps, which Spark skips by default.

    A large backlog is processed in micro-batches sized for the session, so a failure reprocesses only one batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
