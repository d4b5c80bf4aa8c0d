"""SparkSession helpers. Library functions work in any session, regardless of its time zone or ANSI mode."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "devtide") -> SparkSession:
    """Build the session for command-line runs. Master and resources come from spark-submit."""
    settings = {
        "spark.ui.enabled": "false",
        # Without this, Spark records average block sizes above 2,000 partitions, which hides skew from AQE.
        "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    }
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    if is_local(spark) and not shared_folder(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="devtide-"))
    return spark


def shared_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, if set, for files that all executors must be able to access."""
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
