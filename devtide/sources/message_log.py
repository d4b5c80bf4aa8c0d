"""Append-only topics, published in batch loads, with contiguous message offsets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.scans import ScanSpec, build_quantile_slicer
from devtide.operators.skew_join import skew_join
from devtide.schemas import MESSAGE
from devtide.sources.files import (
    base_name,
    is_committed,
    list_paths_with_prefix,
    write_once,
)

_LOAD_PREFIX = "load-"


@dataclass(frozen=True)
class MessageLog:
    """A folder-backed log in which each message's `seq` is its zero-based offset within its topic."""

    folder: str

    def append(self, messages: DataFrame, load_id: int) -> None:
        """Append messages after all earlier loads, ordered by their unique `seq`. Retries are idempotent."""
        spark = messages.sparkSession
        load_name = f"{_LOAD_PREFIX}{load_id:012d}"
        committed_loads = [
            base_name(folder).partition(".")[0] for folder in self._loads(spark)
        ]
        if load_name in committed_loads:
            return
        if committed_loads and load_name < committed_loads[0]:
            raise ValueError(
                f"{self.folder} is past load {load_id}, which would change the offsets of later messages."
            )
        end_offsets = (
            self.read(spark).groupBy("topic").agg(F.count("*").alias("published"))
        )
        scan_spec = ScanSpec(
            ["topic"],
            ["seq"],
            build_quantile_slicer(messages, F.col("seq"))(F.col("seq")),
        )
        ranked = skew_join(
            scan_spec.running_sum(messages, F.lit(1), "place"),
            end_offsets,
            "topic",
            how="left",
        )
        offset = F.coalesce("published", F.lit(0)) + F.col("place") - 1
        output_df = (
            ranked.withColumn("seq", offset)
            .select(*MESSAGE.names)
            .sortWithinPartitions("topic", "seq")
        )
        write_once(output_df, f"{self.folder}/{load_name}")

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read committed messages from the given topics, or from all topics if none are given."""
        loads = self._loads(spark)
        messages = (
            spark.read.schema(MESSAGE).parquet(*loads)
            if loads
            else spark.createDataFrame([], MESSAGE).limit(0)
        )
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages

    def _loads(self, spark: SparkSession) -> list[str]:
        return [
            path
            for path in list_paths_with_prefix(spark, f"{self.folder}/{_LOAD_PREFIX}")
            if is_committed(spark, path)
        ]
