"""Exact medians for groups of any size. Spark's built-in `median` collects all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are log-scaled, so about 90,000 of them cover all 64-bit values.
_BUCKETS_PER_LOG_UNIT = 1024


def with_median(
    summary: DataFrame,
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add the median of each group's non-null values to `summary` (one row per group), or null if there are none.

    `histogram` has one row per group and value with its frequency, and is read twice. Per-bucket counts locate the
    one or two buckets that contain a group's median, and only those are sorted.
    """
    group_key = F.struct(*group_cols)
    value = F.col(value_col).cast("double")
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = histogram.filter(value.isNotNull()).select(
        group_key.alias("_group"),
        bucket.alias("band"),
        value.alias("value"),
        F.col(count_col).alias("count"),
    )

    group_window = Window.partitionBy("_group")
    median_buckets = (
        bucketed.groupBy("_group", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("upto", F.sum("count").over(group_window.orderBy("band")))
        .filter(_contains_median_rank())
        .select(
            "_group", "band", "total", (F.col("upto") - F.col("count")).alias("below")
        )
    )
    bucket_window = (
        Window.partitionBy("_group", "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    medians = (
        bucketed.join(median_buckets, ["_group", "band"])
        .withColumn("upto", F.col("below") + F.sum("count").over(bucket_window))
        .filter(_contains_median_rank())
        .groupBy("_group")
        .agg(F.avg("value").alias(output_col))
    )
    return (
        summary.withColumn("_group", group_key)
        .join(medians, "_group", "left")
        .drop("_group")
    )


def _contains_median_rank() -> Column:
    """Check whether the `count` ranks ending at `upto` include the median rank (either one if `total` is even)."""
    return (2 * F.col("upto") >= F.col("total")) & (
        2 * (F.col("upto") - F.col("count")) <= F.col("total")
    )
