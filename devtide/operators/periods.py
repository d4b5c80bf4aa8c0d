"""Build validity periods and sessions from timestamped observations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devtide.functions.dates import epoch_micros, duration_to_micros, time_bucket
from devtide.operators.scans import ScanSpec, build_quantile_slicer


def validity_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into validity periods, using null-safe equality.

    Each key must have at most one observation per timestamp. Returns the key, a 1-based `period_no`, the value,
    `valid_from`, `valid_to` (null for the last period) and `records`.
    """
    micros = epoch_micros(F.col(time_col))
    scan = ScanSpec(
        [key], [time_col], build_quantile_slicer(observations, micros)(micros)
    )
    lagged = scan.max_before(
        observations.select(key, time_col, value_col),
        F.struct(time_col, value_col),
        "previous",
    )
    is_start = F.col("previous").isNull() | ~F.col("previous")[value_col].eqNullSafe(
        F.col(value_col)
    )
    numbered = scan.running_sum(lagged, is_start.cast("int"), "period_no")

    # Duplicate each period's first row into the previous period to supply its `valid_to`.
    is_end = F.col("ends")
    end_flags = F.when(
        is_start & (F.col("period_no") > 1), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        numbered.withColumn("ends", F.explode(end_flags))
        .groupBy(
            key,
            (F.col("period_no") - is_end.cast("int")).cast("int").alias("period_no"),
        )
        .agg(
            F.max(F.when(~is_end, F.col(value_col))).alias(value_col),
            F.min(time_col).alias("valid_from"),
            F.max(F.when(is_end, F.col(time_col))).alias("valid_to"),
            F.count_if(~is_end).alias("records"),
        )
    )


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, counters: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`first_ts` to `last_ts`) that are at most `gap` apart, summing `counters`.

    Intervals that start in the same `gap`-wide time bucket always share a session, so they are pre-aggregated before
    the shuffle. The window therefore processes at most one row per bucket, regardless of a key's row count.
    """
    aggregations = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    aggregations += [F.sum(counter).alias(counter) for counter in counters]
    start = epoch_micros(F.col("first_ts"))
    buckets = intervals.groupBy(key, time_bucket(start, gap).alias("slot")).agg(
        *aggregations
    )

    window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max(epoch_micros(F.col("last_ts"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_gap", start - previous_end > duration_to_micros(gap)
    )
    sessionized = flagged.withColumn("session", F.count_if("after_gap").over(window))
    return sessionized.groupBy(key, "session").agg(*aggregations).drop("session")
