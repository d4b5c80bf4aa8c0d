"""Bucketed interval join: match rows with equal keys and timestamps within a given interval.

Joining on the key alone would compare every pair of a key's rows in a single task. Instead, time is split into buckets
twice as wide as the interval. Each row's window overlaps exactly two buckets, and the bucket is part of the join key.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.functions.dates import (
    epoch_micros,
    duration_to_interval,
    duration_to_micros,
    time_bucket,
)
from devtide.operators.grid_salting import Salting, repartition_by_keys
from devtide.schemas import UTC_TIME


class Side(NamedTuple):
    """One input of a time-based join: a DataFrame and the names of its join key and timestamp columns."""

    rows: DataFrame
    key: str
    time: str

    def with_rows(self, df: DataFrame) -> "Side":
        """Return a `Side` for `df` with the same key and timestamp columns."""
        return Side(df, self.key, self.time)

    def carrying(self, *columns: str) -> "Side":
        """Project this side to its key, its timestamp and the given columns."""
        return self.with_rows(self.rows.select(self.key, self.time, *columns))

    def keyed_rows(self) -> DataFrame:
        """Drop rows with a null key or timestamp, which can never match."""
        return self.rows.filter(
            F.col(self.key).isNotNull() & F.col(self.time).isNotNull()
        )

    def micros(self) -> Column:
        """Return the timestamp as epoch microseconds, whether or not its type has a time zone."""
        is_ntz = self.rows.schema[self.time].dataType == UTC_TIME
        return epoch_micros(F.col(self.time)) if is_ntz else F.unix_micros(self.time)


def window_bucket(micros: Column, within: timedelta) -> Column:
    """Return a timestamp's bucket. Buckets are one window wide, so a window's bounds fall in adjacent buckets."""
    if within <= timedelta(0):
        raise ValueError("The span of an interval join must be positive.")
    return time_bucket(micros, 2 * within)


def window_bounds(micros: Column, within: timedelta) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds, in microseconds, of the window centred on a timestamp."""
    return micros - duration_to_micros(within), micros + duration_to_micros(within)


def interval_join(
    left: Side, right: Side, within: timedelta, salting: Salting | None = None
) -> DataFrame:
    """Join rows with equal keys whose timestamps differ by at most `within`. Supports batch and streaming input.

    The sides must have distinct column names. Each left row is duplicated, so pass the smaller side as `left`.
    Use `salting` to split keys that are still skewed within a bucket.
    """
    buckets = F.array(
        *(
            window_bucket(bound, within)
            for bound in window_bounds(left.micros(), within)
        )
    )
    left_df = left.keyed_rows().withColumn("_left_bucket", F.explode(buckets))
    right_df = right.keyed_rows().withColumn(
        "_right_bucket", window_bucket(right.micros(), within)
    )
    join_conditions = [
        F.col(left.key) == F.col(right.key),
        F.col("_left_bucket") == F.col("_right_bucket"),
        F.col(right.time) >= F.col(left.time) - duration_to_interval(within),
        F.col(right.time) <= F.col(left.time) + duration_to_interval(within),
    ]
    if salting is not None:
        # Salt by the earliest timestamp whose window overlaps the bucket, which is the same for both rows of a pair.
        left_df = salting.applied(
            left_df,
            left.key,
            "left",
            F.col("_left_bucket") - duration_to_micros(within),
        )
        left_df = repartition_by_keys(left_df, left.key, "_left_bucket", "_left_salt")
        right_df = salting.applied(
            right_df,
            right.key,
            "right",
            F.col("_right_bucket") - duration_to_micros(within),
        )
        right_df = repartition_by_keys(
            right_df, right.key, "_right_bucket", "_right_salt"
        )
        join_conditions.append(F.col("_left_salt") == F.col("_right_salt"))
    return left_df.join(right_df, join_conditions).select(
        *left.rows.columns, *right.rows.columns
    )
