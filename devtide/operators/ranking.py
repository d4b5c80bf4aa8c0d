"""Select rows by rank: latest per key, top k per group and last n overall."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devtide.operators.scans import number_rows, build_quantile_slicer

_CUTOFF_ERROR = 0.001


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return `columns` (default: all) from the row with the maximum `order_by` value for each key.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    return _one_per_key(F.max_by, df, keys, order_by, columns)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return `columns` (default: all) from the row with the minimum `order_by` value for each key."""
    return _one_per_key(F.min_by, df, keys, order_by, columns)


def _one_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[Column | str] | None,
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(F.struct(*columns), order_by).alias("_chosen"))
        .select(*keys, "_chosen.*")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark pushes the filter down as a per-group limit before the shuffle, so each task emits at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, with their 1-based rank in `place`. The window only processes those rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate selecting the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rank"), value.alias("value"))
        )
    )["value"]


def last_rows(df: DataFrame, position_col: str, n: int) -> DataFrame:
    """Return the last `n` rows by a unique integer column, with their 1-based descending rank in `from_end`.

    A sort and limit would send `n` full rows from every task to a single task. Instead, approximate quantiles of the
    column give progressively tighter cutoffs, each of which retains at least `n` rows and enables file skipping.
    """
    previous_count, row_count = math.inf, df.count()
    while 2 * n < row_count < previous_count:
        fraction = max(0.0, (row_count - n - 1) / row_count - _CUTOFF_ERROR)
        (cutoff,) = df.approxQuantile(position_col, [fraction], _CUTOFF_ERROR)
        # The quantile is a double, so it may be rounded just above the 64-bit position it represents.
        df = df.filter(
            F.col(position_col) >= math.floor(math.nextafter(cutoff, -math.inf))
        )
        previous_count, row_count = row_count, df.count()
    slice_id = build_quantile_slicer(df, F.col(position_col))(F.col(position_col))
    return number_rows(
        df, [position_col], slice_id, "from_end", descending=True
    ).filter(F.col("from_end") <= n)
