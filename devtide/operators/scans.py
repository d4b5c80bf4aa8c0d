"""Running aggregates (prefix scans) over ordered groups of any size.

A standard window sorts an entire group in one task. Here each group is range-partitioned into slices. A window runs
within each slice, and the aggregate of the preceding slices is computed from one row per slice and joined back.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devtide.session import shuffle_partitions

# Use more slices than tasks so hash partitioning stays balanced.
_SLICES_PER_TASK = 8
_MAX_SLICES = 8192


def build_quantile_slicer(
    df: DataFrame, position: Column
) -> Callable[[Column], Column]:
    """Return a function that maps an integer position to a slice id, splitting `df` into roughly equal slices.

    Scans the position column once and stores one boundary per slice.
    """
    num_slices = min(
        _SLICES_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    fractions = [i / num_slices for i in range(1, num_slices)]
    quantiles = df.select(position.alias("position")).approxQuantile(
        "position", fractions, 0.25 / num_slices
    )
    split_points = sorted(set(quantiles))
    boundaries = F.from_json(F.lit(json.dumps(split_points)), "array<double>")
    strides = F.lit(
        [2**power for power in range(len(split_points).bit_length(), -1, -1)]
    )

    def find_slice_id(value: Column) -> Column:
        def advance_index(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= value, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance_index)

    return find_slice_id


@dataclass(frozen=True, eq=False)
class ScanSpec:
    """A scan partitioned by `groups` and sorted by `order`, which must be unique within each group.

    `slices` must be non-decreasing in `order`, and determines how many rows each task sorts.
    """

    groups: Sequence[str]
    order: Sequence[str]
    slices: Column
    descending: bool = False

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the per-group cumulative sum of `value`, including the current row. `value` must be non-null."""
        return self._running(
            df,
            F.sum,
            value,
            output_col,
            lambda prefix, local: F.coalesce(prefix, F.lit(0)) + local,
        )

    def running_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the per-group cumulative maximum of `value`, including the current row and ignoring nulls."""
        return self._running(df, F.max, value, output_col, F.greatest)

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the per-group cumulative maximum of `value`, excluding the current row and ignoring nulls."""
        return self._running(df, F.max, value, output_col, F.greatest, last_row=-1)

    def _running(
        self,
        df: DataFrame,
        agg_fn: Callable[[Column], Column],
        value: Column,
        output_col: str,
        combine_fn: Callable[[Column, Column], Column],
        last_row: int = Window.currentRow,
    ) -> DataFrame:
        direction = F.desc if self.descending else F.asc
        # A single struct key lets null groups match in the join, and lets the join reuse the window's partitioning.
        sliced = df.withColumn(
            "_part", F.struct(*self.groups, self.slices.alias("_slice"))
        )

        prefix_window = (
            Window.partitionBy(*(f"_part.{group_col}" for group_col in self.groups))
            .orderBy(direction("_part._slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            sliced.groupBy("_part")
            .agg(agg_fn(value).alias("_whole"))
            .select(
                "_part", agg_fn(F.col("_whole")).over(prefix_window).alias("_before")
            )
            .filter(F.col("_before").isNotNull())
        )
        slice_window = (
            Window.partitionBy("_part")
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return (
            sliced.withColumn("_here", agg_fn(value).over(slice_window))
            .join(prefix_aggregates, "_part", "left")
            .select(
                *df.columns,
                combine_fn(F.col("_before"), F.col("_here")).alias(output_col),
            )
        )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    slice_id: Column,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`. Only per-slice counts are sent to a single task."""
    return ScanSpec((), order_by, slice_id, descending).running_sum(
        df, F.lit(1), output_col
    )
