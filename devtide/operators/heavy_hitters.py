"""A mergeable, fixed-size frequent-items summary (Misra and Gries, 1982; Agarwal et al., 2012)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devtide.operators.ranking import top_overall


def prune_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, capacity: int
) -> DataFrame:
    """Prune `counts` (one row per key) to at most `capacity` rows by subtracting the count ranked `capacity + 1`.

    The summary can be merged with new exact counts and pruned again any number of times. After N total occurrences,
    counts are never overestimated and are underestimated by at most N / (capacity + 1), treating missing keys as 0.
    """
    # The unpartitioned window below only processes these capacity + 1 rows.
    ranked = top_overall(counts, [F.desc(count_col), *keys], capacity + 1)
    cutoff = F.max(
        F.when(F.col("place") > capacity, F.col(count_col)).otherwise(0)
    ).over(Window.partitionBy())
    return (
        ranked.withColumn(count_col, F.col(count_col) - cutoff)
        .filter(F.col(count_col) > 0)
        .select(*counts.columns)
    )
