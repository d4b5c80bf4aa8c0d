"""Grid salting for keys that are skewed on both sides of a join.

Adaptive query execution (AQE) cannot split these keys: it does not run on streams, and in batch it measures input
bytes rather than output pairs. Each hot key is split into a grid. A left record is replicated across one grid row and
a right record across one grid column, so every left-right pair for the key matches in exactly one cell.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.operators.skew_join import salt_hash
from devtide.session import shuffle_partitions

# Keep splits much smaller than a task's workload so hash partitioning stays balanced.
_SPLITS_PER_TASK = 4
# Without a minimum, every key in a small table would be flagged as hot.
_MIN_SPLIT_WORK = 1000
# Batch input does not grow like a stream, and one task produces this many pairs in about a second.
_MIN_BATCH_WORK = 1_000_000


class Salting(NamedTuple):
    """A salting plan: `measure_hot_keys` output (or None) and the minimum number of right-side splits per key.

    `base_ways` guards against undetected hot keys, at the cost of replicating every left row that many times. It does
    not apply up to `measured_until`, the time in epoch microseconds through which hot keys have been measured.
    """

    hot_keys: DataFrame | None
    base_ways: int = 1
    measured_until: int | None = None

    def applied(
        self, df: DataFrame, key: str, side: str, time: Column | None = None
    ) -> DataFrame:
        """Replicate rows and add `_{side}_salt`. Each left-right pair with equal key and `time` shares one salt."""
        splits = {"left": F.lit(1), "right": F.lit(self.base_ways)}
        if time is not None and self.measured_until is not None:
            splits["right"] = F.when(time <= self.measured_until, 1).otherwise(
                self.base_ways
            )
        hashed = df.withColumn("_spread", salt_hash(df))
        if self.hot_keys is not None:
            lookup = F.broadcast(self.hot_keys.withColumnRenamed("key", "_hot"))
            hashed = hashed.join(lookup, F.col(key) == F.col("_hot"), "left")
            splits = {
                name: F.greatest(f"{name}_ways", min_splits)
                for name, min_splits in splits.items()
            }
        other_side = "right" if side == "left" else "left"
        return (
            hashed.withColumn(f"_{side}", F.pmod("_spread", splits[side]))
            .withColumn(
                f"_{other_side}",
                F.explode(F.sequence(F.lit(0), splits[other_side] - 1)),
            )
            .select(
                *df.columns,
                (F.col("_left") * splits["right"] + F.col("_right")).alias(
                    f"_{side}_salt"
                ),
            )
        )


def measure_hot_keys(
    left_keys: DataFrame, right_keys: DataFrame, min_work: int = 0
) -> DataFrame:
    """Return `key`, `left_ways` and `right_ways` for each key that needs salting, given two single-column DataFrames.

    A key's work is the greater of its pair count and its row count. Each returned key fills at least one split of the
    total work, so there are at most four per shuffle partition regardless of data size. Grid dimensions are chosen to
    minimise replication.
    """
    all_keys = left_keys.toDF("key").withColumn("is_left", F.lit(True))
    all_keys = all_keys.unionByName(
        right_keys.toDF("key").withColumn("is_left", F.lit(False))
    )
    left = F.col("left").cast("double")
    right = F.col("right").cast("double")
    counts = (
        all_keys.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
        .withColumn("work", F.greatest(left * right, left + right))
    )
    total = counts.agg(F.sum("work")).scalar()
    capacity = F.greatest(
        total / (_SPLITS_PER_TASK * shuffle_partitions(counts.sparkSession)),
        F.lit(_MIN_SPLIT_WORK),
    )
    cells = F.col("cells")
    left_splits = F.least(
        F.greatest(F.round(F.sqrt(cells * (left + 1) / (right + 1))), F.lit(1)), cells
    ).cast("int")
    return (
        counts.withColumn("cells", F.floor(F.col("work") / capacity) + 1)
        .filter((cells > 1) & (F.col("work") >= min_work))
        .select(
            "key",
            left_splits.alias("left_ways"),
            F.ceil(cells / left_splits).cast("int").alias("right_ways"),
        )
    )


def plan_batch_salting(left_keys: DataFrame, right_keys: DataFrame) -> Salting | None:
    """Build a salting plan for a batch join from its key columns, or return None if no key needs salting."""
    hot_keys = measure_hot_keys(left_keys, right_keys, _MIN_BATCH_WORK)
    structs = [F.struct(*map(F.lit, row)) for row in hot_keys.collect()]
    return (
        Salting(
            hot_keys.sparkSession.tvf.inline(F.array(*structs)).toDF(*hot_keys.columns)
        )
        if structs
        else None
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition batch input by its join keys so AQE cannot coalesce the small partitions. No-op for streams."""
    return (
        df
        if df.isStreaming
        else df.repartition(shuffle_partitions(df.sparkSession), *keys)
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, stand_in: DataFrame | None = None
) -> DataFrame:
    """Inner join two batch DataFrames on a key that may be skewed on both sides.

    Hot keys only affect partitioning, so they can be measured on `stand_in`, a cheaper proxy for both sides.
    """
    salting = plan_batch_salting(
        *((df if stand_in is None else stand_in).select(key) for df in (left, right))
    )
    if salting is None:
        return left.join(right, key)
    left, right = (
        repartition_by_keys(
            salting.applied(df, key, side).withColumnRenamed(f"_{side}_salt", "_cell"),
            key,
            "_cell",
        )
        for df, side in ((left, "left"), (right, "right"))
    )
    return left.join(right, [key, "_cell"]).drop("_cell")
