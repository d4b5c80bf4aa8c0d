"""Equi-join that handles arbitrarily skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from devtide.session import shuffle_partitions

# Maps a salt bucket count to the hashes of the hot keys that use it.
HotKeys = dict[int, list[int]]

_MIN_HOT_ROWS = 20_000
_SAMPLED_PER_HOT_KEY = 100
# Hash partitioning only balances the load with several salt buckets per task and many buckets overall.
_SALT_BUCKETS_PER_TASK = 8
_MIN_SALT_BUCKETS = 1024


def find_hot_keys(keys: DataFrame) -> HotKeys:
    """Find keys with more than half the average rows per task, given a DataFrame of only the key columns.

    A fixed number of salt buckets is allocated in proportion to key frequency, regardless of data size. Hot keys only
    affect partitioning, never the result, so a cheap approximation is enough, such as a key column before deduplication.
    """
    num_partitions = shuffle_partitions(keys.sparkSession)
    total_rows = keys.count()
    hot_threshold = max(total_rows / (2 * num_partitions), _MIN_HOT_ROWS)
    if total_rows < 2 * hot_threshold:
        return {}
    fraction = _SAMPLED_PER_HOT_KEY / hot_threshold
    counts = keys.sample(fraction, seed=0).groupBy(F.xxhash64(*keys.columns)).count()
    hot: HotKeys = {}
    for key_hash, count in counts.filter(
        F.col("count") >= _SAMPLED_PER_HOT_KEY
    ).collect():
        num_buckets = (
            count
            / (fraction * total_rows)
            * max(_SALT_BUCKETS_PER_TASK * num_partitions, _MIN_SALT_BUCKETS)
        )
        hot.setdefault(2 ** math.ceil(math.log2(num_buckets)), []).append(key_hash)
    return hot


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    *keys: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `rows.join(other, keys, how)` for inner and left join types, without sending a hot key to a single task.

    With `hot` from `find_hot_keys`, those keys are salted: their rows are split into buckets, and the matching rows of
    `other` are replicated to each bucket. Omitting `hot` leaves skew handling to adaptive query execution (AQE), which
    suits lookup tables that Spark is likely to broadcast. AQE never splits a join that shares its shuffle with an
    aggregate, so in that case the join uses an expression equivalent to the key instead of the key itself.
    """
    if hot:
        salted_rows, replicated_other = _add_salt(rows, other, keys, hot)
        return skew_join(
            salted_rows, replicated_other, *keys, "_salt", how=how, hot={}
        ).drop("_salt")

    def join_key(name: str) -> Column:
        return F.greatest(name, name) if hot is None else F.col(name)

    renamed_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        join_key(key) == join_key(other_key) for key, other_key in renamed_keys.items()
    ]
    return rows.join(other.withColumnsRenamed(renamed_keys), join_conditions, how).drop(
        *renamed_keys.values()
    )


def _add_salt(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    num_buckets = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot.items()),
        F.lit(1),
    )
    return (
        rows.withColumn("_salt", F.pmod(salt_hash(rows), num_buckets)),
        other.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def salt_hash(rows: DataFrame) -> Column:
    """Hash each row's atomic columns and input partition ID. This spreads duplicate rows and is stable across retries."""
    atomic_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    return F.hash(F.spark_partition_id(), *atomic_columns)
