"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.operators.interval_join import Side
from devtide.operators.scans import ScanSpec, build_quantile_slicer
from devtide.operators.skew_join import find_hot_keys, skew_join


def asof_join(left: Side, right: Side, tie_break: str, name: str) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The match is added as the struct column `name`, which is null if there is none. Timestamp ties are broken by the
    greatest `tie_break` value. No candidate pairs are generated: the timestamps of both sides are merged into one
    timeline per key, and the latest right row is forward-filled along it.
    """
    order_columns = [right.time, tie_break]
    sortable_row = F.struct(
        *order_columns,
        *(column for column in right.rows.columns if column not in order_columns)
    )
    right_events = right.keyed_rows().select(
        F.col(right.key).alias("_key"),
        right.micros().alias("_at"),
        sortable_row.alias("_row"),
    )
    keyed_left = left.rows.withColumns({"_key": F.col(left.key), "_at": left.micros()})
    left_keys = keyed_left.select("_key", "_at")
    events = right_events.unionByName(left_keys.dropna(), allowMissingColumns=True)

    timeline = events.groupBy("_key", "_at").agg(F.max("_row").alias("_row"))
    scan = ScanSpec(
        ["_key"], ["_at"], build_quantile_slicer(events, F.col("_at"))(F.col("_at"))
    )
    forward_filled = scan.running_max(timeline, F.col("_row"), name)
    joined = skew_join(
        keyed_left,
        forward_filled,
        "_key",
        "_at",
        how="left",
        hot=find_hot_keys(left_keys),
    )
    return joined.select(*left.rows.columns, name)
