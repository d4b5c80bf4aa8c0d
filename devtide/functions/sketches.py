"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch and a standard error of about 0.8%. Small groups take far less space.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _LOG_REGISTERS)
