"""Helpers for applying Python functions to full texts on executors, in batches of a few megabytes."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

Item = TypeVar("Item")

# Fibonacci hashing multiplier: an odd number near 2^64 / golden ratio that spreads integers across the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `_CHUNK_BYTES` unless the session already configures a batch size.

    Spark's default 64 MB batch is held in several copies off-heap. The setting must stay in place because DataFrames
    are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _CHUNK_BYTES)


def to_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def chunk_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    target_size: int = _CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Group items into chunks in order, yielding each chunk as soon as its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(size_fn(item), 1)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def to_record_batch(rows: Collection[tuple], **column_types: str) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch with the given column names and Arrow types."""
    return pa.RecordBatch.from_struct_array(
        pa.array(list(rows), pa.struct(column_types.items()))
    )


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[[list[tuple]], Sequence[tuple]],
    text_col: Column,
    *extra_cols: Column
) -> DataFrame:
    """Add the columns declared in `schema_ddl` using an Arrow UDF, replacing existing columns of the same name.

    `batch_fn` takes a list of `(text_col, *extra_cols)` value tuples and returns one output tuple per input. This
    needs no shuffle, and all other columns stay in the JVM.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_fields_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_size(
            iter_rows(map(pa.RecordBatch.from_struct_array, batches)),
            lambda row: len(row[0]),
        ):
            yield pa.array(batch_fn(chunk), arrow_type)

    result = compute_fields_udf(F.struct(text_col, *extra_cols))
    return df.withColumns({name: result[name] for name in schema.names})


def with_columns_from_text(
    df: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[[list[bytes]], Sequence[tuple]],
    column: str = "text",
) -> DataFrame:
    """Apply `with_computed_columns` to a single text column, passed as UTF-8 bytes with null treated as empty."""
    return with_computed_columns(
        df,
        schema_ddl,
        lambda chunk: batch_fn([text for (text,) in chunk]),
        to_utf8(column),
    )
