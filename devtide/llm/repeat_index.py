"""Incremental substring deduplication against a log-structured index that is persisted between jobs.

Each level is a table of the distinct anchored segments of 2^i consecutive batches. The levels for n batches correspond
to the set bits of n, so there are at most log2(n) + 1 levels, a segment is rewritten at most that many times, and no
manifest is needed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.llm.anchors import ANCHOR_BYTES, split_segments
from devtide.llm.batches import (
    to_record_batch,
    iter_rows,
    chunk_by_size,
    use_small_batches,
    to_utf8,
)
from devtide.llm.corpus import lookup_join
from devtide.llm.repeats import remove_repeats
from devtide.sources.files import find_committed_attempt, write_once
from devtide.sources.scratch import Scratch, materialize

_LEVEL_SCHEMA = "route long, segment binary"


class RepeatIndex:
    """An index of every `length`-byte window in the batches added so far, stored in a folder shared by all executors.

    Levels are immutable. Once compacted into a larger level, they are only read to replay an old batch, and can be
    cleaned up by a retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 400):
        if length < ANCHOR_BYTES:
            raise ValueError(f"Repeats must be at least {ANCHOR_BYTES} bytes long.")
        self._spark = spark
        self._folder = f"{folder.rstrip('/')}/length-{length}"
        self._length = length

    def add(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index batch 0, 1, 2, ... and return its rows as `remove_repeats` would over all batches up to this one.

        Earlier batches are not reprocessed, so a passage that was unique when first seen stays in that batch's output.
        Edge-case rows and empty batches are handled as in `remove_repeats`. The call is idempotent: retrying a batch,
        for example after a failure, returns the same rows and leaves the index unchanged.
        """
        if batch_id < 0:
            raise ValueError("Batches are numbered from 0.")
        use_small_batches(self._spark)
        level_folders = {
            batches: self._stored(batches) for batches in level_batches(batch_id)
        }
        compacted_batches = level_batches(batch_id + 1)[-1]
        with Scratch(self._spark, "repeat-index") as scratch:
            new_segments = scratch.save(_segments(docs, self._length))
            earlier_segments = materialize(
                _filter_by_shared_routes(
                    self._read(*level_folders.values()), new_segments, scratch
                ),
                "earlier-segments",
            )
            to_compact = self._read(
                *(
                    folder
                    for batches, folder in level_folders.items()
                    if batches.start in compacted_batches
                )
            )
            compacted = (
                to_compact.union(new_segments).distinct().sortWithinPartitions("route")
            )
            write_once(compacted, self._stem(compacted_batches))
        return _remove_repeats_against(docs, earlier_segments, self._length)

    def _stem(self, batches: range) -> str:
        return f"{self._folder}/batches-{batches[0]}-to-{batches[-1]}"

    def _stored(self, batches: range) -> str:
        folder = find_committed_attempt(self._spark, self._stem(batches))
        if folder is None:
            raise ValueError(
                f"Batch {batches[-1]} has not been added to {self._folder}."
            )
        return folder

    def _read(self, *folders: str) -> DataFrame:
        return self._spark.read.schema(_LEVEL_SCHEMA).parquet(*folders)


def level_batches(n_batches: int) -> list[range]:
    """Return the range of batches in each level of an index of `n_batches`, largest level first."""
    sizes = [
        1 << bit
        for bit in reversed(range(n_batches.bit_length()))
        if n_batches >> bit & 1
    ]
    return [range((n_batches & -size) - size, n_batches & -size) for size in sizes]


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """Split the texts into anchored segments, deduplicating within each chunk."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for (text,) in iter_rows(batches))
        segments = (
            (route, text[start:end])
            for text in texts
            for start, end, _, route in split_segments(text, length, ())
        )
        for chunk in chunk_by_size(segments, lambda segment: len(segment[1])):
            yield to_record_batch(dict.fromkeys(chunk), route="int64", segment="binary")

    return docs.select(to_utf8()).mapInArrow(split_partition, _LEVEL_SCHEMA)


def _filter_by_shared_routes(
    stored_segments: DataFrame, new_segments: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the stored segments that could share a window with the new segments.

    The route keys are joined on their own first, to keep the segment bytes out of that shuffle.
    """
    shared_routes = scratch.save(
        stored_segments.select("route")
        .distinct()
        .join(new_segments.select("route").distinct(), "route")
    )
    return lookup_join(stored_segments, shared_routes, "route", "left_semi")


def _remove_repeats_against(
    docs: DataFrame, earlier_segments: DataFrame, length: int
) -> DataFrame:
    """Run `remove_repeats` on `docs` together with `earlier_segments`, and return only the rows of `docs`."""
    texts = docs.select("doc_id", to_utf8(), F.struct("*").alias("row"))
    combined = texts.unionByName(
        earlier_segments.select(F.col("segment").alias("text")),
        allowMissingColumns=True,
    )
    deduplicated = remove_repeats(combined, length).filter(F.col("row").isNotNull())
    added_columns = deduplicated.drop(*texts.columns).columns
    return deduplicated.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*added_columns).columns),
        *added_columns,
    )
