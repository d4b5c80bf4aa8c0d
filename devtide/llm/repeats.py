"""Exact substring deduplication (Lee et al., 2022) using sharded, log-structured suffix arrays.

Texts are split into anchored segments, which are partitioned by their route key, so identical passages land in the
same shard regardless of their source document. Each shard adds its segments to a `SuffixIndex` in batches. Hashes are
only used for partitioning: every match is verified on the bytes.

Duplicate segments are resolved as early as possible, and only one copy is passed downstream. A passage that appears in
many documents with different context would still skew one shard, so hot routes are detected up front and split.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from devtide.llm.anchors import ANCHOR_BYTES, NARROWER_BANDS, split_segments
from devtide.llm.batches import (
    to_record_batch,
    iter_rows,
    chunk_by_size,
    use_small_batches,
    to_utf8,
    with_computed_columns,
)
from devtide.llm.corpus import document_key, wrap_with_document_key, salted_join
from devtide.llm.suffix_index import SuffixIndex
from devtide.session import shuffle_partitions
from devtide.sources.scratch import materialize

_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_PAYLOADS_SCHEMA = "shard int, parcel binary"
_SAMPLING_FACTOR = 32
_MIN_HOT_ROUTE_SIZE = 512

# A document key and a byte range within that document: (doc_id, text_hash, start, end).
Span = tuple[int | None, int, int, int]


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 2**23,
    batch_size: int = 2**13,
) -> DataFrame:
    """Remove every `length`-byte window that also occurs at another position, in the same text or in another row.

    Adds `spans`, the maximal removed ranges (`start`, `end`) of the UTF-8 text; `n_removed`, their total size; `kept`,
    the remaining bytes; and `kept_text`, those bytes decoded, dropping any character split by a span. Existing columns
    with these names are replaced. Every occurrence is removed, including the first, so duplicate rows all lose their
    shared content. Null text is treated as empty, and ids may be null or duplicated. Each task indexes about
    `shard_bytes` of text, `batch_size` segments at a time.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"Repeats must be at least {ANCHOR_BYTES} bytes long.")
    use_small_batches(docs.sparkSession)
    texts = (
        docs.select(document_key(), to_utf8())
        .select("document.*", "text")
        .filter(F.length("text") >= length)
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), shuffle_partitions(docs.sparkSession)
    )
    # A text has about two segments per `length` bytes, so this threshold is half of an average shard's segments.
    hot_routes = find_hot_routes(
        texts, length, max(total_bytes / length / n_shards, _MIN_HOT_ROUTE_SIZE)
    )

    spans = _find_repeated_spans(
        _build_shard_payloads(texts, length, hot_routes, n_shards, shard_bytes),
        length,
        batch_size,
    )
    spans_by_doc = spans.groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("covered")
    )
    joined = salted_join(
        wrap_with_document_key(docs),
        materialize(spans_by_doc, "repeats"),
        "document",
        "left",
    )
    added_schema = "spans array<struct<start: long, end: long>>, n_removed long, kept binary, kept_text string"
    deduplicated = with_computed_columns(
        joined,
        added_schema,
        lambda rows: [_remove_spans(*row) for row in rows],
        to_utf8("row.text"),
        F.col("covered"),
    )
    added_columns = [
        name for name in deduplicated.columns if name not in joined.columns
    ]
    return deduplicated.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*added_columns).columns),
        *added_columns,
    )


def find_hot_routes(texts: DataFrame, length: int, threshold: float) -> frozenset[int]:
    """Return the routes with more than `threshold` distinct segments. There are at most a few per shard.

    Hot routes only affect partitioning, never the result, so they are estimated from a sample of the texts.
    """
    hot_routes: frozenset[int] = frozenset()

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(text for (text,) in iter_rows(batches)):
            hashed_segments = {
                (route, xxh3_64_intdigest(text[start:end]) >> 1)
                for text in chunk
                for start, end, _, route in split_segments(text, length, hot_routes)
            }
            yield to_record_batch(hashed_segments, route="int64", body="int64")

    sampled_texts = texts.select("text").sample(1 / _SAMPLING_FACTOR, seed=0)
    for _ in NARROWER_BANDS:
        sampled_segments = sampled_texts.mapInArrow(
            hash_segments, "route long, body long"
        ).distinct()
        hot_rows = (
            sampled_segments.groupBy("route")
            .count()
            .filter(F.col("count") * _SAMPLING_FACTOR > threshold)
            .collect()
        )
        if not hot_rows:
            break
        hot_routes |= {row.route for row in hot_rows}
    return hot_routes


class _DuplicateTracker:
    """Detects duplicate segments and records the full span of every occurrence, including the first, as repeated."""

    def __init__(self):
        self._unreported: dict[bytes, Span | None] = {}
        self._repeated: list[Span] = []

    def is_first(self, span: Span, segment: bytes) -> bool:
        """Record the segment and return whether this is its first occurrence."""
        if segment not in self._unreported:
            self._unreported[segment] = span
            return True
        if first_span := self._unreported[segment]:
            self._repeated.append(first_span)
            self._unreported[segment] = None
        self._repeated.append(span)
        return False

    def take_repeated(self) -> list[Span]:
        """Return the merged spans of the duplicates found since the last call."""
        repeated, self._repeated = self._repeated, []
        return _merge_spans(repeated)


def _build_shard_payloads(
    texts: DataFrame,
    length: int,
    hot_routes: frozenset[int],
    n_shards: int,
    shard_bytes: int,
) -> DataFrame:
    """Build compressed payloads for each shard, holding the segments to index and spans already known to repeat."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        routed_segments = (
            (route, (*doc_key, start, end), anchor - start, text[start:end])
            for *doc_key, text in iter_rows(batches)
            for start, end, anchor, route in split_segments(text, length, hot_routes)
        )
        for chunk in chunk_by_size(
            routed_segments, lambda record: len(record[-1]), shard_bytes
        ):
            tracker, payloads = _DuplicateTracker(), defaultdict(lambda: ([], []))
            for route, span, anchor_offset, segment in chunk:
                if tracker.is_first(span, segment):
                    payloads[route % n_shards][0].append((span, anchor_offset, segment))
            for round_robin_index, span in enumerate(
                tracker.take_repeated(), chunk[0][0]
            ):
                payloads[round_robin_index % n_shards][1].append(span)
            serialized = [
                (shard, compress(pickle.dumps(payload)))
                for shard, payload in payloads.items()
            ]
            yield to_record_batch(serialized, shard="int32", parcel="binary")

    # Sort so that a retried task builds the same payloads regardless of input order. This also groups duplicates.
    sorted_texts = texts.sortWithinPartitions("text_hash", "doc_id")
    return sorted_texts.mapInArrow(
        serialize_partition, _PAYLOADS_SCHEMA
    ).repartitionById(n_shards, "shard")


def _find_repeated_spans(
    payloads: DataFrame, length: int, batch_size: int
) -> DataFrame:
    """Find the repeated spans in each shard. The returned spans may overlap."""

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        deserialized = (
            pickle.loads(decompress(payload)) for _, payload in iter_rows(batches)
        )
        index = SuffixIndex(length)
        tracker = _DuplicateTracker()
        indexed_spans = []
        for chunk in chunk_by_size(
            deserialized, lambda payload: sum(map(len, payload)), batch_size
        ):
            new_records = [
                (span, anchor_offset, segment)
                for records, _ in chunk
                for span, anchor_offset, segment in records
                if tracker.is_first(span, segment)
            ]
            repeated = [
                span for _, known_repeats in chunk for span in known_repeats
            ] + tracker.take_repeated()
            if new_records:
                spans, anchor_offsets, segments = zip(*new_records)
                indexed_spans += spans
                for segment_id, start, end in index.add(segments, anchor_offsets):
                    *doc_key, offset, _ = indexed_spans[segment_id]
                    repeated.append((*doc_key, offset + start, offset + end))
            yield to_record_batch(
                repeated, doc_id="int64", text_hash="int64", start="int64", end="int64"
            )

    return payloads.groupBy("shard").applyInArrow(find_shard_repeats, _SPANS_SCHEMA)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    ranges_by_doc = defaultdict(list)
    for doc_id, text_hash, start, end in spans:
        ranges_by_doc[doc_id, text_hash].append((start, end))
    return [
        (*doc_key, *merged)
        for doc_key, ranges in ranges_by_doc.items()
        for merged in _merge_ranges(sorted(ranges))
    ]


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, ranges: list[tuple[int, int]] | None
) -> tuple[list[tuple[int, int]], int, bytes, str]:
    spans = _merge_ranges(ranges or [])
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    fragments = [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    remaining = b"".join(fragments)
    return (
        spans,
        len(text) - len(remaining),
        remaining,
        "".join(fragment.decode(errors="ignore") for fragment in fragments),
    )
