"""Split texts at content-defined anchors so that a small set of suffixes represents every window.

A *window* is any `window_size` consecutive bytes. Its *anchor* is the position with the minimum hash (a minimizer)
among those with at least `ANCHOR_BYTES` bytes left in the window. Identical windows have the same anchor offset
wherever they occur. A *segment* is a run of consecutive windows that share an anchor. Its *partition key* is a hash of
bytes common to all its windows, so identical windows always belong to segments with the same partition key.
"""

from collections.abc import Container, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from devtide.llm.batches import HASH_MULTIPLIER

ANCHOR_BYTES = 32
# Segments with a hot key are split into bands of this many windows. Narrower bands hash more bytes, which reduces skew.
NARROWER_BANDS = (16, 1)

_WINDOWS_PER_CHUNK = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


def split_segments(
    text: bytes, window_size: int, hot_keys: Container[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, end, anchor, partition key) for segments that cover each window of the text exactly once."""

    def split_into_bands(
        first: int, last: int, anchor: int, widths: tuple[int, ...]
    ) -> Iterator[tuple[int, int, int, int]]:
        width = widths[0]
        for min_offset in range(
            (anchor - last) // width * width, anchor - first + 1, width
        ):
            max_offset = min(min_offset + width - 1, window_size - ANCHOR_BYTES)
            partition_key = (
                xxh3_64_intdigest(
                    text[anchor - min_offset : anchor - max_offset + window_size],
                    min_offset,
                )
                >> 1
            )
            band = max(first, anchor - max_offset), min(last, anchor - min_offset)
            if partition_key in hot_keys and widths[1:]:
                yield from split_into_bands(*band, anchor, widths[1:])
            else:
                yield band[0], band[1] + window_size, anchor, partition_key

    for first, last, anchor in _iter_anchor_runs(text, window_size):
        yield from split_into_bands(first, last, anchor, (window_size, *NARROWER_BANDS))


def _iter_anchor_runs(text: bytes, window_size: int) -> Iterator[tuple[int, int, int]]:
    """Yield (first window, last window, anchor) for each run of consecutive windows that share an anchor."""
    for offset in range(0, len(text) - window_size + 1, _WINDOWS_PER_CHUNK):
        anchors = _compute_anchors(
            text[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1], window_size
        )
        run_ends = np.append(
            np.flatnonzero(anchors[1:] != anchors[:-1]), len(anchors) - 1
        )
        first = 0
        for last, anchor in zip(run_ends.tolist(), anchors[run_ends].tolist()):
            yield offset + first, offset + last, offset + anchor
            first = last + 1


def _compute_anchors(text: bytes, window_size: int) -> np.ndarray:
    """Compute each window's anchor using a sliding minimum whose span doubles at each step.

    Ties resolve to the leftmost position.
    """
    num_positions = len(text) - ANCHOR_BYTES + 1
    byte_ngrams = np.ndarray(num_positions, "<u8", text, strides=(1,))
    minima = (byte_ngrams * HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint64
    )
    span = 1
    num_candidates = window_size - ANCHOR_BYTES + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima & _POSITION_MASK
