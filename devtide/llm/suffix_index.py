"""Incremental repeat detection with sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from devtide.llm.anchors import ANCHOR_BYTES

# An indexed suffix: its position in the text buffer, its segment id, and the number of segment bytes before the anchor
# (`lead`) and from the anchor onwards (`rest`).
_SUFFIX_DTYPE = np.dtype(
    [
        ("position", np.int64),
        ("segment", np.int64),
        ("lead", np.int32),
        ("rest", np.int32),
    ]
)


class SuffixIndex:
    """An index of the suffixes starting at segment anchors, sorted by their first `length` bytes.

    Level i is either empty or the suffix array of 2^i batches. A new batch gets its own array, is merge-scanned against
    every level, and is then merged with levels of equal size, like carry propagation in a binary counter.
    """

    def __init__(self, length: int):
        self.levels: list[np.ndarray | None] = []
        self._length = length
        self._text = bytearray(length)
        self._segments = 0

    def add(
        self, segments: Sequence[bytes], anchor_offsets: Sequence[int]
    ) -> list[tuple[int, int, int]]:
        """Index a batch of segments, given the byte offset of each one's anchor, and return the repeats found.

        Each repeat is a segment id, numbered across all batches, and the byte range of that segment covered by repeated
        windows. A previously indexed segment is reported again if the new batch matches it.
        """
        batch = self._suffix_array(segments, anchor_offsets)
        anchors = self._prefixes(batch, ANCHOR_BYTES)
        has_match = _is_duplicate(anchors)
        candidates = batch[:0]
        for level in self.levels:
            if level is not None:
                level_anchors = self._prefixes(level, ANCHOR_BYTES)
                has_match |= _isin_sorted(anchors, level_anchors)
                candidates = self._merged(
                    candidates, level[_isin_sorted(level_anchors, anchors)]
                )
        self._carry(batch)
        return self._extended(self._merged(candidates, batch[has_match]))

    def _suffix_array(
        self, segments: Sequence[bytes], anchor_offsets: Sequence[int]
    ) -> np.ndarray:
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        suffixes = np.empty(len(segments), _SUFFIX_DTYPE)
        suffixes["segment"] = self._segments + np.arange(len(segments))
        suffixes["lead"] = anchor_offsets
        suffixes["rest"] = sizes - suffixes["lead"]
        suffixes["position"] = len(self._text) + np.cumsum(sizes) - suffixes["rest"]
        self._segments += len(segments)
        # Pad the buffer so that later batches cannot change the sort order of these suffixes.
        self._text += b"".join([*segments, bytes(self._length)])
        return suffixes[np.argsort(self._prefixes(suffixes, self._length))]

    def _carry(self, suffixes: np.ndarray) -> None:
        for level_index, level in enumerate(self.levels):
            if level is None:
                self.levels[level_index] = suffixes
                return
            suffixes, self.levels[level_index] = self._merged(level, suffixes), None
        self.levels.append(suffixes)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        insertion_points = np.searchsorted(
            self._prefixes(left, self._length), self._prefixes(right, self._length)
        )
        return np.insert(left, insertion_points, right)

    def _extended(self, suffixes: np.ndarray) -> list[tuple[int, int, int]]:
        """Find the repeats among sorted suffixes without enumerating pairs.

        Two windows that start `offset` bytes before their anchors are equal if they match for `offset` bytes backwards
        from the anchor and for the remaining bytes forwards. In each direction, matches form a run in a sorted array.
        """
        if not len(suffixes):
            return []
        windows = self._windows(self._length)
        forward_lcp = _common_prefix_lengths(windows[suffixes["position"]])
        backward_windows = np.ascontiguousarray(
            windows[suffixes["position"] - self._length, ::-1]
        )
        backward_order = np.argsort(_as_strings(backward_windows))
        backward_lcp = _common_prefix_lengths(backward_windows[backward_order])
        backward_rank = np.argsort(backward_order)

        max_offset = suffixes["lead"].copy()
        min_offset = self._length - suffixes["rest"]
        starts = np.zeros_like(max_offset)
        ends = np.zeros_like(max_offset)
        for offset in range(self._length - ANCHOR_BYTES + 1):
            eligible = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            forward_run_ids = np.cumsum(forward_lcp < self._length - offset)[eligible]
            backward_run_ids = np.cumsum(backward_lcp < offset)[backward_rank[eligible]]
            window_keys = forward_run_ids << 32 | backward_run_ids
            order = np.argsort(window_keys)
            repeated = eligible[order[_is_duplicate(window_keys[order])]]
            # All windows of a segment overlap at its anchor, so their union is a single range.
            starts[repeated] = max_offset[repeated] - offset
            ends[repeated] = np.maximum(ends[repeated], starts[repeated] + self._length)
        has_repeat = ends > 0
        return list(
            zip(
                suffixes["segment"][has_repeat].tolist(),
                starts[has_repeat].tolist(),
                ends[has_repeat].tolist(),
            )
        )

    def _prefixes(self, suffixes: np.ndarray, size: int) -> np.ndarray:
        return _as_strings(self._windows(size)[suffixes["position"]])

    def _windows(self, size: int) -> np.ndarray:
        return sliding_window_view(np.frombuffer(self._text, np.uint8), size)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted `values` that are present in the sorted `lookup` array."""
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted `values` that occur more than once, including first occurrences."""
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    mask[:-1] |= mask[1:]
    return mask


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
