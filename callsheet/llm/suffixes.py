"""Per-task steps of a sparse suffix sort: selecting anchors and sorting a bucket.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the leftmost
position of the n-gram with the smallest hash. Equal windows thus have anchors at the same offset.
Consecutive windows that share an anchor form a segment, made of a context before the anchor and a
suffix starting at it. Only these suffixes need sorting: about one in 140 for 400-byte windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from callsheet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
)

_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 1 << 16:
            raise ValueError(
                "The minimum length of a repeat must be 8 to 65,536 bytes."
            )

    @property
    def gram(self) -> int:
        """The n-gram size in bytes for anchor selection: a power of two near ``length / 3``."""
        return 1 << max((self.length // 3).bit_length() - 1, 3)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return five rows: each segment's text index, start, anchor, end and n-gram hash."""
        n_windows = len(data) - self.length + 1
        if n_windows <= 0:
            return np.empty((5, 0), np.int64)
        runs = np.hstack(
            [
                self._runs(data, batch_start)
                for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE)
            ]
        )
        runs = runs[:, run_offsets(runs[1])[:-1]]
        # Also split a run where its windows start to cross into the next text.
        boundaries = np.unique(
            np.concatenate([runs[0], offsets, (offsets - self.length + 1).clip(0)])
        )
        start = boundaries[:-1]
        end = boundaries[1:] + self.length - 1
        text_index = offsets.searchsorted(start, side="right") - 1
        _, anchor, gram_hash = runs[:, runs[0].searchsorted(start, side="right") - 1]
        return np.stack([text_index, start, anchor, end, gram_hash])[
            :, end <= offsets[text_index + 1]
        ]

    def repeated(self, suffixes: SortedStrings, contexts: SortedStrings) -> np.ndarray:
        """Return each segment's min and max context length over windows found in another segment.

        Contexts are read backwards from the anchor. Both values are -1 if no window is duplicated.
        """
        min_context, max_context = bounds = np.full((2, len(suffixes.order)), -1)
        suffix_lcp = suffixes.longest_shared()
        context_lcp = contexts.longest_shared()
        for context_length in range(self.length - self.gram + 1):
            suffix_length = self.length - context_length
            rows = np.flatnonzero(
                (context_lcp >= context_length) & (suffix_lcp >= suffix_length)
            )
            window_keys = (
                suffixes.classes(suffix_length)[rows] << 32
                | contexts.classes(context_length)[rows]
            )
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            rows = rows[counts[inverse] > 1]
            min_context[rows[max_context[rows] < 0]] = context_length
            max_context[rows] = context_length
        return bounds

    def _runs(self, data: np.ndarray, batch_start: int) -> np.ndarray:
        """Return the start, anchor and hash of each run of same-anchor windows in one batch."""
        data = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.length - 1]
        hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
        width = 8
        while width < self.gram:
            hashes = mix64(hashes[:-width] * np.uint64(3) + hashes[width:])
            width = 2 * width

        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        grams_per_window = self.length - self.gram + 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = run_offsets(minimizers)[:-1]
        anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        return np.stack(
            [
                batch_start + starts,
                batch_start + anchors,
                hashes[anchors].view(np.int64),
            ]
        )


class SortedStrings:
    """The sort ``order`` of byte strings and their longest common prefix (LCP) array ``shared``."""

    def __init__(self, strings: list[bytes]) -> None:
        self._lengths = lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = 8 * (lengths.max() // 8 + 1)
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        # Break ties by length, to distinguish strings that differ only in trailing zero bytes.
        self.order = multikey_quicksort(
            np.column_stack([padded.view(">u8"), lengths.view("u8")])
        )
        self._place = self.order.argsort()

        padded = padded[self.order]
        lengths = lengths[self.order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
        self.shared = np.append(0, lcp)

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per string, equal for strings sharing a prefix of ``length`` bytes."""
        return np.cumsum(self.shared < length)[self._place]

    def longest_shared(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return np.maximum(self.shared, np.append(self.shared[1:], 0))[self._place]

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order."""
        first_length, last_length = self._lengths[self.order[[0, -1]]]
        lcp_with_first = np.minimum.accumulate(np.append(first_length, self.shared[1:]))
        lcp_with_last = np.minimum.accumulate(
            np.append(last_length, self.shared[:0:-1])
        )[::-1]
        return np.maximum(lcp_with_first, lcp_with_last)[self._place]


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, following Bentley and Sedgewick (1997).

    Each unsorted range is three-way partitioned around a pivot in one column, and only the equal
    partition advances to the next column. Each step is vectorized across all ranges.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start, size, column = np.array([[0], [len(keys)], [0]])
    while (unsorted := (size > 1) & (column < keys.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        column = column[unsorted]
        positions = concat_ranges(start, size)
        range_ids = offsets_to_row_indices(lengths_to_offsets(size))
        rows = order[positions]
        key = keys[rows, column[range_ids]]
        pivot = keys[order[start + rng.integers(size)], column][range_ids]
        partition_ids = 3 * range_ids + (key >= pivot) + (key > pivot)
        order[positions] = rows[partition_ids.argsort(kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(start)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        size = partition_sizes.ravel()
        column = (column[:, None] + [0, 1, 0]).ravel()
    return order
