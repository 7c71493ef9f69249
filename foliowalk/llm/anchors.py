"""Minimizer-based suffix sampling (Roberts et al., 2004): select a few suffixes that cover every window of a text.

A *window* is a fixed-length substring of one document. Its *anchor* is the start of its minimizer, the k-mer with the
lowest hash, where k is about half the window length. This depends only on the window's bytes, so equal windows have
their anchors at the same offset. Adjacent windows usually share an anchor, and together they form its *span*.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foliowalk.llm.batches import concat_ranges, mix64
from foliowalk.llm.sorted_runs import SortedRun

_NO_WINDOW = 254
# Hash and position are packed into 32 bits, so positions are relative to chunks of this size.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class AnchoredSpans:
    """The document row and the start, anchor and end byte offsets of each span, in text order."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray | slice) -> AnchoredSpans:
        return AnchoredSpans(
            self.row[indices],
            self.start[indices],
            self.anchor[indices],
            self.end[indices],
        )


@dataclass(frozen=True)
class AnchorScheme:
    """Computes anchors and sort keys for windows of ``length`` bytes.

    A span's sort key consists of its suffix (from the anchor to the span's end), its prefix (the bytes before the
    anchor), and the lengths of the two parts. Both parts are zero-padded. Sorting by this key groups equal spans and
    makes all spans that could share a window adjacent.
    """

    length: int

    def __post_init__(self) -> None:
        if not 2 <= self.length <= 160:
            raise ValueError("the length of a repeat must be between 2 and 160 bytes")

    @property
    def anchor_bytes(self) -> int:
        return self.length // 2 + 1

    @property
    def max_lead(self) -> int:
        return self.length - self.anchor_bytes

    @property
    def key_bytes(self) -> int:
        return self.length + self.max_lead + 2

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> AnchoredSpans:
        """Return the spans of the documents delimited by ``offsets``. Every window belongs to exactly one span."""
        anchor_offsets = np.full(len(data) + 1, _NO_WINDOW, np.uint8)
        positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
        for chunk_start in range(
            0, len(data) - self.length + 1, _CHUNK_SIZE - self.length + 1
        ):
            hashes = _rolling_reduce(
                data[chunk_start : chunk_start + _CHUNK_SIZE].astype(np.uint32),
                self.anchor_bytes,
                _combine_hashes,
            )
            minima = _rolling_reduce(
                (hashes & 0xFFFF0000) | positions[: len(hashes)],
                self.max_lead + 1,
                np.minimum,
            )
            anchor_offsets[chunk_start : chunk_start + len(minima)] = (
                minima & 0xFFFF
            ) - positions[: len(minima)]
        n_incomplete = np.minimum(np.diff(offsets), self.length - 1)
        anchor_offsets[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = (
            _NO_WINDOW
        )

        # Within a span, the anchor offset decreases by one from each window to the next.
        boundaries = np.flatnonzero(
            np.append(True, anchor_offsets[1:] + 1 != anchor_offsets[:-1])
        )
        is_valid = anchor_offsets[boundaries[:-1]] != _NO_WINDOW
        start = boundaries[:-1][is_valid]
        end = boundaries[1:][is_valid] + self.length - 1
        row = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
        )
        return AnchoredSpans(row, start, start + anchor_offsets[start], end)

    def fingerprints(self, data: np.ndarray, spans: AnchoredSpans) -> np.ndarray:
        """Return a 64-bit hash of the minimizer at each anchor."""
        return hash_rows(_gather_windows(data, spans.anchor, self.anchor_bytes))

    def keys(self, data: np.ndarray, spans: AnchoredSpans) -> np.ndarray:
        """Return the sort key of each span."""
        prefix_len = (spans.anchor - spans.start).astype(np.uint8)[:, None]
        suffix_len = (spans.end - spans.anchor).astype(np.uint8)[:, None]
        columns = np.arange(self.max_lead + self.length, dtype=np.uint8)
        span_bytes = _gather_windows(
            np.pad(data, (self.max_lead, self.length)), spans.anchor, len(columns)
        )
        span_bytes *= (columns >= self.max_lead - prefix_len) & (
            columns < self.max_lead + suffix_len
        )
        return np.hstack(
            [
                span_bytes[:, self.max_lead :],
                span_bytes[:, : self.max_lead],
                prefix_len,
                suffix_len,
            ]
        )

    def sizes(self, keys: np.ndarray) -> np.ndarray:
        """Return the span length in bytes for each key."""
        return keys[:, -2:].sum(axis=1, dtype=np.int64)

    def windows(self, spans: SortedRun) -> SortedRun:
        """Expand spans into a sorted run of all their windows."""
        keys = spans.keys
        n_windows = self.sizes(spans.keys) - self.length + 1
        span_bytes = np.hstack([keys[:, self.length : -2], keys[:, : self.length]])
        starts = (
            np.arange(len(keys)) * span_bytes.shape[1] + self.max_lead - keys[:, -2]
        )
        locations = np.repeat(spans.places, n_windows)
        locations["start"] = concat_ranges(spans.places["start"], n_windows)
        return SortedRun.sort(
            _gather_windows(
                span_bytes.ravel(), concat_ranges(starts, n_windows), self.length
            ),
            locations,
        )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = (hashes ^ (hashes >> 29) ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(hashes)


def _gather_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return (
        sliding_window_view(data, width)[starts]
        if len(starts)
        else np.empty((0, width), np.uint8)
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> 15)) * np.uint32(0x85EBCA6B) + right) * np.uint32(
        0x9E3779B1
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
