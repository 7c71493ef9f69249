"""Front-coded runs of sorted byte strings, merged with a loser tree that tracks longest common prefixes (LCPs).

Implements the string merge sort of Bingmann, Sanders and Schimek (2020). Keys are the rows of a byte matrix at most
255 bytes wide. Each key has a location: its document id, corpus block and start offset within that block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from foliowalk.llm.batches import lengths_to_offsets

LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("block", "<i8"), ("start", "<i4")])


@dataclass(frozen=True)
class SortedRun:
    """Keys in ascending order, with their locations in ``places``."""

    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def sort(cls, keys: np.ndarray, locations: np.ndarray) -> SortedRun:
        return cls(keys, locations).take(
            np.argsort(as_fixed_width_strings(keys), kind="stable")
        )

    def take(self, indices: np.ndarray | slice) -> SortedRun:
        return SortedRun(self.keys[indices], self.places[indices])

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the number of leading bytes each key shares with the previous key."""
        differs = np.ones((len(self.keys), self.keys.shape[1] + 1), bool)
        differs[1:, :-1] = self.keys[1:] != self.keys[:-1]
        return differs.argmax(axis=1).astype(np.uint8)

    def encode(self) -> bytes:
        """Serialize and compress the run as its key count, LCP array, locations and key suffixes."""
        lcps = self.common_prefixes()
        suffixes = self.keys[
            np.arange(self.keys.shape[1], dtype=np.uint8) >= lcps[:, None]
        ]
        # Locations within a run are similar, so they compress better as byte planes.
        byte_planes = (
            np.ascontiguousarray(self.places)
            .view(np.uint8)
            .reshape(-1, LOCATION_DTYPE.itemsize)
            .T
        )
        parts = (np.array(len(lcps), "<i4"), lcps, byte_planes, suffixes)
        return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)


def as_fixed_width_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings, which NumPy sorts in unsigned byte order."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def merge_runs(encoded: Sequence[bytes], width: int) -> tuple[SortedRun, np.ndarray]:
    """Merge encoded runs, returning the merged run and the LCP array computed during the merge."""
    lcps, locations, suffixes = zip(*map(_unpack_run, encoded), strict=True)
    run_bounds = lengths_to_offsets([len(run_lcps) for run_lcps in lcps])
    lcps, locations, suffixes = (
        np.concatenate(lcps),
        np.concatenate(locations),
        b"".join(suffixes),
    )
    order, merged_lcps = loser_tree_merge(suffixes, lcps, run_bounds, width)
    return SortedRun(_decode_front_coding(suffixes, lcps, width), locations).take(
        np.array(order)
    ), np.array(merged_lcps, np.uint8)


def loser_tree_merge(
    suffixes: bytes, lcps: np.ndarray, run_bounds: np.ndarray, width: int
) -> tuple[list[int], list[int]]:
    """Merge concatenated front-coded runs without decoding them, returning the sort order and its LCP array.

    Each tree node stores the loser of its last comparison and the loser's LCP with the winner. Along the path of the
    last emitted key, all LCPs are relative to that key, as is the front coding of the next key in its run. Of two
    keys, the one with the longer LCP therefore sorts first. Bytes are compared only on a tie, and only past the
    common prefix, so they are always available in the stored suffixes.
    """
    input_lcps = lcps.tolist()
    suffix_ends = np.cumsum(width - lcps.astype(np.int64)).tolist()
    n_runs = len(run_bounds) - 1
    heads = run_bounds[:-1].tolist()
    run_ends = run_bounds[1:].tolist()
    # Sentinel LCPs: nodes start empty and win every comparison; exhausted runs lose every comparison.
    empty_lcp, exhausted_lcp = width + 1, -1
    losers = [-1] * n_runs
    loser_lcps = [empty_lcp] * n_runs
    pending_runs = list(range(n_runs))
    order, merged_lcps = [], []

    while True:
        if pending_runs:
            run = pending_runs.pop()
        lcp = input_lcps[heads[run]] if heads[run] < run_ends[run] else exhausted_lcp
        node = (run + n_runs) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    other_lcp,
                )
                if lcp == empty_lcp:
                    break
            elif other_lcp == lcp and exhausted_lcp < lcp < width:
                current_end = suffix_ends[heads[run]]
                other_end = suffix_ends[heads[losers[node]]]
                n_remaining = width - lcp
                current_suffix = int.from_bytes(
                    suffixes[current_end - n_remaining : current_end]
                )
                other_suffix = int.from_bytes(
                    suffixes[other_end - n_remaining : other_end]
                )
                loser_lcps[node] = width - (
                    (current_suffix ^ other_suffix).bit_length() + 7 >> 3
                )
                if other_suffix < current_suffix:
                    losers[node], run = run, losers[node]
            node >>= 1
        else:
            if lcp == exhausted_lcp:
                return order, merged_lcps
            order.append(heads[run])
            merged_lcps.append(lcp)
            heads[run] += 1


def _unpack_run(encoded: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    payload = zstandard.decompress(encoded)
    n_keys = int.from_bytes(payload[:4], "little")
    lcps = np.frombuffer(payload, np.uint8, n_keys, 4)
    byte_planes = np.frombuffer(
        payload, np.uint8, n_keys * LOCATION_DTYPE.itemsize, 4 + n_keys
    ).reshape(LOCATION_DTYPE.itemsize, n_keys)
    return (
        lcps,
        np.ascontiguousarray(byte_planes.T).view(LOCATION_DTYPE).ravel(),
        payload[4 + n_keys + byte_planes.size :],
    )


def _decode_front_coding(suffixes: bytes, lcps: np.ndarray, width: int) -> np.ndarray:
    """Decode front-coded keys, forward-filling each missing byte from the nearest preceding key that stores it."""
    keys = np.empty((len(lcps), width), np.uint8)
    keys[np.arange(width, dtype=np.uint8) >= lcps[:, None]] = np.frombuffer(
        suffixes, np.uint8
    )
    rows, column = np.flatnonzero(lcps), 0
    while len(rows):
        source_rows = (
            np.maximum.accumulate(np.where(np.diff(rows, prepend=-1) > 1, rows, 0)) - 1
        )
        end = lcps[rows].min()
        keys[rows, column:end] = keys[source_rows, column:end]
        rows, column = rows[lcps[rows] > end], end
    return keys
