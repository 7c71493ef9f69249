"""Exact BPE merging: repeatedly merge the lowest-rank pair in each word, choosing the leftmost on ties."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foliowalk.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges
from foliowalk.llm.bpe_model import BpeModel

_TOMBSTONE = -1
# Word length buckets, in symbols, for vectorized merging. It takes quadratic time, so longer words use a heap.
_WIDTHS = (8, 12, 16, 24, 64)


class BpeMerger:
    """Applies BPE merges using array lookup tables built from a model's alphabet and merge rules."""

    def __init__(self, model: BpeModel) -> None:
        self.merges = model.merges
        self.base = max(model.vocabulary.values()) + 2
        alphabet = sorted({token[0] for token in model.vocabulary if token})
        self.alphabet = pd.Index([ord(character) for character in alphabet])
        self.pairs = pd.Index(
            [left * self.base + right for left, right in model.merges], np.int64
        )
        # A lookup miss returns index -1, so each table ends with a sentinel entry.
        self.inner_ids, self.final_ids = (
            np.array(
                [
                    *(
                        model.vocabulary.get(character + suffix, _TOMBSTONE)
                        for character in alphabet
                    ),
                    _TOMBSTONE,
                ]
            )
            for suffix in ("", model.word_suffix)
        )
        self.no_rank = np.iinfo(np.int32).max
        self.ranks, self.results = np.array(
            [*model.merges.values(), (self.no_rank, _TOMBSTONE)], np.int32
        ).T

    def __call__(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Words must be non-empty; out-of-alphabet characters are dropped."""
        offsets = lengths_to_offsets(pc.utf8_length(words.view(pa.string())).to_numpy())
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_indices = self.alphabet.get_indexer(code_points)
        symbols = self.inner_ids[char_indices]
        symbols[offsets[1:] - 1] = self.final_ids[char_indices[offsets[1:] - 1]]
        symbols, offsets = _compact(symbols, offsets)

        starts, lengths = offsets[:-1], np.diff(offsets)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            in_bucket = (prev_width < lengths) & (lengths <= width)
            positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
            mask = np.arange(width + 1) < lengths[in_bucket, None]
            padded = np.full(mask.shape, _TOMBSTONE)
            padded[mask] = symbols[positions]
            self._merge_in_step(padded)
            symbols[positions] = padded[mask]
        for word_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = self._merge_by_heap(symbols[span].tolist())
        return _compact(symbols, offsets)

    def _merge_in_step(self, padded: np.ndarray) -> None:
        """Apply merges in place, one per row per iteration. A trailing tombstone separates each row from the next."""
        symbols, width = padded.ravel(), padded.shape[1]
        next_index = np.arange(1, padded.size + 1)
        prev_index = np.arange(-1, padded.size - 1)
        merge_indices = self.pairs.get_indexer(
            symbols * self.base + np.roll(symbols, -1)
        )
        ranks = self.ranks[merge_indices]
        active_rows = np.arange(len(padded))
        while len(active_rows):
            left = active_rows * width + ranks.reshape(padded.shape)[
                active_rows
            ].argmin(axis=1)
            left = left[ranks[left] < self.no_rank]
            active_rows = left // width
            right = next_index[left]
            symbols[left], symbols[right], ranks[right] = (
                self.results[merge_indices[left]],
                _TOMBSTONE,
                self.no_rank,
            )
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            for first, second in ((before, left), (left, after)):
                merge_indices[first] = self.pairs.get_indexer(
                    symbols[first] * self.base + symbols[second]
                )
                ranks[first] = self.ranks[merge_indices[first]]

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        # The trailing tombstone is a sentinel that follows the last symbol and, at index -1, precedes the first.
        merges, symbols = self.merges, [*word, _TOMBSTONE]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols) - 1))
        heap = [
            (merge, left)
            for left, merge in enumerate(map(merges.get, pairwise(symbols)))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_index[left]
            if merges.get((symbols[left], symbols[right])) != merge:
                continue
            symbols[left], symbols[right] = merge[1], _TOMBSTONE
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            for first, second in ((before, left), (left, after)):
                if new_merge := merges.get((symbols[first], symbols[second])):
                    heappush(heap, (new_merge, first))
        return symbols[:-1]


def _compact(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        symbols[symbols != _TOMBSTONE],
        lengths_to_offsets(symbols != _TOMBSTONE)[offsets],
    )
