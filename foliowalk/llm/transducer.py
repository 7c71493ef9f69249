"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), stored as flat arrays.

Each id is emitted on the earliest arc that determines it. Words with a common suffix then often have the same
remaining bytes and output ids, so those suffixes can share states.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliowalk.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

MAX_WORD_BYTES = 96

# This byte never occurs in valid UTF-8, so it is safe as an end-of-word marker.
_END_OF_WORD = b"\xff"
_N_ARRAYS = 4

_Arc = tuple[int, tuple[int, ...], int]


@dataclass(frozen=True)
class Transducer:
    """Arcs sorted by ``keys``, encoded as ``256 * state + byte``. State 0 is final and the last state is initial.

    Arc ``i`` transitions to ``targets[i]`` and emits ``ids[id_offsets[i] : id_offsets[i + 1]]``.
    """

    keys: np.ndarray
    targets: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer for UTF-8 words of at most ``MAX_WORD_BYTES`` bytes."""
        if any(len(word) > MAX_WORD_BYTES for word in lexicon):
            raise ValueError(
                f"a word of the lexicon is longer than {MAX_WORD_BYTES} bytes"
            )
        states: dict[tuple[_Arc, ...], int] = {(): 0}

        def build_suffix_path(suffix: bytes, ids: tuple[int, ...]) -> int:
            """Return the start state of a path that accepts only ``suffix`` and emits all ids on its first arc."""
            state = 0
            for byte in suffix[:0:-1]:
                state = states.setdefault(((byte, (), state),), len(states))
            return states.setdefault(((suffix[0], ids, state),), len(states))

        def build_state(
            entries: list[tuple[bytes, tuple[int, ...]]], depth: int, n_emitted: int
        ) -> int:
            """Return the state reached after the entries' common prefix of ``depth`` bytes and ``n_emitted`` ids."""
            if len(entries) == 1:
                return build_suffix_path(
                    entries[0][0][depth:], entries[0][1][n_emitted:]
                )
            arcs = []
            for byte, group in groupby(entries, lambda entry: entry[0][depth]):
                child_entries = list(group)
                output_prefix = commonprefix([ids for _, ids in child_entries])
                target = (
                    0
                    if byte == _END_OF_WORD[0]
                    else build_state(child_entries, depth + 1, len(output_prefix))
                )
                arcs.append((byte, output_prefix[n_emitted:], target))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted((word + _END_OF_WORD, tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
        )
        arcs = [
            (256 * state + byte, ids, target)
            for out_arcs, state in states.items()
            for byte, ids, target in out_arcs
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, _, target in arcs], np.int64),
            lengths_to_offsets([len(ids) for _, ids, _ in arcs]),
            np.array([token for _, ids, _ in arcs for token in ids], np.int64),
        )

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a saved transducer. All workers on the same machine share its pages."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        return cls(*np.split(data[_N_ARRAYS:], np.cumsum(data[: _N_ARRAYS - 1])))

    def to_bytes(self) -> bytes:
        """Serialize the array lengths followed by the arrays, all as little-endian 64-bit integers."""
        arrays = astuple(self)
        return (
            np.concatenate([[len(array) for array in arrays], *arrays])
            .astype("<i8")
            .tobytes()
        )

    @property
    def n_states(self) -> int:
        return int(self.keys[-1]) // 256 + 1 if len(self.keys) else 1

    def look_up(
        self, words: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorized lookup and return a mask of known words, their token ids, and each word's offset."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, b"", _END_OF_WORD)
        )
        arcs = np.zeros(len(data), np.int64)
        is_known = np.zeros(len(words), bool)

        active = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active]
        states = np.full(len(active), self.n_states - 1)
        while len(active):
            lookup_keys = 256 * states + data[positions]
            arcs[positions] = arc_indices = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            is_match = self.keys[arc_indices] == lookup_keys
            states = self.targets[arc_indices]
            is_known[active[is_match & (states == 0)]] = True
            still_active = is_match & (states != 0)
            active = active[still_active]
            positions = positions[still_active] + 1
            states = states[still_active]

        lengths = np.diff(offsets) * is_known
        arcs = arcs[concat_ranges(offsets[:-1], lengths)]
        n_ids = self.id_offsets[arcs + 1] - self.id_offsets[arcs]
        return (
            is_known,
            self.ids[concat_ranges(self.id_offsets[arcs], n_ids)],
            lengths_to_offsets(n_ids)[lengths_to_offsets(lengths)],
        )
