"""Exact per-line counts for a batch of texts, and the features derived from them for the line labeller."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foliowalk.llm.batches import to_binary_array, to_byte_strings, lengths_to_offsets

SYMBOLS = b"#*$%&|<>"

# Byte classes. Each non-ASCII character counts once, as a letter; its remaining bytes are UTF-8 continuation bytes.
(
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SYMBOL,
    _STOP,
    _EXCLAMATION,
    _OTHER,
    _SPACE,
    _CONTINUATION,
) = range(9)
_BYTE_CLASS_MEMBERS = {
    _SPACE: b" \t\n\v\f\r",
    _CONTINUATION: range(0x80, 0xC0),
    _LETTER: [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)],
    _CAPITAL: range(ord("A"), ord("Z") + 1),
    _DIGIT: b"0123456789",
    _SYMBOL: SYMBOLS,
    _STOP: b".?",
    _EXCLAMATION: b"!",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTE_CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)

N_FEATURES = 15


@dataclass(frozen=True)
class LineMetrics:
    """Metrics for non-blank lines. The lines of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``number`` is the zero-based line number in the text, counting blank lines, and ``kinds`` counts a line's
    non-whitespace characters by class. A line is a duplicate if it equals an earlier line of the same text.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text, and ``n_echoes`` counts words
    equal to the previous word on the line.
    """

    offsets: np.ndarray
    number: np.ndarray
    kinds: np.ndarray
    first_kind: np.ndarray
    last_kind: np.ndarray
    is_duplicate: np.ndarray
    n_words: np.ndarray
    n_repeat_words: np.ndarray
    n_echoes: np.ndarray

    @property
    def word_chars(self) -> np.ndarray:
        return self.kinds.sum(axis=1)

    @property
    def n_symbols(self) -> np.ndarray:
        return self.kinds[:, _SYMBOL]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-line count for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def features(self) -> np.ndarray:
        """Return ``N_FEATURES`` structural, non-lexical features per line, scaled to roughly the unit range."""
        n_chars = np.maximum(self.word_chars, 1)
        # Ratios are noisy on short lines, so smooth them with a pseudocount of plain letters.
        class_ratios = self.kinds[:, _CAPITAL:] / (n_chars[:, None] + 10)
        return np.column_stack(
            [
                np.ones(len(n_chars)),
                4 * class_ratios,
                np.log(self.n_words) / 3,
                np.log(n_chars / self.n_words),
                self.first_kind == _CAPITAL,
                self.last_kind == _STOP,
                self.last_kind == _SYMBOL,
                self.is_duplicate,
                self.n_repeat_words / self.n_words,
                4 * self.n_echoes / self.n_words,
            ]
        )


def measure_lines(texts: pa.Array) -> LineMetrics:
    """Compute line metrics for full texts. Null counts as empty. Words and lines are compared by bytes, not hashes."""
    terminated_texts = [text + b"\n" for text in to_byte_strings(texts)]
    buffer = b"".join(terminated_texts)
    data = np.frombuffer(buffer, np.uint8)
    byte_classes = np.frombuffer(buffer.translate(_BYTE_CLASS_TABLE), np.uint8)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    first_lines = np.searchsorted(
        line_offsets, lengths_to_offsets([len(text) for text in terminated_texts])
    )

    in_word = byte_classes != _SPACE
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    line_word_offsets = np.searchsorted(word_starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(line_word_offsets))
    first_words = line_word_offsets[nonblank_lines]
    n_words = np.diff(line_word_offsets)[nonblank_lines]
    line_to_text = np.searchsorted(first_lines, nonblank_lines, "right") - 1

    word_codes = _codes(
        to_binary_array(data[in_word], lengths_to_offsets(word_ends - word_starts))
    )
    repeats_previous = np.diff(word_codes, prepend=-1) == 0
    repeats_previous[first_words] = False
    in_repeated_trigram = _in_repeated_window(
        word_codes, np.repeat(line_to_text, n_words)
    )
    line_codes = _codes(to_binary_array(data, line_offsets))[nonblank_lines]
    is_duplicate = np.ones(len(nonblank_lines), bool)
    is_duplicate[
        np.unique(line_to_text * len(line_offsets) + line_codes, return_index=True)[1]
    ] = False

    # Blank lines contain only whitespace, so grouping them with the preceding line does not change its counts.
    class_counts = [
        np.add.reduceat(
            byte_classes == byte_class, line_offsets[nonblank_lines], dtype=np.int32
        )
        for byte_class in range(_SPACE)
    ]
    return LineMetrics(
        offsets=np.searchsorted(nonblank_lines, first_lines),
        number=nonblank_lines - first_lines[line_to_text],
        kinds=np.column_stack(class_counts),
        first_kind=byte_classes[word_starts[first_words]],
        last_kind=byte_classes[word_ends[first_words + n_words - 1] - 1],
        is_duplicate=is_duplicate,
        n_words=n_words,
        n_repeat_words=np.add.reduceat(
            in_repeated_trigram, first_words, dtype=np.int64
        ),
        n_echoes=np.add.reduceat(repeats_previous, first_words, dtype=np.int64),
    )


def _codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(word_codes: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    base = word_codes.max(initial=0) + 1
    bigram_codes = _codes(
        (word_to_text[:-2] * base + word_codes[:-2]) * base + word_codes[1:-1]
    )
    trigram_starts = np.flatnonzero(word_to_text[:-2] == word_to_text[2:])
    trigram_codes = _codes((bigram_codes * base + word_codes[2:])[trigram_starts])
    repeated_starts = trigram_starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    mask = np.zeros(len(word_codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
