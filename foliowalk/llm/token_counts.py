"""Count the tokens in the best unigram segmentation of each text, without materializing the segmentation."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from foliowalk.llm.batches import BatchTransform, to_byte_strings, with_computed_columns

SPACE_MARK = "▁"
# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 700_000
_MAX_CACHED_WORD_LENGTH = 64
_MARKED_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the ``text`` column, in one pass without a shuffle.

    ``model_path`` points to a SentencePiece model on the driver. Its normaliser preprocesses the text, and its pieces
    and scores are used as a unigram vocabulary. For a BPE model, this counts the highest-scoring segmentation, which
    may differ from the one produced by its merge rules.

    Null and empty texts have 0 tokens, and BOS/EOS tokens are not counted. Rows are processed independently, so
    duplicates are preserved and empty input returns an empty DataFrame. Time and memory are linear in text length.
    """
    model_bytes = Path(model_path).read_bytes()

    def make_transform() -> BatchTransform:
        processor = SentencePieceProcessor(model_proto=model_bytes)
        counter = PieceCounter(
            get_piece_scores(processor),
            processor.is_byte(processor.piece_to_id("<0x00>")),
        )

        def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
            normalized = (
                processor.normalize(text.decode(errors="replace"))
                for text in to_byte_strings(texts)
            )
            return [pa.array([counter.count(text) for text in normalized], pa.int64())]

        return count_batch_tokens

    return with_computed_columns(docs, "text", "n_tokens bigint", make_transform)


def get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    regular_ids = [
        index
        for index in range(len(processor))
        if not any(check(index) for check in special_checks)
    ]
    return dict(
        zip(
            processor.id_to_piece(regular_ids),
            processor.get_score(regular_ids),
            strict=True,
        )
    )


class PieceCounter(dict):
    """Token counter using a Viterbi search that tracks a score and a count per position, without backpointers.

    Follows the unigram model of the tokenizers library. Scores are summed as doubles, and ties go to the path whose
    last piece starts earliest. An out-of-vocabulary character can match as unknown. With ``byte_fallback`` it counts
    as one token per UTF-8 byte; otherwise consecutive unknown characters are fused into a single token.

    If no piece spans a word boundary, every segmentation splits there. Each word is then searched independently from
    a score of 0, and this dictionary serves as a bounded cache of per-word token counts.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        super().__init__()
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self.by_word = SPACE_MARK in scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in a normalised text."""
        return (
            sum(map(self.__getitem__, _MARKED_WORD_PATTERN.findall(text)))
            if self.by_word
            else self._search(text)
        )

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        count = self._search(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _search(self, text: str) -> int:
        # The automaton yields matches ordered by end position, then by descending length.
        matches = self.automaton.iter(text)
        if not self.alphabet.issuperset(text):
            matches = heapq.merge(matches, self._unknowns(text), key=itemgetter(0))
        # Index -1 represents the empty prefix before the first character.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if n_tokens is None:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                counts[end] = counts[end - length] + n_tokens
        return counts[len(text) - 1]

    def _unknowns(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Yield a match per out-of-vocabulary character. A token count of ``None`` fuses consecutive unknowns."""
        for position, character in enumerate(text):
            if character not in self.alphabet:
                yield position, (
                    1,
                    self.unknown_score,
                    len(character.encode()) if self.byte_fallback else None,
                )
