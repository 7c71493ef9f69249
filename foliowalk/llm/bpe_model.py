"""A BPE model loaded from a tokenizer file: pre-tokenization, merge rules and token id decoding."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from foliowalk.llm.batches import (
    to_binary_array,
    to_byte_strings,
    flatten_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

_CHUNK_LIST_TYPE = pa.list_(pa.binary())
# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Even when whitespace is preserved, a space or newline after a visible ASCII character is always a word boundary.
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?=[ \n])")
# Latin and Cyrillic letters, which never combine with adjacent characters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, (*range(0x250), *range(0x400, 0x460))))
)


@dataclass(frozen=True)
class BpeModel:
    """A BPE tokenizer model. ``merges`` maps a pair of token ids to its merge rank and merged token id.

    Normalization and pre-tokenization are delegated to the tokenizers library, as they depend on its Unicode tables.
    """

    vocabulary: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_tokens: dict[bytes, int]
    word_suffix: str
    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer
    decodes_bytes: bool

    @classmethod
    def load(cls, path: str) -> BpeModel:
        """Load a tokenizer file that is either fully byte-level, or drops whitespace and has no decoder.

        Truncation, padding and post-processing are ignored. Other settings that would change token ids are rejected.
        """
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model.get("type", "BPE") != "BPE"
            or any(map(model.get, unsupported))
            or not tokenizer.pre_tokenizer
        ):
            raise ValueError(f"{path} is no plain BPE model with a pre-tokenizer")
        match_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if tokenizer.normalizer else []),
        )
        if any(token[flag] for token in added_tokens for flag in match_flags):
            raise ValueError(f"{path} has added tokens that are not matched literally")

        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        bpe_model = cls(
            vocabulary=vocabulary,
            merges=merges,
            special_tokens={
                token["content"].encode(): token["id"] for token in added_tokens
            },
            word_suffix=model.get("end_of_word_suffix") or "",
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
            decodes_bytes=config["decoder"] is not None,
        )
        probe = b"It's a  probe,\t of\v\f white\r\n\n space . \n"
        (chunks,) = bpe_model.chunks(pa.array([probe], pa.string())).to_pylist()
        chunk_words = [word for chunk in chunks for word in bpe_model.words(chunk)]
        if chunk_words != bpe_model.words(probe) or (
            bpe_model.decodes_bytes and config["decoder"]["type"] != "ByteLevel"
        ):
            raise ValueError(
                f"{path} splits or decodes text in a way that is not supported"
            )
        return bpe_model

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at whitespace and special tokens into byte *chunks* that can be encoded independently."""
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        special_pattern = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        if not self.decodes_bytes and not special_pattern.search(
            flatten_bytes(texts)[0]
        ):
            return pc.ascii_split_whitespace(texts.fill_null("")).cast(_CHUNK_LIST_TYPE)

        def split_text(text: bytes) -> list[bytes]:
            split_whitespace = (
                _BEFORE_SPACE.split if self.decodes_bytes else bytes.split
            )
            text_chunks = []
            for position, part in enumerate(special_pattern.split(text)):
                text_chunks += [part] if position % 2 else split_whitespace(part)
            return text_chunks

        return pa.concat_arrays(
            [
                pa.array([split_text(text)], _CHUNK_LIST_TYPE)
                for text in to_byte_strings(texts)
            ]
        )

    def words(self, chunk: bytes) -> list[str]:
        """Normalize a chunk that is not a special token and split it into words. Merges never cross word boundaries."""
        text = chunk.decode(errors="replace")
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def spellings(self) -> list[bytes | None]:
        """Return the decoded bytes for each token id, or None for unused ids."""
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = {
            0x100 + position: byte for position, byte in enumerate(remapped_bytes)
        }
        id_to_bytes = {
            token_id: content for content, token_id in self.special_tokens.items()
        }
        for token, token_id in self.vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = (
                    token.translate(byte_decoder).encode("latin-1")
                    if self.decodes_bytes
                    else token.encode()
                )
        return [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]


class PreTokenizer:
    """Vectorized version of :meth:`BpeModel.words`.

    Most chunks are plain letters with optional trailing punctuation. The tokenizers library maps those letters
    independently, so it is called only once per letter and per distinct suffix. Models that behave differently fall
    back to one call per chunk.
    """

    def __init__(self, model: BpeModel) -> None:
        self.model = model
        letter_map = {
            letter: words[0]
            for letter in _PLAIN_LETTERS
            if len(words := model.words(letter.encode())) == 1
        }
        self.spellings = pa.array(
            [
                letter_map.get(chr(code_point), "")
                for code_point in range(ord(max(_PLAIN_LETTERS)) + 1)
            ]
        )
        letters = "".join(letter_map)
        self.plain = f"^[{letters}]+[[:punct:]]*$"
        self.by_letter = model.words(f"{letters}?!".encode()) == [
            "".join(letter_map.values()),
            *model.words(b"?!"),
        ]

    def __call__(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the UTF-8 encoded words of each chunk."""
        (data, offsets), texts = flatten_bytes(chunks), chunks.view(pa.string())
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, self.plain)) & self.by_letter
        )
        stems = pc.ascii_rtrim(texts.filter(is_plain), punctuation)
        code_points = np.frombuffer(
            flatten_bytes(stems)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        mapped_bytes, letter_offsets = flatten_bytes(self.spellings.take(code_points))
        stem_words = to_binary_array(
            mapped_bytes,
            letter_offsets[lengths_to_offsets(pc.utf8_length(stems).to_numpy())],
        )

        suffix_lengths = np.diff(offsets)
        suffix_lengths[is_plain] -= pc.binary_length(stems).to_numpy()
        suffixes = to_binary_array(
            data[concat_ranges(offsets[1:] - suffix_lengths, suffix_lengths)],
            lengths_to_offsets(suffix_lengths),
        ).dictionary_encode()
        suffix_words = pa.array(
            map(self.model.words, suffixes.dictionary.to_pylist()), _CHUNK_LIST_TYPE
        )

        parts = pa.concat_arrays(
            [to_list_array(stem_words, lengths_to_offsets(is_plain)), suffix_words]
        )
        part_indices = np.column_stack(
            [np.arange(len(chunks)), len(chunks) + suffixes.indices.to_numpy()]
        )
        return concat_lists(
            parts.take(part_indices.ravel()), 2 * np.arange(len(chunks) + 1)
        )
