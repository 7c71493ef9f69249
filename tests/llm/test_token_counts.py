"""Test Viterbi token counting against the unigram models in the tokenizers and SentencePiece libraries."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from foliowalk.llm.queries import PIECE_FILE, token_counts, tokenizer_path
from foliowalk.llm.token_counts import PieceCounter, count_tokens, get_piece_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def library_model(scores, byte_fallback):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


def sentencepiece_model(scores, byte_fallback):
    """Build a SentencePiece unigram model with the given scores by manually serializing its protobuf fields."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown, byte = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown),
        *(encode_piece(text, score, normal) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte)
        for value in range(256 * byte_fallback)
    ]
    return SentencePieceProcessor(
        model_proto=b"".join(pieces)
        + encode_field(2, bytes([0x98, 0x02, byte_fallback]))
    )


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))
    model = library_model(get_piece_scores(processor), True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=600, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.text("aab▁é漢", max_size=30),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_both_libraries(scores, text, byte_fallback):
    counter = PieceCounter(scores, byte_fallback)
    processor = sentencepiece_model(scores, byte_fallback)
    assert counter.count(text) == len(
        library_model(scores, byte_fallback).tokenize(text)
    )
    assert counter.count(processor.normalize(text)) == len(processor.encode(text))


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert PieceCounter(scores, False).count("abcd") == 3


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, library_count):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000), "x" * 50_000]), (3, "x")]
    result = count_tokens(
        with_clashing_columns(texts_table(spark, rows), "n_tokens"),
        tokenizer_path(PIECE_FILE),
    )
    assert_columns_preserved(result)
    assert sorted(collect_sorted_rows(result, "doc_id", "n_tokens")) == sorted(
        (i, library_count(text)) for i, text in rows
    )
    assert (
        count_tokens(texts_table(spark, []), tokenizer_path(PIECE_FILE)).collect() == []
    )


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, sample_dir, library_count
):
    expected = {
        row["doc_id"]: library_count(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    assert dict(token_counts(spark, sample_dir).collect()) == expected
