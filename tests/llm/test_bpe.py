"""Test BPE encoding and decoding against the tokenizers library, and the transducer in isolation."""

import hashlib
import json
from pathlib import Path
from string import punctuation

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliowalk.llm.bpe import compile_lexicon, decode, encode
from foliowalk.llm.bpe_model import BpeModel
from foliowalk.llm.queries import BPE_FILE, bpe_digests, tokenizer_path
from foliowalk.llm.transducer import Transducer
from foliowalk.storage.workspace import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    random_texts,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SPECIAL_TEXTS = [
    "<|startoftext|>a<|endoftext|><|endoftext|> b",
    "<|ENDOFTEXT|> !<|endoftext|≯",
]


def lookup_token_ids(transducer, words):
    is_known, ids, offsets = transducer.look_up(pa.array(words, pa.binary()))
    return [
        ids[offsets[i] : offsets[i + 1]].tolist() if is_known[i] else None
        for i in range(len(words))
    ]


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.json"])
def test_known_and_unseen_words_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    model = BpeModel.load(tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *SPECIAL_TEXTS,
        *random_texts(2000),
        prose(1, 100_000),
        "ab" * 30_000,
    ]
    texts += [
        " ".join("a" * n for n in range(80)),
        " ".join(f"x{chr(codepoint) * 2}y!," for codepoint in range(0x460)),
    ]
    texts += [
        " ".join(f"É{first}{second}" for first in punctuation for second in punctuation)
    ]
    docs = with_clashing_columns(
        texts_table(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    result = decode(encode(docs, compile_lexicon(docs, model, max_words=300)), model)
    assert_columns_preserved(result)
    actual = result.collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        ), repr(row.text)
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in outputs),
            )
        )
    assert sorted(collect_sorted_rows(bpe_digests(spark, sample_dir))) == sorted(
        expected
    )


def test_handles_empty_lexicon_and_invalid_token_ids(spark):
    model = BpeModel.load(tokenizer_path(BPE_FILE))
    lexicon = compile_lexicon(texts_table(spark, []), model)
    token_id = model.vocabulary["the</w>"]
    assert encode(texts_table(spark, []), lexicon).collect() == []
    for text, ids in {
        "The": [token_id],
        None: [],
        " ": [],
        "<|endoftext|>": [49407],
    }.items():
        assert encode(texts_table(spark, [(1, text)]), lexicon).first().ids == ids
    ids_df = literal_table(
        spark,
        [(None,), ([],), ([token_id, None, -5, 10**6, token_id],)],
        "ids array<int>",
    )
    assert [row.decoded for row in decode(ids_df, model).collect()] == [
        "",
        "",
        "the</w> the</w>",
    ]


def test_lexicon_contains_most_frequent_words(spark):
    model = BpeModel.load(tokenizer_path(BPE_FILE))
    lexicon = compile_lexicon(
        texts_table(spark, [(1, "often Often twice"), (2, "twice often once")]),
        model,
        2,
    )
    actual = lookup_token_ids(
        Transducer.open(lexicon.path.removeprefix("file:")),
        [b"often", b"twice", b"once"],
    )
    assert actual == [
        [model.vocabulary["often</w>"]],
        [model.vocabulary["twice</w>"]],
        None,
    ]


def test_rejects_settings_that_change_token_ids(tmp_path):
    config = json.loads(Path(tokenizer_path(BPE_FILE)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BpeModel.load(str(tmp_path / "dropout.json"))


WORDS = st.text("abé", max_size=5).map(str.encode)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
def test_transducer_lookup_matches_dict_lookup(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    assert lookup_token_ids(Transducer.compile(lexicon), words) == [
        lexicon.get(word) for word in words
    ]


def test_common_suffixes_share_states(tmp_path):
    lexicon = {
        b"walking": [1, 7],
        b"walked": [1, 8],
        b"talking": [2, 7],
        b"talked": [2, 8],
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.open(str(tmp_path / "lexicon"))
    # Expected states: 1 initial, 4 shared by the stems, 3 within the suffixes, 1 end-of-word and 1 final.
    assert transducer.n_states == 10 and lookup_token_ids(
        transducer, list(lexicon)
    ) == list(lexicon.values())
