"""Test the corpus pipeline on synthetic cases, both per stage and end to end."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foliowalk.llm.queries import BPE_FILE, tokenizer_path
from foliowalk.storage.workspace import literal_table, materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_clashing_columns,
)

PASSAGE = " ".join(f"passage{i}" for i in range(60))
CLASHING_COLUMNS = "kept", "size", "digest", "removed", "n_words"


def write_corpus(spark, data_dir, rows, labels):
    docs = with_clashing_columns(
        literal_table(spark, rows, DOCUMENTS_SCHEMA), *CLASHING_COLUMNS
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


def test_stages_remove_bad_data_and_preserve_clean_documents(spark, tmp_path):
    clean = {i: prose(i, 150) for i in range(60)} | {
        60: prose(60, 30_000),
        None: prose(61, 150),
    }
    # Synthetic low-quality documents, duplicates, and documents that share a passage.
    low_quality = {
        i: prose(i, 150).replace(" ", "$$$ ") for i in range(100, 120)
    } | dict(enumerate(EDGE_CASE_TEXTS, 150))
    duplicates = {200: clean[1], 201: clean[2] + " tail", 202: "head " + clean[2]}
    overlapping = {
        i: f"{prose(i, 80)}{i}{PASSAGE}{i % 10}{prose(-i - 1000, 80)}"
        for i in (301, 302, 303)
    }
    texts = clean | low_quality | duplicates | overlapping
    rows = [
        (i, text, None, ["a", "b", None][n % 3], None)
        for n, (i, text) in enumerate(texts.items())
    ]
    labels = [(i, 1) for i in range(30)] + [(i, 0) for i in range(100, 110)]
    docs = write_corpus(spark, tmp_path, [*rows, rows[5]], labels)

    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    assert_columns_preserved(docs, *CLASHING_COLUMNS)
    filtered, deduped, suffix_deduped, mixed, encoded = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, 5, *duplicates, *overlapping]
    )
    assert Counter(row.doc_id for row in deduped) == Counter([*clean, *overlapping])
    assert {row.doc_id: row.text for row in suffix_deduped} == clean | {
        i: text if i == 301 else text.replace(PASSAGE, "")
        for i, text in overlapping.items()
    }
    assert all(row.n_chars == len(row.text) for row in suffix_deduped + mixed)
    n_words = sum(len(row.text.split()) for row in suffix_deduped)
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_per_source.total() == pytest.approx(n_words, abs=2)
    assert words_per_source["b"] == 3 * sum(
        len(row.text.split()) for row in suffix_deduped if row.source == "b"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_empty_corpus_writes_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    corpus_pipeline.main([f"--data={tmp_path}", f"--output={tmp_path}/tokens"])
    assert (
        spark.read.parquet(f"{tmp_path}/tokens").select("doc_id", "ids").collect() == []
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [1, 1, None]),
        ("near_duplicates", [1, 2, 3, None]),
        ("suffix_dedup", [1, 1, 2, 3, None]),
        ("source_mix", [1, 1, None]),
        ("bpe", [1, 1, 2, 3, None]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, name, expected
):
    texts = [
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (2, None),
        (3, ""),
        (None, prose(2, 60)),
    ]
    docs = literal_table(
        spark, [(*row, None, None, None) for row in texts], DOCUMENTS_SCHEMA
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert Counter(row.doc_id for row in actual.collect()) == Counter(expected)
