"""Test sparse suffix sort deduplication against a brute-force index of all byte windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliowalk.llm.anchors import AnchorScheme
from foliowalk.llm.queries import repeated_passages
from foliowalk.llm.sorted_runs import (
    LOCATION_DTYPE,
    SortedRun,
    merge_runs,
    loser_tree_merge,
)
from foliowalk.llm.suffix_dedup import SuffixDedupConfig, find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows


def brute_force_dedup(rows, length):
    """Yield ``(doc_id, removed spans, retained bytes)`` for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(0 if doc_id is None else len(text) - length + 1):
            if first_doc_ids[text[start : start + length]] < doc_id:
                mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_duplicate in zip(text, mask, strict=True)
            if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, config):
    actual = find_repeats(texts_table(spark, rows), config).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    )
    assert actual == Counter(brute_force_dedup(rows, config.length))


@pytest.mark.parametrize(
    "repeats", [SuffixDedupConfig(), SuffixDedupConfig(block_bytes=12_000, fan_out=4)]
)
def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark, repeats):
    rng, passage = random.Random(0), prose(0, 60)
    spans = (sorted(rng.choices(range(len(passage)), k=2)) for _ in range(60))
    texts = [
        prose(i, 20) + passage[start:end] + prose(-i - 99, 20)
        for i, (start, end) in enumerate(spans, 1)
    ]
    line = "one line that a third of all documents have in common"
    texts += [f"{prose(i, 6)} {line} {prose(i + 1, 6)}" for i in range(200, 400)]
    texts += (
        [prose(7, 30_000)] * 2 + [passage] * 5 + ["a" * n for n in (49, 50, 51, 5000)]
    )
    texts += [
        "\0" * 70,
        "\0" * 60 + "b",
        prose(888, 20) * 3,
        "z" * 30,
        "z" * 30,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [(i * 2**40, text) for i, text in enumerate(texts, -100)]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *rows[:9],
            (None, passage),
            (None, prose(999, 40)),
            (1, prose(999, 40)),
        ],
        repeats,
    )


@pytest.mark.parametrize("length", [2, 13])
def test_handles_frequent_anchor_collisions_with_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), "".join(rng.choices("\0a", k=rng.randrange(90))))
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, rows, SuffixDedupConfig(length, block_bytes=400))


def test_removal_preserves_multibyte_characters_and_input_columns(spark):
    passage = "x" * 20 + prose(1, 20)
    # In UTF-8, é and © share their last byte, while é and è share their first byte.
    rows = [
        (1, f"©{passage}è"),
        (2, f"one é{passage}é two"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    result = remove_repeats(
        with_clashing_columns(
            texts_table(spark, rows), "kept", "removed", "block", "rows"
        )
    )
    assert_columns_preserved(result, "kept", "removed", "block", "rows")
    assert dict(collect_sorted_rows(result, "doc_id", "text")) == {
        1: rows[0][1],
        2: "one éé two",
        4: None,
        5: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, SuffixDedupConfig())


def test_texts_are_shuffled_only_once(spark):
    rows = [(i, prose(i % 7, 100)) for i in range(30)]
    plan = executed_plan(
        find_repeats(texts_table(spark, rows), SuffixDedupConfig(block_bytes=2000))
    )
    assert "ENSURE_REQUIREMENTS" not in plan and re.search(
        r"ReusedExchange .*rows#", plan
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = []
    for doc_id, spans, retained in brute_force_dedup(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert sorted(collect_sorted_rows(repeated_passages(spark, sample_dir))) == sorted(
        expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_keys_and_common_prefix_lengths(runs):
    encoded = [
        SortedRun.sort(
            np.array(keys, np.uint8), np.zeros(len(keys), LOCATION_DTYPE)
        ).encode()
        for keys in runs
    ]
    merged, prefix_lengths = merge_runs(encoded, 4)
    assert list(map(tuple, merged.keys.tolist())) == sorted(
        key for keys in runs for key in keys
    )
    assert prefix_lengths.tolist() == merged.common_prefixes().tolist()


def test_comparisons_resolved_by_prefix_length_read_no_bytes():
    reads = []

    class BytesSpy(bytes):
        def __getitem__(self, index):
            reads.append(super().__getitem__(index))
            return reads[-1]

    # The runs are [aaaa, aaab, aaac] and [aabx, aaby]. Only their first keys need a byte comparison.
    order, prefix_lengths = loser_tree_merge(
        BytesSpy(b"aaaabcaabxy"), np.array([0, 3, 3, 0, 3]), np.array([0, 3, 5]), 4
    )
    assert (order, prefix_lengths, sorted(reads)) == (
        [0, 1, 2, 3, 4],
        [0, 3, 3, 2, 3],
        [b"aaaa", b"aabx"],
    )


def test_anchor_density_is_about_one_in_thirteen():
    data = np.frombuffer(prose(1, 40_000).encode(), np.uint8)
    spans = AnchorScheme(50).stretches(data, np.array([0, len(data)]))
    assert (spans.end - spans.start - 49).sum() == len(data) - 49
    assert len(data) / len(spans.start) == pytest.approx(13, rel=0.05)
