"""Test quality metrics against a Python reference, and the line labeller against brute force and held-out labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from foliowalk.llm.crf import Crf, fit_crf, negative_log_likelihood
from foliowalk.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    train_line_labeller,
)
from foliowalk.llm.queries import quality_verdicts, read_table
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

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map("".join(words).count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def menu(seed, n_words):
    """Generate synthetic navigation menu lines."""
    return prose(seed, n_words).replace(" ", " | ").replace(".", "")


@pytest.fixture(scope="module")
def labeller(spark):
    docs = texts_table(
        spark,
        [(i, prose(i, 200) if i % 4 else menu(i, 200)) for i in range(200)]
        + [(200, None)],
    )
    labels = [(i, int(i % 4 > 0)) for i in range(201)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return train_line_labeller(
        with_clashing_columns(docs, "quality", "is_bad"),
        literal_table(spark, labels, LABELS_SCHEMA),
    )


def test_metrics_for_edge_case_long_and_duplicate_rows(spark, labeller):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a", "b#", " ", " ", "\n", "\r"], k=n)) for n in range(300)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *random_texts(200),
                *noisy_texts,
                prose(1, 400_000),
                "a b",
                "c a b",
                "c",
            ]
        )
    )
    rows += [rows[-1], (None, "a a a a")]
    actual = evaluate_quality(
        with_clashing_columns(texts_table(spark, rows), "n_words", "kept"), labeller
    )
    assert Counter(collect_sorted_rows(actual, *BASE_COLUMNS)) == Counter(
        expected_quality_metrics(*row) for row in rows
    )


def test_filters_documents_by_content_share(spark, labeller):
    line, nav_bar = (
        make_text(1000, 30).replace("\n", " ") for make_text in (prose, menu)
    )
    article = "\n".join(
        [
            nav_bar,
            "",
            line,
            prose(1001, 90).replace("\n", " "),
            menu(1002, 12).replace("\n", " "),
        ]
    )
    rows = [
        (1, article),
        (2, f"{menu(1003, 200)}\n{line}"),
        (3, line),
        (4, None),
        (5, f"{line} " * 4),
    ]
    docs = with_clashing_columns(texts_table(spark, rows), "kept", "n_words")
    actual = {row.doc_id: row for row in evaluate_quality(docs, labeller).collect()}
    assert (
        actual[1].boilerplate_lines == [0, 4]
        and not actual[2].base_failed
        and actual[2].content_share < 0.2
    )
    assert (
        collect_sorted_rows(drop_low_quality(docs, labeller), "doc_id", "text")
        == rows[:1]
    )
    assert_columns_preserved(drop_low_quality(docs, labeller), "kept", "n_words")


def test_only_base_rules_apply_without_labels(spark):
    untrained = train_line_labeller(
        texts_table(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    docs = texts_table(spark, [(1, prose(1, 49)), (2, prose(1, 50)), (3, None)])
    assert collect_sorted_rows(evaluate_quality(docs, untrained), "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, False),
    ]
    assert collect_sorted_rows(
        evaluate_quality(texts_table(spark, [(1, None)]), untrained), "n_words"
    ) == [(0,)]
    assert evaluate_quality(texts_table(spark, []), untrained).collect() == []


def test_sample_corpus_metrics_and_held_out_error_rates(spark, sample_dir):
    expected = [
        expected_quality_metrics(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert sorted(
        collect_sorted_rows(quality_verdicts(spark, sample_dir), *BASE_COLUMNS)
    ) == sorted(expected)

    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    scored = evaluate_quality(
        docs, train_line_labeller(docs, labels.filter("doc_id % 2 = 0"))
    ).filter("not base_failed")
    confusion = Counter(
        collect_sorted_rows(
            scored.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
        )
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    scores = {
        labels: labels @ (features @ crf.weights)
        + sum(crf.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=7)
    }
    best_path = max(scores, key=scores.get)
    assert (
        tuple(crf.decode(np.vstack([features] * 2), np.array([0, 7, 7, 14])))
        == best_path * 2
    )
    loss, _ = negative_log_likelihood(crf, features[None], np.array([best_path]))
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[best_path]
    )


def test_fit_crf_converges_and_favours_self_transitions():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(2, size=(50, 4)), 6, axis=1)
    features = rng.normal(size=(50, 24, 2)) + (labels[..., None] - 0.5) * [2, 0]
    crf = fit_crf(features, labels)
    gradient = negative_log_likelihood(crf, features, labels)[1] + np.append(
        crf.weights, crf.transitions
    )
    assert (
        np.abs(gradient).max() < 0.2
        and 2 * np.trace(crf.transitions) - crf.transitions.sum() > 3
    )
