"""Test language identification on held-out texts, the FTRL optimizer and temperature calibration."""

import zlib

import numpy as np
import pytest

from foliowalk.llm.ftrl import Ftrl, fit_temperature, softmax
from foliowalk.llm.language_id import (
    NgramHasher,
    identify_languages,
    train_language_model,
)
from foliowalk.llm.queries import document_languages
from foliowalk.storage.workspace import literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    prose,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ba", "ko", "ti", "mu"),
    "bb": ("ab", "ok", "it", "um"),
    "cc": ("да", "ни", "го", "ру"),
}


def labelled_texts_table(spark, rows):
    return literal_table(spark, rows, "text string, lang string")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    actual = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    outcomes = [
        (row.lang_pred == labels[row.doc_id], row.score)
        for row in actual
        if row.held_out
    ]
    accuracy, confidence = np.mean(outcomes, axis=0)
    assert accuracy > 0.97 and abs(confidence - accuracy) < 0.03


def test_model_is_robust_to_edge_cases_class_imbalance_and_row_order(spark):
    counts = {"aa": 200, "bb": 40, "cc": 3}
    rows = [
        (prose(seed, 40, SYLLABLES[lang]), lang)
        for lang, n_docs in counts.items()
        for seed in range(n_docs)
    ]
    rows += [*rows[:5], (None, "aa"), ("123", "dd"), ("without a language", None)]
    model = train_language_model(
        with_clashing_columns(labelled_texts_table(spark, rows), "label", "part"), 50
    )
    retrained = train_language_model(
        labelled_texts_table(spark, rows[::-1]).repartition(5), 50
    )
    assert model.languages == ("aa", "bb", "cc") and np.allclose(
        model.weights, retrained.weights
    )

    # The long text starts in a language other than its dominant one.
    long_text = prose(1, 5_000, SYLLABLES["aa"]) + prose(2, 500_000, SYLLABLES["bb"])
    texts = [
        *(prose(999, 30, SYLLABLES[lang]).upper() for lang in counts),
        long_text,
        None,
        "",
        "12 ?! 🙂",
    ]
    docs = with_clashing_columns(
        texts_table(spark, [*enumerate(texts), (0, texts[0])]), "score", "lang"
    )
    result = identify_languages(docs, model)
    assert_columns_preserved(result, "lang")
    actual = collect_sorted_rows(result, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == [
        "aa",
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1 for _, lang, score in actual
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("one text", "aa")], ("aa", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(labelled_texts_table(spark, rows))
    assert collect_sorted_rows(
        identify_languages(texts_table(spark, [(1, "word")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_languages(texts_table(spark, []), model).collect() == []


def test_counts_ngrams_over_letters_and_word_boundaries():
    # The normalized text " ab ab " has 3 distinct n-grams of each length from 1 to 3.
    assert sorted(NgramHasher().counts("Ab, 12 AB")[1]) == [1, 2, 2, 2, 2, 2, 2, 2, 3]


def test_l1_penalty_zeroes_noise_feature_weights():
    optimizer, (linear_terms, squared_grads) = Ftrl(l1=0.5), np.zeros((2, 202, 2))
    for step in range(200):
        optimizer.learn(
            linear_terms,
            squared_grads,
            np.array([step % 2, 2 + step]),
            np.array([1.0, 0.5]),
            step % 2,
        )
    weights = optimizer.weights(linear_terms, squared_grads)
    assert not weights[2:].any() and np.diag(softmax(weights[:2])).min() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
