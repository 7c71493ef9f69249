"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded sample of them:
several tasks each run FTRL over a partition, and their states are averaged after every epoch (McDonald et al., 2010).
An additional partition is held out for temperature calibration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from foliowalk.llm.batches import (
    Batches,
    BatchTransform,
    to_byte_strings,
    run_offsets,
    slice_batches,
    with_computed_columns,
)
from foliowalk.llm.ftrl import Ftrl, fit_temperature, softmax
from foliowalk.llm.rows import group_round_robin
from foliowalk.storage.workspace import literal_table, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ASCII digits, punctuation and whitespace carry little language signal, so all are treated as word separators.
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SAMPLE_BUCKETS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase character n-grams of 1 to ``longest`` code points to ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of the full text and their counts."""
        normalized = (
            f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACES).decode()
        )
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        code_points = code_points[
            np.append(True, (code_points[1:] != 32) | (code_points[:-1] != 32))
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, self.longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[shift:])
                * _HASH_MULTIPLIER
            )
        features = np.sort(np.concatenate(hashes) >> (32 - self.bits))
        offsets = run_offsets(features)
        return features[offsets[:-1]].astype(np.intp), np.diff(offsets)

    def tf_idf(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features of a text and their L2-normalized TF-IDF values, using sublinear term frequency."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts)) * idf[features]
        return features, values / math.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each of the ``features`` retained by L1 regularization, and a column per language."""

    languages: tuple[str, ...]
    ngrams: NgramHasher
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return calibrated logits with shape (texts, languages)."""
        feature_to_row = np.full(len(self.idf), -1)
        feature_to_row[self.features] = np.arange(len(self.features))
        logits = np.zeros((len(texts), len(self.languages)))
        for text_index, text in enumerate(texts):
            features, values = self.ngrams.tf_idf(text, self.idf)
            rows = feature_to_row[features]
            logits[text_index] = values[rows >= 0] @ self.weights.take(
                rows[rows >= 0], axis=0
            )
        return logits / self.temperature


def train_language_model(
    docs: DataFrame,
    max_docs_per_language: int = 2000,
    ngrams: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
    n_epochs: int = 2,
    n_partitions: int = 4,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Other columns and row order do not affect it.

    Rows with a null language, or whose text is null or has no letters, are excluded. At most
    ``max_docs_per_language`` distinct texts per language are sampled by hash for fitting and calibration. Empty input
    returns a model with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if max_docs_per_language < _SAMPLE_BUCKETS:
        raise ValueError(f"max_docs_per_language must be at least {_SAMPLE_BUCKETS}")
    labelled_docs = docs.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    idf = 1 + np.log(
        (1 + sum(doc_counts.values()))
        / (1 + _count_document_frequencies(labelled_docs, ngrams))
    )
    model = LanguageModel(
        tuple(doc_counts),
        ngrams,
        idf.astype(np.float32),
        np.empty(0, int),
        np.empty((0, len(doc_counts))),
    )
    if not doc_counts:
        return model

    sample = _sample_by_language(
        labelled_docs, doc_counts, max_docs_per_language, n_partitions
    )
    state = _OptimizerState(model.features, model.weights, model.weights)
    for epoch in range(n_epochs):
        state = _train_epoch(
            sample.filter(col("part") < n_partitions), model, optimizer, state, epoch
        )
    weights = optimizer.weights(state.pull, state.squares)
    is_nonzero = weights.any(axis=1)
    model = replace(
        model,
        features=state.features[is_nonzero],
        weights=weights[is_nonzero].astype(float),
    )
    return replace(
        model, temperature=_calibrate(sample.filter(col("part") == n_partitions), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties
    go to the first language in code point order. Rows are scored independently, without a shuffle, so duplicates are
    preserved and empty input returns an empty result.
    """

    def predict(column: pa.Array) -> list[pa.Array]:
        texts = _decode_texts(column)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and model.languages:
            probabilities = softmax(model.logits([texts[row] for row in valid_rows]))
            predictions[valid_rows] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_rows] = probabilities.max(axis=1)
        return [pa.array(predictions, pa.string()), pa.array(scores)]

    return with_computed_columns(
        docs, "text", "lang_pred string, score double", lambda: predict
    )


@dataclass(frozen=True)
class _OptimizerState:
    """FTRL accumulators for the features seen so far, indexed by feature and language."""

    features: np.ndarray
    pull: np.ndarray
    squares: np.ndarray


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def _count_document_frequencies(
    labelled_docs: DataFrame, ngrams: NgramHasher
) -> np.ndarray:
    """Count the documents that contain each feature. Each task emits one partial count per feature."""

    def count_partition(batches: Batches) -> Batches:
        n_docs = np.zeros(2**ngrams.bits, np.int64)
        for batch in slice_batches(batches, "text"):
            for text in _decode_texts(batch["text"]):
                n_docs[ngrams.counts(text)[0]] += 1
        seen_features = np.flatnonzero(n_docs)
        yield pa.record_batch(
            {"feature": seen_features, "n_docs": n_docs[seen_features]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_partition, "feature bigint, n_docs bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["n_docs"].to_numpy(), 2**ngrams.bits
    )


def _sample_by_language(
    labelled_docs: DataFrame, doc_counts: dict[str, int], limit: int, n_partitions: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language as ``part, draw, label, text``.

    Rows with ``part == n_partitions`` are held out for calibration.
    """
    rates = [
        (language, label, limit / n_docs)
        for label, (language, n_docs) in enumerate(doc_counts.items())
    ]
    rates_df = literal_table(
        labelled_docs.sparkSession, rates, "lang string, label int, rate double"
    )
    hashed_docs = labelled_docs.join(broadcast(rates_df), "lang").withColumn(
        "draw", xxhash64("text")
    )
    sampled_docs = hashed_docs.filter(
        pmod("draw", lit(2**52)) < col("rate") * 2**52
    ).dropDuplicates(["label", "draw"])
    bucket = pmod(F.hash("draw"), lit(_SAMPLE_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy("label", bucket).orderBy("draw")
    )
    # Each bucket gets an equal share of the limit. Its first texts go to training, which rare languages need most.
    capped_docs = sampled_docs.withColumn("turn", row_number).filter(
        col("turn") <= limit // _SAMPLE_BUCKETS
    )
    partition = when(
        col("turn") % (n_partitions + 1) > 0, (col("turn") + bucket) % n_partitions
    ).otherwise(n_partitions)
    return materialize(
        capped_docs.select(partition.alias("part"), "draw", "label", "text")
    )


def _train_epoch(
    sample: DataFrame,
    model: LanguageModel,
    optimizer: Ftrl,
    state: _OptimizerState,
    epoch: int,
) -> _OptimizerState:
    """Train each partition from the same initial state and average the resulting states."""
    n_languages = len(model.languages)
    partitions = [
        partition for (partition,) in sample.select("part").distinct().collect()
    ]

    def train_partition(rows: pa.Table) -> pa.Table:
        linear_terms, squared_grads = np.zeros(
            (2, len(model.idf), n_languages), np.float32
        )
        linear_terms[state.features], squared_grads[state.features] = (
            state.pull,
            state.squares,
        )
        rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])
        rows = rows.take(np.random.default_rng(epoch).permutation(rows.num_rows))
        for text, label in zip(
            _decode_texts(rows["text"]), rows["label"].to_pylist(), strict=True
        ):
            optimizer.learn(
                linear_terms,
                squared_grads,
                *model.ngrams.tf_idf(text, model.idf),
                label,
            )
        flat_indexes = np.flatnonzero(squared_grads)
        return pa.table(
            {
                "cell": flat_indexes,
                "pull": linear_terms.ravel()[flat_indexes],
                "squares": squared_grads.ravel()[flat_indexes],
            }
        )

    partition_states = group_round_robin(
        sample, "part", max(partitions) + 1
    ).applyInArrow(train_partition, "cell bigint, pull float, squares float")
    sums = (
        partition_states.groupBy("cell")
        .agg(*(F.sum(name).cast("float").alias(name) for name in ("pull", "squares")))
        .toArrow()
    )
    feature_ids, language_ids = np.divmod(sums["cell"].to_numpy(), n_languages)
    features, feature_rows = np.unique(feature_ids, return_inverse=True)
    state_sums = np.zeros((2, len(features), n_languages), np.float32)
    state_sums[:, feature_rows, language_ids] = (
        sums["pull"].to_numpy(),
        sums["squares"].to_numpy(),
    )
    return _OptimizerState(features, *state_sums / len(partitions))


def _calibrate(holdout: DataFrame, model: LanguageModel) -> float:
    def make_scorer() -> BatchTransform:
        return lambda texts: [
            pa.array(
                model.logits(_decode_texts(texts)).tolist(), pa.list_(pa.float64())
            )
        ]

    scored_docs = with_computed_columns(
        holdout, "text", "logits array<double>", make_scorer
    ).select("draw", "label", "logits")
    rows = sorted(scored_docs.collect())
    logits = np.array([row.logits for row in rows]).reshape(
        len(rows), len(model.languages)
    )
    return fit_temperature(logits, np.array([row.label for row in rows]))
