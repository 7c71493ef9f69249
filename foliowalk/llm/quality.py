"""Document quality filtering based on heuristics and line-level boilerplate labels from a conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, xxhash64

from foliowalk.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    with_computed_columns,
)
from foliowalk.llm.crf import Crf, fit_crf
from foliowalk.llm.line_measures import N_FEATURES, measure_lines
from foliowalk.llm.rows import rename_by_position

ALL_CONTENT_LABELLER = Crf(np.zeros(N_FEATURES), np.zeros((2, 2)))

_SEGMENT_LINES = 3
_CHAIN_LINES = 16 * _SEGMENT_LINES
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "boilerplate_lines array<int>, content_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: minimum word count, maximum repetition and minimum content fraction."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def train_line_labeller(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 16
) -> Crf:
    """Train a CRF to label lines as boilerplate or content. ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1.

    Lines inherit their document's label. Up to ``max_docs`` documents and up to ``max_lines`` consecutive lines per
    document are sampled by hash, and only their features are collected to the driver. Short segments of the samples
    are concatenated in random order, so the training sequences alternate between content and boilerplate like a
    mixed page.

    Null labels are ignored, an id with conflicting labels is treated as low quality, and rows are deduplicated by id.
    Returns ``ALL_CONTENT_LABELLER`` unless the sample contains both classes.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("is_bad")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    def sample_line_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            lines = measure_lines(batch["text"])
            n_lines = np.diff(lines.offsets)
            n_sampled = np.minimum(n_lines, max_lines)
            starts = lines.offsets[:-1] + batch["draw"].to_numpy() % (
                n_lines - n_sampled + 1
            )
            features = to_binary_array(
                lines.features()[concat_ranges(starts, n_sampled)].ravel(),
                lengths_to_offsets(n_sampled) * N_FEATURES,
            )
            yield batch.drop_columns(["text"]).append_column("features", features)

    hashed_docs = sampled_docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("draw"), "is_bad", "text"
    )
    features_df = hashed_docs.mapInArrow(
        sample_line_features,
        "doc_id bigint, draw bigint, is_bad boolean, features binary",
    )
    samples = sorted(
        features_df.groupBy("doc_id", "is_bad")
        .agg(min_by("features", "draw").alias("features"))
        .collect()
    )
    features = np.frombuffer(b"".join(row.features for row in samples)).reshape(
        -1, N_FEATURES
    )
    is_bad = np.repeat(
        [row.is_bad for row in samples],
        [len(row.features) // (8 * N_FEATURES) for row in samples],
    )
    if is_bad.all() or not is_bad.any():
        return ALL_CONTENT_LABELLER
    # Pad to a whole number of sequences by wrapping around to the first lines.
    segments = np.arange(len(is_bad) + -len(is_bad) % _CHAIN_LINES).reshape(
        -1, _SEGMENT_LINES
    ) % len(is_bad)
    sequences = np.random.default_rng(0).permutation(segments).reshape(-1, _CHAIN_LINES)
    # Scale by the standard deviation so that regularization applies equally to all features.
    scales = np.maximum(features.std(axis=0), 0.1)
    model = fit_crf(features[sequences] / scales, is_bad[sequences].astype(int))
    return Crf(model.weights / scales, model.transitions)


def evaluate_quality(
    docs: DataFrame, labeller: Crf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags for the ``text`` column in one pass, without a shuffle.

    Adds these columns, replacing any with the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``boilerplate_lines``: zero-based indices of boilerplate lines. Blank lines are unlabelled; ties go to content.
    - ``content_share``: the fraction of ``word_chars`` outside boilerplate lines.
    - ``base_failed``: the document is too short or too repetitive.
    - ``kept``: the document passes the base checks and meets the content threshold.

    Null, empty or blank text has all-zero metrics and fails as too short. Rows are evaluated independently, so
    duplicates are preserved and empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> list[pa.Array]:
        lines = measure_lines(texts)
        is_boilerplate = labeller.decode(lines.features(), lines.offsets)
        counts = (
            lines.n_words,
            lines.word_chars,
            lines.n_symbols,
            lines.is_duplicate,
            lines.n_repeat_words,
        )
        boilerplate_lines = to_list_array(
            lines.number[is_boilerplate].astype(np.int32),
            lengths_to_offsets(lines.totals(is_boilerplate)),
        )
        content_share = lines.totals(lines.word_chars * ~is_boilerplate) / np.maximum(
            lines.totals(lines.word_chars), 1
        )
        return [
            *(pa.array(lines.totals(count)) for count in counts),
            boilerplate_lines,
            pa.array(content_share),
        ]

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (col("content_share") >= rules.min_content_share)
    metrics_df = with_computed_columns(
        docs, "text", _METRICS_SCHEMA, lambda: compute_metrics
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def drop_low_quality(
    docs: DataFrame, labeller: Crf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` unchanged, even if column names collide with its outputs."""
    positional_df = rename_by_position(docs).withColumnRenamed(
        f"_{docs.columns.index('text')}", "text"
    )
    return (
        evaluate_quality(positional_df, labeller, rules)
        .filter("kept")
        .select(*positional_df.columns)
        .toDF(*docs.columns)
    )
