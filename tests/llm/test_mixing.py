"""Test source mixing: per-source targets, sampling and output texts."""

from collections import Counter

import numpy as np
import pytest

from foliowalk.llm.mixing import MixConfig, plan_mix
from foliowalk.llm.mixing_draws import (
    compute_capped_targets,
    sample_slot_counts,
    permute,
)
from foliowalk.llm.queries import cycling_weights, source_mix
from foliowalk.storage.workspace import literal_table
from tests.llm.corpus import assert_columns_preserved, read_rows, with_clashing_columns
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_numbered_text(doc_id, n_words):
    """Return synthetic text in which each word encodes its document ID and position."""
    return "\t ".join(f"{doc_id}:{position}" for position in range(n_words))


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets([1000, 10, 60, 0], [1, 2, 3, 1], 1070, 3) == [
        860,
        30,
        180,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [1, 0, 3], 300, 3) == [75, 0, 225]
    assert compute_capped_targets([10, 10], [1, 1], 100, 2) == [20, 20]


def test_slot_counts_have_multinomial_variance_and_exhaust_quotas():
    rng = np.random.default_rng(0)
    quotas = np.array([30_000, 0, 70_000, 5])
    samples = []
    while quotas.any():
        samples.append(sample_slot_counts(rng, quotas, 100))
        quotas = quotas - samples[-1]
    assert np.min(samples) == 0 and np.sum(samples, axis=1).tolist() == [100] * 1000 + [
        5
    ]
    assert np.var(samples[:900], axis=0)[0] == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 1000])
def test_each_key_produces_a_valid_permutation(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    orders = [
        permute(indexes, sizes, np.full(size + 1, key, np.uint64)) for key in (1, 99)
    ]
    assert all(
        sorted(order) == list(range(size + 1)) and order[-1] == size for order in orders
    )
    assert size < 16 or (orders[0] != orders[1]).mean() > 0.5


def test_usage_documents_and_blocks_are_consistent(spark, many_slices):
    rows = [(i, "hot", make_numbered_text(i, 5 + i % 40)) for i in range(150)] + [
        (200, "long", make_numbered_text(200, 3003))
    ]
    rows += [
        (300, "É", make_numbered_text(300, 11)),
        (301, None, make_numbered_text(301, 700)),
        (None, None, make_numbered_text(None, 9)),
    ]
    rows += [rows[0], (400, "blank", " \n"), (401, "hot", None), (402, "hot", "")]
    config = MixConfig(cycling_weights, block_words=16, blocks_per_shard=25)
    docs = with_clashing_columns(
        literal_table(spark, rows, DOCS_SCHEMA), "size", "start", "spans", "epoch"
    )
    mix = plan_mix(docs, config)

    usage = mix.usage().collect()
    n_sampled = Counter()
    for row in usage:
        n_sampled[row.source] += row.taken
    assert len(usage) == len(rows) and all(
        0 <= row.taken <= 3 * row.size for row in usage
    )
    assert n_sampled == {row.source: round(row.target) for row in usage}
    assert (n_sampled["blank"], n_sampled["É"]) == (0, 33) and n_sampled[
        "long"
    ] == pytest.approx(1.5 * n_sampled["hot"], abs=2)
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), config).usage()
    ) == collect_sorted_rows(mix.usage())

    mixed_docs = mix.documents()
    blocks = mix.blocks().collect()
    assert mixed_docs.columns == docs.columns
    assert_columns_preserved(mixed_docs, "size", "start", "spans", "epoch")
    texts = [row.text for row in mixed_docs.collect()]
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        word_counts == Counter(" ".join(texts).split())
        and word_counts.total() == n_sampled.total()
    )
    assert texts.count(make_numbered_text(300, 11)) == 3 and {
        word_counts[word] for word in make_numbered_text(200, 3003).split()
    } == {1, 2}
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 25) for i in range(len(blocks))
    ]
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None)], [(1, "not named", "some words")]]
)
def test_mix_is_empty_without_eligible_text(spark, rows):
    mix = plan_mix(literal_table(spark, rows, DOCS_SCHEMA), MixConfig({"a": 1}))
    assert (
        collect_sorted_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
        and mix.documents().collect() == []
    )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    actual = source_mix(spark, sample_dir).collect()
    n_sampled = Counter()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_rows(sample_dir, "documents")
    }
    for row in actual:
        n_sampled[row.source] += row.taken
    targets = {row.source: row.target for row in actual}
    assert {row.doc_id: row.size for row in actual} == sizes
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert n_sampled == pytest.approx(targets, abs=0.5) and all(
        row.taken <= 3 * row.size for row in actual
    )
