"""Test weighted hash tree sharding: key distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter
from itertools import product

import pytest

from foliowalk.llm.queries import document_shards
from foliowalk.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows

N_KEYS = 60_000


def shard_movement_fractions(spark, before, after):
    counts = (
        spark.range(N_KEYS)
        .groupBy(
            shard_for_key("id", before).alias("a"),
            shard_for_key("id", after).alias("b"),
        )
        .count()
    )
    return {(a, b): n_keys / N_KEYS for a, b, n_keys in counts.collect()}


def test_distribution_follows_weights_and_only_changed_subtrees_gain_rows(spark):
    west = {"r": {3: 2, 4: 0}}
    south = {"r": {5: 1}, "s": {6: 1}}
    before = {"east": {"r": {0: 1, 1: 1}, "s": {2: 4}}, "west": west, "south": south}
    after = {"south": south, "west": west, "east": {"r": {0: 3, 1: 1}, "s": {2: 4}}}
    movement = shard_movement_fractions(spark, before, after)
    observed_weights = Counter()
    for (_, shard), fraction in movement.items():
        observed_weights[shard] += 12 * fraction
    assert observed_weights == pytest.approx(
        {0: 3, 1: 1, 2: 4, 3: 2, 5: 1, 6: 1}, rel=0.05
    )
    into_region = set(product((3, 5, 6), (0, 1, 2)))
    into_rack = {(2, 0), (2, 1)}
    into_shard = {(1, 0)}
    assert {
        (a, b) for a, b in movement if a != b
    } == into_region | into_rack | into_shard


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved = {
        (a, b): fraction
        for (a, b), fraction in shard_movement_fractions(
            spark, build_uniform_topology(8), build_uniform_topology(9)
        ).items()
        if a != b
    }
    assert {b for _, b in moved} == {8} and sum(moved.values()) == pytest.approx(
        1 / 9, rel=0.05
    )


def test_slots_are_contiguous_and_all_rows_are_written(spark, many_slices, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        *[(7, "same")] * 50,
        (None, "a"),
        (None, None),
    ]
    clashing_columns = "rank", "_slice", "_place", "group_size"
    docs = with_clashing_columns(
        texts_table(spark, rows), "shard", "slot", *clashing_columns
    )
    sharded = assign_shards(docs, build_uniform_topology(3))
    assert_columns_preserved(sharded, *clashing_columns)
    assignments = collect_sorted_rows(sharded, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert len(set(collect_sorted_rows(sharded, "doc_id", "shard"))) == len(
        {doc_id for doc_id, _ in rows}
    )

    write_shards(sharded, str(tmp_path / "shards"))
    assert Counter(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
        )
    ) == Counter(rows)
    assert (
        assign_shards(texts_table(spark, []), build_uniform_topology(3)).collect() == []
    )


@pytest.mark.parametrize(
    "topology", [{}, {"a": {"r": {0: 0}}}, {"a": {"r": {0: 1, 1: -1}}}]
)
def test_rejects_invalid_topologies(spark, topology):
    with pytest.raises(ValueError):
        shard_for_key("id", topology)


def test_sample_corpus_is_sharded_without_python_udfs(spark, sample_dir):
    result = document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    actual = result.collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    )
    assert {row.shard for row in actual} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in actual
    )
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
