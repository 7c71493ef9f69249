"""Test block-max top-k search against a brute-force SQL query that scores every pair."""

import math
import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from foliowalk.llm.queries import nearest_vectors
from foliowalk.llm.queries_sql import NEAREST_VECTORS
from foliowalk.llm.top_k import TopKSearch, IndexSegment, build_index, quantize, search
from foliowalk.storage.workspace import literal_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_tables_equal, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def search_with_sql(table):
    return (
        duckdb.from_arrow(table).query("embeddings", NEAREST_VECTORS).to_arrow_table()
    )


def search_with_index(embeddings):
    vectors = quantize(embeddings)
    index = build_index(vectors, block_size=4, segment_values=100)
    return search(index, vectors.filter("vec_id % 100 = 0"), batch_size=3)


def test_search_matches_sql_on_sample_embeddings(spark, sample_dir):
    expected = search_with_sql(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    assert_tables_equal(nearest_vectors(spark, sample_dir).toArrow(), expected)


def test_handles_ties_duplicates_and_edge_case_vectors_across_segments(spark):
    rng = random.Random(0)
    rows = [
        (10 * i, rng.choices([-1.0, -0.0004, 0.0, 0.5], k=3)) for i in range(-50, 150)
    ]
    rows += [
        *rows[:30],
        (None, [9.0] * 3),
        (2000, None),
        (2100, [9.0, None]),
        (2200, [math.nan]),
        (1, [math.inf]),
    ]
    rows += [
        (2300, []),
        (2400, [0.0] * 3),
        (2500, [1.0] * 5),
        (3, [2.0]),
        (2**62, [3e5] * 3),
        (2600, [3e5] * 3),
    ]
    embeddings = literal_table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = search_with_index(
        with_clashing_columns(embeddings, "vector", "rank", "score", "batch")
    )
    assert_tables_equal(actual.toArrow(), search_with_sql(embeddings.toArrow()))


def test_handles_few_or_no_candidates(spark):
    assert collect_sorted_rows(
        search_with_index(
            literal_table(spark, [(0, [1.0]), (1, [-0.5])], EMBEDDINGS_SCHEMA)
        )
    ) == [(0, 1, 1, -1024 * 512)]
    assert (
        collect_sorted_rows(
            search_with_index(literal_table(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )


def test_prunes_blocks_from_unrelated_topics():
    topics = np.repeat(np.eye(20, dtype=np.int64) * 1000, 64, axis=0)
    vectors = topics + np.random.default_rng(0).integers(-9, 9, (1280, 20))
    top_k = TopKSearch(np.array([700]), vectors[[700]], 10, skip_own=False)
    for ids in (np.arange(640, 1280), np.arange(640)):
        top_k.visit(IndexSegment.of(ids, vectors[ids], 32))
    assert top_k.n_blocks_scored == 2
    assert (
        top_k.ids[0].tolist()
        == np.argsort(-vectors @ vectors[700], kind="stable")[:10].tolist()
    )


def test_raises_on_score_overflow():
    ids = np.arange(1)
    large_vectors = np.array([[2**40]])
    with pytest.raises(OverflowError):
        TopKSearch(ids, large_vectors, 1, skip_own=False).visit(
            IndexSegment.of(ids, large_vectors, 4)
        )
