"""Exact top-k inner-product search with block-max pruning (Mallia et al., 2024).

Vectors are sorted by id and split into small blocks. Each dimension is treated as a term, and each block stores its
per-term maximum and minimum. Summing the largest possible contribution of every term gives an upper bound on a query's
score in that block. Blocks are scored from their forward indexes by descending bound, until a bound falls below the
query's k-th score.

Blocks are grouped into segments and queries into batches, both of bounded size, and every batch searches every segment.
Nothing is broadcast. Similarity between vectors with adjacent ids affects how much is pruned, but not the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from foliowalk.functions.numbers import is_finite
from foliowalk.llm.batches import Batches, slice_batches
from foliowalk.operators.ordering import rank_within
from foliowalk.operators.skew import repartition_by_keys, task_count
from foliowalk.storage.workspace import materialize

_QUERY_BATCH_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min + 1
_INDEX_SCHEMA = "segment bigint, block_size bigint, ids binary, forward binary, highest binary, lowest binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda x: is_finite(x.cast("double"))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, block_size: int = 32, segment_values: int = 2**19
) -> DataFrame:
    """Index the output of :func:`quantize`, storing one row per segment of at most ``segment_values`` components."""

    def build_segments(batches: Batches) -> Batches:
        for chunk in slice_batches(batches, "vector", segment_values):
            segment = IndexSegment.of(
                chunk["vec_id"].to_numpy(),
                _to_padded_matrix(chunk["vector"]),
                block_size,
            )
            arrays = {name: [array.tobytes()] for name, array in vars(segment).items()}
            yield pa.record_batch(
                {"segment": chunk["place"][:1], "block_size": [block_size], **arrays}
            )

    sorted_df = vectors.select("vec_id", "vector").orderBy("vec_id", xxhash64("vector"))
    return materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()).mapInArrow(
            build_segments, _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    batch_size: int = 4096,
    skip_own: bool = True,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id, rank, vec_id, score``. Ties go to the smaller id.

    ``queries`` is the output of :func:`quantize`; extra columns are ignored. ``skip_own`` excludes candidates with the
    query's id. A query with fewer than ``k`` candidates returns all of them, and the result is empty if either input
    is. Duplicate candidates are ranked separately, and queries with the same id share one result list. Shorter vectors
    are zero-padded. Raises an error if a score could overflow 64 bits.
    """
    if k < 1 or batch_size < 1:
        raise ValueError("k and batch_size must be positive")
    ranked_queries = rank_within(queries.select("vec_id", "vector"), [], ["vec_id"])
    n_batches = max(1, math.ceil(ranked_queries.count() / batch_size))
    n_buckets = max(1, min(index.count(), task_count(index.sparkSession)))

    # Hash each segment to one bucket (``lane``) and replicate each batch to all buckets, so each pair joins exactly once.
    query_list = collect_list(struct("vec_id", "vector")).alias("queries")
    batches = ranked_queries.groupBy(
        (col("rank") % n_batches).cast("int").alias("batch")
    ).agg(query_list)
    batches = batches.withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))
    segments = index.withColumn("lane", pmod(F.hash("segment"), n_buckets))
    segments = segments.withColumn(
        "batch", explode(sequence(lit(0), lit(n_batches - 1)))
    )
    joined = repartition_by_keys(segments, "lane", "batch").join(
        repartition_by_keys(batches, "lane", "batch").hint("merge"), ["lane", "batch"]
    )

    def search_partition(record_batches: Batches) -> Batches:
        rows = (row for batch in record_batches for row in batch.to_struct_array())
        for _, bucket_rows in groupby(
            rows, lambda row: (row["lane"].as_py(), row["batch"].as_py())
        ):
            yield from _search_bucket(bucket_rows, k, skip_own)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = joined.mapInArrow(search_partition, _HITS_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _search_bucket(rows: Iterator[pa.StructScalar], k: int, skip_own: bool) -> Batches:
    """Search a bucket's segments for one query batch, using the running top-k scores to prune later segments."""
    first_row = next(rows)
    ids, vectors = first_row["queries"].values.flatten()
    chunks = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(ids), _QUERY_BATCH_SIZE)
    ]
    searchers = [
        TopKSearch(
            ids[chunk].to_numpy(), _to_padded_matrix(vectors[chunk]), k, skip_own
        )
        for chunk in chunks
    ]
    for segment in map(IndexSegment.read, chain([first_row], rows)):
        for searcher in searchers:
            searcher.visit(segment)
    yield from (searcher.hits() for searcher in searchers)


@dataclass(frozen=True)
class IndexSegment:
    """Vectors sorted by id. ``forward`` has axes (block, row, term); ``highest`` and ``lowest`` have (block, term)."""

    ids: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> IndexSegment:
        padded = np.pad(vectors, ((0, -len(ids) % block_size), (0, 0)), "edge")
        forward = padded.reshape(-1, block_size, vectors.shape[1])
        return cls(ids, forward, forward.max(axis=1), forward.min(axis=1))

    @classmethod
    def read(cls, row: pa.StructScalar) -> IndexSegment:
        ids, forward, maxima, minima = (
            np.frombuffer(row[name].as_py(), np.int64) for name in cls.__match_args__
        )
        block_size = row["block_size"].as_py()
        n_blocks = math.ceil(len(ids) / block_size)
        block_stats = maxima.reshape(n_blocks, -1), minima.reshape(n_blocks, -1)
        return cls(ids, forward.reshape(n_blocks, block_size, -1), *block_stats)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each block."""
        max_abs = np.maximum(
            self.highest.astype(float), -self.lowest.astype(float)
        ).max(axis=0)
        if (np.abs(queries.astype(float)) @ max_abs).max() >= 0.99 * 2**63:
            raise OverflowError(
                "inner products may not fit 64 bits; quantize with a smaller scale"
            )
        return (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )


class TopKSearch:
    """Tracks the running top-k ids and scores for a batch of queries."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.skip_own = skip_own
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full_like(self.ids, _NO_SCORE)
        self.n_blocks_scored = 0

    def visit(self, segment: IndexSegment) -> None:
        """Score blocks by descending bound for all queries at once, stopping each at a bound below its k-th score."""
        n_blocks, block_size, n_terms = segment.forward.shape
        queries = np.pad(
            self.queries[:, :n_terms],
            ((0, 0), (0, max(0, n_terms - self.queries.shape[1]))),
        )
        bounds = segment.bounds(queries)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        ids = np.resize(segment.ids, (n_blocks, block_size))
        is_padding = (np.arange(ids.size) >= len(segment.ids)).reshape(ids.shape)

        active = np.arange(len(queries))
        for step in range(n_blocks):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, step]] >= self.scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, step]
            self.n_blocks_scored += len(blocks)
            scores = np.einsum("qrt,qt->qr", segment.forward[blocks], queries[active])
            scores[
                is_padding[blocks]
                | (self.skip_own & (ids[blocks] == self.query_ids[active, None]))
            ] = _NO_SCORE
            can_improve = scores.max(axis=1) >= self.scores[active, -1]
            self._keep_best(
                active[can_improve], ids[blocks[can_improve]], scores[can_improve]
            )

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.hstack([self.ids[rows], ids])
        scores = np.hstack([self.scores[rows], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.k]
        self.ids[rows], self.scores[rows] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)

    def hits(self) -> pa.RecordBatch:
        is_hit = self.scores > _NO_SCORE
        query_ids = np.repeat(self.query_ids, is_hit.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_hit],
                "score": self.scores[is_hit],
            }
        )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
