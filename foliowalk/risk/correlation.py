"""Find highly correlated tickers by comparing their unit return vectors in *tiles*, one matrix product per tile.

Pair search tolerates rare false negatives, so it uses random-hyperplane locality-sensitive hashing (LSH; Charikar,
2002) with several *bands*. Highly correlated tickers share a bucket in at least one band with a known probability,
and the number of buckets grows with the number of tickers. Grouping must be exact, so tiles are pruned only where the
triangle inequality proves they have no edges. Tile size is bounded, so a dense cluster is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from foliowalk.operators.components import connected_components
from foliowalk.operators.lanes import (
    BUCKET_COLUMN,
    VectorReader,
    SpilledVectors,
    VectorTable,
    get_bucket_count,
    map_in_buckets,
)
from foliowalk.operators.ordering import add_row_index
from foliowalk.operators.prices import list_trading_days
from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.operators.vectors import return_vectors, to_lists, to_matrix, to_numpy
from foliowalk.storage.workspace import materialize

_BUCKET = ["band", "bucket"]
# Unrelated stocks still follow the market, so their collision probability per hyperplane is above 0.5.
_CHANCE_AGREEMENT = 0.6
# Tolerance in radians, larger than any rounding error in an angle.
_ANGLE_SLACK = 1e-6
# Stride, in days, used to subsample a vector for its sketch.
_SKETCH_STEP = 3


class LshParams(NamedTuple):
    """The number of LSH bands and the number of hyperplanes per band."""

    n_bands: int
    n_planes: int

    @classmethod
    def plan(
        cls, n_tickers: int, threshold: float, miss_rate: float, bucket_size: int
    ) -> LshParams:
        """Target ``bucket_size`` unrelated tickers per bucket, missing at most ``miss_rate`` of threshold pairs."""
        if n_tickers <= bucket_size:
            return cls(1, 0)
        n_planes = math.ceil(math.log(bucket_size / n_tickers, _CHANCE_AGREEMENT))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), n_planes
        )


class Tile(NamedTuple):
    """A tile's sorted tickers and the row indices ``low < high`` of its correlated pairs.

    ``earlier`` holds each ticker's bucket IDs for the bands preceding the tile's band.
    """

    tickers: pa.Array
    earlier: np.ndarray
    low: np.ndarray
    high: np.ndarray
    correlation: np.ndarray


class Shard(NamedTuple):
    """The unit vectors for a contiguous range of ticker indices, with a low-dimensional *sketch* of each.

    A sketch holds a subsample of the days plus the norm of the remaining components. By the Cauchy-Schwarz inequality,
    the dot product of two sketches is an upper bound on that of their vectors.
    """

    places: np.ndarray
    vectors: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray, vectors: np.ndarray) -> Shard:
        """Build a shard, computing a sketch for each vector."""
        sampled = vectors[:, ::_SKETCH_STEP]
        residual_norm = np.sqrt(
            np.maximum(1 - np.einsum("td,td->t", sampled, sampled), 0)
        )
        return cls(
            indices,
            vectors,
            np.hstack([sampled, residual_norm[:, None]], dtype="float32"),
        )


def _unit_vectors(prices: DataFrame, threshold: float) -> VectorTable:
    if not 0 < threshold < 1:
        raise ValueError(
            f"the correlation threshold must lie between 0 and 1, got {threshold}"
        )
    days = list_trading_days(prices)
    valid_prices = prices.filter(col("ticker").isNotNull())
    return VectorTable(
        return_vectors(valid_prices, days, unit=True), max(len(days) - 1, 0)
    )


def _with_lsh_signatures(
    vectors: VectorTable, lsh_params: LshParams, seed: int
) -> VectorTable:
    """Add each ticker's ``signature`` (one bucket ID per band) and append it to the vector so they shuffle together."""
    width = vectors.width

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal(
            (lsh_params.n_bands, width, lsh_params.n_planes)
        )
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            buckets = np.column_stack(
                [
                    (matrix @ band > 0) @ (1 << np.arange(lsh_params.n_planes))
                    for band in planes
                ]
            )
            extended = to_lists(np.hstack([matrix, buckets]))
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "signature": to_lists(buckets),
                    "vector": extended,
                }
            )

    schema = "ticker string, signature array<bigint>, vector array<double>"
    return VectorTable(
        vectors.rows.mapInArrow(compute_signatures, schema), width + lsh_params.n_bands
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into shards and replicate each member to every tile of its shard, including the self-pair."""
    bucket_sizes = (
        members.groupBy(*_BUCKET)
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    n_shards = ceil(col("n_members") / tile_size)
    # Spark underestimates the members at one row per ticker, so hint a sort-merge join to prevent a broadcast.
    return (
        join_lookup(members, bucket_sizes.hint("merge"), _BUCKET, "inner")
        .withColumn("shard", pmod(xxhash64("ticker", "band"), n_shards))
        .withColumn("partner", explode(sequence(lit(0), n_shards - 1)))
    )


def _correlate_tiles(
    tiles: DataFrame, vectors: VectorTable, n_returns: int, threshold: float
) -> DataFrame:
    """Correlate the two shards of each tile and return the deduplicated pairs that meet the threshold."""

    def correlate_batch(
        batch: pa.RecordBatch, read_vectors: VectorReader
    ) -> Iterator[pa.RecordBatch]:
        tickers, shards = batch["members"].flatten().flatten()
        shards = to_numpy(shards)
        end_offsets = to_numpy(batch["members"].value_lengths()).cumsum().tolist()
        bands = batch["band"].to_pylist()
        shard_ids = batch["first_shard"].to_pylist(), batch["second_shard"].to_pylist()
        for start, end, band, first, second in zip(
            [0, *end_offsets], end_offsets, bands, *shard_ids
        ):
            matrix = read_vectors(np.arange(start, end))
            member_shards = shards[start:end]
            rows = np.flatnonzero(member_shards == first)
            columns = np.flatnonzero(member_shards == second)
            products = matrix[rows, :n_returns] @ matrix[columns, :n_returns].T
            i, j = np.divmod(np.flatnonzero(products >= threshold), len(columns))
            if first == second:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            pairs = (
                np.minimum(rows[i], columns[j]),
                np.maximum(rows[i], columns[j]),
                np.minimum(products[i, j], 1.0),
            )
            new_pairs = _dedupe_pairs_across_bands(
                Tile(
                    tickers[start:end], matrix[:, n_returns : n_returns + band], *pairs
                )
            )
            if new_pairs.num_rows:
                yield new_pairs

    shard_cols = {
        "first_shard": least("shard", "partner"),
        "second_shard": greatest("shard", "partner"),
    }
    tile_key = [*_BUCKET, *shard_cols]
    schema = "ticker_a string, ticker_b string, correlation double"
    partitioned = repartition_by_keys(
        tiles.withColumns(shard_cols).select(*tile_key, "shard", "ticker"), *tile_key
    )
    members = sort_array(collect_list(struct("ticker", "shard"))).alias("members")
    grouped = materialize(
        partitioned.groupBy(*tile_key)
        .agg(members)
        .withColumn(BUCKET_COLUMN, vectors.lane(*tile_key))
    )
    return vectors.map(
        grouped,
        "members",
        vectors.stock(grouped.select(BUCKET_COLUMN, inline("members"))),
        correlate_batch,
        schema,
    )


def _dedupe_pairs_across_bands(tile: Tile) -> pa.RecordBatch:
    """Drop pairs that share a bucket in an earlier band, so that each pair is emitted once."""
    new_idx = np.arange(len(tile.low))
    for buckets in tile.earlier.T:
        if not len(
            new_idx := new_idx[
                buckets[tile.low[new_idx]] != buckets[tile.high[new_idx]]
            ]
        ):
            break
    return pa.record_batch(
        {
            "ticker_a": tile.tickers.take(tile.low[new_idx]),
            "ticker_b": tile.tickers.take(tile.high[new_idx]),
            "correlation": tile.correlation[new_idx],
        }
    )


def correlated_pairs(
    prices: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    bucket_size: int = 256,
    tile_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ticker pairs whose daily returns correlate at ``threshold`` or above, with the exact ``correlation``.

    ``miss_rate`` is the false-negative rate at the threshold; more strongly correlated pairs are missed far less often.
    """
    vectors = _unit_vectors(prices, threshold)
    hashed = _with_lsh_signatures(
        vectors,
        LshParams.plan(vectors.n_tickers, threshold, miss_rate, bucket_size),
        seed,
    )
    members = hashed.rows.select("ticker", posexplode("signature").alias(*_BUCKET))
    return _correlate_tiles(
        _assign_tiles(members, tile_size), hashed, vectors.width, threshold
    )


def _assign_pivots(vectors: VectorTable, threshold: float, n_pivots: int) -> DataFrame:
    """Compute ``angles`` to hash-sampled pivots; assign each ticker the first at the threshold, else the nearest."""
    pivots = (
        vectors.rows.orderBy(xxhash64("ticker"), "ticker").limit(n_pivots).toArrow()
    )
    width = vectors.width
    pivot_tickers = pivots["ticker"].combine_chunks()
    pivot_vectors = to_matrix(pivots["vector"].combine_chunks(), width)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            correlations = np.clip(
                to_matrix(batch["vector"], width) @ pivot_vectors.T, -1, 1
            )
            pivot_idx = np.minimum(correlations, threshold).argmax(axis=1)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "pivot": pivot_tickers.take(pivot_idx),
                    "closeness": correlations[np.arange(len(pivot_idx)), pivot_idx],
                    "angles": to_lists(np.arccos(correlations)),
                }
            )

    schema = "ticker string, pivot string, closeness double, angles array<double>"
    return materialize(vectors.rows.mapInArrow(assign_batches, schema))


def _open_tiles(
    members: DataFrame, threshold: float, n_shards: int, n_pivots: int
) -> DataFrame:
    """Return the candidate ``shard, partner`` pairs, in both orders, that may contain an undiscovered edge."""
    common_pivot = when(
        (F.min("closeness") >= threshold) & (F.min("pivot") == F.max("pivot")),
        F.min("pivot"),
    )
    min_angles, max_angles = (
        array(*(agg(get("angles", n)) for n in range(n_pivots)))
        for agg in (F.min, F.max)
    )
    bounds = struct(
        min_angles.alias("lowest"),
        max_angles.alias("highest"),
        common_pivot.alias("crowd"),
    )
    shards = members.groupBy("shard").agg(bounds.alias("own"))
    pairs = repartition_by_keys(shards, "shard").withColumn(
        "partner", explode(sequence(lit(0), lit(n_shards - 1)))
    )

    def angle_gap(inner: str, outer: str) -> Column:
        return array_max(
            zip_with(
                f"{outer}.lowest",
                f"{inner}.highest",
                lambda outer_min, inner_max: outer_min - inner_max,
            )
        )

    is_candidate = (
        greatest(angle_gap("own", "other"), angle_gap("other", "own"))
        <= math.acos(threshold) + _ANGLE_SLACK
    )
    is_connected = coalesce(col("own.crowd") == col("other.crowd"), lit(False))
    pair_bounds = pairs.join(shards.toDF("partner", "other"), "partner", "left")
    return pair_bounds.filter(is_candidate & ~is_connected).select("shard", "partner")


def _correlated_row_indices(
    first: Shard, second: Shard, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs that meet the threshold, using sketches to prune candidates."""
    tolerance = (first.sketches.shape[1] + 4) * float(np.finfo("float32").eps)
    is_candidate = first.sketches @ second.sketches.T >= threshold - tolerance
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate[rows].any(axis=0))
    i, j = np.nonzero(first.vectors[rows] @ second.vectors[columns].T >= threshold)
    return rows[i], columns[j]


def _spanning_edges(first: Shard, second: Shard, threshold: float) -> pa.RecordBatch:
    """Link each node to the smallest node of its connected component in the tile, giving fewer edges than nodes.

    ``second`` must be the same shard as ``first``, or a later one.
    """
    nodes = np.union1d(first.places, second.places)
    left, right = _correlated_row_indices(first, second, threshold)
    right += len(nodes) - len(second.places)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        edge_roots = root[left[unmerged]], root[right[unmerged]]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )


def _build_shard_edges(
    members: DataFrame,
    candidate_tiles: DataFrame,
    vectors: VectorTable,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return ``node, root`` edges between ticker indices that preserve the connectivity of the candidate tiles.

    Each tile is shuffled as two shard IDs, and each shard once per bucket, however many tiles reference it.
    """
    width = vectors.width
    n_tickers = vectors.n_tickers

    def find_edges(
        batch: pa.RecordBatch, vector_store: SpilledVectors
    ) -> Iterator[pa.RecordBatch]:
        store_rows = vector_store.find(pa.array(np.arange(n_tickers)))

        @lru_cache(maxsize=2)
        def read_shard(shard: int) -> Shard:
            indices = np.arange(
                shard * tile_size, min((shard + 1) * tile_size, n_tickers)
            )
            return Shard.of(
                indices, vector_store.read(store_rows[indices]).reshape(-1, width)
            )

        for shard, partner in zip(
            batch["shard"].to_pylist(), batch["partner"].to_pylist()
        ):
            edges = _spanning_edges(read_shard(shard), read_shard(partner), threshold)
            if edges.num_rows:
                yield edges

    unique_tiles = candidate_tiles.filter(col("shard") <= col("partner"))
    tiles = materialize(
        unique_tiles.withColumn(BUCKET_COLUMN, vectors.lane("shard", "partner"))
    )
    required_shards = tiles.select(
        BUCKET_COLUMN, explode(array("shard", "partner")).alias("shard")
    ).distinct()
    indexed = vectors.rows.join(
        members.select("ticker", "shard", "place").hint("merge"), "ticker"
    )
    bucket_vectors = indexed.join(broadcast(required_shards), "shard").select(
        BUCKET_COLUMN, col("place").alias("key"), "vector"
    )
    n_buckets = get_bucket_count(members.sparkSession)
    return map_in_buckets(
        tiles,
        bucket_vectors,
        n_buckets,
        find_edges,
        "node bigint, root bigint",
        ["shard", "partner"],
    )


def correlation_groups(
    prices: DataFrame, threshold: float = 0.9, tile_size: int = 2048, n_pivots: int = 32
) -> DataFrame:
    """Find connected components of tickers correlated at ``threshold`` or above, labeled by their smallest ticker.

    The result is exact at any scale. Tickers are sorted by pivot and split into shards. A shard pair is pruned if its
    angles to some pivot differ by more than the threshold allows, or if all its members are already connected to the
    same pivot, as in a dense cluster. If the market has no such structure, every shard pair is compared.
    """
    vectors = _unit_vectors(prices, threshold)
    has_pivot_edge = col("closeness") >= threshold
    assignments = _assign_pivots(vectors, threshold, n_pivots)
    indexed = add_row_index(
        assignments, [has_pivot_edge, "pivot", "closeness", "ticker"], "place"
    ).rows
    members = indexed.withColumn("shard", floor(col("place") / tile_size))

    candidate_tiles = _open_tiles(
        members, threshold, math.ceil(vectors.n_tickers / tile_size), n_pivots
    )
    shard_edges = _build_shard_edges(
        members, candidate_tiles, vectors, threshold, tile_size
    )
    pivot_nodes = members.select(
        col("ticker").alias("pivot"), col("place").alias("root")
    ).hint("merge")
    pivot_edges = join_lookup(
        members.filter(has_pivot_edge), pivot_nodes, "pivot", "inner"
    ).select("place", "root")
    roots = connected_components(shard_edges.union(pivot_edges)).withColumnRenamed(
        "node", "place"
    )

    # Roots and groups can have one row per ticker, so hint sort-merge joins to avoid broadcasting via the driver.
    joined = members.select("ticker", "place").join(
        roots.hint("merge"), "place", "left"
    )
    labeled = joined.withColumn("root", coalesce("root", "place"))
    groups = labeled.groupBy("root").agg(
        F.min("ticker").alias("group_ticker"), count("*").alias("group_size")
    )
    return join_lookup(labeled, groups.hint("merge"), "root", "inner").select(
        "ticker", "group_ticker", "group_size"
    )
