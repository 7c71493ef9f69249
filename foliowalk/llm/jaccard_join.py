"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. Identical texts are deduplicated into one *node* before any shuffle, and each node gets its MinHash bands.
2. Nodes are shuffled on their band hashes. Those that share a *bucket* are candidates.
3. Nodes with a candidate are sorted by their largest bucket to co-locate similar texts, then split into *tiles* of
   bounded size. Tiles that share buckets are paired once, keeping only their nodes in those buckets.
4. Each pair of tiles verifies its candidates on their full n-gram sets.

Candidate pairs are never materialized as rows, and no bucket is capped. A large cluster of near duplicates is spread
over many tasks, each emitting only link counts and a spanning forest. Counting the links of such a cluster takes
quadratic time; dropping near duplicates needs only the clusters, and skips pairs that are already connected.

Words are compared exactly. A text shorter than n words is one n-gram. A null, empty or blank text has no n-grams and
no links. Input columns other than ``doc_id`` and ``text`` do not affect matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from foliowalk.functions.numbers import is_constant
from foliowalk.llm.batches import (
    to_byte_strings,
    lengths_to_offsets,
    with_computed_columns,
)
from foliowalk.llm.minhash import BandHasher, LshBanding, hash_ngrams
from foliowalk.llm.rows import WORD_PATTERN, pack_row_struct, digest
from foliowalk.operators.components import connected_components
from foliowalk.operators.ordering import sort_into_partitions, with_running_sums
from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.storage.workspace import materialize

# Per-node overhead added to the text size when sizing tiles. It bounds the number of short texts in a tile.
_NODE_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their ``n_words``-gram sets is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, which rises with similarity. Pairs below
    the threshold are never linked. A tile holds about ``tile_bytes`` of text, or one longer text.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 192
    seed: int = 0
    tile_bytes: int = 4 * 1024**2

    def hasher(self) -> BandHasher:
        return BandHasher(
            LshBanding.for_recall(self.threshold, self.recall, self.max_hashes),
            self.seed,
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links`` for every input row.

    A cluster is a connected component of linked rows, and ``class_id`` is its smallest non-null id. ``n_links``
    counts the other rows that a row is linked to, including identical texts and duplicate rows. Empty input returns
    an empty result.
    """
    nodes = _build_nodes(docs, config)
    forests = _find_local_components(_group_all_tile_pairs(docs, nodes, config), config)
    neighbor_counts = forests.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    nodes_with_root = _with_root(
        nodes, connected_components(forests.select("node", "root"))
    )
    cluster_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("class_id")
    )
    clusters = join_lookup(
        nodes_with_root.join(neighbor_counts, "node", "left"), cluster_ids, "root"
    )

    clustered_docs = join_lookup(
        docs.select("doc_id", digest("text").alias("digest")), clusters, "digest"
    )
    n_links = coalesce(col("n_rows") - 1, lit(0)) + coalesce("n_near", lit(0))
    return clustered_docs.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        n_links.alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, with all its columns.

    Texts without words belong to no cluster and are kept. Rows with the same id and text are always deduplicated.
    """
    nodes = _build_nodes(docs, config)
    first_doc = F.min(struct(col("first_id").isNull(), "first_id", "digest")).alias(
        "first"
    )
    representatives = (
        _with_root(nodes, _find_components(docs, nodes, config))
        .groupBy("root")
        .agg(first_doc)
    )
    representative_keys = representatives.select(
        _row_key("first.first_id", "first.digest").alias("key")
    )
    distinct_rows = pack_row_struct(
        docs, key=_row_key("doc_id", digest("text"))
    ).dropDuplicates(["key"])
    flagged_rows = distinct_rows.join(
        representative_keys.withColumn("is_first", lit(True)), "key", "left"
    )
    has_words = coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    return flagged_rows.filter(col("is_first") | ~has_words).select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, other_id, jaccard`` for each linked pair of distinct texts.

    Each text is identified by its smallest id, and the lower id of a pair comes first. A cluster of near duplicates
    produces one row per pair; :func:`cluster_near_duplicates` returns one per document.
    """

    def score_pairs(tile_pair: pa.Table) -> pa.Table:
        nodes = _unpack_nodes(tile_pair)
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        matches += [
            (np.full(len(neighbors), row), neighbors, scores)
            for row, neighbors, scores in _verify_candidates(nodes, config)
        ]
        left, right, scores = map(np.concatenate, zip(*matches, strict=True))
        return pa.table(
            {
                "one": nodes["first_id"].take(left),
                "other": nodes["first_id"].take(right),
                "jaccard": scores,
            }
        )

    tile_pairs = _group_all_tile_pairs(docs, _build_nodes(docs, config), config)
    links = tile_pairs.applyInArrow(
        score_pairs, "one bigint, other bigint, jaccard double"
    )
    id_cols = least("one", "other").alias("doc_id"), greatest("one", "other").alias(
        "other_id"
    )
    return links.select(*id_cols, "jaccard")


def _row_key(doc_id: str, text_digest: Column | str) -> Column:
    """Build a join key from the id and text digest. Including the id avoids skew from duplicate texts."""
    return concat(
        text_digest, coalesce(col(doc_id).cast("string"), lit("")).cast("binary")
    )


def _build_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node, digest, first_id, n_rows, n_bytes, buckets`` for each distinct text with at least one word."""
    hasher = config.hasher()

    def compute_sketches(texts: pa.Array) -> list[pa.Array]:
        ngram_sets = [
            hash_ngrams(text, config.n_words) for text in to_byte_strings(texts)
        ]
        return [
            pa.array(map(len, ngram_sets), pa.int64()),
            pa.array(map(hasher, ngram_sets), pa.list_(pa.int64())),
        ]

    texts = docs.select(
        col("doc_id").cast("bigint"), digest("text").alias("digest"), "text"
    )
    sketches = with_computed_columns(
        texts,
        "text",
        "n_ngrams bigint, buckets array<bigint>",
        lambda: compute_sketches,
    )
    grouped = sketches.filter(col("n_ngrams") > 0).groupBy(
        "digest", octet_length("text").alias("n_bytes"), "buckets"
    )
    nodes = grouped.agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and shared bucket, with the bucket's size ``n_nodes`` and smallest node ``leader``."""
    node_buckets = nodes.select("node", "n_bytes", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        count("*").alias("n_nodes"), F.min("node").alias("leader")
    )
    return materialize(
        join_lookup(
            node_buckets, bucket_stats.filter(col("n_nodes") > 1), "bucket", "inner"
        )
    )


def _join_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Join the nodes that have a candidate to their texts."""
    candidates = nodes.join(members.select("node").distinct(), "node").withColumn(
        "key", _row_key("first_id", "digest")
    )
    texts = docs.select(_row_key("doc_id", digest("text")).alias("key"), "text")
    return (
        texts.join(candidates, "key")
        .dropDuplicates(["key"])
        .select("node", "first_id", "n_rows", "buckets", "text")
    )


def _group_all_tile_pairs(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> GroupedData:
    members = _get_bucket_members(nodes)
    return _group_tile_pairs(
        _join_candidate_texts(docs, nodes, members), members, config, seeks=lit(True)
    )


def _group_tile_pairs(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig, seeks: Column
) -> GroupedData:
    """Group by tile pair, with one row per tile holding the ``nodes`` to compare.

    ``seeks`` marks the probe nodes, which must be compared with all their candidates. Two tiles are paired on a
    shared bucket if at least one of them has a probe node in it.
    """
    has_probe = bool_or(seeks).alias("seeks")
    locality_key = min_by("leader", struct(-col("n_nodes"), "leader")).alias("home")
    sorted_nodes = sort_into_partitions(
        members.groupBy("node", "n_bytes").agg(has_probe, locality_key),
        [],
        ["seeks", "home", "node"],
    )
    cumulative_sizes = with_running_sums(
        sorted_nodes, [], {"load": col("n_bytes") + _NODE_OVERHEAD_BYTES}
    )
    node_tiles = materialize(
        cumulative_sizes.select(
            "node", expr(f"load div {config.tile_bytes}").alias("tile")
        )
    )

    bucket_tiles = (
        members.join(node_tiles, "node").groupBy("bucket", "tile").agg(has_probe)
    )
    probe_tiles = bucket_tiles.filter("seeks").select(
        "bucket", col("tile").alias("partner")
    )
    tile_matches = join_lookup(bucket_tiles, probe_tiles, "bucket", "inner").filter(
        ~col("seeks") | (col("tile") <= col("partner"))
    )
    pair_keys = least("tile", "partner").alias("low"), greatest(
        "tile", "partner"
    ).alias("high")
    tile_pairs = tile_matches.groupBy(*pair_keys).agg(
        collect_list("bucket").alias("shared")
    )
    pairs_by_tile = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("low", "high")))
    )

    tiles = (
        texts.join(node_tiles, "node")
        .groupBy("tile")
        .agg(collect_list(struct("*")).alias("nodes"))
    )
    candidates = F.filter(
        "nodes", lambda node: arrays_overlap(node["buckets"], "shared")
    ).alias("nodes")
    return repartition_by_keys(
        tiles.join(pairs_by_tile, "tile").select("low", "high", candidates),
        "low",
        "high",
    ).groupBy("low", "high")


def _unpack_nodes(tile_pair: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(tile_pair["nodes"].combine_chunks().flatten())


def _verify_candidates(
    nodes: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Verify a tile pair's candidates. Yield (row index, neighbor indexes, similarities), emitting each link once."""
    ngram_sets = [
        hash_ngrams(text, config.n_words) for text in to_byte_strings(nodes["text"])
    ]
    bands = (
        nodes["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ngram_sets), -1)
        .T.copy()
    )
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    vocabulary, codes = np.unique(np.concatenate(ngram_sets), return_inverse=True)
    encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
    tiles = nodes["tile"].to_numpy()
    in_low = tiles == tiles.min()
    in_high = tiles == tiles.max()

    ngram_mask = np.zeros(len(vocabulary), np.int32)
    for row in np.flatnonzero(in_low):
        in_high[row] = False
        candidates = np.flatnonzero((bands == bands[:, [row]]).any(axis=0) & in_high)
        if not len(candidates):
            continue
        ngram_mask[encoded_sets[row]] = 1
        hits = ngram_mask[
            np.concatenate(
                [encoded_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        ngram_mask[encoded_sets[row]] = 0
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1]
        )
        scores = intersection_sizes / (
            sizes[row] + sizes[candidates] - intersection_sizes
        )
        if (is_match := scores >= config.threshold).any():
            yield row, candidates[is_match], scores[is_match]


def _find_local_components(
    tile_pairs: GroupedData, config: SimilarityConfig
) -> DataFrame:
    """Return each linked node's root (smallest connected node) and near-duplicate row count within each tile pair."""

    def label_components(tile_pair: pa.Table) -> pa.Table:
        nodes = _unpack_nodes(tile_pair)
        n_rows = nodes["n_rows"].to_numpy()
        roots = nodes["node"].to_numpy().copy()
        n_near = np.zeros_like(n_rows)
        for row, neighbors, _ in _verify_candidates(nodes, config):
            n_near[row] += n_rows[neighbors].sum()
            n_near[neighbors] += n_rows[row]
            roots_to_merge = np.append(roots[neighbors], roots[row])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {"node": nodes["node"], "root": roots, "n_near": n_near}
        ).filter(n_near > 0)

    return materialize(
        tile_pairs.applyInArrow(
            label_components, "node bigint, root bigint, n_near bigint"
        )
    )


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find connected components without comparing all pairs in a large cluster of near duplicates.

    The first pass defers the nodes of buckets larger than a tile: they are matched only by other probe nodes, such
    as the bucket's leader. That connects most of a large cluster. In the second pass, deferred nodes still outside
    their bucket's largest component probe all their candidates. Every skipped pair is already in the same component.
    """
    members = _get_bucket_members(nodes)
    texts = materialize(_join_candidate_texts(docs, nodes, members))

    def find_links(bucket_members: DataFrame, seeks: Column) -> DataFrame:
        return _find_local_components(
            _group_tile_pairs(texts, bucket_members, config, seeks), config
        ).select("node", "root")

    is_deferred = (col("n_nodes") * _NODE_OVERHEAD_BYTES > config.tile_bytes) & (
        col("node") != col("leader")
    )
    deferred_nodes = (
        members.filter(is_deferred).select("node", lit(True).alias("waits")).distinct()
    )
    components = connected_components(
        find_links(members.join(deferred_nodes, "node", "left"), col("waits").isNull())
    )
    if deferred_nodes.isEmpty():
        return components

    node_roots = _with_root(deferred_nodes, components)
    deferred_members = members.join(
        join_lookup(
            node_roots,
            node_roots.groupBy("root").agg(count("*").alias("class_size")),
            "root",
        ),
        "node",
    )
    largest_root = F.max(struct("class_size", "root"))["root"].alias("largest")
    unresolved_buckets = (
        deferred_members.groupBy("bucket")
        .agg(largest_root, is_constant("root").alias("is_united"))
        .filter(~col("is_united"))
    )
    unresolved_members = materialize(
        join_lookup(deferred_members, unresolved_buckets, "bucket", "inner")
    )
    return connected_components(
        components.union(find_links(unresolved_members, col("root") != col("largest")))
    )
