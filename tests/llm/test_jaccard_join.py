"""Test the MinHash similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foliowalk.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from foliowalk.llm.minhash import BandHasher, LshBanding
from foliowalk.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    read_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def brute_force_similar_pairs(rows):
    tokenized = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        for words in tokenized
    ]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (n_shared := len(a & b)) and 5 * n_shared >= 4 * (
            len(a) + len(b) - n_shared
        ):
            yield i, j, n_shared / len(a | b)


def brute_force_clusters(rows):
    clusters = [{row} for row in range(len(rows))]
    degrees = Counter()
    for i, j, _ in brute_force_similar_pairs(rows):
        degrees.update((i, j))
        for row in (merged := clusters[i] | clusters[j]):
            clusters[row] = merged
    cluster_ids = [
        min((rows[row][0] for row in cluster if rows[row][0] is not None), default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, cluster_ids[row], degrees[row]) for row, (doc_id, _) in enumerate(rows)
    )


def near_duplicate_corpus():
    """Build rows with near duplicates around the threshold, exact duplicates, a long chain, a 0.8 pair and long texts."""
    rng = random.Random(1)
    base_words = prose(1, 150).split()
    unique_words = [f"w{i}" for i in range(500)]
    near_duplicates = [
        " ".join("edit" if rng.random() < 0.012 else word for word in base_words)
        for _ in range(80)
    ]
    chain = [" ".join(unique_words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_texts = [" ".join(unique_words[480:end]) for end in (487, 488, 489)]
    texts = [
        *near_duplicates,
        *chain,
        *boundary_texts,
        *[prose(2, 60)] * 40,
        prose(3, 50_000),
        prose(3, 49_000),
    ]
    texts += ["a b", "a  b", *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_and_degrees_match_brute_force_across_tiles(spark, many_slices):
    rows = near_duplicate_corpus()
    rows += [
        *rows[:20],
        (None, rows[0][1]),
        (None, "only without an id"),
        (5, prose(9, 30)),
    ]
    actual = cluster_near_duplicates(
        texts_table(spark, rows), SimilarityConfig(tile_bytes=22_000)
    )
    assert Counter(collect_sorted_rows(actual)) == brute_force_clusters(rows)


def test_pairs_have_exact_jaccard_similarity(spark):
    rows = list(enumerate(dict.fromkeys(text for _, text in near_duplicate_corpus())))
    actual = sorted(collect_sorted_rows(find_similar_pairs(texts_table(spark, rows))))
    assert actual == list(brute_force_similar_pairs(rows)) and 0.8 in {
        score for _, _, score in actual
    }


def test_dedup_keeps_one_row_per_cluster(spark):
    text, other = prose(4, 100), prose(5, 100)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    deduped = drop_near_duplicates(
        with_clashing_columns(
            texts_table(spark, rows), "digest", "node", "root", "class_id"
        )
    )
    assert_columns_preserved(deduped, "digest", "node", "root", "class_id")
    assert Counter(collect_sorted_rows(deduped, "doc_id", "text")) == Counter(
        [(3, text + " more"), *rows[4:]]
    )


def test_dedup_keeps_smallest_id_per_cluster(spark):
    rows = near_duplicate_corpus()
    deduped = drop_near_duplicates(
        texts_table(spark, rows), SimilarityConfig(tile_bytes=22_000)
    )
    assert sorted(row.doc_id for row in deduped.collect()) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)}
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(texts_table(spark, [])).collect() == []


def test_lsh_banding_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.999999, 192)
    assert banding == LshBanding(35, 5) and LshBanding(34, 5).recall(
        0.8
    ) < 0.999999 <= banding.recall(0.8)
    hasher = BandHasher(banding, 0)
    ngram_sets = np.random.default_rng(0).integers(
        2**64, size=(2000, 50), dtype=np.uint64
    )
    n_shared = np.array(
        [(hasher(ngrams[:45]) == hasher(ngrams[5:])).sum() for ngrams in ngram_sets]
    )
    assert n_shared.min() > 0 and n_shared.mean() == pytest.approx(
        35 * 0.8**5, rel=0.02
    )
    assert n_shared.var() == pytest.approx(35 * 0.8**5 * (1 - 0.8**5), rel=0.1)
    with pytest.raises(ValueError):
        LshBanding.for_recall(0.1, 0.999999, 16)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert Counter(
        collect_sorted_rows(near_duplicate_classes(spark, sample_dir))
    ) == brute_force_clusters(rows)
