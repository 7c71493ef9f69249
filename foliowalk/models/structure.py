"""Ticker co-movement models: k-means clustering and principal component analysis of returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from foliowalk.operators.prices import list_trading_days
from foliowalk.operators.vectors import return_vectors, to_matrix
from foliowalk.settings import Rule
from foliowalk.storage.workspace import literal_table, materialize

# Random initialization avoids wasting a cluster on an outlier; k-means|| avoids wasting one on duplicate points.
_INIT_MODES = ("random", "random", "random", "k-means||")
# Squared distances at or below this threshold are treated as rounding error.
_DISTANCE_EPSILON = 1e-24


def _build_unit_vectors(prices: DataFrame) -> tuple[DataFrame, int]:
    days = list_trading_days(prices)
    return materialize(return_vectors(prices, days, unit=True)), max(len(days) - 1, 0)


def _sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-shape matrix over all batches, first within each partition and then element-wise across them."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(matrix_fn, batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "term": total.ravel()})

    cells = (
        df.mapInArrow(partial_sum, "cell bigint, term double")
        .groupBy("cell")
        .agg(F.sum("term").alias("term"))
    )
    return cells.toArrow().sort_by("cell")["term"].to_numpy().reshape(shape)


def return_factors(prices: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute the share of each ticker's variance explained by the first factor and by the top ``n_factors``.

    The factors are eigenvectors of a days-by-days matrix, whose size does not grow with the number of tickers.
    """
    vectors, width = _build_unit_vectors(prices)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"], width)
        return matrix.T @ matrix

    _, eigenvectors = np.linalg.eigh(
        _sum_matrices(vectors.select("vector"), compute_gram_matrix, (width, width))
    )
    factors = np.ascontiguousarray(eigenvectors[:, ::-1][:, :n_factors])

    def compute_explained_variance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = (to_matrix(batch["vector"], width) @ factors) ** 2
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "first_share": ratios[:, 0],
                    "common_share": ratios.sum(axis=1),
                }
            )

    return vectors.mapInArrow(
        compute_explained_variance,
        "ticker string, first_share double, common_share double",
    )


def _with_distance(
    assignments: DataFrame, width: int, n_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Return each ticker's squared ``distance`` from its cluster centroid, and the ids of any empty clusters."""

    def sum_and_count(batch: pa.RecordBatch) -> np.ndarray:
        membership = np.eye(n_clusters)[batch["cluster_id"].to_numpy()].T
        return np.column_stack(
            [membership @ to_matrix(batch["vector"], width), membership.sum(axis=1)]
        )

    totals = _sum_matrices(assignments, sum_and_count, (n_clusters, width + 1))
    centroids = totals[:, :-1] / np.maximum(totals[:, -1:], 1)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deltas = (
                to_matrix(batch["vector"], width)
                - centroids[batch["cluster_id"].to_numpy()]
            )
            yield batch.drop_columns("vector").append_column(
                "distance", pa.array((deltas * deltas).sum(axis=1))
            )

    distances = assignments.mapInArrow(
        compute_distances, "ticker string, cluster_id int, distance double"
    )
    return distances, np.flatnonzero(totals[:, -1] == 0).tolist()


def _fit_best_k_means(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several parallel fits. A single fit can end several percent above the best."""

    @inheritable_thread_target(points.sparkSession)
    def fit(attempt: int) -> KMeansModel:
        params = {
            "initMode": _INIT_MODES[attempt],
            "seed": seed + attempt,
            "maxIter": 100,
            "tol": 2e-3,
        }
        return KMeans(k=n_clusters, predictionCol="cluster_id", **params).fit(points)

    with ThreadPoolExecutor(len(_INIT_MODES)) as pool:
        return min(
            pool.map(fit, range(len(_INIT_MODES))),
            key=lambda model: model.summary.trainingCost,
        )


def ticker_clusters(
    prices: DataFrame, n_clusters: int = 8, seed: int = Rule.seed
) -> DataFrame:
    """Cluster the unit return vectors with k-means and report each one's squared ``distance`` from its centroid.

    If k-means leaves a cluster empty, the ticker farthest from its own centroid is reassigned to it.
    """
    vectors, width = _build_unit_vectors(prices)
    if vectors.isEmpty():
        return literal_table(
            prices.sparkSession, [], "ticker string, cluster_id int, distance double"
        )
    points = vectors.withColumn("features", array_to_vector("vector"))
    assignments = (
        _fit_best_k_means(points, n_clusters, seed)
        .transform(points)
        .select("ticker", "cluster_id", "vector")
    )
    while True:
        distances, empty_clusters = _with_distance(assignments, width, n_clusters)
        candidates = distances.filter(col("distance") > _DISTANCE_EPSILON).orderBy(
            desc("distance"), "ticker"
        )
        farthest = candidates.first() if empty_clusters else None
        if farthest is None:
            return distances
        new_cluster_id = when(
            col("ticker") == farthest.ticker, empty_clusters[0]
        ).otherwise(col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", new_cluster_id)
