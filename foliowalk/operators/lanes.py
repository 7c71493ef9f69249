"""Co-partition large vectors with the rows that need them, avoiding both a broadcast and a copy per row.

Rows are partitioned into buckets (the ``lane`` column), one per task. Spark shuffles each required vector to a bucket
once, sorted ahead of the rows. The task spills the vectors to its own temporary file and reads them back on demand.
No vector passes through the driver, and a Python worker keeps only the keys and the vectors in use in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, xxhash64

from foliowalk.operators.skew import repartition_by_keys
from foliowalk.storage.workspace import materialize

BUCKET_COLUMN = "lane"

# Takes member indices within a batch and returns their vectors as the rows of a matrix.
VectorReader = Callable[[np.ndarray], np.ndarray]


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count, one per core. More would add no parallelism, only extra copies of shared vectors."""
    return spark.sparkContext.defaultParallelism


def _hash_bucket(n_buckets: int, *keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def buckets_by_ticker(members: DataFrame, *keys: str) -> DataFrame:
    """Return ``ticker, lanes``: the buckets that need each ticker's vector when ``members`` is bucketed by ``keys``."""
    ticker_buckets = members.select(
        "ticker",
        _hash_bucket(get_bucket_count(members.sparkSession), *keys).alias(
            BUCKET_COLUMN
        ),
    ).distinct()
    return (
        repartition_by_keys(ticker_buckets, "ticker")
        .groupBy("ticker")
        .agg(collect_list(BUCKET_COLUMN).alias("lanes"))
    )


class SpilledVectors:
    """The vectors of one bucket, spilled to a file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._keys = []
        self._offsets = np.zeros(1, "int64")

    def add(self, keys: pa.Array, vectors: pa.Array) -> None:
        """Append vectors to the spill file."""
        self._file.write(vectors.flatten().to_numpy())
        self._file.flush()
        # Copy the keys so they do not keep their whole batch in memory.
        self._keys.append(keys.take(np.arange(len(keys))))
        end_offsets = self._offsets[-1] + 8 * vectors.value_lengths().to_numpy().cumsum(
            dtype="int64"
        )
        self._offsets = np.append(self._offsets, end_offsets)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the index of each key, or -1 if it is not in this bucket."""
        return (
            pc.index_in(keys, pa.chunked_array(self._keys, keys.type))
            .fill_null(-1)
            .to_numpy()
        )

    def read(self, places: np.ndarray) -> np.ndarray:
        """Read the vectors at the given indices into one flat array."""
        fd = self._file.fileno()
        byte_ranges = zip(
            self._offsets[places].tolist(), self._offsets[places + 1].tolist()
        )
        return np.frombuffer(
            b"".join([os.pread(fd, end - start, start) for start, end in byte_ranges])
        )


def map_in_buckets(
    df: DataFrame,
    bucket_vectors: DataFrame,
    n_buckets: int,
    map_fn: Callable[[pa.RecordBatch, SpilledVectors], Iterator[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``map_fn`` to each batch of a bucket's rows. ``bucket_vectors`` has the columns ``lane, key, vector``."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TemporaryFile() as file:
            spilled_vectors = SpilledVectors(file)
            for batch in batches:
                if n_vectors := batch.num_rows - batch["key"].null_count:
                    spilled_vectors.add(
                        batch["key"][:n_vectors], batch["vector"][:n_vectors]
                    )
                    batch = batch.filter(batch["key"].is_null())
                if batch.num_rows:
                    yield from map_fn(batch, spilled_vectors)

    partitioned = df.unionByName(
        bucket_vectors, allowMissingColumns=True
    ).repartitionById(n_buckets, BUCKET_COLUMN)
    return partitioned.sortWithinPartitions(col("key").isNull(), *order_by).mapInArrow(
        process_bucket, schema
    )


def _read_member_vectors(
    shelf: SpilledVectors, places: np.ndarray, width: int, members: np.ndarray
) -> np.ndarray:
    indices = places[members]
    found = shelf.read(indices[indices >= 0]).reshape(-1, width)
    if len(found) == len(indices):
        return found
    matrix = np.zeros((len(indices), width))
    matrix[indices >= 0] = found
    return matrix


class VectorTable:
    """Materialized ticker vectors of a fixed ``width``, for lookup by groups of tickers after a shuffle."""

    def __init__(self, vectors: DataFrame, width: int) -> None:
        self.rows = materialize(vectors)
        self.width = width
        self._n_lanes = get_bucket_count(vectors.sparkSession)

    @cached_property
    def n_tickers(self) -> int:
        """The number of vectors in the table."""
        return self.rows.count()

    def lane(self, *keys: str) -> Column:
        """Return the bucket id expression for the given grouping keys."""
        return _hash_bucket(self._n_lanes, *keys)

    def stock(self, members: DataFrame | None = None) -> DataFrame:
        """Replicate each vector once per bucket that needs it, according to the ``lane, ticker`` rows of ``members``.

        If ``members`` is omitted, use the ``lanes`` column stored with each vector, which avoids a join.
        """
        if members is None:
            replicated = self.rows.withColumn(BUCKET_COLUMN, explode("lanes"))
        else:
            # Both sides are far larger than their compressed files suggest, so the hint prevents a broadcast join.
            replicated = self.rows.join(
                members.select(BUCKET_COLUMN, "ticker").distinct().hint("merge"),
                "ticker",
            )
        return replicated.select(BUCKET_COLUMN, col("ticker").alias("key"), "vector")

    def map(
        self,
        groups: DataFrame,
        members: str,
        bucket_vectors: DataFrame,
        map_fn: Callable[[pa.RecordBatch, VectorReader], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each batch of groups. ``members`` names an array column of structs with a ``ticker``.

        Members are indexed consecutively across the batch. Tickers missing from the table get a zero vector.
        """
        width = self.width

        def map_batch(
            batch: pa.RecordBatch, shelf: SpilledVectors
        ) -> Iterator[pa.RecordBatch]:
            indices = shelf.find(batch[members].flatten().field("ticker"))
            return map_fn(batch, partial(_read_member_vectors, shelf, indices, width))

        return map_in_buckets(groups, bucket_vectors, self._n_lanes, map_batch, schema)
