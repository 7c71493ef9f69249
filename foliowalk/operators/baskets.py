"""Join portfolios to per-ticker vectors for matrix operations inside tasks.

Each portfolio's holdings are packed into a single row, called a *basket*. A portfolio too large for one task is split
into several baskets, and Spark sums their partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from foliowalk.operators.lanes import (
    BUCKET_COLUMN,
    VectorReader,
    VectorTable,
    buckets_by_ticker,
)
from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.operators.vectors import to_lists
from foliowalk.storage.workspace import materialize

Columns = dict[str, np.ndarray | pa.Array]

MAX_WIDTH = 2048

_HOLDINGS_PER_BATCH = 512


class BasketBatch(NamedTuple):
    """Equal-sized baskets with axes (basket, holding, element). ``shared`` is an optional portfolio-level vector."""

    portfolio_id: np.ndarray
    tickers: pa.Array
    amount: np.ndarray
    vectors: np.ndarray
    shared: np.ndarray | None

    def per_holding(self, **columns: np.ndarray) -> Columns:
        """Build output columns with one row per holding from arrays that broadcast to the shape of ``amount``."""
        shape = self.amount.shape
        keys = {
            "portfolio_id": np.repeat(self.portfolio_id, shape[1]),
            "ticker": self.tickers,
        }
        return keys | {
            name: np.broadcast_to(values, shape).ravel()
            for name, values in columns.items()
        }


def _shared_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["shared"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _iter_basket_batches(
    batch: pa.RecordBatch, read_vectors: VectorReader
) -> Iterator[BasketBatch]:
    sizes = batch["holdings"].value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    tickers, amount = batch["holdings"].flatten().flatten()
    ids = batch["portfolio_id"].to_numpy()
    amount = amount.to_numpy()
    shared = _shared_matrix(batch) if "shared" in batch.schema.names else None
    for size in np.unique(sizes):
        same_size_idx = np.flatnonzero(sizes == size)
        batch_size = max(1, _HOLDINGS_PER_BATCH // size)
        for basket_idx in np.split(
            same_size_idx, range(batch_size, len(same_size_idx), batch_size)
        ):
            flat_idx = offsets[basket_idx, None] + np.arange(size)
            vectors = read_vectors(flat_idx.ravel()).reshape(*flat_idx.shape, -1)
            batch_shared = None if shared is None else shared[basket_idx]
            yield BasketBatch(
                ids[basket_idx],
                tickers.take(flat_idx.ravel()),
                amount[flat_idx],
                vectors,
                batch_shared,
            )


def map_shared(
    df: DataFrame, finalize_fn: Callable[[np.ndarray], Columns], schema: str
) -> DataFrame:
    """Replace each portfolio's ``shared`` column with the columns that ``finalize_fn`` computes from it."""

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "portfolio_id": batch["portfolio_id"],
                    **finalize_fn(_shared_matrix(batch)),
                }
            )

    return df.mapInArrow(finalize_batches, schema)


class Baskets:
    """Rows of ``portfolio_id, ticker, amount``, grouped by portfolio and joined to their tickers' vectors.

    ``whole`` has one basket for each portfolio with at most ``max_width`` holdings. ``pieces`` has the baskets that
    larger portfolios are split into, and is None if there are none.

    ``vectors`` may be a factory that builds the table with the given ``ticker, lanes`` attached, saving a shuffle.
    """

    def __init__(
        self,
        amounts: DataFrame,
        vectors: VectorTable | Callable[[DataFrame], VectorTable],
        max_width: int = MAX_WIDTH,
    ) -> None:
        self.amounts = materialize(amounts)
        n_pieces = ceil(count("*") / max_width).alias("n_pieces")
        oversized = (
            self.amounts.groupBy("portfolio_id")
            .agg(n_pieces)
            .filter(col("n_pieces") > 1)
        )
        unsplit, salted = self.amounts, None
        if not oversized.isEmpty():
            salted = join_lookup(self.amounts, materialize(oversized), "portfolio_id")
            salted = salted.withColumn("piece", pmod(xxhash64("ticker"), "n_pieces"))
            unsplit = salted.filter(col("piece").isNull())

        if isinstance(vectors, VectorTable):
            self._vectors = vectors
            self._whole_stock = vectors.stock(
                unsplit.withColumn(BUCKET_COLUMN, vectors.lane("portfolio_id"))
            )
        else:
            self._vectors = vectors(buckets_by_ticker(unsplit, "portfolio_id"))
            self._whole_stock = self._vectors.stock()
        self.whole = self._pack(unsplit, "portfolio_id")
        self.pieces = None
        if salted is not None:
            self.pieces = materialize(
                self._pack(
                    salted.filter(col("piece").isNotNull()), "portfolio_id", "piece"
                )
            )
            self._piece_stock = materialize(
                self._vectors.stock(
                    self.pieces.select(BUCKET_COLUMN, inline("holdings"))
                )
            )

    def _pack(self, amounts: DataFrame, *keys: str) -> DataFrame:
        holdings = collect_list(struct("ticker", "amount")).alias("holdings")
        return (
            repartition_by_keys(amounts, *keys)
            .groupBy(*keys)
            .agg(holdings)
            .withColumn(BUCKET_COLUMN, self._vectors.lane(*keys))
        )

    def map(
        self, baskets: DataFrame, map_fn: Callable[[BasketBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each batch of ``baskets``, which must come from ``whole`` or ``pieces``."""

        def map_batch(
            batch: pa.RecordBatch, read_vectors: VectorReader
        ) -> Iterator[pa.RecordBatch]:
            for basket_batch in _iter_basket_batches(batch, read_vectors):
                yield pa.record_batch(map_fn(basket_batch))

        bucket_vectors = (
            self._piece_stock if "piece" in baskets.columns else self._whole_stock
        )
        return self._vectors.map(baskets, "holdings", bucket_vectors, map_batch, schema)

    def add_up(
        self, baskets: DataFrame, partial_fn: Callable[[BasketBatch], np.ndarray]
    ) -> DataFrame:
        """Sum the vectors from ``partial_fn`` element-wise per portfolio, returning ``portfolio_id, shared``."""
        partials = self.map(
            baskets,
            lambda batch: {
                "portfolio_id": batch.portfolio_id,
                "terms": to_lists(partial_fn(batch)),
            },
            "portfolio_id bigint, terms array<double>",
        )
        return (
            partials.select("portfolio_id", posexplode("terms").alias("place", "term"))
            .groupBy("portfolio_id", "place")
            .agg(F.sum("term").alias("term"))
            .groupBy("portfolio_id")
            .agg(
                sort_array(collect_list(struct("place", "term")))["term"].alias(
                    "shared"
                )
            )
        )

    def per_portfolio(
        self,
        partial_fn: Callable[[BasketBatch], np.ndarray],
        finalize_fn: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Return one row per portfolio by applying ``finalize_fn`` to the sum of ``partial_fn`` over its baskets."""

        def aggregate_batch(batch: BasketBatch) -> Columns:
            return {
                "portfolio_id": batch.portfolio_id,
                **finalize_fn(partial_fn(batch)),
            }

        result = self.map(self.whole, aggregate_batch, schema)
        if self.pieces is None:
            return result
        return result.union(
            map_shared(self.add_up(self.pieces, partial_fn), finalize_fn, schema)
        )

    def per_holding(
        self,
        partial_fn: Callable[[BasketBatch], np.ndarray],
        finalize_fn: Callable[[BasketBatch, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``finalize_fn`` to each basket and its portfolio's sum of ``partial_fn``, giving a row per holding."""
        result = self.map(
            self.whole, lambda batch: finalize_fn(batch, partial_fn(batch)), schema
        )
        if self.pieces is None:
            return result
        pieces_with_totals = join_lookup(
            self.pieces, self.add_up(self.pieces, partial_fn), "portfolio_id", "inner"
        )
        return result.union(
            self.map(
                pieces_with_totals,
                lambda batch: finalize_fn(batch, batch.shared),
                schema,
            )
        )
