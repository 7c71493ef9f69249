"""Per-ticker GARCH(1,1) models with variance targeting: the long-run variance is fixed at the mean squared return."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from foliowalk.operators.returns import daily_returns, return_series

_SCHEMA = "ticker string, n_returns bigint, alpha double, beta double, log_likelihood double, next_volatility double"
_MAX_PERSISTENCE = 0.999
_GRID_STEP = 0.05
_GRID = (
    np.array([(a, b) for a, b in product(range(20), repeat=2) if a + b < 20])
    * _GRID_STEP
)
_NEIGHBOUR_OFFSETS = np.array(list(product((0, -1, 1), repeat=2)))
_REFINEMENTS = 6
_TICKERS_PER_FIT = 128


def garch_volatility(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Estimate each ticker's ``alpha`` and ``beta`` by maximum likelihood and forecast next-day volatility.

    The likelihood can have several local maxima, so a grid search locates the best before a pattern search refines it.
    Tickers with fewer than ``min_returns`` returns, or with all-zero returns, are excluded.
    """
    series = return_series(daily_returns(prices)).filter(size("rets") >= min_returns)
    return series.select("ticker", "rets").mapInArrow(_fit_batches, _SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TICKERS_PER_FIT):
            yield _fit_batch(batch.slice(start, _TICKERS_PER_FIT))


def _fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["rets"].value_lengths().to_numpy().astype("int64")
    squared_returns = np.zeros((len(lengths), lengths.max()))
    squared_returns[np.arange(lengths.max()) < lengths[:, None]] = (
        batch["rets"].flatten().to_numpy() ** 2
    )
    variance = squared_returns.sum(axis=1) / lengths
    # Sort by descending series length, so the tickers that still have data at any step are the leading rows.
    order = np.argsort(-lengths, kind="stable")
    order = order[variance[order] > 0]
    lengths = lengths[order]
    variance = variance[order]
    shocks = squared_returns[order] / variance[:, None]

    rows = np.arange(len(order))
    candidates = np.broadcast_to(_GRID, (len(order), *_GRID.shape))
    for refinement in range(1, _REFINEMENTS + 2):
        deviance, next_variance = _run_filter(
            shocks, lengths, candidates[:, :, 0], candidates[:, :, 1]
        )
        best_indices = deviance.argmin(axis=1)
        best_params = candidates[rows, best_indices]
        neighbours = np.maximum(
            best_params[:, None] + _NEIGHBOUR_OFFSETS * (_GRID_STEP / 2**refinement), 0
        )
        candidates = np.where(
            neighbours.sum(axis=2, keepdims=True) <= _MAX_PERSISTENCE,
            neighbours,
            best_params[:, None],
        )

    return pa.record_batch(
        {
            "ticker": batch["ticker"].take(order),
            "n_returns": lengths,
            "alpha": best_params[:, 0],
            "beta": best_params[:, 1],
            "log_likelihood": -0.5
            * (deviance[rows, best_indices] + lengths * np.log(variance)),
            "next_volatility": np.sqrt(next_variance[rows, best_indices] * variance),
        }
    )


def _run_filter(
    shocks: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return -2 * log likelihood and next-step variance per ticker and candidate, in units of long-run variance."""
    alpha = np.ascontiguousarray(alpha)
    beta = np.ascontiguousarray(beta)
    omega = 1 - alpha - beta
    deviance = np.zeros(alpha.shape)
    variance = np.ones(alpha.shape)
    for step in range(shocks.shape[1]):
        n = np.count_nonzero(lengths > step)
        shock = shocks[:n, step, None]
        deviance[:n] += np.log(variance[:n]) + shock / variance[:n]
        variance[:n] = omega[:n] + alpha[:n] * shock + beta[:n] * variance[:n]
    return deviance, variance
