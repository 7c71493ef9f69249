"""Build a vector of daily returns per ticker, and convert vectors between Arrow and NumPy.

A vector has one element per trading day, so its length is bounded by the trading calendar.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct

from foliowalk.operators.skew import repartition_by_keys

VECTOR_SCHEMA = "ticker string, vector array<double>"


def collect_series(prices: DataFrame, *fields: Column | str) -> DataFrame:
    """Collect ``trade_date`` and the given fields into ``series``, an unordered array of structs per ticker."""
    return prices.groupBy("ticker").agg(
        collect_list(struct("trade_date", *fields)).alias("series")
    )


def to_numpy(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy, mapping nulls to NaN or NaT."""
    return array.to_numpy(zero_copy_only=False)


def to_calendar(days: Sequence[date]) -> np.ndarray:
    """Convert dates to a NumPy ``datetime64[D]`` array."""
    return np.array(days, dtype="datetime64[D]")


def to_grid(
    series: pa.Array, field: str, calendar: np.ndarray, fill_value: float = np.nan
) -> np.ndarray:
    """Pivot one struct field into a dense matrix with a row per series and a column per day in ``calendar``."""
    entries = series.flatten()
    matrix = np.full((len(series), len(calendar)), fill_value)
    day_indices = np.searchsorted(calendar, to_numpy(entries.field("trade_date")))
    matrix[to_numpy(series.value_parent_indices()), day_indices] = to_numpy(
        entries.field(field)
    )
    return matrix


def to_matrix(list_array: pa.Array, n_cols: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. A null list becomes a row of zeros."""
    values = (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array) - list_array.null_count, n_cols)
    )
    if not list_array.null_count:
        return values
    matrix = np.zeros((len(list_array), n_cols))
    matrix[to_numpy(list_array.is_valid())] = values
    return matrix


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype="int32") * n_cols, matrix.ravel()
    )


def to_returns(prices: np.ndarray) -> np.ndarray:
    """Compute simple returns between consecutive prices along the last axis, using 0 where either price is NaN."""
    returns = np.diff(prices)
    returns /= prices[..., :-1]
    returns[np.isnan(returns)] = 0.0
    return returns


def return_vectors(
    prices: DataFrame,
    days: Sequence[date],
    unit: bool = False,
    labels: DataFrame | None = None,
    deferred: bool = False,
) -> DataFrame:
    """Build each ticker's daily return vector over the consecutive trading ``days``, filling missing returns with 0.

    With ``unit``, vectors are centred and L2-normalised, so that dot products are correlations. Constant
    vectors cannot be normalised and are dropped.

    ``labels`` must have at most one row per ticker, and its other columns are added to the result. It is joined while
    the prices are still partitioned by ticker, because a later join would shuffle all the vectors.

    With ``deferred``, vectors contain prices and the caller must apply :func:`to_returns`. Use this for vectors
    replicated to many tasks: prices quoted to a few decimals compress well in a shuffle, while returns do not.
    """
    if unit and deferred:
        raise ValueError("unit vectors cannot be deferred")
    calendar = to_calendar(days)

    def build_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tickers = batch.drop_columns("series")
            price_matrix = to_grid(batch["series"], "price", calendar)
            if deferred:
                yield tickers.append_column("vector", to_lists(price_matrix))
                continue
            returns = to_returns(price_matrix)
            if unit:
                return_range = np.ptp(returns, axis=1)
                valid_mask = (return_range > 0) & (return_range < np.inf)
                tickers = tickers.filter(valid_mask)
                returns = returns[valid_mask] / return_range[valid_mask, None]
                returns -= returns.mean(axis=1, keepdims=True)
                returns /= np.linalg.norm(returns, axis=1, keepdims=True)
            yield tickers.append_column("vector", to_lists(returns))

    period_prices = (
        prices.filter(col("trade_date").between(days[0], days[-1]))
        if len(days) > 1
        else prices.limit(0)
    )
    series = collect_series(repartition_by_keys(period_prices, "ticker"), "price")
    if labels is not None:
        # Labels grow with the ticker count, so avoid a broadcast. A shuffle hash join avoids sorting the long series.
        series = series.join(labels.hint("shuffle_hash"), "ticker", "left")
    return series.mapInArrow(
        build_vectors, f"{series.drop('series').schema.toDDL()}, vector array<double>"
    )
