"""Helpers for converting between price tables and return matrices."""

from datetime import timedelta

import numpy as np

from foliowalk.settings import VALUATION_DAY
from tests.support import prices_table


def daily_returns_matrix(prices):
    """Compute daily returns with one row per ticker (binary sort order) and one column per day; NaN if missing."""
    pivoted = (
        prices.toPandas()
        .pivot(index="ticker", columns="trade_date", values="price")
        .sort_index()
        .sort_index(axis=1)
    )
    return (pivoted.diff(axis=1) / pivoted.shift(axis=1)).iloc[:, 1:]


def normalized_returns_matrix(prices):
    """Compute mean-centred, L2-normalized return vectors, excluding tickers with constant returns."""
    returns = daily_returns_matrix(prices).fillna(0.0)
    non_constant = returns[returns.nunique(axis=1) > 1]
    centred = non_constant.sub(non_constant.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def prices_from_returns(spark, returns):
    """Build a price table ending on the valuation day, with one ticker (T000, T001, ...) per row of returns."""
    prices = 50 * np.cumprod(
        np.column_stack([np.ones(len(returns)), 1 + returns]), axis=1
    )
    days = [
        VALUATION_DAY - timedelta(offset) for offset in reversed(range(prices.shape[1]))
    ]
    rows = [
        (f"T{n:03d}", *pair)
        for n, history in enumerate(prices.tolist())
        for pair in zip(days, history)
    ]
    return prices_table(spark, rows)
