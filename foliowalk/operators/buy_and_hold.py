"""Daily portfolio valuation under a buy-and-hold strategy."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, posexplode

from foliowalk.operators.baskets import MAX_WIDTH, Baskets, Columns, BasketBatch
from foliowalk.operators.lanes import VectorTable
from foliowalk.operators.prices import (
    filter_period,
    list_trading_days,
    period_prices_with_prior,
)
from foliowalk.operators.vectors import (
    VECTOR_SCHEMA,
    collect_series,
    to_calendar,
    to_grid,
    to_lists,
)
from foliowalk.settings import Period
from foliowalk.storage.workspace import literal_table

_METRIC_TYPES = {"value": "double", "n_stale": "int", "n_unpriced": "int"}


def _build_price_vectors(prices: DataFrame, days: list[date]) -> DataFrame:
    """Concatenate three daily series per ticker: forward-filled price (0 if none), stale flag and has-price flag."""
    prior_day = days[0] - timedelta(days=1)
    calendar = to_calendar([prior_day, *days])
    period_prices = period_prices_with_prior(prices, Period(days[0], days[-1]))

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = to_grid(batch["series"], "price", calendar, 0.0)
            last_valid_idx = np.maximum.accumulate(
                (grid > 0) * np.arange(len(calendar)), axis=1
            )
            filled_prices = np.take_along_axis(grid, last_valid_idx, axis=1)[:, 1:]
            vectors = np.hstack(
                [filled_prices, filled_prices != grid[:, 1:], filled_prices > 0]
            )
            yield pa.record_batch(
                {"ticker": batch["ticker"], "vector": to_lists(vectors)}
            )

    return collect_series(period_prices, "price").mapInArrow(
        forward_fill, VECTOR_SCHEMA
    )


def _sum_holdings(stack: BasketBatch) -> np.ndarray:
    prices, is_stale, has_price = np.split(stack.vectors, 3, axis=2)
    return np.hstack(
        [
            np.einsum("bh,bhd->bd", stack.amount, prices),
            is_stale.sum(axis=1),
            (1 - has_price).sum(axis=1),
        ]
    )


def _to_metric_columns(totals: np.ndarray) -> Columns:
    return dict(zip(_METRIC_TYPES, map(to_lists, np.split(totals, 3, axis=1))))


def buy_and_hold(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(),
    max_width: int = MAX_WIDTH,
) -> DataFrame:
    """Compute each account's ``value`` on every trading day from the last known prices, regardless of their age.

    ``n_stale`` counts the holdings valued at an earlier day's price, and ``n_unpriced`` those with no price yet.
    """
    days = list_trading_days(filter_period(prices, period))
    schema = "portfolio_id bigint, value array<double>, n_stale array<double>, n_unpriced array<double>"
    if days:
        shares = holdings.select(
            "portfolio_id", "ticker", col("shares").alias("amount")
        )
        baskets = Baskets(
            shares,
            VectorTable(_build_price_vectors(prices, days), 3 * len(days)),
            max_width,
        )
        totals = baskets.per_portfolio(_sum_holdings, _to_metric_columns, schema)
    else:
        totals = literal_table(prices.sparkSession, [], schema)

    exploded_days = posexplode(lit(days).cast("array<date>")).alias(
        "place", "trade_date"
    )
    daily = accounts.join(totals, "portfolio_id", "left").select("*", exploded_days)
    metrics = (
        coalesce(get(name, "place"), lit(0)).cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    )
    return daily.select("portfolio_id", "trade_date", *metrics)
