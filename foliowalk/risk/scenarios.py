"""Value at risk and risk contributions, computed by historical simulation on current holdings."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sequence, transform

from foliowalk.functions.rule import draw_number
from foliowalk.operators.baskets import MAX_WIDTH, Baskets, Columns, BasketBatch
from foliowalk.operators.exposure import exposures
from foliowalk.operators.lanes import VectorTable
from foliowalk.operators.prices import list_trading_days
from foliowalk.operators.vectors import return_vectors, to_calendar, to_returns
from foliowalk.settings import Rule
from foliowalk.storage.workspace import literal_table


class ScenarioBook(Baskets):
    """Exposures on ``day``, with return scenarios from the last ``lookback`` trading days up to and including it."""

    def __init__(
        self,
        holdings: DataFrame,
        prices: DataFrame,
        day: date,
        lookback: int = 250,
        max_width: int = MAX_WIDTH,
    ) -> None:
        days = list_trading_days(prices.filter(col("trade_date") <= day))[
            -lookback - 1 :
        ]
        self.scenario_days = days[1:]
        self.n_scenarios = len(days[1:])
        amounts = exposures(holdings, prices, day).withColumnRenamed(
            "exposure", "amount"
        )

        def build_vectors(ticker_buckets: DataFrame) -> VectorTable:
            return VectorTable(
                return_vectors(prices, days, labels=ticker_buckets, deferred=True),
                len(days),
            )

        super().__init__(amounts, build_vectors, max_width)

    def map(
        self, baskets: DataFrame, compute: Callable[[BasketBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply ``compute`` to each batch. Vectors are shuffled as prices and converted to returns before the call."""
        return super().map(
            baskets,
            lambda batch: compute(batch._replace(vectors=to_returns(batch.vectors))),
            schema,
        )


def _weighted_sum(exposure: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Sum the exposure-weighted returns over holdings, per basket and scenario."""
    return np.einsum("bh,bhs->bs", exposure, returns)


def _tail_losses(losses: np.ndarray, tail_divisor: int) -> np.ndarray:
    """Return the worst ``1 / tail_divisor`` of each row's losses, in descending order."""
    k = math.ceil(losses.shape[1] / tail_divisor)
    return np.sort(np.partition(losses, -k)[:, -k:])[:, ::-1]


def historical_var(book: ScenarioBook) -> DataFrame:
    """Compute each portfolio's one-day 95% VaR, expected shortfall and worst scenario loss, in currency units."""
    schema = "portfolio_id bigint, exposure double, var95 double, es95 double, worst_loss double"
    if not book.n_scenarios:
        return literal_table(book.amounts.sparkSession, [], schema)

    def compute_exposure_and_losses(batch: BasketBatch) -> np.ndarray:
        return np.column_stack(
            [batch.amount.sum(axis=1), 0.0 - _weighted_sum(batch.amount, batch.vectors)]
        )

    def compute_metrics(totals: np.ndarray) -> Columns:
        tail = _tail_losses(totals[:, 1:], 20)
        return {
            "exposure": totals[:, 0],
            "var95": tail[:, -1],
            "es95": tail.mean(axis=1),
            "worst_loss": tail[:, 0],
        }

    return book.per_portfolio(compute_exposure_and_losses, compute_metrics, schema)


def _sample_scenarios(
    spark: SparkSession, seed: int, n_trials: int, n_steps: int, n_scenarios: int
) -> np.ndarray:
    """Sample a scenario index per step (rows) and trial (columns). The collected size depends only on the settings."""
    steps = sequence(lit(0), lit(n_steps - 1))
    draws = transform(
        steps, lambda step: draw_number(seed, col("id"), step) % n_scenarios
    )
    return np.array(
        [
            row
            for (row,) in spark.range(1, n_trials + 1, numPartitions=1)
            .select(draws)
            .collect()
        ]
    ).T


def resampled_var(
    book: ScenarioBook, horizon: int = 10, n_trials: int = 1000, seed: int = Rule.seed
) -> DataFrame:
    """Compute each portfolio's VaR and expected shortfall by bootstrapping sequences of ``horizon`` historical days.

    All tickers use the same sampled days, which preserves their correlations.
    """
    spark = book.amounts.sparkSession
    schema = "portfolio_id bigint, var95 double, var99 double, es95 double"
    if not book.n_scenarios:
        return literal_table(spark, [], schema)
    draws = _sample_scenarios(spark, seed, n_trials, horizon, book.n_scenarios)

    def compute_losses(batch: BasketBatch) -> np.ndarray:
        factors = np.ascontiguousarray(1.0 + batch.vectors.T)
        growth = factors[draws[0]]
        for step in draws[1:]:
            growth *= factors[step]
        return np.ascontiguousarray(((1.0 - growth) * batch.amount.T).sum(axis=1).T)

    def compute_metrics(totals: np.ndarray) -> Columns:
        tail = _tail_losses(totals, 20)
        return {
            "var95": tail[:, -1],
            "var99": tail[:, math.ceil(n_trials / 100) - 1],
            "es95": tail.mean(axis=1),
        }

    return book.per_portfolio(compute_losses, compute_metrics, schema)


def worst_stretch(book: ScenarioBook, horizon: int = 10) -> DataFrame:
    """Find each portfolio's rolling window of ``horizon`` scenario days with the largest loss; ties go to the earliest.

    Unlike resampling, contiguous windows preserve the consecutive losses that make up a sell-off.
    """
    schema = "portfolio_id bigint, first_date date, last_date date, loss double"
    n_windows = book.n_scenarios - horizon + 1
    days = to_calendar(book.scenario_days)
    if n_windows < 1:
        return literal_table(book.amounts.sparkSession, [], schema)

    def compute_losses(batch: BasketBatch) -> np.ndarray:
        factors = 1.0 + batch.vectors
        growth = math.prod(
            factors[:, :, step : step + n_windows] for step in range(horizon)
        )
        return _weighted_sum(batch.amount, 1.0 - growth)

    def select_worst_window(totals: np.ndarray) -> Columns:
        start = totals.argmax(axis=1)
        return {
            "first_date": days[start],
            "last_date": days[start + horizon - 1],
            "loss": totals.max(axis=1),
        }

    return book.per_portfolio(compute_losses, select_worst_window, schema)


def risk_contributions(book: ScenarioBook) -> DataFrame:
    """Decompose each portfolio's daily ``volatility`` into one ``contribution`` per holding.

    A contribution is the covariance of the holding's P&L with the portfolio's, divided by the volatility. This needs
    one pass over the holdings and no pairwise covariance matrix.
    """
    if book.n_scenarios < 2:
        null_columns = dict.fromkeys(
            ("volatility", "contribution"), lit(None).cast("double")
        )
        return book.amounts.withColumnRenamed("amount", "exposure").withColumns(
            null_columns
        )
    degrees_of_freedom = book.n_scenarios - 1

    def compute_contributions(batch: BasketBatch, pnl: np.ndarray) -> Columns:
        # Subtract the first value before centering so that a constant P&L has deviations of exactly 0.
        deviations = pnl - pnl[:, :1]
        deviations -= deviations.mean(axis=1, keepdims=True)
        volatility = np.sqrt(
            (deviations * deviations).sum(axis=1, keepdims=True) / degrees_of_freedom
        )
        covariance = (
            batch.amount
            * np.einsum("bhs,bs->bh", batch.vectors, deviations)
            / degrees_of_freedom
        )
        contribution = covariance / np.where(volatility > 0, volatility, np.nan)
        columns = batch.per_holding(
            exposure=batch.amount, volatility=volatility, contribution=contribution
        )
        return columns | {"contribution": np.ma.masked_invalid(columns["contribution"])}

    schema = "portfolio_id bigint, ticker string, exposure double, volatility double, contribution double"
    return book.per_holding(
        lambda batch: _weighted_sum(batch.amount, batch.vectors),
        compute_contributions,
        schema,
    )
