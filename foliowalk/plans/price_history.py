"""Queries over the stored prices: cleaning, calendar, quality and return statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.operators import price_quality, prices, returns, signals
from foliowalk.plans import inputs
from foliowalk.settings import Period
from foliowalk.sources import price_csv
from foliowalk.sources.tables import load_table
from foliowalk.storage.workspace import scratch_path


def dedupe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record per ticker and date, with row and distinct price counts."""
    return prices.dedupe_prices(load_table(spark, data_dir, "prices"))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter prices to the default study period."""
    return prices.filter_period(inputs.prices(spark, data_dir), Period())


def write_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price table as CSV, and read it back."""
    output_path = scratch_path(spark, "price-csv")
    price_csv.write_prices(inputs.prices(spark, data_dir), output_path)
    return price_csv.read_prices(spark, output_path)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading date with its index, previous trading date and count of priced tickers."""
    return prices.trading_calendar(inputs.prices(spark, data_dir))


def daily_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's priced tickers, indexed for random sampling."""
    return prices.daily_pool(inputs.prices(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days with missing prices, which would stop a backtest holding the ticker."""
    return price_quality.find_price_gaps(inputs.prices(spark, data_dir))


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing prices, recording each price's source date and age."""
    return price_quality.forward_fill(inputs.prices(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-day spikes and frozen prices, both of which trigger false sell signals."""
    return price_quality.flag_suspect_prices(inputs.prices(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price revisions, for tracing results computed from superseded prices."""
    return price_quality.find_price_revisions(load_table(spark, data_dir, "prices"))


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's simple return between consecutive trading days."""
    return returns.daily_returns(inputs.prices(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their annualised volatility over a rolling window of 20 returns."""
    return returns.rolling_volatility(inputs.prices(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight index from mean daily returns to benchmark randomly selected portfolios."""
    return returns.equal_weight_index(inputs.prices(spark, data_dir))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's market beta."""
    return returns.ticker_beta(inputs.prices(spark, data_dir))


def var_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's losses that exceed the 95% value at risk of its preceding 100 returns."""
    return returns.var_exceptions(inputs.prices(spark, data_dir))


def first_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and reason of the first sell signal for each ticker and purchase date."""
    return signals.first_exit(inputs.prices(spark, data_dir))
