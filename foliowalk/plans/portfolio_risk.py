"""Queries over the exposure and risk of the stored portfolios on the valuation day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.operators import exposure
from foliowalk.operators.quotes import get_latest_quotes
from foliowalk.operators.signals import sell_signals
from foliowalk.operators.universe import parse_sectors
from foliowalk.plans import inputs
from foliowalk.risk import correlation, min_variance, scenarios
from foliowalk.risk.scenarios import ScenarioBook
from foliowalk.settings import VALUATION_DAY
from foliowalk.sources.tables import load_table


def _load_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.exposures(
        inputs.holdings(spark, data_dir), inputs.prices(spark, data_dir), VALUATION_DAY
    )


def _load_scenario_book(spark: SparkSession, data_dir: str) -> ScenarioBook:
    return ScenarioBook(
        inputs.holdings(spark, data_dir), inputs.prices(spark, data_dir), VALUATION_DAY
    )


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure across all portfolios by ticker, by sector and in total."""
    return exposure.sector_exposure(
        _load_exposures(spark, data_dir),
        parse_sectors(load_table(spark, data_dir, "constituents")),
    )


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest holders of each ticker."""
    return exposure.top_holders(inputs.holdings(spark, data_dir))


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct portfolios with holdings, per ticker and overall."""
    return exposure.approx_distinct_holders(load_table(spark, data_dir, "positions"))


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each portfolio's concentration in its largest holdings."""
    return exposure.portfolio_concentration(_load_exposures(spark, data_dir))


def days_to_liquidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express the day's sell orders in days of average trading volume, to find those exceeding market liquidity."""
    quotes = get_latest_quotes(inputs.quotes(spark, data_dir))
    return exposure.days_to_liquidate(
        sell_signals(inputs.load_position_returns(spark, data_dir)),
        quotes,
        VALUATION_DAY,
    )


def portfolio_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily money-weighted return (IRR) since its holdings were purchased."""
    return exposure.portfolio_irr(
        inputs.holdings(spark, data_dir), inputs.prices(spark, data_dir), VALUATION_DAY
    )


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day historical value at risk from the past year's returns."""
    return scenarios.historical_var(_load_scenario_book(spark, data_dir))


def resampled_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's ten-day value at risk from 1,000 bootstrap samples of historical trading days."""
    return scenarios.resampled_var(_load_scenario_book(spark, data_dir))


def worst_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the past year's worst rolling ten-day window for each portfolio, and the loss it would cause."""
    return scenarios.worst_stretch(_load_scenario_book(spark, data_dir))


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's contribution to its portfolio's daily volatility."""
    return scenarios.risk_contributions(_load_scenario_book(spark, data_dir))


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights for each portfolio's holdings."""
    return min_variance.min_variance_weights(_load_scenario_book(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with a correlation of at least 0.9, which offer little diversification."""
    return correlation.correlated_pairs(inputs.prices(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tickers linked by correlations of at least 0.9. Each represents a shared risk."""
    return correlation.correlation_groups(inputs.prices(spark, data_dir))
