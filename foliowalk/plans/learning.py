"""Queries that train a model on the stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.models import forecasts, garch, picker, structure
from foliowalk.plans import inputs


def stop_loss_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's probability of hitting the stop-loss in the default period, with the actual outcome."""
    return forecasts.stop_loss_classifier(inputs.prices(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast and realised daily volatility for the default period."""
    return forecasts.volatility_forecast(inputs.prices(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each ticker's history and forecast its next-day volatility."""
    return garch.garch_volatility(inputs.prices(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into eight clusters by return similarity, for diversifying replacements."""
    return structure.ticker_clusters(inputs.prices(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each ticker's variance explained by the top three market factors."""
    return structure.return_factors(inputs.prices(spark, data_dir))


def picker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly walk-forward evaluation of the picker's predictions against subsequent returns."""
    return picker.picker_accuracy(inputs.prices(spark, data_dir))


def learned_replacement_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's month-end wealth using a monthly retrained picker versus random replacements."""
    return picker.learned_replacement_backtest(*inputs.portfolios(spark, data_dir))
