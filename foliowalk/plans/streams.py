"""Streaming queries that process all available input and return the output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliowalk.plans import inputs
from foliowalk.sources.tables import stream_table
from foliowalk.storage.store import Store, Table
from foliowalk.storage.workspace import scratch_path
from foliowalk.streaming import feeds, portfolios, run_progress, trials


def _run_stream_and_read(
    spark: SparkSession, start: Callable[[str], StreamingQuery], table: Table
) -> DataFrame:
    root = scratch_path(spark, f"stream-{table.name}")
    start(root).awaitTermination()
    return Store(spark, root).read(table)


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming quotes into a price table, keeping the latest download per ticker and date."""
    start_query = partial(
        feeds.keep_price_table, stream_table(spark, data_dir, "quote_files")
    )
    return _run_stream_and_read(spark, start_query, feeds.QUOTED_PRICES).drop("line_no")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows in the price feed per ingestion hour."""
    start_query = partial(
        feeds.keep_load_monitor, stream_table(spark, data_dir, "prices")
    )
    return _run_stream_and_read(spark, start_query, feeds.LOAD_HOURS)


def stream_sell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per holding for the first date on which the price stream triggers a sell signal."""
    price_stream = stream_table(spark, data_dir, "prices")
    start_query = partial(
        portfolios.keep_sell_alerts, price_stream, inputs.holdings(spark, data_dir)
    )
    return _run_stream_and_read(spark, start_query, portfolios.ALERTS)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's valuation with the latest prices from the stream."""
    price_stream = stream_table(spark, data_dir, "prices")
    holdings = inputs.holdings(spark, data_dir)
    accounts = inputs.accounts(spark, data_dir)
    return _run_stream_and_read(
        spark,
        partial(portfolios.keep_portfolio_values, price_stream, holdings, accounts),
        portfolios.VALUATIONS,
    )


def stream_monte_carlo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the default study's trials as prices arrive, recomputing dates affected by late data."""
    return _run_stream_and_read(
        spark,
        partial(trials.keep_trials, stream_table(spark, data_dir, "prices")),
        trials.TRIAL_PATHS,
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's trial count and losses to date as its path points arrive."""
    start_query = partial(
        run_progress.keep_run_progress, stream_table(spark, data_dir, "value_paths")
    )
    return _run_stream_and_read(spark, start_query, run_progress.PROGRESS)
