"""Queries over downloaded quote files and the index constituent list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliowalk.functions import text
from foliowalk.jobs import price_tables
from foliowalk.operators import quotes, universe
from foliowalk.operators.prices import is_valid_price
from foliowalk.plans import inputs
from foliowalk.sources.tables import load_table, table_path
from foliowalk.storage.workspace import scratch_path


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid quote line into typed columns, with its ticker, file ID and line number."""
    return inputs.quotes(spark, data_dir)


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ticker, trade date and adjusted close of each valid quote line."""
    return quotes.project_prices(inputs.quotes(spark, data_dir))


def ticker_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker from each downloaded file's name."""
    files = inputs.quote_files(spark, data_dir)
    return files.select(
        "file_id", "file_path", text.ticker_from_path("file_path").alias("ticker")
    )


def build_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the quote files into one price CSV, and read it back."""
    output_dir = scratch_path(spark, "price-table")
    source_path = table_path(data_dir, "quote_files")
    return price_tables.build_price_table(
        spark, source_path, f"{output_dir}/prices", f"{output_dir}/quarantine"
    )


def price_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert downloaded quotes into a stored copy of the prices, and return the merge outcome of each row."""
    output_dir = scratch_path(spark, "price-upsert")
    price_tables.create_price_store(
        inputs.prices(spark, data_dir), f"{output_dir}/store"
    )
    source_path = table_path(data_dir, "quote_files")
    return price_tables.upsert_price_store(
        spark, source_path, f"{output_dir}/store", f"{output_dir}/quarantine"
    )


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's validation status and its valid and invalid line counts."""
    return quotes.audit_files(inputs.quote_files(spark, data_dir))


def quote_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of usable quote files, each with the first check that it fails."""
    source_path = table_path(data_dir, "quote_files")
    quarantine = price_tables.quarantine_quotes(
        spark, source_path, scratch_path(spark, "quarantine")
    )
    return quarantine.filter(col("line_no").isNotNull()).drop("file_path")


def adjusted_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute adjusted closes from dividends and splits to detect incorrectly adjusted downloads."""
    return quotes.check_adjusted_closes(inputs.quotes(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OHLCV bars and dividends per ticker and month, using the latest quote for each day."""
    return quotes.monthly_bars(quotes.get_latest_quotes(inputs.quotes(spark, data_dir)))


def read_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tickers from the constituent list, and save them as a ticker list."""
    return price_tables.extract_tickers(
        spark, table_path(data_dir, "constituents"), scratch_path(spark, "tickers")
    )


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the prices of index constituents, so that studies using them sample from the index."""
    constituents_path = table_path(data_dir, "constituents")
    output_path = scratch_path(spark, "index-prices")
    return price_tables.filter_price_table(
        inputs.prices(spark, data_dir), constituents_path, output_path
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile constituents, stored prices and downloads by ticker, and flag the constituents to refetch."""
    constituents = universe.read_universe(load_table(spark, data_dir, "constituents"))
    stored_prices = load_table(spark, data_dir, "prices").filter(is_valid_price())
    return universe.universe_coverage(
        constituents, stored_prices, inputs.quotes(spark, data_dir)
    )
