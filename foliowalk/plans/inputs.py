"""Load and clean the input tables of a data directory for use by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.operators.holdings import clean_accounts, get_current_holdings
from foliowalk.operators.prices import get_latest_prices
from foliowalk.operators.quotes import read_quotes
from foliowalk.operators.runs import valid_path_points
from foliowalk.operators.signals import position_returns
from foliowalk.settings import VALUATION_DAY
from foliowalk.sources.quote_files import read_quote_files
from foliowalk.sources.tables import load_table, table_path


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid price per ticker and trade date."""
    return get_latest_prices(load_table(spark, data_dir, "prices"))


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid lot per portfolio and ticker."""
    return get_current_holdings(load_table(spark, data_dir, "positions"))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts, replacing missing or non-finite cash with 0."""
    return clean_accounts(load_table(spark, data_dir, "accounts"))


def portfolios(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load holdings, accounts and prices, in the argument order that backtests expect."""
    return holdings(spark, data_dir), accounts(spark, data_dir), prices(spark, data_dir)


def load_position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdings with their prices and returns on the valuation day."""
    return position_returns(
        holdings(spark, data_dir), prices(spark, data_dir), VALUATION_DAY
    )


def quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded quote files, one row per file."""
    return read_quote_files(spark, table_path(data_dir, "quote_files"))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quote files into one typed row per valid line."""
    return read_quotes(quote_files(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid value-path points of the saved runs."""
    return valid_path_points(load_table(spark, data_dir, "value_paths"))
