"""End-to-end Monte Carlo and backtest jobs that write daily portfolio values.

Each job creates an output directory containing:

``values``
    The ``id,date,value`` text lines, ordered by id and date.
``paths``
    The same daily values as a Parquet table, with cash and counts.
``stopped``
    The trials or portfolios stopped by a missing price, with the ticker and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first

from foliowalk.functions.numbers import is_finite
from foliowalk.jobs.price_tables import build_price_table
from foliowalk.operators.prices import get_latest_prices
from foliowalk.operators.runs import POINT_KEY
from foliowalk.settings import Period, Rule, Study
from foliowalk.sources.price_csv import read_price_loads
from foliowalk.sources.value_lines import read_paths, read_run_folders, write_paths
from foliowalk.storage.files import require_absent
from foliowalk.storage.workspace import save_parquet, save_report
from foliowalk.walks.backtests import backtest
from foliowalk.walks.monte_carlo import monte_carlo_backtest
from foliowalk.walks.reports import stopped_walks, trade_log


def _write_paths(
    paths: DataFrame, output_dir: str, id_column: str, entity_label: str
) -> DataFrame:
    saved_paths = save_parquet(
        paths.drop("copy_id", "opening_wealth"), f"{output_dir}/paths"
    )
    write_paths(saved_paths, f"{output_dir}/values", id_column)
    save_report(
        stopped_walks(saved_paths, id_column),
        f"{output_dir}/stopped",
        f"{entity_label} stopped at a missing price",
    )
    return saved_paths


def _run_study(
    spark: SparkSession, prices_path: str, output_dir: str, study: Study
) -> DataFrame:
    prices = get_latest_prices(read_price_loads(spark, prices_path, study.period))
    return _write_paths(
        monte_carlo_backtest(prices, study).paths, output_dir, "trial_id", "trials"
    )


def run_monte_carlo(
    spark: SparkSession, prices_path: str, output_dir: str, study: Study = Study()
) -> DataFrame:
    """Run a study on a three-column price CSV or a Parquet table of price loads, and return its value paths."""
    require_absent(spark, output_dir)
    return _run_study(spark, prices_path, output_dir, study)


def quote_files_to_paths(
    spark: SparkSession,
    quotes_path: str | None,
    prices_path: str,
    output_dir: str,
    study: Study = Study(),
    preprocess: bool = True,
) -> DataFrame:
    """Build the price CSV from quote files, run a study on it and read back the saved value lines.

    If ``preprocess`` is false, the existing price CSV is reused and ``quotes_path`` is ignored. Rejected files and
    lines are written to ``quarantine`` in the output directory.
    """
    require_absent(spark, output_dir)
    if preprocess:
        build_price_table(
            spark,
            quotes_path,
            prices_path,
            f"{output_dir}/quarantine",
            latest_only=True,
        )
    _run_study(spark, prices_path, output_dir, study)
    return read_paths(spark, f"{output_dir}/values")


def run_backtest(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    output_dir: str,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> DataFrame:
    """Backtest every account and return the saved value paths."""
    require_absent(holdings.sparkSession, output_dir)
    return _write_paths(
        backtest(holdings, accounts, prices, period, rule).paths,
        output_dir,
        "portfolio_id",
        "portfolios",
    )


def write_trade_log(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    target_path: str,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> DataFrame:
    """Write every purchase, sale and overwritten holding of a backtest to a Parquet table and return that table."""
    require_absent(holdings.sparkSession, target_path)
    return save_parquet(
        trade_log(backtest(holdings, accounts, prices, period, rule).lots), target_path
    )


def export_runs(value_paths: DataFrame, target_path: str) -> DataFrame:
    """Export the deduplicated finite values of saved runs as text, one directory per run, and read them back."""
    finite_values = value_paths.filter(is_finite("market_value"))
    deduplicated = finite_values.groupBy(*POINT_KEY).agg(
        first("market_value").alias("value")
    )
    write_paths(deduplicated, target_path, folder_per="run_id")
    return read_run_folders(value_paths.sparkSession, target_path)
