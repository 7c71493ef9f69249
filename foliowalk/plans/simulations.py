"""Portfolio simulation queries: backtests and Monte Carlo studies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliowalk.jobs import resumable_backtest, simulations, study_batch
from foliowalk.operators import studies
from foliowalk.operators.buy_and_hold import buy_and_hold
from foliowalk.operators.prices import filter_period
from foliowalk.operators.quotes import get_latest_quotes, project_prices
from foliowalk.operators.returns import equal_weight_index
from foliowalk.operators.universe import read_universe
from foliowalk.plans import inputs
from foliowalk.settings import Period, Rule
from foliowalk.sources.tables import load_table, table_path
from foliowalk.storage.workspace import scratch_path
from foliowalk.walks import backtests, monte_carlo, reports

MID_PERIOD = date(2018, 3, 14)

_DAILY_STATE = ["portfolio_id", "trade_date", "value", "cash", "n_holdings"]


def _load_studies_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "studies"), inputs.prices(spark, data_dir)


def monte_carlo_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default study on stored prices, write its value paths, and return each trial's daily value and cash."""
    paths = simulations.run_monte_carlo(
        spark, table_path(data_dir, "prices"), scratch_path(spark, "monte-carlo")
    )
    return paths.select("trial_id", "trade_date", "value", "cash")


def quote_files_to_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert quote files to a price CSV, run the default study, and read back its saved value paths."""
    scratch_dir = scratch_path(spark, "quotes-to-paths")
    quotes_path = table_path(data_dir, "quote_files")
    return simulations.quote_files_to_paths(
        spark, quotes_path, f"{scratch_dir}/prices", f"{scratch_dir}/output"
    )


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each account over the default period, write its value path, and return its daily state."""
    paths = simulations.run_backtest(
        *inputs.portfolios(spark, data_dir), scratch_path(spark, "backtest")
    )
    return paths.select(_DAILY_STATE)


def backtest_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest, merging purchases into existing holdings of the same ticker so that no value is lost."""
    result = backtests.backtest(
        *inputs.portfolios(spark, data_dir), rule=Rule(on_rebuy="accumulate")
    )
    return result.paths.select(
        "portfolio_id", "trade_date", "value", "cash", "n_merges"
    )


def backtest_over_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest with forward-filled prices so that missing prices do not stop any account."""
    result = backtests.backtest_with_forward_fill(*inputs.portfolios(spark, data_dir))
    return result.paths.select(_DAILY_STATE)


def index_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest with replacements sampled only from index constituents."""
    constituents = read_universe(load_table(spark, data_dir, "constituents"))
    return backtests.index_backtest(
        *inputs.portfolios(spark, data_dir), constituents
    ).paths.select(_DAILY_STATE)


def backtest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest to mid-period, resume it from saved state, and return the closing holdings."""
    holdings, accounts, prices = inputs.portfolios(spark, data_dir)
    root = scratch_path(spark, "resumable-backtest")
    resumable_backtest.start_backtest(holdings, accounts, prices, root)
    resumable_backtest.advance_backtest(prices, root, until=MID_PERIOD)
    resumable_backtest.advance_backtest(prices, root)
    return resumable_backtest.read_closing_holdings(spark, root)


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of every sale, purchase and overwritten holding in the backtest."""
    return simulations.write_trade_log(
        *inputs.portfolios(spark, data_dir), scratch_path(spark, "trade-log")
    )


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the backtest's realised gains and losses by ticker and sell reason."""
    return reports.realized_gains(
        backtests.backtest(*inputs.portfolios(spark, data_dir)).lots
    )


def holding_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of replacement holdings: the fraction still unsold by days held."""
    holdings, accounts, prices = inputs.portfolios(spark, data_dir)
    lots = backtests.backtest(holdings, accounts, prices).lots
    return reports.holding_survival(lots, filter_period(prices, Period()))


def stop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing prices that stop accounts in the backtest, and look them up in the downloaded quotes."""
    downloaded_prices = project_prices(
        get_latest_quotes(inputs.quotes(spark, data_dir))
    )
    holdings, accounts, prices = inputs.portfolios(spark, data_dir)
    lots = backtests.backtest(holdings, accounts, prices).lots
    return reports.stop_causes(
        lots, holdings, accounts, filter_period(prices, Period()), downloaded_prices
    )


def wealth_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each account's change in wealth to opening holdings, replacements and overwritten value."""
    holdings, accounts, prices = inputs.portfolios(spark, data_dir)
    lots = backtests.backtest(holdings, accounts, prices).lots
    return reports.wealth_attribution(
        lots, holdings, accounts, filter_period(prices, Period())
    )


def backtest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's return, volatility, maximum drawdown and market beta under the trading rule."""
    holdings, accounts, prices = inputs.portfolios(spark, data_dir)
    paths = backtests.backtest(holdings, accounts, prices).paths
    return reports.performance(
        paths, equal_weight_index(filter_period(prices, Period()))
    )


def buy_and_hold_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily buy-and-hold value using forward-filled prices."""
    return buy_and_hold(*inputs.portfolios(spark, data_dir))


def rule_vs_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's final wealth under the trading rule and under buy-and-hold."""
    return backtests.compare_with_buy_and_hold(*inputs.portfolios(spark, data_dir))


def rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate growth across all accounts over a grid of sell thresholds for parameter tuning."""
    return backtests.rule_sweep(*inputs.portfolios(spark, data_dir))


def study_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each study against the stored prices and report its expected output row count."""
    validated_studies = studies.validate_studies(
        *_load_studies_and_prices(spark, data_dir)
    )
    return validated_studies.select(
        "study_id", "status", "n_days", "n_opening", "opening_value", "n_rows"
    )


def replicate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each runnable study into one row per trial, with its opening value."""
    runnable = studies.validate_studies(
        *_load_studies_and_prices(spark, data_dir)
    ).filter(col("status") == studies.STATUS_RUNNABLE)
    return studies.replicate_trials(runnable).select(
        "study_id", "trial_id", "opening_value"
    )


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening holdings for each study and trial."""
    return studies.open_positions(*_load_studies_and_prices(spark, data_dir))


def study_batch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each study with its own settings, write the results to a store, and return the value paths."""
    root = scratch_path(spark, "studies")
    study_batch.run_studies(*_load_studies_and_prices(spark, data_dir), root)
    return study_batch.read_study_paths(spark, root)


def study_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's mean loss, value at risk and expected shortfall without storing its paths."""
    return monte_carlo.study_value_at_risk(*_load_studies_and_prices(spark, data_dir))


def monthly_monte_carlo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the default study's final wealth for each historical month to show sensitivity to the period."""
    return monte_carlo.monthly_monte_carlo(inputs.prices(spark, data_dir))


def trials_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the default study's trial count until its mean final wealth is estimated to within 0.1%."""
    return monte_carlo.trials_until_converged(inputs.prices(spark, data_dir))
