"""Single-day trading queries, from marking holdings to market through rebalancing portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.functions import rule
from foliowalk.jobs.trading_day import mark_to_market, run_rebalance, screen_holdings
from foliowalk.operators import holdings, signals, trading
from foliowalk.operators.holdings import HOLDING_KEY
from foliowalk.operators.prices import prices_on
from foliowalk.operators.skew import join_lookup
from foliowalk.plans import inputs
from foliowalk.settings import VALUATION_DAY, Period
from foliowalk.sources.tables import load_table
from foliowalk.storage.workspace import scratch_path


def _build_replacement_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    pool = trading.pool_on(inputs.prices(spark, data_dir), VALUATION_DAY)
    return trading.draw_replacements(
        sale_proceeds(spark, data_dir), pool, VALUATION_DAY
    )


def _build_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.size_purchases(
        _build_replacement_picks(spark, data_dir), VALUATION_DAY
    )


def position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position rows that a backtest would drop, never sell or halt on, labeled with the problem."""
    positions, accounts = (
        load_table(spark, data_dir, name) for name in ("positions", "accounts")
    )
    return holdings.audit_positions(
        positions, accounts, inputs.prices(spark, data_dir), Period.start
    )


def mark_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding with its price and market value on the valuation day."""
    return holdings.mark_positions(
        inputs.holdings(spark, data_dir), inputs.prices(spark, data_dir), VALUATION_DAY
    )


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's value and cash balance on the valuation day."""
    return holdings.portfolio_value(*inputs.portfolios(spark, data_dir), VALUATION_DAY)


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's market value and return since purchase, and report unpriced holdings."""
    output_path = scratch_path(spark, "marked")
    return mark_to_market(
        inputs.holdings(spark, data_dir),
        inputs.prices(spark, data_dir),
        VALUATION_DAY,
        output_path,
    )


def is_stop_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's return and flag whether it has reached the stop-loss threshold."""
    return inputs.load_position_returns(spark, data_dir).select(
        *HOLDING_KEY, "ret", rule.is_stop_loss("ret").alias("at_stop_loss")
    )


def is_gain_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's return and flag whether it falls within the gain plateau range."""
    return inputs.load_position_returns(spark, data_dir).select(
        *HOLDING_KEY, "ret", rule.is_gain_plateau("ret").alias("on_plateau")
    )


def sell_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdings to sell and to keep on the valuation day separately, and return the sales with reasons."""
    holdings_df = inputs.holdings(spark, data_dir)
    prices = inputs.prices(spark, data_dir)
    return screen_holdings(
        holdings_df, prices, VALUATION_DAY, scratch_path(spark, "screened")
    ).sell


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell signals in the default period that late-arriving prices created, changed or removed."""
    price_loads = load_table(spark, data_dir, "prices")
    return signals.find_signal_revisions(inputs.holdings(spark, data_dir), price_loads)


def sold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings that have a sell signal."""
    sales = signals.sell_signals(inputs.load_position_returns(spark, data_dir))
    return signals.sold_positions(inputs.holdings(spark, data_dir), sales)


def kept_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings that have no sell signal."""
    sales = signals.sell_signals(inputs.load_position_returns(spark, data_dir))
    return signals.kept_positions(inputs.holdings(spark, data_dir), sales)


def sale_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selling account's proceeds, total available cash and budget per replacement."""
    labeled_positions = signals.with_sell_reason(
        inputs.load_position_returns(spark, data_dir)
    )
    sale_totals = trading.aggregate_sales(
        labeled_positions, inputs.accounts(spark, data_dir)
    )
    return trading.sale_proceeds(sale_totals).select(
        "portfolio_id", "n_sold", "proceeds", "available", "budget"
    )


def draw_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index sampled from the day's ticker pool for each sale slot."""
    pool = prices_on(inputs.prices(spark, data_dir), VALUATION_DAY)
    slots = trading.draw_slots(
        sale_proceeds(spark, data_dir), pool.count(), VALUATION_DAY
    )
    return slots.select("portfolio_id", "slot", "pool_index")


def draw_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one reproducible random buy order per sale."""
    return trading.size_orders(_build_replacement_picks(spark, data_dir))


def size_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings created by the day's buy orders; a ticker that is drawn twice is bought once."""
    purchases = _build_purchases(spark, data_dir)
    return purchases.withColumn(
        "unspent", trading.unspent(purchases["budget"], purchases["n_spare"])
    ).drop("budget", "n_spare")


def settle_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cash balance after the day's trades."""
    return trading.settle_cash(
        inputs.accounts(spark, data_dir), _build_purchases(spark, data_dir)
    )


def merge_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day's purchases into the retained holdings."""
    return trading.rebalance(
        *inputs.portfolios(spark, data_dir), VALUATION_DAY
    ).holdings


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance all accounts for one day, write the result, and return each holding with its account's new cash."""
    rebalanced = run_rebalance(
        *inputs.portfolios(spark, data_dir),
        VALUATION_DAY,
        scratch_path(spark, "rebalanced"),
    )
    return join_lookup(
        rebalanced.holdings, rebalanced.accounts, "portfolio_id", "inner"
    )
