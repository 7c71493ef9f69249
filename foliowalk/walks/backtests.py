"""Backtest stored portfolios and compare the trading rule with alternative rules and with buy-and-hold."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, greatest, lit, max_by, when

from foliowalk.functions.numbers import tail_quantile
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.ordering import rank_within
from foliowalk.operators.price_quality import forward_fill
from foliowalk.operators.prices import filter_period, period_prices_with_prior
from foliowalk.operators.skew import join_lookup
from foliowalk.settings import Period, Rule
from foliowalk.storage.workspace import literal_table, materialize
from foliowalk.walks.layout import Market, WalkResult, plan_walks, wealth
from foliowalk.walks.market import prepare_market

log = logging.getLogger(__name__)


def simulate_accounts(
    market: Market,
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period,
    rule: Rule,
) -> WalkResult:
    """Simulate every account against a market. Purchase prices are looked up in the full ``prices`` history."""
    walks = plan_walks(accounts.select("portfolio_id", "cash"), period, rule)
    return market.walk(walks, with_purchase_price(holdings, prices), rule.on_rebuy)


def backtest(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> WalkResult:
    """Simulate every account over the period, starting from its holdings and cash on the first day."""
    return simulate_accounts(
        prepare_market(filter_period(prices, period)),
        holdings,
        accounts,
        prices,
        period,
        rule,
    )


def backtest_with_forward_fill(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> WalkResult:
    """Run a backtest in which a holding with a missing quote is valued, and may be sold, at its last known price.

    Replacements are still drawn only from tickers with an observed price, so accounts with no price gaps get the same
    results as in :func:`backtest`. An account stops only if it holds a ticker that has never had a price.
    """
    filled_prices = filter_period(
        forward_fill(period_prices_with_prior(prices, period)), period
    )
    market = prepare_market(filled_prices.withColumn("drawable", col("age_days") == 0))
    return simulate_accounts(market, holdings, accounts, prices, period, rule)


def index_backtest(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> WalkResult:
    """Run a backtest that buys only index members.

    Non-member prices are retained so accounts can keep holding those tickers; dropping them would stop the accounts.
    Days on which no member has a price are not index trading days. They produce no rows and are logged as a warning.
    """
    members = universe.select("ticker", lit(True).alias("drawable")).distinct()
    flagged_prices = materialize(
        filter_period(prices, period).join(members, "ticker", "left")
    )
    days = flagged_prices.groupBy("trade_date").agg(F.max("drawable")).collect()
    closed_days = sorted(day for day, is_open in days if not is_open)
    if closed_days:
        log.warning(
            "skipping the days on which no index member has a price: %s",
            ", ".join(map(str, closed_days)),
        )
    market = prepare_market(flagged_prices.filter(~col("trade_date").isin(closed_days)))
    return simulate_accounts(market, holdings, accounts, prices, period, rule)


def compare_with_buy_and_hold(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compare final wealth under the rule and under buy-and-hold for each account that completes the backtest."""
    prices_by_ticker = prices.filter(col("trade_date") <= period.end).groupBy("ticker")
    hold_values = (
        join_lookup(
            holdings,
            prices_by_ticker.agg(max_by("price", "trade_date").alias("price")),
            "ticker",
            "inner",
        )
        .groupBy("portfolio_id")
        .agg(F.sum(col("shares") * col("price")).alias("value"))
    )
    baseline = accounts.join(hold_values, "portfolio_id", "left").fillna(0, ["value"])
    finished = backtest(holdings, accounts, prices, period, rule).outcomes.filter(
        col("value").isNotNull()
    )
    comparison = finished.select(
        "portfolio_id", wealth().alias("rule_wealth"), "n_sales"
    ).join(
        baseline.select("portfolio_id", wealth().alias("hold_wealth")), "portfolio_id"
    )
    rule_wealth = col("rule_wealth")
    hold_wealth = col("hold_wealth")
    is_tie = F.abs(rule_wealth - hold_wealth) <= tolerance * greatest(
        F.abs(rule_wealth), F.abs(hold_wealth)
    )
    winner = (
        when(is_tie | (col("n_sales") == 0), "tie")
        .when(rule_wealth > hold_wealth, "rule")
        .otherwise("hold")
    )
    return comparison.select(
        "portfolio_id", "rule_wealth", "hold_wealth", "n_sales", winner.alias("winner")
    )


def rule_sweep(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
    stop_losses: Sequence[float] = (-0.05, -0.1, -0.2),
    gain_plateaus: Sequence[float] = (0.02, 0.05, 0.1),
) -> DataFrame:
    """Backtest all accounts under each pair of thresholds in one pass, and summarise their wealth growth.

    Each pair's summary includes only accounts that start with positive wealth and complete the period.
    """
    pairs = [
        (copy_id, *pair)
        for copy_id, pair in enumerate(product(stop_losses, gain_plateaus))
    ]
    grid = literal_table(
        accounts.sparkSession,
        pairs,
        "copy_id bigint, stop_loss double, gain_plateau double",
    )
    copies = accounts.select(
        "portfolio_id", "cash", explode(lit(list(range(len(pairs))))).alias("copy_id")
    )
    walks = plan_walks(copies.join(grid, "copy_id"), period, rule)
    market = prepare_market(filter_period(prices, period))
    result = market.walk(walks, with_purchase_price(holdings, prices), rule.on_rebuy)

    account_growth = result.outcomes.filter(col("opening_wealth") > 0).select(
        "copy_id",
        "portfolio_id",
        "n_sales",
        (wealth() / col("opening_wealth")).alias("growth"),
    )
    summary = (
        rank_within(
            materialize(account_growth), ["copy_id"], ["growth", "portfolio_id"]
        )
        .groupBy("copy_id")
        .agg(
            count("*").alias("n_accounts"),
            avg("growth").alias("mean_growth"),
            tail_quantile("growth", 20).alias("p05_growth"),
            F.sum("n_sales").alias("n_sales"),
        )
    )
    return (
        grid.join(summary, "copy_id", "left")
        .fillna(0, ["n_accounts", "n_sales"])
        .drop("copy_id")
    )
