"""Process one trading day for any number of portfolios: sell, sample replacements, buy and settle cash.

Every step is a join or an aggregation over holdings, so neither portfolio size nor the number of tickers is
limited by the memory of a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    try_divide,
    when,
)

from foliowalk.functions.rule import draw_index
from foliowalk.operators.holdings import HOLDING_COLUMNS, HOLDING_KEY
from foliowalk.operators.ordering import IndexedRows, add_row_index
from foliowalk.operators.prices import prices_on
from foliowalk.operators.signals import position_returns, with_sell_reason
from foliowalk.operators.skew import join_lookup, replicate_rows
from foliowalk.settings import Rule
from foliowalk.storage.workspace import materialize


class Trades(NamedTuple):
    """The result of executing one day's trades.

    ``accounts`` has the updated cash and ``n_sold``. In both ``accounts`` and ``kept``, a non-null
    ``unpriced_ticker`` marks a blocked account.
    """

    sold: DataFrame
    kept: DataFrame
    purchases: DataFrame
    accounts: DataFrame


class RebalanceResult(NamedTuple):
    """Holdings and accounts after a trading day, and the unpriced holdings that blocked an account."""

    holdings: DataFrame
    accounts: DataFrame
    blocked: DataFrame


def sum_in_order(amount: Column, order_by: Sequence[Column]) -> Column:
    """Sum ``amount`` over a portfolio window in a fixed order, so the floating-point result is deterministic.

    Each portfolio's amounts go through one sort that can spill to disk, bounded by the number of tickers priced on a
    day. Holdings with a null amount are partitioned separately and get a null total.
    """
    window = Window.partitionBy(
        "portfolio_id", when(amount.isNull(), col("ticker"))
    ).orderBy(*order_by)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def aggregate_sales(
    signals: DataFrame, accounts: DataFrame, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add ``n_sold`` and ``proceeds`` to each account, from holdings with a ``price`` and a sell ``reason``.

    An account with an unpriced holding is blocked and sells nothing; ``unpriced_ticker`` is the first such ticker.
    Proceeds are summed in ``order_by`` order, if given.
    """
    has_sell_signal = col("reason").isNotNull()
    amount = when(has_sell_signal, col("market_value"))
    sales = signals.withColumn(
        "sales", sum_in_order(amount, order_by) if order_by else amount
    )
    totals = sales.groupBy("portfolio_id").agg(
        F.min(when(col("price").isNull(), col("ticker"))).alias("unpriced_ticker"),
        count_if(has_sell_signal).alias("n_sold"),
        (F.max("sales") if order_by else F.sum("sales")).alias("proceeds"),
    )
    should_trade = col("unpriced_ticker").isNull() & (col("n_sold") > 0)
    return accounts.join(totals, "portfolio_id", "left").withColumns(
        {
            name: when(should_trade, col(name)).otherwise(0)
            for name in ("n_sold", "proceeds")
        }
    )


def sale_proceeds(account_sales: DataFrame) -> DataFrame:
    """Return accounts with sales, adding the ``available`` cash and an equal ``budget`` per sale."""
    sellers = account_sales.filter(col("n_sold") > 0).withColumn(
        "available", col("cash") + col("proceeds")
    )
    return sellers.withColumn("budget", try_divide("available", "n_sold"))


def pool_on(prices: DataFrame, day: date) -> IndexedRows:
    """Return ``ticker, price, pool_index`` for one day, indexed from 0 by ticker in binary sort order."""
    return add_row_index(prices_on(prices, day), ["ticker"], "pool_index")


def draw_slots(
    proceeds: DataFrame,
    pool_size: int,
    day: date,
    seed: Column | int = Rule.seed,
    id_col: str = "portfolio_id",
) -> DataFrame:
    """Replicate each selling account once per sale, with a zero-based ``slot`` and a sampled ``pool_index``."""
    slots = replicate_rows(proceeds, "portfolio_id", "n_sold", "slot").withColumn(
        "slot", col("slot").cast("int")
    )
    return slots.withColumn(
        "pool_index", draw_index(seed, col(id_col), day, col("slot"), pool_size)
    )


def draw_replacements(
    proceeds: DataFrame,
    pool: IndexedRows,
    day: date,
    seed: Column | int = Rule.seed,
    id_col: str = "portfolio_id",
) -> DataFrame:
    """Sample one ticker per sale uniformly from the day's pool: ``portfolio_id, slot, ticker, price, budget``.

    Sampling is with replacement, and the pool includes tickers that are held or were just sold.
    """
    # Spark underestimates the slots at one row per account. A left join prevents it from broadcasting them.
    picks = draw_slots(proceeds, pool.size, day, seed, id_col).join(
        pool.rows, "pool_index", "left"
    )
    return picks.select("portfolio_id", "slot", "ticker", "price", "budget")


def size_orders(picks: DataFrame) -> DataFrame:
    """Convert picks to buy orders. Only the lowest slot per portfolio and ticker buys; duplicates stay ``unspent``."""
    # Sales never exceed the pool size, so even the largest portfolio has about one row per window partition.
    is_first_pick = col("slot") == F.min("slot").over(Window.partitionBy(*HOLDING_KEY))
    return picks.select(
        "portfolio_id",
        "slot",
        "ticker",
        "price",
        when(is_first_pick, col("budget") / col("price"))
        .otherwise(0.0)
        .alias("shares"),
        when(is_first_pick, 0.0).otherwise(col("budget")).alias("unspent"),
    )


def size_purchases(picks: DataFrame, day: date) -> DataFrame:
    """Aggregate picks into holdings dated ``day``, with ``price``, ``budget`` and the duplicate count ``n_spare``."""
    return (
        picks.groupBy(*HOLDING_KEY)
        .agg(
            first("price").alias("price"),
            first("budget").alias("budget"),
            count("*").alias("n_picks"),
        )
        .select(
            *HOLDING_KEY,
            lit(day).alias("purchase_date"),
            (col("budget") / col("price")).alias("shares"),
            "price",
            "budget",
            (col("n_picks") - 1).alias("n_spare"),
        )
    )


def unspent(budget: Column, n_duplicates: Column) -> Column:
    """Return the cash left unspent by duplicate picks, or exactly 0 if there are none."""
    return when(n_duplicates > 0, budget * n_duplicates).otherwise(0.0)


def settle_cash(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set the cash of accounts that traded to their unspent budgets, which avoids floating-point residuals."""
    cash = purchases.groupBy("portfolio_id").agg(
        unspent(first("budget"), F.sum("n_spare")).alias("unspent")
    )
    return (
        accounts.join(cash, "portfolio_id", "left")
        .withColumn("cash", coalesce("unspent", "cash"))
        .drop("unspent")
    )


def merge_positions(
    holdings: DataFrame, purchases: DataFrame, on_rebuy: str = Rule.on_rebuy
) -> DataFrame:
    """Upsert purchases into holdings. Purchases must have all holdings columns. See :class:`Rule` for ``on_rebuy``."""
    upserts = purchases
    if on_rebuy == "accumulate":
        joined = purchases.join(
            holdings.select(*HOLDING_KEY, col("shares").alias("held")),
            HOLDING_KEY,
            "left",
        )
        upserts = joined.withColumn(
            "shares", col("shares") + coalesce("held", lit(0.0))
        )
    return holdings.join(purchases, HOLDING_KEY, "left_anti").unionByName(
        upserts.select(*holdings.columns)
    )


def execute_trades(
    signals: DataFrame,
    accounts: DataFrame,
    pool: IndexedRows,
    day: date,
    seed: Column | int = Rule.seed,
    id_col: str = "portfolio_id",
    sale_order: Sequence[Column] = (),
) -> Trades:
    """Sell the holdings flagged in ``signals``, buy replacements and settle cash.

    ``signals`` is read several times. Holdings without a matching account are dropped.
    """
    sales = materialize(aggregate_sales(signals, accounts, sale_order))
    purchases = materialize(
        size_purchases(
            draw_replacements(sale_proceeds(sales), pool, day, seed, id_col), day
        )
    )
    holdings = join_lookup(
        signals,
        sales.select("portfolio_id", "unpriced_ticker"),
        "portfolio_id",
        "inner",
    )
    is_sold = col("reason").isNotNull() & col("unpriced_ticker").isNull()
    return Trades(
        sold=holdings.filter(is_sold).drop("unpriced_ticker"),
        kept=holdings.filter(~is_sold).drop("reason"),
        purchases=purchases,
        accounts=settle_cash(sales, purchases).drop("proceeds"),
    )


def rebalance(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    day: date,
    rule: Rule = Rule(),
) -> RebalanceResult:
    """Apply the rule once to every account. Blocked accounts and those without a sell signal are unchanged."""
    signals = materialize(
        with_sell_reason(position_returns(holdings, prices, day), rule)
    )
    trades = execute_trades(signals, accounts, pool_on(prices, day), day, rule.seed)
    unpriced = signals.filter(col("price").isNull()).select(
        *HOLDING_KEY, lit(day).alias("trade_date")
    )
    return RebalanceResult(
        holdings=merge_positions(
            trades.kept.select(*HOLDING_COLUMNS), trades.purchases, rule.on_rebuy
        ),
        accounts=trades.accounts.select(
            "portfolio_id", "cash", col("unpriced_ticker").isNotNull().alias("blocked")
        ),
        blocked=join_lookup(
            unpriced, accounts.select("portfolio_id"), "portfolio_id", "left_semi"
        ),
    )
