"""Deduplicate position rows into holdings and value them on a given day."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    raise_error,
    when,
)

from foliowalk.functions.numbers import is_finite
from foliowalk.operators.prices import prices_on
from foliowalk.operators.skew import join_lookup

HOLDING_KEY = ["portfolio_id", "ticker"]
HOLDING_COLUMNS = [*HOLDING_KEY, "purchase_date", "shares"]


def has_valid_shares() -> Column:
    """Return a predicate that is true when ``shares`` is finite and non-negative."""
    shares = col("shares")
    return shares.isNotNull() & (shares >= 0.0) & (shares < math.inf)


def get_current_holdings(positions: DataFrame) -> DataFrame:
    """Return the row with the highest ``lot_id`` per portfolio and ticker, ignoring rows with invalid shares."""
    grouped = positions.filter(has_valid_shares()).groupBy(*HOLDING_KEY)
    return grouped.agg(
        *(max_by(name, "lot_id").alias(name) for name in ("purchase_date", "shares"))
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Replace null and non-finite cash with 0."""
    return accounts.withColumn(
        "cash", when(is_finite("cash"), col("cash")).otherwise(0.0)
    )


def with_purchase_price(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``purchase_price``, the price on the exact purchase date, or null if there is none.

    A semi join first selects only the required prices. Its keys are not skewed, so it can reuse the partitioning from
    price cleaning and avoid reshuffling the full history.
    """
    join_keys = ["ticker", "purchase_date"]
    history = prices.select(
        "ticker",
        col("trade_date").alias("purchase_date"),
        col("price").alias("purchase_price"),
    )
    purchase_prices = history.join(
        holdings.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return join_lookup(holdings, purchase_prices, join_keys).select(
        *holdings.columns, "purchase_price"
    )


def mark_positions(
    holdings: DataFrame, prices: DataFrame, day: date, strict: bool = False
) -> DataFrame:
    """Mark holdings to market, adding ``price`` and ``market_value`` using only prices dated ``day``.

    Both are null for an unpriced holding. With ``strict``, the job fails instead and reports the ticker and day.
    """
    price = col("price")
    if strict:
        price = coalesce(
            price, raise_error(format_string(f"%s has no price on {day}", "ticker"))
        )
    marked = join_lookup(holdings, prices_on(prices, day), "ticker")
    return marked.select(
        *holdings.columns,
        price.alias("price"),
        (col("shares") * price).alias("market_value"),
    )


def portfolio_value(
    holdings: DataFrame, accounts: DataFrame, prices: DataFrame, day: date
) -> DataFrame:
    """Compute each account's ``value`` excluding cash: 0 if it has no holdings, null if any holding is unpriced."""
    totals = (
        mark_positions(holdings, prices, day)
        .groupBy("portfolio_id")
        .agg(
            F.sum("market_value").alias("total"),
            count("*").alias("n_holdings"),
            count_if(col("price").isNull()).alias("n_unpriced"),
        )
    )
    account_totals = accounts.join(totals, "portfolio_id", "left").fillna(
        0, ["n_holdings", "n_unpriced"]
    )
    value = when(col("n_unpriced") == 0, coalesce("total", lit(0.0)))
    return account_totals.select(
        "portfolio_id", value.alias("value"), "cash", "n_holdings", "n_unpriced"
    )


def audit_positions(
    positions: DataFrame, accounts: DataFrame, prices: DataFrame, start: date
) -> DataFrame:
    """Return the positions that a backtest from ``start`` would drop, never sell or fail on, with their ``problem``."""
    latest_lots = (
        positions.filter(has_valid_shares())
        .groupBy(*HOLDING_KEY)
        .agg(F.max("lot_id").alias("latest_lot"))
    )
    tickers = prices.groupBy("ticker").agg(
        bool_or(col("trade_date") == start).alias("priced_at_start")
    )
    enriched = join_lookup(with_purchase_price(positions, prices), tickers, "ticker")
    enriched = join_lookup(
        enriched,
        accounts.select("portfolio_id", lit(True).alias("has_account")),
        "portfolio_id",
    )
    problem = (
        when(~has_valid_shares(), "bad_shares")
        .when(col("lot_id") < col("latest_lot"), "replaced")
        .when(col("has_account").isNull(), "no_account")
        .when(col("priced_at_start").isNull(), "unknown_ticker")
        .when(~col("priced_at_start"), "no_start_price")
        .when(col("purchase_price").isNull(), "no_purchase_price")
    )
    audited = join_lookup(enriched, latest_lots, HOLDING_KEY).select(
        "lot_id", *HOLDING_KEY, problem.alias("problem")
    )
    return audited.filter(col("problem").isNotNull())
