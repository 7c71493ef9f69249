"""Maintain sell alerts and valuations for static holdings from a streaming price feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from foliowalk.operators.signals import first_alerts
from foliowalk.operators.skew import filter_by_keys, join_lookup
from foliowalk.settings import Period, Rule
from foliowalk.storage.store import Store, Table
from foliowalk.storage.workspace import materialize
from foliowalk.streaming.feeds import (
    LOADED_PRICES,
    upsert_price_loads,
    select_valid_loads,
)
from foliowalk.streaming.sink import start_store_sink

ALERTS = Table(
    "alerts",
    "portfolio_id bigint, ticker string, alert_date date, reason string, ret double",
)
CURRENT_PRICES = Table(
    "current_prices", "ticker string, trade_date date, row_id bigint, price double"
)
VALUATIONS = Table(
    "valuations",
    "portfolio_id bigint, value double, n_unpriced int, oldest_price_date date",
)


def keep_sell_alerts(
    loads: DataFrame,
    holdings: DataFrame,
    root: str,
    after: date = Period.start,
    rule: Rule = Rule(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``ALERTS``: for each holding, the first date after ``after`` on which its return hits a sell threshold.

    A late or corrected price can move or retract an alert, so alerts are recomputed from the stored history for each
    ticker whose prices changed. Only changed alerts are written.
    """
    holdings = materialize(holdings.sortWithinPartitions("ticker"))

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        changed_tickers = materialize(
            upsert_price_loads(store, batch_df).select("ticker").distinct()
        )
        affected_holdings, existing_alerts = (
            filter_by_keys(df, changed_tickers, "ticker")
            for df in (holdings, store.read(ALERTS))
        )
        history = store.read(LOADED_PRICES)
        # The first batch needs no filter, because the store has no prices for other tickers yet.
        if store.version:
            history = filter_by_keys(history, changed_tickers, "ticker")
        store.revise(
            ALERTS,
            existing_alerts,
            first_alerts(affected_holdings, history, after, rule),
            ["ticker", "portfolio_id"],
        )

    return start_store_sink(
        select_valid_loads(loads),
        root,
        process_batch,
        every,
        settings=f"{rule} after {after}",
        copy_batch=False,
    )


def keep_portfolio_values(
    loads: DataFrame,
    holdings: DataFrame,
    accounts: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``VALUATIONS``: the market value of each account's holdings at the latest prices, excluding cash.

    A streaming aggregation tracks the latest price per ticker. After the first micro-batch, only accounts that hold
    an updated ticker are revalued and written.
    """
    holdings, accounts = materialize(holdings), accounts.select("portfolio_id")
    latest_prices = (
        select_valid_loads(loads)
        .groupBy("ticker")
        .agg(F.max(struct("trade_date", "row_id", "price")).alias("newest"))
    )

    def process_batch(store: Store, price_updates: DataFrame) -> None:
        store.upsert(CURRENT_PRICES, price_updates, ["ticker"])
        affected_accounts = accounts
        affected_holdings = holdings
        if store.version:
            affected_ids = (
                join_lookup(holdings, price_updates, "ticker", "left_semi")
                .select("portfolio_id")
                .distinct()
            )
            affected_accounts = materialize(accounts.join(affected_ids, "portfolio_id"))
            affected_holdings = join_lookup(
                holdings, affected_accounts, "portfolio_id", "left_semi"
            )
        totals = (
            join_lookup(affected_holdings, store.read(CURRENT_PRICES), "ticker")
            .groupBy("portfolio_id")
            .agg(
                F.sum(col("shares") * col("price")).alias("value"),
                count_if(col("price").isNull()).alias("n_unpriced"),
                F.min("trade_date").alias("oldest_price_date"),
            )
        )
        valuations = affected_accounts.join(totals, "portfolio_id", "left").fillna(
            0, ["value", "n_unpriced"]
        )
        store.upsert(VALUATIONS, valuations, ["portfolio_id"])

    return start_store_sink(
        latest_prices.select("ticker", "newest.*"), root, process_batch, every
    )
