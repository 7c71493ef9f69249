"""Returns since purchase and the sell signals they trigger."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
)

from foliowalk.functions.rule import sell_reason, simple_return
from foliowalk.operators.holdings import (
    HOLDING_COLUMNS,
    HOLDING_KEY,
    mark_positions,
    with_purchase_price,
)
from foliowalk.operators.prices import (
    PRICE_KEY,
    list_trading_days,
    price_as_of,
    price_series,
    price_versions,
)
from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.settings import Period, Rule
from foliowalk.storage.workspace import materialize


class HoldingsSplit(NamedTuple):
    """One day's holdings, split into disjoint sell and keep sets."""

    sell: DataFrame
    keep: DataFrame


def position_returns(
    holdings: DataFrame, prices: DataFrame, trade_date: date
) -> DataFrame:
    """Add ``purchase_price``, the trade date's ``price``, ``market_value`` and the return ``ret`` to each holding.

    The return is null if the purchase price is missing, and -1 if only the trade date's price is missing.
    """
    positions = mark_positions(
        with_purchase_price(holdings, prices), prices, trade_date
    )
    return positions.withColumn(
        "ret", simple_return(coalesce("price", lit(0.0)), "purchase_price")
    )


def with_sell_reason(returns: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Add ``reason``: ``stop_loss``, ``gain_plateau``, or null if there is no sell signal."""
    return returns.withColumn(
        "reason", sell_reason("ret", rule.stop_loss, rule.gain_plateau)
    )


def split_holdings(holdings: DataFrame) -> HoldingsSplit:
    """Split holdings into those to sell in full (non-null ``reason``) and those to keep."""
    return HoldingsSplit(
        sell=holdings.filter(col("reason").isNotNull()).select(
            *HOLDING_KEY, "shares", "reason"
        ),
        keep=holdings.filter(col("reason").isNull()).select(*HOLDING_COLUMNS),
    )


def sell_signals(returns: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Return ``portfolio_id, ticker, shares, reason`` for the holdings to sell."""
    return split_holdings(with_sell_reason(returns, rule)).sell


def sold_positions(holdings: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the holdings with a matching sell signal, regardless of the signal's source."""
    return holdings.join(signals, HOLDING_KEY, "left_semi")


def kept_positions(holdings: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the holdings with no matching sell signal."""
    return holdings.join(signals, HOLDING_KEY, "left_anti")


def find_signal_revisions(
    holdings: DataFrame,
    loads: DataFrame,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> DataFrame:
    """Return each holding and trade date whose point-in-time signal (end of day, UTC) differs from its latest signal.

    A backtest uses the final prices, so these are the dates affected by look-ahead bias. Both signals follow
    :func:`sell_signals`: a missing purchase price gives no signal, and a missing price on the trade date gives a
    return of -1, triggering a stop-loss. Signals are computed once per ticker and purchase date.
    """
    purchase_key = ["ticker", "purchase_date"]
    versions = materialize(
        price_versions(loads.filter(col("trade_date") <= period.end))
    )
    purchase_versions = versions.select(
        "ticker",
        col("trade_date").alias("purchase_date"),
        col("versions").alias("paid"),
    )
    period_versions = versions.filter(col("trade_date") > period.start)
    calendar = list_trading_days(period_versions)
    holding_days = (
        holdings.select(purchase_key)
        .distinct()
        .join(purchase_versions, purchase_key)
        .withColumn("trade_date", explode(lit(calendar).cast("array<date>")))
        .filter(col("trade_date") > col("purchase_date"))
        .join(period_versions, PRICE_KEY, "left")
    )

    def return_as_of(as_of_date: Column) -> Column:
        return simple_return(
            coalesce(price_as_of("versions", as_of_date), lit(0.0)),
            price_as_of("paid", as_of_date),
        )

    returns = holding_days.withColumns(
        {
            "ret_then": return_as_of(col("trade_date")),
            "ret_now": return_as_of(lit(date.max)),
        }
    )
    signals = returns.withColumns(
        {
            f"reason_{suffix}": sell_reason(
                f"ret_{suffix}", rule.stop_loss, rule.gain_plateau
            )
            for suffix in ("then", "now")
        }
    )
    revisions = join_lookup(
        holdings,
        signals.filter(~col("reason_then").eqNullSafe(col("reason_now"))),
        purchase_key,
        "inner",
    )
    return revisions.select(
        *HOLDING_KEY, "trade_date", "ret_then", "reason_then", "ret_now", "reason_now"
    )


def _first_signal(
    series: Column, start_position: Column, purchase_price: Column, rule: Rule
) -> Column:
    """Return the first price series entry at or after the one-based ``start_position`` that triggers a sell signal.

    Most purchases are sold within days, so the search scans progressively larger chunks. ``coalesce``
    short-circuits at the first chunk with a match.
    """

    def triggers_sell(entry: Column) -> Column:
        return sell_reason(
            simple_return(entry["price"], purchase_price),
            rule.stop_loss,
            rule.gain_plateau,
        ).isNotNull()

    chunks = [(0, lit(4)), (4, lit(28)), (32, lit(224)), (256, size(series))]
    return coalesce(
        *(
            get(
                F.filter(
                    F.slice(series, start_position + offset, length), triggers_sell
                ),
                0,
            )
            for offset, length in chunks
        )
    )


def _unpack_signal(df: DataFrame, rule: Rule) -> DataFrame:
    """Replace ``signal``, a nullable price series entry, with ``signal_date``, ``ret`` and ``reason`` columns."""
    returns = df.withColumns(
        {
            "signal_date": col("signal.trade_date"),
            "ret": simple_return("signal.price", "purchase_price"),
        }
    )
    return with_sell_reason(returns.drop("signal"), rule)


def first_exit(prices: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Treat each price as a purchase and find the first later price that triggers a sale; reason is ``open`` if none.

    The search runs on each ticker's price array, and only the results are exploded into rows.
    """

    def build_purchase(entry: Column, index: Column) -> Column:
        signal = _first_signal(col("series"), index + 2, entry["price"], rule).alias(
            "signal"
        )
        return struct(
            entry["trade_date"].alias("purchase_date"),
            entry["price"].alias("purchase_price"),
            signal,
        )

    purchases = price_series(repartition_by_keys(prices, "ticker")).select(
        "ticker", inline(transform("series", build_purchase))
    )
    return _unpack_signal(purchases, rule).select(
        "ticker",
        "purchase_date",
        col("signal_date").alias("exit_date"),
        coalesce("reason", lit("open")).alias("reason"),
        "ret",
        datediff("signal_date", "purchase_date").alias("days_held"),
    )


def first_alerts(
    holdings: DataFrame, prices: DataFrame, after_date: date, rule: Rule = Rule()
) -> DataFrame:
    """Return each holding's first sell signal, if any, after both ``after_date`` and its purchase date.

    Only dates with a price are considered. The search runs once per ticker and purchase date, regardless of how
    many portfolios share them.
    """
    purchases = with_purchase_price(
        holdings.select("ticker", "purchase_date").distinct(), prices
    )
    purchase_list = collect_list(struct("purchase_date", "purchase_price")).alias(
        "purchases"
    )
    purchases_by_ticker = (
        purchases.filter(col("purchase_price").isNotNull())
        .groupBy("ticker")
        .agg(purchase_list)
    )
    purchases_with_series = purchases_by_ticker.join(
        price_series(prices.filter(col("trade_date") > after_date)), "ticker"
    )

    def add_first_signal(purchase: Column) -> Column:
        n_skipped = size(
            F.filter(
                "series", lambda entry: entry["trade_date"] <= purchase["purchase_date"]
            )
        )
        signal = _first_signal(
            col("series"), n_skipped + 1, purchase["purchase_price"], rule
        )
        return purchase.withField("signal", signal)

    signals = _unpack_signal(
        purchases_with_series.select(
            "ticker", inline(transform("purchases", add_first_signal))
        ),
        rule,
    )
    alerts = join_lookup(
        holdings,
        signals.filter(col("reason").isNotNull()),
        ["ticker", "purchase_date"],
        "inner",
    )
    return alerts.select(
        *HOLDING_KEY, col("signal_date").alias("alert_date"), "reason", "ret"
    )
