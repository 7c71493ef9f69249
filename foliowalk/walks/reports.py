"""Reports built from the paths and lots of completed walks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    product,
    regr_slope,
    struct,
    try_divide,
    when,
)

from foliowalk.functions.numbers import sample_stddev
from foliowalk.functions.rule import SELL_REASONS, simple_return
from foliowalk.operators.holdings import mark_positions
from foliowalk.operators.prices import PRICE_KEY, list_trading_days
from foliowalk.operators.returns import TRADING_DAYS_PER_YEAR
from foliowalk.operators.skew import join_lookup
from foliowalk.walks.layout import OVERWRITTEN, STOPPED, wealth

FINISHED = "finished"


def stopped_walks(paths: DataFrame, *keys: str) -> DataFrame:
    """Return the walks stopped by a missing price, with the stop date and the first unpriced ``ticker``."""
    stops = paths.filter(col("unpriced_ticker").isNotNull())
    return stops.select(*keys, "trade_date", col("unpriced_ticker").alias("ticker"))


def trade_log(lots: DataFrame) -> DataFrame:
    """Return one row per purchase, sale and overwritten holding. Each lot yields up to two rows: entry and exit."""

    def build_event(
        date_col: str, action: Column, shares_col: str, price_col: str
    ) -> Column:
        return struct(
            col(date_col).alias("trade_date"),
            action.alias("action"),
            col(shares_col).alias("shares"),
            col(price_col).alias("price"),
        )

    entry_event = build_event(
        "purchase_date", lit("buy"), "bought_shares", "purchase_price"
    )
    exit_event = build_event("exit_date", col("reason"), "shares", "exit_price")
    events = lots.select(
        "portfolio_id", "ticker", inline(array(entry_event, exit_event))
    ).filter(
        col("shares").isNotNull()
        & col("action").isin("buy", OVERWRITTEN, *SELL_REASONS)
    )
    amount = (col("shares") * col("price")).alias("amount")
    return events.select(
        "portfolio_id", "trade_date", "ticker", "action", "shares", "price", amount
    )


def realized_gains(lots: DataFrame) -> DataFrame:
    """Aggregate the cost, proceeds, gain and mean holding period of all sales by ticker and reason."""
    shares = col("shares")
    purchase_price = col("purchase_price")
    exit_price = col("exit_price")
    return (
        lots.filter(col("reason").isin(*SELL_REASONS))
        .groupBy("ticker", "reason")
        .agg(
            count("*").alias("n_sales"),
            F.sum(shares * purchase_price).alias("cost"),
            F.sum(shares * exit_price).alias("proceeds"),
            F.sum(shares * (exit_price - purchase_price)).alias("gain"),
            avg(datediff("exit_date", "purchase_date")).alias("mean_days_held"),
        )
    )


def holding_survival(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the probability that a replacement lot is still unsold, by calendar days since purchase (Kaplan-Meier).

    A lot that is overwritten, stopped or still held on the last day of ``prices`` is *censored*: it counts as at risk
    for as long as it was observed. A mean over the sold lots alone would exclude the longest holdings.
    """
    last_day = prices.agg(F.max("trade_date")).scalar()
    days_held = datediff(coalesce("exit_date", "last_day"), "purchase_date")
    durations = (
        lots.filter(col("bought_shares").isNotNull())
        .withColumn("last_day", last_day)
        .groupBy(days_held.alias("days_held"))
        .agg(
            count("*").alias("n_ended"),
            count_if(col("reason").isin(*SELL_REASONS)).alias("n_sold"),
        )
    )
    # These windows are unpartitioned, but their input has at most one row per day of the period.
    at_risk = durations.withColumn(
        "n_held", F.sum("n_ended").over(Window.orderBy(desc("days_held")))
    )
    survival = product(1 - col("n_sold") / col("n_held")).over(
        Window.orderBy("days_held")
    )
    n_censored = (col("n_ended") - col("n_sold")).alias("n_censored")
    return at_risk.select(
        "days_held", "n_held", "n_sold", n_censored, survival.alias("survival")
    )


def stop_causes(
    lots: DataFrame,
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Return each missing price that stopped accounts, with the number stopped and the downloaded price, if any.

    An account is counted for every price missing on its stop date. ``prices`` are those used in the walk, and
    ``quotes`` has one downloaded price per ticker and day.
    """
    unpriced_lots = lots.filter((col("reason") == STOPPED) & col("exit_price").isNull())
    missing_prices = unpriced_lots.select(
        "ticker", col("exit_date").alias("trade_date")
    )
    # A walk that stops on its first day has no lots, so derive its missing prices from the opening holdings.
    for first_day in list_trading_days(prices)[:1]:
        unpriced_holdings = mark_positions(holdings, prices, first_day).filter(
            col("price").isNull()
        )
        matched_holdings = join_lookup(
            unpriced_holdings, accounts, "portfolio_id", "left_semi"
        )
        missing_prices = missing_prices.union(
            matched_holdings.select("ticker", lit(first_day))
        )
    causes = missing_prices.groupBy(*PRICE_KEY).agg(count("*").alias("n_stopped"))
    return causes.join(
        quotes.select(*PRICE_KEY, col("price").alias("downloaded_price")),
        PRICE_KEY,
        "left",
    )


def wealth_attribution(
    lots: DataFrame, holdings: DataFrame, accounts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Decompose each account's change in wealth over the period covered by ``prices``.

    The change equals ``opening_gain`` on opening lots, measured from the first day, plus ``replacement_gain`` on
    purchased lots, minus the ``overwritten`` value. ``turnover`` is the total sale proceeds. Cash-only accounts get
    zeros. Accounts whose ``status`` is ``stopped`` have no final wealth, so they get nulls.
    """
    endpoints = prices.groupBy("ticker").agg(
        min_by("price", "trade_date").alias("first_price"),
        max_by("price", "trade_date").alias("last_price"),
    )
    shares = col("shares")
    reason = col("reason")
    was_bought = col("bought_shares").isNotNull()
    final_price = coalesce("exit_price", "last_price")

    def sum_amount_if(condition: Column, per_share: Column) -> Column:
        return F.sum(when(condition, shares * per_share).otherwise(0.0))

    metrics = {
        "opening_gain": sum_amount_if(~was_bought, final_price - col("first_price")),
        "replacement_gain": sum_amount_if(
            was_bought, final_price - col("purchase_price")
        ),
        "overwritten": sum_amount_if(reason == OVERWRITTEN, final_price),
        "turnover": sum_amount_if(reason.isin(*SELL_REASONS), final_price),
    }
    n_stopped = count_if(reason == STOPPED).alias("n_stranded")
    totals = (
        join_lookup(lots, endpoints, "ticker", "inner")
        .groupBy("portfolio_id")
        .agg(n_stopped, *_alias_columns(metrics))
    )
    holders = holdings.select("portfolio_id", lit(True).alias("holds")).distinct()
    joined = (
        accounts.select("portfolio_id")
        .join(totals, "portfolio_id", "left")
        .join(holders, "portfolio_id", "left")
    )
    # An account with holdings but without lots stopped on its first day.
    finished = coalesce(col("n_stranded") == 0, col("holds").isNull())
    masked = {name: when(finished, coalesce(name, lit(0.0))) for name in metrics}
    return joined.select(
        "portfolio_id",
        when(finished, FINISHED).otherwise(STOPPED).alias("status"),
        *_alias_columns(masked),
    )


def performance(paths: DataFrame, market_index: DataFrame) -> DataFrame:
    """Compute total return, annualised volatility, maximum drawdown and beta for each account that has a path.

    The metrics are null unless ``status`` is ``finished``. The status is ``stopped`` if the account hit a missing
    price, and ``no_wealth`` if its wealth was 0 or less on any day, which makes returns meaningless.
    ``market_index`` has one ``mean_return`` per trading day, so it is small enough to broadcast.
    """
    window = Window.partitionBy("portfolio_id").orderBy("trade_date")
    daily_returns = (
        paths.select("portfolio_id", "trade_date", wealth().alias("wealth"))
        .join(broadcast(market_index.select("trade_date", "mean_return")), "trade_date")
        .withColumns(
            {"before": lag("wealth").over(window), "peak": F.max("wealth").over(window)}
        )
        .withColumn("ret", simple_return("wealth", "before"))
    )
    has_stopped = count("wealth") < count("*")
    status = (
        when(has_stopped, STOPPED)
        .when(F.min("wealth") > 0, FINISHED)
        .otherwise("no_wealth")
    )
    metrics = {
        "total_return": simple_return(
            max_by("wealth", "trade_date"), min_by("wealth", "trade_date")
        ),
        "volatility": math.sqrt(TRADING_DAYS_PER_YEAR) * sample_stddev("ret"),
        "max_drawdown": F.max(try_divide(col("peak") - col("wealth"), "peak")),
        "beta": regr_slope("ret", "mean_return"),
    }
    masked = {
        name: when(status == FINISHED, metric) for name, metric in metrics.items()
    }
    return daily_returns.groupBy("portfolio_id").agg(
        status.alias("status"), *_alias_columns(masked)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
