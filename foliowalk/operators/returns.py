"""Daily returns and the ticker-level and market-level statistics derived from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from foliowalk.functions.numbers import is_constant
from foliowalk.functions.rule import simple_return
from foliowalk.operators.prices import index_trading_days
from foliowalk.operators.skew import repartition_by_keys

TRADING_DAYS_PER_YEAR = 252


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``ret``, the return since the previous trading day; null if the ticker had no price on that day."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    indexed = repartition_by_keys(prices, "ticker").join(
        broadcast(index_trading_days(prices)), "trade_date"
    )
    is_consecutive = lag("trade_date").over(ticker_window) == col("previous_date")
    ret = when(is_consecutive, simple_return("price", "previous_price"))
    return indexed.withColumn(
        "previous_price", lag("price").over(ticker_window)
    ).select(*prices.columns, ret.alias("ret"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return ``ticker, trade_date, ret`` wherever a ticker has prices on two consecutive trading days."""
    return (
        with_daily_return(prices)
        .filter(col("ret").isNotNull())
        .select("ticker", "trade_date", "ret")
    )


def return_series(returns: DataFrame) -> DataFrame:
    """Return one row per ticker with the arrays ``days`` and ``rets``, sorted by date."""
    series = returns.groupBy("ticker").agg(
        sort_array(collect_list(struct("trade_date", "ret"))).alias("series")
    )
    return series.select(
        "ticker",
        col("series.trade_date").alias("days"),
        col("series.ret").alias("rets"),
    )


def rolling_volatility(prices: DataFrame, window: int = 20) -> DataFrame:
    """Compute daily returns with the annualised volatility of each ticker's last ``window`` returns.

    Volatility is null until the window is full.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    stddev = stddev_samp("ret").over(ticker_window.rowsBetween(1 - window, 0))
    volatility = when(
        row_number().over(ticker_window) >= window,
        math.sqrt(TRADING_DAYS_PER_YEAR) * stddev,
    )
    return daily_returns(prices).withColumn("volatility", volatility)


def equal_weight_index(prices: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute market breadth, mean return and the compounded equal-weight index level for each trading day."""
    ret = col("ret")
    daily_stats = (
        with_daily_return(prices)
        .groupBy("trade_date")
        .agg(
            count(ret).alias("n_returns"),
            count_if(ret > 0).alias("n_up"),
            count_if(ret < 0).alias("n_down"),
            coalesce(avg(ret), lit(0.0)).alias("mean_return"),
        )
    )
    # The unpartitioned window is safe because there is at most one row per calendar day.
    return daily_stats.withColumn(
        "index_level",
        base_level * product(1 + col("mean_return")).over(Window.orderBy("trade_date")),
    )


def ticker_beta(prices: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute alpha, beta and R-squared by OLS regression of each ticker's returns on the daily mean return."""
    returns = daily_returns(prices)
    market_returns = returns.groupBy("trade_date").agg(avg("ret").alias("market"))
    has_market_variance = ~is_constant("market")
    return (
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            when(has_market_variance, regr_intercept("ret", "market")).alias("alpha"),
            when(has_market_variance, regr_slope("ret", "market")).alias("beta"),
            when(
                has_market_variance & ~is_constant("ret"), regr_r2("ret", "market")
            ).alias("r_squared"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def var_exceptions(prices: DataFrame, window: int = 100, worst: int = 5) -> DataFrame:
    """Count historical value-at-risk (VaR) exceptions per ticker.

    An exception is a return below the ``worst``-th smallest of the preceding ``window`` returns.
    """
    series = return_series(daily_returns(prices)).filter(size("rets") > window)

    def is_exception(index: Column) -> Column:
        def is_in_lower_tail(lookback: int) -> Column:
            prior_returns = F.slice("rets", index - lookback + 1, lookback)
            return (
                size(
                    F.filter(
                        prior_returns, lambda prior_ret: prior_ret <= get("rets", index)
                    )
                )
                < worst
            )

        # Counting avoids a sort, and checking the most recent fifth of the window short-circuits for most returns.
        return is_in_lower_tail(window // 5) & is_in_lower_tail(window)

    # Search each ticker's return array. The generator (explode) makes Spark evaluate it once for all three uses.
    exception_indices = F.filter(sequence(lit(window), size("rets") - 1), is_exception)
    n_tested = (size("rets") - window).cast("bigint")
    n_exceptions = size("places").cast("bigint")
    return series.withColumn("places", explode(array(exception_indices))).select(
        "ticker",
        n_tested.alias("n_tested"),
        n_exceptions.alias("n_exceptions"),
        (n_exceptions / n_tested).alias("exception_rate"),
        get("days", array_max("places")).alias("last_exception"),
    )
