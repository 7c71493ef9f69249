"""Out-of-sample forecasts for one period, trained only on earlier prices and reported alongside realized outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    sqrt,
    when,
)

from foliowalk.functions.rule import is_stop_loss, simple_return
from foliowalk.models.features import (
    FEATURES,
    VOLATILITY_FEATURES,
    fit_least_squares,
    fit_probability,
    forward_window,
    with_features,
)
from foliowalk.operators.prices import filter_period
from foliowalk.operators.returns import daily_returns
from foliowalk.settings import Period, Rule
from foliowalk.storage.workspace import materialize


def stop_loss_classifier(
    prices: DataFrame, period: Period = Period(), stop_loss: float = Rule.stop_loss
) -> DataFrame:
    """Predict the ``probability`` that each ticker bought at the period's start hits the stop-loss by its end.

    The model is trained on all earlier purchases whose holding period of the same length ended by the period's start.
    ``hit`` is the actual outcome.
    """
    horizon = period.end - period.start
    forward_min_price = F.min("price").over(forward_window(horizon.days))
    history = materialize(
        with_features(prices.filter(col("trade_date") <= period.start))
        .withColumn(
            "label", is_stop_loss(simple_return(forward_min_price, "price"), stop_loss)
        )
        .drop("ret", "move")
    )
    probability = fit_probability(
        history.filter(col("trade_date") <= period.start - horizon), FEATURES
    )

    future_prices = filter_period(
        prices, Period(period.start + timedelta(days=1), period.end)
    )
    min_prices = future_prices.groupBy("ticker").agg(F.min("price").alias("lowest"))
    hit = coalesce(
        is_stop_loss(simple_return("lowest", "price"), stop_loss), lit(False)
    )
    purchases = history.filter(col("trade_date") == period.start).join(
        min_prices, "ticker", "left"
    )
    return purchases.select(
        "ticker", probability.alias("probability"), hit.alias("hit")
    )


def volatility_forecast(
    prices: DataFrame,
    period: Period = Period(),
    min_prior_returns: int = 40,
    min_period_returns: int = 10,
) -> DataFrame:
    """Return each ticker's ``forecast`` and ``realized`` volatility (root mean square daily return) for the period.

    Log volatility is regressed on the short-, medium- and long-term volatility features. A ticker needs at least
    ``min_prior_returns`` returns before the period and ``min_period_returns`` within it.
    """
    horizon = period.end - period.start + timedelta(days=1)
    label_window = forward_window(horizon.days)
    forward_log_vol = log(avg(col("ret") * col("ret")).over(label_window)) / 2
    history = materialize(
        with_features(prices.filter(col("trade_date") < period.start)).select(
            "ticker",
            "trade_date",
            "n_returns",
            *VOLATILITY_FEATURES,
            when(
                count("ret").over(label_window) >= min_period_returns, forward_log_vol
            ).alias("label"),
        )
    )
    train_df = history.filter(col("trade_date") < period.start - horizon)
    log_forecast = fit_least_squares(
        train_df, VOLATILITY_FEATURES, fallback=col("swing_medium")
    )

    history_by_ticker = history.filter(col("n_returns") >= min_prior_returns).groupBy(
        "ticker"
    )
    realized = (
        filter_period(
            daily_returns(prices.filter(col("trade_date") <= period.end)), period
        )
        .groupBy("ticker")
        .agg(
            sqrt(avg(col("ret") * col("ret"))).alias("realized"),
            count("*").alias("n_within"),
        )
        .filter(col("n_within") >= min_period_returns)
    )
    latest_forecasts = history_by_ticker.agg(
        exp(max_by(log_forecast, "trade_date")).alias("forecast")
    )
    return latest_forecasts.join(realized, "ticker").select(
        "ticker", "forecast", "realized"
    )
