"""A stock picker that is retrained every month, and a backtest of its replacements against a random baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    get,
    last,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    size,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from foliowalk.functions.rule import simple_return
from foliowalk.models.features import (
    FEATURES,
    fit_growing_least_squares,
    forward_window,
    with_features,
)
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.ordering import rank_within
from foliowalk.operators.prices import filter_period, list_trading_days, monthly_periods
from foliowalk.settings import Period, Rule
from foliowalk.storage.workspace import literal_table, materialize
from foliowalk.walks.layout import plan_walks, wealth
from foliowalk.walks.market import prepare_market

_HORIZON_DAYS = 30


def compute_monthly_scores(prices: DataFrame, months: list[Period]) -> DataFrame:
    """Compute a ``score`` per ticker and month: the 30-day log return predicted just before the month starts.

    Each month has its own model, trained on purchases whose 30-day horizon ended before that month started.
    Until training data is available, the score falls back to the ticker's mean damped return to date.
    """
    if not months:
        return literal_table(
            prices.sparkSession, [], "ticker string, month_start date, score double"
        )

    def count_started_months(day: Column) -> Column:
        return size(
            F.filter(lit([month.start for month in months]), lambda start: start <= day)
        )

    day = col("trade_date")
    next_day = lead("trade_date").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    history = materialize(
        with_features(prices.filter(day < months[-1].start))
        .withColumn("next_day", coalesce(next_day, lit(date.max)))
        .withColumn("later_price", last("price").over(forward_window(_HORIZON_DAYS)))
        .withColumn("label", log("later_price") - log("price"))
        .select("ticker", "trade_date", "next_day", "n_returns", *FEATURES, "label")
    )
    first_model_index = count_started_months(date_add(day, _HORIZON_DAYS))
    models = fit_growing_least_squares(
        history, FEATURES, first_model_index, len(months), fallback=col("drift")
    )

    # A row holds a ticker's latest features for every month that starts in (trade_date, next_day].
    start_index = count_started_months(day)
    end_index = count_started_months(col("next_day"))
    as_of_df = history.filter(start_index < end_index).withColumn(
        "month", explode(sequence(start_index, end_index - 1))
    )
    month_start = get(lit([month.start.replace(day=1) for month in months]), "month")
    return as_of_df.select(
        "ticker",
        month_start.alias("month_start"),
        get(array(*models), "month").alias("score"),
    )


def _is_shortlisted(fraction: float) -> Column:
    return (col("rank") == 1) | (col("rank") <= fraction * col("group_size"))


def mark_shortlisted(
    prices: DataFrame, scores: DataFrame, fraction: float
) -> DataFrame:
    """Flag the top-scoring ``fraction`` of each day's priced tickers as ``drawable``, with at least one per day."""
    prices_with_month = prices.withColumn("month_start", trunc("trade_date", "month"))
    scored = prices_with_month.join(scores, ["ticker", "month_start"], "left")
    ranked = rank_within(scored, ["trade_date"], [desc_nulls_last("score"), "ticker"])
    return ranked.select(*prices.columns, _is_shortlisted(fraction).alias("drawable"))


def picker_accuracy(prices: DataFrame, shortlist_share: float = 0.2) -> DataFrame:
    """Evaluate the picker's scores against realized returns for each month of the price history.

    Returns are measured from a ticker's first to its last price in the month. ``correlation`` is between score and
    return, and the picker outperforms when ``shortlist_return`` exceeds ``market_return``. All three metrics cover the
    ``n_tickers`` that had a price before the month, and are null if there are none, as in the first month.
    """
    months = monthly_periods(list_trading_days(prices))
    scores = compute_monthly_scores(prices, months)
    ret = simple_return(max_by("price", "trade_date"), min_by("price", "trade_date"))
    returns = prices.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(ret.alias("ret"))
    scored_returns = materialize(returns.join(scores, ["ticker", "month_start"]))
    metrics = (
        rank_within(scored_returns, ["month_start"], [desc("score"), "ticker"])
        .groupBy("month_start")
        .agg(
            count("*").alias("n_tickers"),
            try_divide(
                covar_pop("score", "ret"), stddev_pop("score") * stddev_pop("ret")
            ).alias("correlation"),
            avg(when(_is_shortlisted(shortlist_share), col("ret"))).alias(
                "shortlist_return"
            ),
            avg("ret").alias("market_return"),
        )
    )
    month_starts = literal_table(
        prices.sparkSession,
        [(month.start.replace(day=1),) for month in months],
        "month_start date",
    )
    return month_starts.join(metrics, "month_start", "left").fillna(0, ["n_tickers"])


def learned_replacement_backtest(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    period: Period = Period(end=date.max),
    rule: Rule = Rule(on_rebuy="accumulate"),
    shortlist_share: float = 0.2,
) -> DataFrame:
    """Backtest every account twice: with replacements from the picker's shortlist, and with random ones.

    Returns each account's month-end wealth and cumulative sales under both strategies, and the picker's ``edge``.
    A strategy's values are null once it stops at a missing price. Rebuys accumulate by default, because a shortlist
    selects already-held tickers more often and overwriting those positions would bias the result against the picker.
    """
    period_prices = filter_period(prices, period)
    months = monthly_periods(list_trading_days(period_prices))
    walks = plan_walks(accounts.select("portfolio_id", "cash"), period, rule)
    initial_holdings = materialize(with_purchase_price(holdings, prices))

    def backtest_strategy(market_prices: DataFrame, strategy: str) -> DataFrame:
        paths = (
            prepare_market(market_prices)
            .walk(walks, initial_holdings, rule.on_rebuy)
            .paths
        )
        return paths.filter(
            col("trade_date").isin([month.end for month in months])
        ).select(
            "portfolio_id",
            "trade_date",
            wealth().alias(f"{strategy}_wealth"),
            col("n_sales").alias(f"{strategy}_sales"),
        )

    learned_df = backtest_strategy(
        mark_shortlisted(
            period_prices, compute_monthly_scores(prices, months), shortlist_share
        ),
        "learned",
    )
    comparison_df = learned_df.join(
        backtest_strategy(period_prices, "random"), ["portfolio_id", "trade_date"]
    )
    return comparison_df.withColumn(
        "edge", col("learned_wealth") - col("random_wealth")
    )
