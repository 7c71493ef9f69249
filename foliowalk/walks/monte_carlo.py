"""Monte Carlo studies: many trials of one opening portfolio that differ only in the replacements they draw."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from foliowalk.functions.numbers import sample_stddev, tail_quantile, tail_mean
from foliowalk.operators.ordering import rank_within
from foliowalk.operators.prices import filter_period, monthly_periods
from foliowalk.operators.studies import (
    STATUS_RUNNABLE,
    extract_opening_holdings,
    validate_studies,
    replicate_trials,
)
from foliowalk.settings import Period, Rule, Study
from foliowalk.storage.workspace import literal_table, materialize
from foliowalk.walks.layout import Market, WalkResult, plan_walks, wealth
from foliowalk.walks.market import prepare_market

_SETTINGS_SCHEMA = (
    "study_id bigint, seed bigint, start_date date, end_date date, tickers array<string>, "
    "stop_loss double, gain_plateau double, n_trials bigint"
)
_CONVERGENCE_SCHEMA = "round_no int, n_trials bigint, n_finished bigint, mean_wealth double, std_error double, converged boolean"


class OpeningPriceError(ValueError):
    """Raised when a study's period has prices, but none of its opening tickers is priced on the start date."""


def simulate_studies(
    market: Market,
    studies: DataFrame,
    holdings: DataFrame,
    on_rebuy: str = Rule.on_rebuy,
    first_trial: Column | int = 1,
    stored: bool = False,
) -> WalkResult:
    """Run ``n_trials`` trials of each runnable study. The views are keyed by ``study_id`` and ``trial_id``.

    Each study is seeded from the ``seed`` column if present, otherwise from its id so that studies are independent.
    """
    study_id = col("study_id")
    trial_id = col("trial_id")
    seed = col("seed") if "seed" in studies.columns else study_id
    trials = replicate_trials(studies, first_trial)
    walks = plan_walks(
        trials, portfolio_id=study_id, copy_id=trial_id, draw_id=trial_id, seed=seed
    )
    result = market.walk(
        walks, holdings.withColumnRenamed("study_id", "portfolio_id"), on_rebuy, stored
    )
    return WalkResult(
        *(
            view.withColumnsRenamed({"portfolio_id": "study_id", "copy_id": "trial_id"})
            for view in result
        )
    )


def _build_settings(
    spark: SparkSession, study: Study, periods: Iterable[Period]
) -> DataFrame:
    """Build one row of study settings per period, with ``study_id`` starting at 0."""
    rule, tickers = study.rule, list(study.tickers)
    rows = [
        (
            study_id,
            rule.seed,
            period.start,
            period.end,
            tickers,
            rule.stop_loss,
            rule.gain_plateau,
            study.n_trials,
        )
        for study_id, period in enumerate(periods)
    ]
    return literal_table(spark, rows, _SETTINGS_SCHEMA)


def _build_opening_holdings(
    settings: DataFrame, prices: DataFrame, study: Study
) -> DataFrame:
    """Build each period's opening holdings. The tickers are known up front, so their filter is pushed to the scan."""
    ticker_prices = prices.filter(col("ticker").isin(*study.tickers))
    holdings = ticker_prices.join(
        settings, col("trade_date") == col("start_date")
    ).select(
        "study_id",
        "ticker",
        col("trade_date").alias("purchase_date"),
        lit(float(study.shares)).alias("shares"),
        col("price").alias("purchase_price"),
    )
    return materialize(holdings)


def _prepare_study(
    prices: DataFrame, study: Study
) -> tuple[Market, DataFrame, DataFrame]:
    prices = filter_period(prices, study.period)
    market = prepare_market(prices)
    settings = _build_settings(prices.sparkSession, study, [study.period])
    holdings = _build_opening_holdings(settings, prices, study)
    if market.days and holdings.isEmpty():
        hint = (
            ""
            if market.days[0] == study.period.start
            else f"; the first trading day is {market.days[0]}"
        )
        raise OpeningPriceError(
            f"none of the opening tickers {study.tickers} is priced on {study.period.start}{hint}"
        )
    return market, settings, holdings


def monte_carlo_backtest(
    prices: DataFrame, study: Study = Study(), stored: bool = False
) -> WalkResult:
    """Run one study. The views are keyed by ``trial_id``, and are empty if the period has no prices."""
    result = simulate_studies(
        *_prepare_study(prices, study), study.rule.on_rebuy, stored=stored
    )
    return WalkResult(*(view.drop("study_id") for view in result))


def monthly_monte_carlo(prices: DataFrame, study: Study = Study()) -> DataFrame:
    """Run the study separately for each calendar month, in a single pass, and summarise final wealth per month.

    Months in which no opening ticker is priced on the first trading day are excluded.
    """
    market = prepare_market(prices)
    settings = _build_settings(prices.sparkSession, study, monthly_periods(market.days))
    holdings = _build_opening_holdings(settings, prices, study)
    values = holdings.groupBy("study_id").agg(
        F.sum(col("shares") * col("purchase_price")).alias("opening_value")
    )
    runnable = settings.join(values, "study_id")

    outcomes = simulate_studies(
        market, runnable, holdings, study.rule.on_rebuy
    ).outcomes
    finished = outcomes.filter(col("value").isNotNull()).select(
        "study_id", "trial_id", wealth().alias("wealth")
    )
    summary = (
        rank_within(materialize(finished), ["study_id"], ["wealth", "trial_id"])
        .groupBy("study_id")
        .agg(
            count("*").alias("n_finished"),
            avg("wealth").alias("mean_wealth"),
            F.min("wealth").alias("min_wealth"),
            tail_quantile("wealth", 20).alias("p05_wealth"),
            F.max("wealth").alias("max_wealth"),
        )
    )
    report = runnable.select("study_id", "start_date", "opening_value").join(
        summary, "study_id", "left"
    )
    return report.fillna(0, ["n_finished"]).drop("study_id")


def study_value_at_risk(
    studies: DataFrame, prices: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the mean loss, 95% value at risk and expected shortfall of each runnable study.

    The simulation emits only the final day. Losses with an absolute value below ``tolerance`` are treated as 0.
    """
    runnable = materialize(
        validate_studies(studies, prices).filter(col("status") == STATUS_RUNNABLE)
    )
    date_range = runnable.agg(F.min("start_date"), F.max("end_date")).first()
    market = prepare_market(prices.filter(col("trade_date").between(*date_range)))
    outcomes = simulate_studies(
        market, runnable, extract_opening_holdings(runnable)
    ).outcomes
    loss = (col("opening_wealth") - wealth()) / col("opening_wealth")
    losses = outcomes.filter(col("value").isNotNull()).select(
        "study_id",
        "trial_id",
        when(F.abs(loss) < tolerance, 0.0).otherwise(loss).alias("loss"),
    )
    risk_metrics = (
        rank_within(materialize(losses), ["study_id"], [desc("loss"), "trial_id"])
        .groupBy("study_id")
        .agg(
            count("*").alias("n_finished"),
            avg("loss").alias("mean_loss"),
            tail_quantile("loss", 20).alias("var95"),
            tail_mean("loss", 20).alias("es95"),
        )
    )
    report = runnable.join(risk_metrics, "study_id", "left").fillna(0, ["n_finished"])
    n_stopped = (col("n_trials") - col("n_finished")).alias("n_stopped")
    return report.select(
        "study_id", "n_finished", n_stopped, "mean_loss", "var95", "es95"
    )


def trials_until_converged(
    prices: DataFrame,
    study: Study = Study(),
    rel_tolerance: float = 0.001,
    max_steps: int = 8,
) -> DataFrame:
    """Double the trial count until the relative 95% margin of error of mean final wealth is within ``rel_tolerance``.

    Returns one row per step. Trials are deterministic, so each step runs only the new ones.
    """
    market, settings, holdings = _prepare_study(prices, study)
    final_wealth = literal_table(prices.sparkSession, [], "wealth double")
    steps, n_trials = [], 0
    for step in range(1, max_steps + 1):
        n_new = n_trials or study.n_trials
        batch = settings.withColumn("n_trials", lit(n_new))
        outcomes = simulate_studies(
            market, batch, holdings, study.rule.on_rebuy, first_trial=n_trials + 1
        ).outcomes
        final_wealth = final_wealth.union(
            materialize(outcomes.select(wealth().alias("wealth")))
        )
        n_trials += n_new

        moments = final_wealth.agg(
            count("wealth"), avg("wealth"), sample_stddev("wealth")
        )
        n_finished, mean, stddev = moments.first()
        mean, std_error = (
            (mean, stddev / n_finished**0.5) if n_finished > 1 else (None, None)
        )
        converged = std_error is not None and 1.96 * std_error <= rel_tolerance * mean
        steps.append((step, n_trials, n_finished, mean, std_error, converged))
        if converged:
            break
    return literal_table(prices.sparkSession, steps, _CONVERGENCE_SCHEMA)
