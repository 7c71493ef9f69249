"""Tests for backtest simulations: brute-force comparisons, parity between execution strategies, and invariants."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr, lag, lit, when

from foliowalk import Period, Rule, Study
from foliowalk.functions.text import csv_line
from foliowalk.operators.buy_and_hold import buy_and_hold
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.prices import filter_period
from foliowalk.operators.skew import BROADCAST_SETTING
from foliowalk.plans import inputs, simulations_sql
from foliowalk.plans.catalog import QUERIES
from foliowalk.walks.backtests import backtest, backtest_with_forward_fill
from foliowalk.walks.broadcast import BroadcastMarket
from foliowalk.walks.joined import BLOCK_BYTES_CONF_KEY, JoinedMarket
from foliowalk.walks.layout import plan_walks
from foliowalk.walks.market import prepare_market
from foliowalk.walks.monte_carlo import (
    OpeningPriceError,
    monte_carlo_backtest,
    trials_until_converged,
)
from foliowalk.walks.reports import trade_log, wealth_attribution
from tests import brute_force
from tests.support import (
    NO_PARTITION_COALESCING,
    accounts_table,
    assert_rows_equal,
    assert_tables_equal,
    configured,
    executed_plan,
    holdings_table,
    prices_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def portfolios(spark, awkward_dir):
    return inputs.portfolios(spark, awkward_dir)


@pytest.fixture(scope="module")
def prices(portfolios):
    return portfolios[2]


@pytest.fixture(scope="module")
def market(prices):
    return brute_force.group_prices_by_day(prices.collect())


@pytest.mark.parametrize(
    ("period", "rule"),
    [
        (Period(), Rule()),
        (
            Period(date(2018, 1, 6), date(2018, 3, 10)),
            Rule(-0.02, 0.5, seed=-9, on_rebuy="accumulate"),
        ),
    ],
)
def test_backtest_matches_brute_force(spark, portfolios, market, period, rule):
    holdings, accounts, _ = portfolios
    holding_rows = holdings.collect()
    expected = [
        (portfolio_id, *step)
        for portfolio_id, cash in accounts.collect()
        for step in brute_force.walk(
            market,
            portfolio_id,
            brute_force.get_portfolio_lots(portfolio_id, holding_rows),
            cash,
            period,
            rule,
        )
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        paths = collect_sorted_rows(
            backtest(*portfolios, period, rule).paths,
            "portfolio_id",
            "trade_date",
            "value",
            "cash",
        )
    assert_rows_equal(paths, expected)


def test_study_with_custom_settings_matches_brute_force(prices, market):
    period = Period(date(2018, 2, 5), date(2018, 2, 19))
    study = Study(
        ("😀", "EDGE", "EDGE", "UNKNOWN"),
        period,
        Rule(-0.05, 0.03, seed=7),
        n_trials=300,
        shares=2.5,
    )
    expected = [
        (trial_id, *step)
        for trial_id in range(1, 301)
        for step in brute_force.trial(market, trial_id, study)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            monte_carlo_backtest(prices, study).paths,
            "trial_id",
            "trade_date",
            "value",
            "cash",
        ),
        expected,
    )


@pytest.mark.parametrize("on_rebuy", ["replace", "accumulate"])
@pytest.mark.parametrize(
    "max_walk_bytes", [10**9, 1000], ids=["in_blocks", "partly_stepwise"]
)
def test_joined_market_matches_broadcast_market(
    spark, portfolios, on_rebuy, max_walk_bytes
):
    holdings, accounts, prices = portfolios
    week_prices = filter_period(prices, Period(date(2018, 3, 13), date(2018, 3, 19)))
    flagged_prices = week_prices.withColumn("drawable", col("ticker") < "T")
    account_copies = accounts.withColumn("copy_id", explode(lit([0, 1, 2, 3])))
    copy_id = col("copy_id")
    walks = plan_walks(
        account_copies,
        start_date=date_add(lit(date(2018, 3, 13)), 2 * copy_id),
        end_date=when(copy_id == 1, date(2018, 3, 17))
        .when(copy_id == 3, date(2018, 3, 1))
        .otherwise(date(2018, 3, 31)),
        stop_loss=-0.02 * (copy_id + 1),
        seed=copy_id,
        cash=when(col("portfolio_id") != 9, col("cash")),
    )
    opening_holdings = with_purchase_price(holdings, prices)
    broadcast_market = prepare_market(flagged_prices)
    with configured(spark, {BROADCAST_SETTING: "100"}):
        joined_market = prepare_market(flagged_prices)
    assert isinstance(broadcast_market, BroadcastMarket) and isinstance(
        joined_market, JoinedMarket
    )

    expected = broadcast_market.walk(walks, opening_holdings, on_rebuy)
    assert expected.lots.select("reason").distinct().count() == 5
    with configured(spark, {BLOCK_BYTES_CONF_KEY: max_walk_bytes}):
        actual = joined_market.walk(
            walks, opening_holdings, on_rebuy, stored=on_rebuy == "replace"
        )
    for joined_df, broadcast_df in zip(actual, expected):
        assert joined_df.dtypes == broadcast_df.dtypes and Counter(
            joined_df.collect()
        ) == Counter(broadcast_df.collect())


def test_csv_output_is_identical_across_strategies_and_partition_counts(spark):
    rng = random.Random(0)
    days = [date(2018, 3, day) for day in (1, 2, 5)]
    tickers = [f"{letter}{number}" for letter in "Aé😀" for number in range(20)]
    prices = prices_table(
        spark,
        [(ticker, day, rng.uniform(80, 120)) for ticker in tickers for day in days],
    )
    holding_keys = [
        (portfolio_id, ticker)
        for portfolio_id in range(12)
        for ticker in rng.sample(tickers, 40)
    ]
    holdings = holdings_table(
        spark, [(*key, rng.choice([None, *days]), rng.random()) for key in holding_keys]
    )
    accounts = accounts_table(
        spark, [(portfolio_id, 0.1 * portfolio_id) for portfolio_id in range(12)]
    )

    def collect_output(n_partitions, settings):
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": n_partitions,
                **NO_PARTITION_COALESCING,
                **settings,
            },
        ):
            paths = backtest(holdings.repartition(n_partitions), accounts, prices).paths
            return collect_sorted_rows(
                paths.select(csv_line("portfolio_id", "trade_date", "value"), "cash")
            )

    joined_conf = {BROADCAST_SETTING: 0}
    stepwise_conf = {BROADCAST_SETTING: 0, BLOCK_BYTES_CONF_KEY: 1}
    assert (
        collect_output(4, {})
        == collect_output(7, {})
        == collect_output(4, joined_conf)
        == collect_output(7, joined_conf)
        == collect_output(3, stepwise_conf)
    )


def test_materialized_views_match_lazy_views_without_recomputation(portfolios):
    holdings, accounts, prices = portfolios
    walk_args = plan_walks(accounts), with_purchase_price(holdings, prices), "replace"
    market = prepare_market(filter_period(prices, Period()))
    for materialized_df, lazy_df in zip(
        market.walk(*walk_args, stored=True), market.walk(*walk_args)
    ):
        assert Counter(materialized_df.collect()) == Counter(
            lazy_df.collect()
        ) and "Arrow" not in executed_plan(materialized_df)


@pytest.mark.parametrize("name", ["study_batch_backtest", "rule_sweep", "trade_log"])
def test_queries_on_joined_market_match_sql(spark, awkward_dir, no_broadcast, name):
    expected = run_sql(awkward_dir, getattr(simulations_sql, name.upper()))
    assert_tables_equal(QUERIES[name](spark, awkward_dir).toArrow(), expected)


def test_small_study_on_large_joined_market_matches_brute_force(
    prices, market, no_broadcast
):
    study = Study(
        ("EDGE", "FLAT"), Period(end=date(2018, 3, 7)), Rule(-0.01, 0.1), n_trials=2
    )
    expected = [
        (trial_id, *step)
        for trial_id in (1, 2)
        for step in brute_force.trial(market, trial_id, study)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            monte_carlo_backtest(prices, study).paths,
            "trial_id",
            "trade_date",
            "value",
            "cash",
        ),
        expected,
    )


def test_prepare_market_rejects_day_without_drawable_ticker(prices):
    with pytest.raises(ValueError, match="no replacement can be drawn on 2018-03-16"):
        prepare_market(
            filter_period(prices, Period()).withColumn(
                "drawable", col("ticker") == "GONE"
            )
        )


def test_joined_backtest_is_empty_without_accounts_or_trading_days(
    portfolios, no_broadcast
):
    holdings, accounts, prices = portfolios
    assert all(view.isEmpty() for view in backtest(holdings, accounts.limit(0), prices))
    assert all(
        view.isEmpty()
        for view in backtest(*portfolios, Period(date(2030, 1, 1), date(2030, 2, 1)))
    )


def test_trial_paths_are_independent_of_trial_count_and_partitioning(spark, prices):
    small_study_rows = collect_sorted_rows(
        monte_carlo_backtest(prices, Study(n_trials=40)).paths
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        large_study_rows = collect_sorted_rows(
            monte_carlo_backtest(prices, Study(n_trials=700)).paths.filter(
                "trial_id <= 40"
            )
        )
    assert small_study_rows == large_study_rows


def test_attributed_gains_sum_to_change_in_wealth(portfolios, prices):
    for rule in (Rule(), Rule(on_rebuy="accumulate")):
        result = backtest(*portfolios, rule=rule)
        attribution = wealth_attribution(
            result.lots, *portfolios[:2], filter_period(prices, Period())
        )
        joined_df = attribution.join(result.outcomes, "portfolio_id")
        residual = expr(
            "value + cash - opening_wealth - (opening_gain + replacement_gain - overwritten)"
        )
        assert joined_df.agg(F.max(F.abs(residual))).first()[0] < 1e-7


def test_forward_fill_only_extends_paths_of_stopped_accounts(portfolios):
    baseline_rows = collect_sorted_rows(
        backtest(*portfolios).paths.filter("value IS NOT NULL")
    )
    filled_rows = collect_sorted_rows(
        backtest_with_forward_fill(*portfolios).paths.filter("value IS NOT NULL")
    )
    assert set(baseline_rows) < set(filled_rows)


def test_chunked_buy_and_hold_without_broadcast_matches_sql(
    awkward_dir, portfolios, no_broadcast
):
    expected = run_sql(awkward_dir, simulations_sql.BUY_AND_HOLD_PATHS)
    assert_tables_equal(buy_and_hold(*portfolios, max_width=2).toArrow(), expected)


def test_holding_count_never_increases(portfolios):
    previous_count = lag("n_holdings").over(
        Window.partitionBy("portfolio_id").orderBy("trade_date")
    )
    changes = backtest(*portfolios).paths.select(
        (col("n_holdings") - previous_count).alias("change")
    )
    min_change, max_change = changes.agg(F.min("change"), F.max("change")).first()
    assert min_change < 0 and max_change == 0


def test_trade_log_reconciles_with_closing_cash_in_accumulate_mode(portfolios):
    result = backtest(
        *portfolios,
        Period(date(2018, 3, 5), date(2018, 3, 15)),
        Rule(on_rebuy="accumulate"),
    )
    cash_flow = when(col("action") == "buy", -col("amount")).otherwise(col("amount"))
    net_flows = (
        trade_log(result.lots)
        .groupBy("portfolio_id")
        .agg(F.sum(cash_flow).alias("flow"))
    )
    closing_balances = result.outcomes.select(
        "portfolio_id", col("cash").alias("closing"), "n_merges"
    )
    balance_rows = (
        net_flows.join(portfolios[1], "portfolio_id")
        .join(closing_balances, "portfolio_id")
        .collect()
    )
    assert any(row.n_merges for row in balance_rows)
    assert [row.cash + row.flow for row in balance_rows] == pytest.approx(
        [row.closing for row in balance_rows], abs=1e-6
    )


@pytest.mark.parametrize(
    ("study", "message"),
    [
        (Study(tickers=("LATE", "UNKNOWN")), "is priced on 2018-03-01"),
        (Study(tickers=()), "is priced on 2018-03-01"),
        (
            Study(period=Period(start=date(2018, 3, 3))),
            "the first trading day is 2018-03-05",
        ),
    ],
)
def test_study_without_opening_prices_raises_descriptive_error(prices, study, message):
    with pytest.raises(OpeningPriceError, match=message):
        monte_carlo_backtest(prices, study)


def test_trials_until_converged_matches_brute_force(prices, market):
    study = Study(period=Period(end=date(2018, 3, 16)), n_trials=150)
    final_states = [
        brute_force.trial(market, trial_id, study)[-1] for trial_id in range(1, 1201)
    ]
    steps = []
    for step, n_trials in enumerate((150, 300, 600, 1200), 1):
        wealth = [
            value + cash
            for _, value, cash in final_states[:n_trials]
            if value is not None
        ]
        standard_error = statistics.stdev(wealth) / len(wealth) ** 0.5
        steps.append(
            (step, n_trials, len(wealth), statistics.mean(wealth), standard_error)
        )

    third_step_tolerance = 1.01 * 1.96 * steps[2][4] / steps[2][3]
    actual = trials_until_converged(prices, study, third_step_tolerance, max_steps=4)
    assert_rows_equal(
        collect_sorted_rows(actual),
        [(*steps[0], False), (*steps[1], False), (*steps[2], True)],
    )
    assert_rows_equal(
        collect_sorted_rows(trials_until_converged(prices, study, 0.0, max_steps=4)),
        [(*step, False) for step in steps],
    )
