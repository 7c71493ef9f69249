"""Tests for reports on backtests and saved runs using small, hand-computed examples."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from foliowalk.operators.exposure import _solve_log_growth, sector_exposure
from foliowalk.operators.losses import loss_tail_fit, run_value_at_risk
from foliowalk.operators.returns import equal_weight_index
from foliowalk.operators.runs import loss_breach_curve, trial_drawdowns
from foliowalk.storage.workspace import literal_table
from foliowalk.walks.backtests import (
    backtest,
    index_backtest,
    compare_with_buy_and_hold,
)
from foliowalk.walks.reports import (
    holding_survival,
    performance,
    stop_causes,
    wealth_attribution,
)
from tests.support import (
    accounts_table,
    assert_rows_equal,
    price_histories_table,
    holdings_table,
    march,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def portfolios(spark):
    """Return holdings, accounts and prices where only A is priced after day 1, so every sale is reinvested in A.

    Account 1 sells at 110, rebuys and holds until 132. Account 2 has only cash and account 3 is empty. Account 4
    is missing two prices on day 2, and account 5 two on day 1. Portfolio 6 has a holding but no matching account.
    """
    holding_keys = [
        (1, "A"),
        (4, "B"),
        (4, "C"),
        (5, "A"),
        (5, "X"),
        (5, "Y"),
        (6, "X"),
    ]
    return (
        holdings_table(spark, [(*key, march(1), 1.0) for key in holding_keys]),
        accounts_table(spark, [(1, 0.0), (2, 50.0), (3, 0.0), (4, 0.0), (5, 0.0)]),
        price_histories_table(spark, A=[100, 110, 132], B=[10], C=[20]),
    )


def losses_table(spark, losses):
    rows = [(1, *trial) for trial in enumerate(losses)]
    return literal_table(spark, rows, "run_id bigint, trial_id bigint, loss double")


def test_stop_causes_counts_account_once_per_missing_price(spark, portfolios):
    actual = stop_causes(
        backtest(*portfolios).lots,
        *portfolios,
        price_histories_table(spark, B=[10, 11])
    )
    expected = [
        ("B", march(2), 1, 11.0),
        ("C", march(2), 1, None),
        ("X", march(1), 1, None),
        ("Y", march(1), 1, None),
    ]
    assert collect_sorted_rows(actual) == expected


def test_wealth_attribution_includes_every_account(portfolios):
    assert_rows_equal(
        collect_sorted_rows(
            wealth_attribution(backtest(*portfolios).lots, *portfolios)
        ),
        [
            (1, "finished", 10.0, 22.0, 0.0, 110.0),
            *(
                (portfolio_id, "finished", 0.0, 0.0, 0.0, 0.0)
                for portfolio_id in (2, 3)
            ),
            *(
                (portfolio_id, "stopped", None, None, None, None)
                for portfolio_id in (4, 5)
            ),
        ],
    )


def test_performance_report_includes_every_account(portfolios):
    assert_rows_equal(
        collect_sorted_rows(
            performance(backtest(*portfolios).paths, equal_weight_index(portfolios[2]))
        ),
        [
            (1, "finished", 0.32, math.sqrt(252 * 0.005), 0.0, 1.0),
            (2, "finished", 0.0, 0.0, 0.0, 0.0),
            (3, "no_wealth", None, None, None, None),
            *(
                (portfolio_id, "stopped", None, None, None, None)
                for portfolio_id in (4, 5)
            ),
        ],
    )


def test_index_backtest_skips_days_without_member_prices(spark, caplog):
    holdings = holdings_table(spark, [(1, "A", march(1), 1.0)])
    accounts = accounts_table(spark, [(1, 0.0)])
    prices = price_histories_table(spark, A=[100, None, 105], B=[1, 1, 1])
    members = literal_table(spark, [("A",)], "ticker string")
    paths = index_backtest(holdings, accounts, prices, members).paths
    assert collect_sorted_rows(paths, "trade_date", "value", "n_sales") == [
        (march(1), 100.0, 0),
        (march(3), 105.0, 1),
    ]
    assert "no index member has a price: 2018-03-02" in caplog.text


def test_rule_outperforms_buy_and_hold_by_investing_cash_before_price_rise(spark):
    holdings = holdings_table(spark, [(1, "A", march(1), 1.0), (2, "A", None, 1.0)])
    actual = compare_with_buy_and_hold(
        holdings,
        accounts_table(spark, [(1, 100.0), (2, 100.0)]),
        price_histories_table(spark, A=[100, 100, 150]),
    )
    assert collect_sorted_rows(actual) == [
        (1, 300.0, 250.0, 1, "rule"),
        (2, 250.0, 250.0, 0, "tie"),
    ]


def test_holding_survival_treats_unsold_lots_as_censored(spark):
    exits = [
        (1.0, march(2), "stop_loss"),
        (1.0, march(2), "overwritten"),
        (1.0, march(3), "gain_plateau"),
    ]
    rows = [
        (march(1), *outcome)
        for outcome in [*exits, (1.0, None, None), (None, march(2), "stop_loss")]
    ]
    lots = literal_table(
        spark,
        rows,
        "purchase_date date, bought_shares double, exit_date date, reason string",
    )
    actual = holding_survival(lots, price_histories_table(spark, A=[1, 1, 1, 1]))
    assert_rows_equal(
        collect_sorted_rows(actual),
        [(1, 4, 1, 1, 0.75), (2, 2, 1, 0, 0.375), (3, 1, 0, 1, 0.375)],
    )


def test_value_at_risk_is_second_largest_of_forty_losses(spark):
    actual = run_value_at_risk(
        losses_table(spark, [percent / 100 for percent in range(-9, 31)])
    )
    assert_rows_equal(
        collect_sorted_rows(actual), [(1, 40, 0.105, 0.75, 0.29, 0.295, 0.3, 0.3)]
    )


def test_loss_tail_fit_with_two_exceedances(spark):
    # Excesses of 0.1 and 0.3 have a mean of 0.2 and a variance of 0.02, so the shape is -0.5 and the scale 0.3.
    actual = loss_tail_fit(losses_table(spark, [0.4, 0.2, 0.1] + [0.0] * 17))
    assert_rows_equal(collect_sorted_rows(actual), [(1, 0.1, 2, -0.5, 0.3, 0.64)])


def test_trial_drawdowns_and_loss_breach_curve(spark):
    paths = {1: [100, 120, 90, 120], 2: [100, 100, 101, 102]}
    rows = [
        (1, trial_id, march(day), float(value))
        for trial_id, path in paths.items()
        for day, value in enumerate(path, 1)
    ]
    points = literal_table(
        spark, rows * 2, "run_id bigint, trial_id bigint, trade_date date, value double"
    )
    expected_drawdowns = [
        (1, 1, 0.25, march(2), march(3), march(4)),
        (1, 2, 0.0, None, None, None),
    ]
    assert collect_sorted_rows(trial_drawdowns(points)) == expected_drawdowns
    breach_rows = collect_sorted_rows(
        loss_breach_curve(points), "trade_date", "n_trials", "n_new", "breach_share"
    )
    assert breach_rows == [
        (march(1), 2, 0, 0.0),
        (march(2), 2, 0, 0.0),
        (march(3), 2, 1, 0.5),
        (march(4), 2, 0, 0.5),
    ]


def test_exposure_rolls_up_by_ticker_sector_and_grand_total(spark):
    exposure_rows = [(1, "A", 10.0), (2, "A", 30.0), (1, "B", 60.0)]
    exposures = literal_table(
        spark, exposure_rows, "portfolio_id bigint, ticker string, exposure double"
    )
    assert_rows_equal(
        collect_sorted_rows(
            sector_exposure(
                exposures,
                literal_table(spark, [("A", "Energy")], "ticker string, sector string"),
            )
        ),
        [
            ("ticker", "Energy", "A", 40.0, 2, 0.4),
            ("ticker", "unknown", "B", 60.0, 1, 0.6),
            ("sector", "Energy", "*", 40.0, 2, 0.4),
            ("sector", "unknown", "*", 60.0, 1, 0.6),
            ("all", "*", "*", 100.0, 2, 1.0),
        ],
    )


def test_rate_of_return_solver_raises_when_not_converged(spark):
    flows = literal_table(
        spark,
        [([(1, 5.0), (300, 5.0)],)],
        "flows array<struct<age: int, cost: double>>",
    )
    with pytest.raises(PySparkException, match="has not converged after 2 steps"):
        flows.select(_solve_log_growth(col("flows"), lit(11.0), max_steps=2)).collect()
