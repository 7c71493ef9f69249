"""Single-day trading operations, tested on portfolios small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from foliowalk import Period, Rule
from foliowalk.functions.text import csv_line
from foliowalk.jobs.trading_day import mark_to_market, run_rebalance, screen_holdings
from foliowalk.operators.holdings import mark_positions, portfolio_value
from foliowalk.operators.signals import position_returns
from foliowalk.operators.trading import rebalance
from foliowalk.plans import inputs
from foliowalk.settings import VALUATION_DAY
from foliowalk.walks.backtests import backtest
from tests import brute_force
from tests.support import (
    accounts_table,
    assert_rows_equal,
    holdings_table,
    prices_table,
    collect_sorted_rows,
)

EVE, DAY = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def four_tickers(spark):
    """Return prices where A and B close exactly on the two sell thresholds, C is not sold and D is not held."""
    current_prices = {"A": 90.0, "B": 110.0, "C": 125.0, "D": 50.0}
    previous_day_rows = [(ticker, EVE, 100.0) for ticker in "ABCDE"]
    return prices_table(
        spark,
        previous_day_rows
        + [(ticker, DAY, price) for ticker, price in current_prices.items()],
    )


@pytest.fixture
def three_stocks(spark):
    purchase_date = date(2018, 3, 1)
    day = VALUATION_DAY
    price_rows = [
        ("GOOG", purchase_date, 1069.52),
        ("AAPL", day, 170.7859),
        ("GOOG", day, 1097.71),
        ("MSFT", day, 90.9435),
    ]
    holding_rows = [
        (1, ticker, purchase_date, 1.0) for ticker in ("AAPL", "GOOG", "MSFT")
    ]
    return (
        holdings_table(spark, holding_rows),
        accounts_table(spark, [(1, 0.0)]),
        prices_table(spark, price_rows),
    )


def find_portfolio_id_for_draws(picks):
    def draw_tickers(portfolio_id):
        return "".join(
            "ABCD"[brute_force.draw(42, portfolio_id, DAY, slot) % 4]
            for slot in range(len(picks))
        )

    return next(
        portfolio_id
        for portfolio_id in range(1, 1000)
        if draw_tickers(portfolio_id) == picks
    )


def test_portfolio_value_and_csv_line_for_three_stocks(three_stocks):
    assert_rows_equal(
        collect_sorted_rows(portfolio_value(*three_stocks, VALUATION_DAY), "value"),
        [(1359.4394,)],
    )
    paths = backtest(*three_stocks, Period(VALUATION_DAY, VALUATION_DAY)).paths
    assert collect_sorted_rows(
        paths, csv_line("portfolio_id", "trade_date", "value")
    ) == [("1,2018-03-20,1359.4394000000002",)]


def test_position_returns_for_three_stocks(three_stocks):
    holdings, _, prices = three_stocks
    returns = collect_sorted_rows(
        position_returns(holdings, prices, VALUATION_DAY), "ticker", "ret"
    )
    assert returns == [("AAPL", None), ("GOOG", 0.026357618370858007), ("MSFT", None)]


@pytest.mark.parametrize(
    ("picks", "on_rebuy", "after", "cash"),
    [
        (
            "DA",
            "replace",
            [("A", DAY, 100 / 90), ("C", EVE, 1.0), ("D", DAY, 2.0)],
            0.0,
        ),
        ("DD", "replace", [("C", EVE, 1.0), ("D", DAY, 2.0)], 100.0),
        ("BC", "replace", [("B", DAY, 100 / 110), ("C", DAY, 0.8)], 0.0),
        ("BC", "accumulate", [("B", DAY, 100 / 110), ("C", DAY, 1.8)], 0.0),
    ],
)
def test_rebalance_reinvests_sale_proceeds_in_replacements(
    spark, four_tickers, picks, on_rebuy, after, cash
):
    portfolio_id = find_portfolio_id_for_draws(picks)
    holdings = holdings_table(
        spark, [(portfolio_id, ticker, EVE, 1.0) for ticker in "ABC"]
    )
    result = rebalance(
        holdings,
        accounts_table(spark, [(portfolio_id, 0.0)]),
        four_tickers,
        DAY,
        Rule(on_rebuy=on_rebuy),
    )
    assert_rows_equal(
        collect_sorted_rows(result.holdings, "ticker", "purchase_date", "shares"), after
    )
    assert collect_sorted_rows(result.accounts, "cash") == [(cash,)]


def test_rebalance_invests_existing_cash_and_retains_zero_share_lot(
    spark, four_tickers
):
    portfolio_id = find_portfolio_id_for_draws("A")
    holdings = holdings_table(
        spark, [(portfolio_id, "D", EVE, 1.0), (portfolio_id, "C", EVE, 0.0)]
    )
    result = rebalance(
        holdings, accounts_table(spark, [(portfolio_id, 100.0)]), four_tickers, DAY
    )
    assert_rows_equal(
        collect_sorted_rows(result.holdings, "ticker", "shares"),
        [("A", 150 / 90), ("C", 0.0)],
    )


def test_rebalance_job_writes_unchanged_empty_and_blocked_accounts(
    spark, four_tickers, tmp_path
):
    holding_rows = [(1, "C", EVE, 2.0), (3, "A", EVE, 1.0), (3, "E", EVE, 1.0)]
    holdings = holdings_table(spark, [*holding_rows, (99, "A", EVE, 1.0)])
    accounts = accounts_table(spark, [(1, 5.0), (2, 6.0), (3, 7.0)])
    output_dir = str(tmp_path / "day")
    run_rebalance(holdings, accounts, four_tickers, DAY, output_dir)
    assert collect_sorted_rows(inputs.holdings(spark, output_dir)) == holding_rows
    stored_accounts = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/accounts.parquet")
    )
    assert stored_accounts == [(1, 5.0, False), (2, 6.0, False), (3, 7.0, True)]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/blocked")) == [
        (3, "E", DAY)
    ]
    with pytest.raises(FileExistsError):
        run_rebalance(holdings, accounts, four_tickers, DAY, output_dir)


def test_unpriced_holding_is_reported_or_raises_in_strict_mode(
    spark, four_tickers, tmp_path
):
    holdings = holdings_table(spark, [(1, "A", EVE, 1.0), (1, "E", EVE, 1.0)])
    returns = mark_to_market(holdings, four_tickers, DAY, str(tmp_path / "marked"))
    assert collect_sorted_rows(returns, "ticker", "market_value", "ret") == [
        ("A", 90.0, -0.1),
        ("E", None, -1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "marked/unpriced"))
    ) == [(1, "E", DAY)]
    with pytest.raises(SparkRuntimeException, match="E has no price on 2024-01-02"):
        mark_positions(holdings, four_tickers, DAY, strict=True).agg(
            F.sum("market_value")
        ).collect()


def test_every_holding_is_either_sold_or_kept(spark, awkward_dir, tmp_path):
    holdings, _, prices = inputs.portfolios(spark, awkward_dir)
    result = screen_holdings(
        holdings, prices, date(2018, 3, 9), f"{tmp_path}/screened", Rule(-0.03, 0.02)
    )
    sell_rows, keep_rows = (
        collect_sorted_rows(side, "portfolio_id", "ticker", "shares") for side in result
    )
    assert (
        sell_rows
        and keep_rows
        and spark.read.parquet(f"{tmp_path}/screened/side=keep").count()
        == len(keep_rows)
    )
    assert_rows_equal(
        sell_rows + keep_rows,
        collect_sorted_rows(holdings, "portfolio_id", "ticker", "shares"),
    )
