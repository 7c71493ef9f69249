"""Scenario risk calculations avoid unnecessary shuffles of the price history."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliowalk.operators.vectors import return_vectors, to_lists
from foliowalk.risk.scenarios import ScenarioBook, historical_var, resampled_var
from foliowalk.settings import VALUATION_DAY
from tests.matrices import prices_from_returns
from tests.support import (
    assert_rows_equal,
    price_histories_table,
    holdings_table,
    march,
    prices_table,
    collect_sorted_rows,
)
from tests.traffic import task_totals


def test_vectors_are_shuffled_only_to_partitions_that_use_them(spark, tmp_path):
    """Use synthetic returns for 400 tickers, each held by one portfolio and so needed in only one partition."""
    returns = np.random.default_rng(6).normal(0, 0.01, (400, 250))
    holdings = holdings_table(
        spark, [(n // 2, f"T{n:03d}", None, 1.0) for n in range(400)]
    )
    book = ScenarioBook(holdings, prices_from_returns(spark, returns), VALUATION_DAY)
    with task_totals(spark, tmp_path) as metrics:
        assert len(resampled_var(book).collect()) == 200
    assert 0 < metrics.shuffle_bytes < 1.5 * returns.nbytes


def test_quoted_prices_shuffle_fewer_bytes_than_raw_returns(spark, tmp_path):
    """Use synthetic prices rounded to four decimals, like downloaded quotes. Each ticker is needed in one partition."""
    returns = np.random.default_rng(7).normal(0, 0.01, (2000, 250))
    prices = prices_from_returns(spark, returns).withColumn(
        "price", F.round("price", 4)
    )
    holdings = holdings_table(
        spark, [(n // 2, f"T{n:03d}", None, 1.0) for n in range(2000)]
    )
    book = ScenarioBook(holdings, prices, VALUATION_DAY)
    with task_totals(spark, tmp_path) as metrics:
        assert len(historical_var(book).collect()) == 1000
    assert 0 < metrics.shuffle_bytes < 0.9 * returns.nbytes


def test_basket_return_vectors_are_exact_with_missing_prices(spark):
    prices = price_histories_table(
        spark,
        A=[1.1, 2.3, None, 0.7, 0.9],
        B=[None, None, 3.0, 3.0, 1e-300],
        C=[None] * 4 + [2.0],
    )
    book = ScenarioBook(
        holdings_table(spark, [(1, ticker, None, 1.0) for ticker in "ABC"]),
        prices,
        march(5),
    )

    def extract_vectors(batch):
        return {"ticker": batch.tickers, "vector": to_lists(batch.vectors[0])}

    expected = {
        "A": [(2.3 - 1.1) / 1.1, 0.0, 0.0, (0.9 - 0.7) / 0.7],
        "B": [0.0, 0.0, 0.0, -1.0],
        "C": [0.0] * 4,
    }
    assert (
        dict(
            book.map(
                book.whole, extract_vectors, "ticker string, vector array<double>"
            ).collect()
        )
        == expected
    )
    assert (
        dict(return_vectors(prices, [march(day) for day in range(1, 6)]).collect())
        == expected
    )


@pytest.mark.parametrize("max_width", [2048, 2])
def test_var_handles_null_duplicate_and_unpriced_holdings(spark, max_width):
    prices_by_ticker = {
        "A": (8.0, 4.0),
        "B": (4.0, 3.0),
        "WIDE_ONLY": (1.0, 2.0),
        "": (10.0, 9.0),
        None: (7.0, 1.0),
    }
    price_rows = [
        (ticker, march(day), price)
        for ticker, pair in prices_by_ticker.items()
        for day, price in zip((19, 20), pair)
    ]
    tickers_by_portfolio = {
        1: ["A", "A", None],
        2: ["A", "B", "WIDE_ONLY"],
        3: ["", "UNPRICED"],
        4: [None, "UNPRICED"],
        5: ["NEW"],
    }
    holdings = holdings_table(
        spark,
        [
            (portfolio_id, ticker, None, 1.0)
            for portfolio_id, tickers in tickers_by_portfolio.items()
            for ticker in tickers
        ],
    )
    book = ScenarioBook(
        holdings,
        prices_table(spark, [*price_rows, ("NEW", march(20), 5.0)]),
        march(20),
        250,
        max_width,
    )

    expected = [(1, 8.0, 4.0), (2, 9.0, 0.75), (3, 9.0, 0.9), (5, 5.0, 0.0)]
    assert_rows_equal(
        collect_sorted_rows(historical_var(book)),
        [(portfolio_id, value, *[loss] * 3) for portfolio_id, value, loss in expected],
    )
    assert_rows_equal(
        collect_sorted_rows(resampled_var(book, horizon=1)),
        [(portfolio_id, *[loss] * 3) for portfolio_id, _, loss in expected],
    )


def test_resampled_var_is_empty_without_holdings(spark):
    prices = prices_table(spark, [("A", march(19), 2.0), ("A", march(20), 1.0)])
    assert resampled_var(
        ScenarioBook(holdings_table(spark, []), prices, march(20))
    ).isEmpty()
