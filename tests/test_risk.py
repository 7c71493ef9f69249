"""Scenario risk, minimum-variance weights and correlated tickers."""

from collections import Counter

import numpy as np
import pytest

from foliowalk.operators.skew import BROADCAST_SETTING
from foliowalk.plans import inputs
from foliowalk.risk import correlation
from foliowalk.risk.correlation import LshParams, correlated_pairs, correlation_groups
from foliowalk.risk.min_variance import min_variance_weights
from foliowalk.risk.scenarios import (
    ScenarioBook,
    historical_var,
    resampled_var,
    risk_contributions,
    worst_stretch,
)
from foliowalk.settings import VALUATION_DAY
from tests.matrices import (
    prices_from_returns,
    daily_returns_matrix,
    normalized_returns_matrix,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    configured,
    holdings_table,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def books(spark, awkward_dir):
    """Return two books of the same portfolios: the default, and a chunked one that joins vectors without broadcast."""
    holdings, _, prices = inputs.portfolios(spark, awkward_dir)
    with configured(spark, {BROADCAST_SETTING: "100"}):
        chunked_book = ScenarioBook(holdings, prices, VALUATION_DAY, max_width=3)
    return ScenarioBook(holdings, prices, VALUATION_DAY), chunked_book


@pytest.mark.parametrize(
    "measure", [historical_var, resampled_var, worst_stretch, risk_contributions]
)
def test_risk_is_unchanged_with_chunking_and_no_broadcast(books, measure):
    default_book, chunked_book = books
    assert (
        default_book.pieces is None
        and not chunked_book.pieces.isEmpty()
        and not chunked_book.whole.isEmpty()
    )
    assert_tables_equal(
        measure(chunked_book).toArrow(), measure(default_book).toArrow()
    )


@pytest.mark.parametrize("n_scenarios", [0, 1])
def test_risk_measures_handle_too_few_scenarios(spark, n_scenarios):
    prices = prices_from_returns(spark, np.full((1, n_scenarios), -0.5))
    book = ScenarioBook(
        holdings_table(spark, [(1, "T000", None, 2.0)]), prices, VALUATION_DAY
    )
    assert (
        collect_sorted_rows(historical_var(book))
        == [(1, 50.0, 25.0, 25.0, 25.0)] * n_scenarios
    )
    assert resampled_var(book).count() == n_scenarios
    assert collect_sorted_rows(
        risk_contributions(book), "volatility", "contribution"
    ) == [(None, None)]
    assert min_variance_weights(book).isEmpty() and worst_stretch(book).isEmpty()


def check_minimum_variance(book, prices):
    """Assert the weights are optimal: no holding's covariance with the portfolio is below the portfolio variance."""
    returns = (
        daily_returns_matrix(prices).loc[:, :VALUATION_DAY].iloc[:, -250:].fillna(0.0)
    )
    actual = min_variance_weights(book).toPandas()
    assert len(actual) == book.amounts.count()
    for _, rows in actual.groupby("portfolio_id"):
        weights = rows["weight"].to_numpy()
        cov_with_portfolio = (
            np.cov(returns.loc[rows["ticker"]]) + 1e-6 * np.eye(len(rows))
        ) @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert rows["min_variance"].to_numpy() == pytest.approx(
            weights @ cov_with_portfolio, rel=1e-6
        )
        assert cov_with_portfolio.min() >= weights @ cov_with_portfolio * (1 - 1e-6)


def test_min_variance_on_edge_case_portfolios(spark, awkward_dir, books):
    check_minimum_variance(books[0], inputs.prices(spark, awkward_dir))


@pytest.mark.parametrize("max_width", [2048, 40])
def test_min_variance_with_more_holdings_than_scenarios(spark, max_width):
    rng = np.random.default_rng(5)
    returns = rng.normal(0, 0.01, 20) * rng.uniform(0.5, 1.5, (120, 1)) + rng.normal(
        0, 0.01, (120, 20)
    )
    prices = prices_from_returns(spark, np.vstack([returns, returns[:10]]))
    holding_rows = [
        (portfolio_id, f"T{n:03d}", None, 1.0)
        for portfolio_id, size in enumerate((130, 60, 1))
        for n in range(size)
    ]
    check_minimum_variance(
        ScenarioBook(
            holdings_table(spark, holding_rows),
            prices,
            VALUATION_DAY,
            max_width=max_width,
        ),
        prices,
    )


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return synthetic prices and their correlation matrix.

    Includes uncorrelated tickers, a dense cluster of near and exact duplicates, a long correlation chain,
    pairs near the threshold and a constant-price ticker.
    """
    rng = np.random.default_rng(11)
    cluster = rng.normal(size=60) + rng.normal(size=(100, 60)) * rng.choice(
        [0, 0.1, 0.35], (100, 1)
    )
    chain = [rng.normal(size=60)]
    for _ in range(29):
        chain.append(0.95 * chain[-1] + 0.31 * rng.normal(size=60))
    pairs = np.tile(rng.normal(size=(30, 60)), (2, 1)) + rng.normal(size=(60, 60)) / 3
    returns = np.vstack(
        [rng.normal(size=(109, 60)), cluster, chain, pairs, np.zeros(60)]
    )
    prices = prices_from_returns(spark, rng.permutation(returns) / 100)
    vectors = normalized_returns_matrix(prices)
    return prices, vectors @ vectors.T


def check_pairs(actual, correlations):
    expected = {
        pair: value
        for pair, value in correlations.stack().items()
        if value >= 0.9 and pair[0] < pair[1]
    }
    assert len({row[:2] for row in actual}) == len(actual) >= 0.99 * len(expected) > 0
    assert [row[2] for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual], rel=1e-12
    )


def test_correlated_pairs_on_edge_case_tickers(spark, awkward_dir):
    prices = inputs.prices(spark, awkward_dir)
    check_pairs(
        collect_sorted_rows(correlated_pairs(prices)),
        normalized_returns_matrix(prices) @ normalized_returns_matrix(prices).T,
    )


def test_lsh_pairs_have_no_false_positives_or_duplicates(look_alikes, no_broadcast):
    prices, correlations = look_alikes
    check_pairs(
        collect_sorted_rows(correlated_pairs(prices, bucket_size=20, tile_size=32)),
        correlations,
    )


@pytest.mark.parametrize(
    "settings",
    [{"tile_size": 32}, {"tile_size": 8, "n_pivots": 3}],
    ids=["coarse", "fine"],
)
def test_groups_match_transitive_closure_across_tiles(look_alikes, settings):
    prices, correlations = look_alikes
    reachability = (correlations.to_numpy() >= 0.9).astype(float)
    for _ in range(9):
        reachability = np.sign(reachability @ reachability)
    group_ids = correlations.index[reachability.argmax(axis=1)]
    group_sizes = Counter(group_ids)
    expected = [
        (ticker, group_id, group_sizes[group_id])
        for ticker, group_id in zip(correlations.index, group_ids)
    ]
    assert_rows_equal(
        collect_sorted_rows(correlation_groups(prices, **settings)), expected
    )


def test_well_separated_clusters_are_grouped_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, captured_tiles = np.random.default_rng(2), []
    returns = (
        np.repeat(rng.normal(size=(3, 60)), 40, axis=0)
        + rng.normal(size=(120, 60)) / 20
    )
    original_open_tiles = correlation._open_tiles
    monkeypatch.setattr(
        correlation,
        "_open_tiles",
        lambda *args: captured_tiles.append(original_open_tiles(*args))
        or captured_tiles[0],
    )
    groups = correlation_groups(prices_from_returns(spark, returns / 100), tile_size=10)
    assert collect_sorted_rows(groups.drop("ticker").distinct()) == [
        ("T000", 40),
        ("T040", 40),
        ("T080", 40),
    ]
    assert captured_tiles[0].isEmpty()


def test_groups_exclude_null_tickers(spark):
    """Use two pairs of identical synthetic return series, with one of the four tickers set to null."""
    prices = prices_from_returns(
        spark, np.tile(np.random.default_rng(7).normal(0, 0.01, (2, 30)), (2, 1))
    )
    groups = correlation_groups(
        prices.replace("T000", None, "ticker"), tile_size=2, n_pivots=1
    )
    assert collect_sorted_rows(groups) == [
        ("T001", "T001", 2),
        ("T002", "T002", 1),
        ("T003", "T001", 2),
    ]


@pytest.mark.parametrize(
    "days",
    [slice(0, None, 3), slice(1, None, 3), slice(None)],
    ids=["kept", "others", "all"],
)
def test_sketches_have_no_false_negatives_at_the_threshold(days):
    """Use synthetic pairs alternating just above and below the threshold, with zero returns outside the given days."""
    left, orthogonal = np.zeros((2, 200, 240))
    left[:, days], orthogonal[:, days] = np.random.default_rng(6).normal(
        size=(2, *left[:, days].shape)
    )
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    target_correlations = 0.9 + np.resize([1e-12, -1e-12], (200, 1))
    right = (
        target_correlations * left + np.sqrt(1 - target_correlations**2) * orthogonal
    )
    shards = (
        correlation.Shard.of(np.arange(200), vectors) for vectors in (left, right)
    )
    assert [
        indices.tolist()
        for indices in correlation._correlated_row_indices(*shards, 0.9)
    ] == [list(range(0, 200, 2))] * 2


def test_comparisons_per_ticker_scale_sublinearly_with_ticker_count():
    small, large = (
        LshParams.plan(n_tickers, 0.9, 0.001, 256) for n_tickers in (10**4, 10**8)
    )
    assert large.n_planes > small.n_planes and large.n_bands < 25 * small.n_bands
