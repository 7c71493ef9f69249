"""Check that approximate and numerically solved queries stay within their error tolerances."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from foliowalk.operators.exposure import approx_distinct_holders, portfolio_irr
from foliowalk.operators.losses import (
    bootstrap_var_interval,
    trial_convergence,
    trial_losses,
)
from foliowalk.operators.returns import rolling_volatility
from foliowalk.operators.runs import approx_path_quantiles, path_bands
from foliowalk.operators.signals import position_returns
from foliowalk.plans import inputs
from foliowalk.plans.catalog import QUERIES
from foliowalk.settings import VALUATION_DAY
from foliowalk.storage.workspace import literal_table
from tests.support import (
    assert_rows_equal,
    holdings_table,
    prices_table,
    collect_sorted_rows,
    run_sql,
)


def check_quantiles(points):
    groups = defaultdict(list)
    for run_id, _, day, value in set(points.collect()):
        groups[run_id, day].append(value)
    actual = approx_path_quantiles(points).collect()
    assert len(actual) == len(groups)
    for run_id, day, n, *estimates in actual:
        values = sorted(groups[run_id, day])
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_approx_quantiles_within_tolerance_on_edge_cases(
    spark, awkward_dir, many_slices
):
    check_quantiles(inputs.points(spark, awkward_dir))


def test_approx_quantiles_within_tolerance_on_large_run(spark, many_slices):
    value = pmod(F.hash("id"), lit(10**6)) + 1.0
    points = spark.range(60_000).select(lit(1), "id", lit(VALUATION_DAY), value)
    check_quantiles(points.toDF("run_id", "trial_id", "trade_date", "value"))


def bootstrap_quantile(losses_desc, probability):
    """Compute an exact quantile of the bootstrapped value at risk using the binomial distribution."""
    n = len(losses_desc)
    tail_size = math.ceil(len(losses_desc) / 20)

    def var_cdf(n_worse):
        p = n_worse / n
        log_probs = (
            math.log(math.comb(n, i)) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(tail_size)
        )
        return sum(map(math.exp, log_probs)) if n_worse else 1.0

    return losses_desc[
        bisect_left(range(n), True, key=lambda rank: var_cdf(rank) < probability) - 1
    ]


def test_bootstrap_interval_matches_exact_resampling_distribution(spark, awkward_dir):
    sizes = [*range(1, 130), 199, 200, 201, 1000, 5000]
    distinct_losses = [
        (1000 + n, trial_id, trial_id / n) for n in sizes for trial_id in range(n)
    ]
    losses = trial_losses(inputs.points(spark, awkward_dir))
    losses = losses.union(
        literal_table(
            spark, distinct_losses, "run_id bigint, trial_id bigint, loss double"
        )
    )
    losses_by_run = defaultdict(list)
    for run_id, _, loss in losses.collect():
        losses_by_run[run_id].append(loss)

    actual = bootstrap_var_interval(losses).collect()
    assert len(actual) == len(losses_by_run)
    for run_id, n, var95, low, high in actual:
        losses_desc = sorted(losses_by_run[run_id], reverse=True)
        assert (n, var95) == (len(losses_desc), losses_desc[math.ceil(n / 20) - 1])
        assert (
            bootstrap_quantile(losses_desc, 0.03)
            <= low
            <= bootstrap_quantile(losses_desc, 0.07)
        )
        assert (
            bootstrap_quantile(losses_desc, 0.93)
            <= high
            <= bootstrap_quantile(losses_desc, 0.97)
        )


def test_distinct_holders_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT grouping(ticker) = 1, coalesce(ticker, '*'), count(*), count(DISTINCT portfolio_id)
        FROM positions WHERE isfinite(shares) AND shares > 0 GROUP BY ROLLUP (ticker)"""
    expected = zip(*run_sql(awkward_dir, exact_sql).to_pydict().values())
    assert_rows_equal(
        collect_sorted_rows(QUERIES["approx_distinct_holders"](spark, awkward_dir)),
        expected,
    )


def test_distinct_holders_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    counts = {"A": 200_000, "B": 20_000, "C": 16_385}
    positions = literal_table(spark, counts.items(), "ticker string, n bigint").select(
        "ticker",
        explode(sequence(lit(1), "n")).alias("portfolio_id"),
        lit(1.0).alias("shares"),
    )
    estimates = dict(
        collect_sorted_rows(
            approx_distinct_holders(positions), "ticker", "n_portfolios"
        )
    )
    assert estimates == pytest.approx(counts | {"*": 200_000}, rel=0.03)
    with_duplicates = positions.union(
        positions.filter("portfolio_id < 9000")
    ).repartition(5)
    assert (
        dict(
            collect_sorted_rows(
                approx_distinct_holders(with_duplicates), "ticker", "n_portfolios"
            )
        )
        == estimates
    )


def check_growth(holdings, prices):
    cash_flows = defaultdict(list)
    for row in position_returns(holdings, prices, VALUATION_DAY).dropna().collect():
        if row.shares > 0 and row.purchase_date < VALUATION_DAY:
            days_held = (VALUATION_DAY - row.purchase_date).days
            cash_flows[row.portfolio_id].append(
                (row.shares * row.purchase_price, days_held, row.market_value)
            )
    actual = portfolio_irr(holdings, prices, VALUATION_DAY).collect()
    assert len(actual) == len(cash_flows)
    for portfolio_id, cost, value, growth in actual:
        costs, holding_periods, values = zip(*cash_flows[portfolio_id])
        assert (cost, value) == pytest.approx((sum(costs), sum(values)), rel=1e-12)
        assert sum(
            amount * growth**days_held
            for amount, days_held in zip(costs, holding_periods)
        ) == pytest.approx(value, rel=1e-10)
        assert (growth == 1) == (cost == value)


def test_irr_compounds_costs_to_market_value(spark, awkward_dir):
    check_growth(inputs.holdings(spark, awkward_dir), inputs.prices(spark, awkward_dir))


def test_irr_handles_extreme_gains_and_losses(spark):
    old_date = date(1990, 1, 2)
    previous_day = VALUATION_DAY - timedelta(1)
    purchases = {
        "OLD": (old_date, 1.0),
        "UP": (previous_day, 1e-4),
        "DOWN": (previous_day, 1e6),
    }
    prices = [(ticker, *purchase) for ticker, purchase in purchases.items()] + [
        (ticker, VALUATION_DAY, 2.0) for ticker in purchases
    ]
    positions = [
        (1, "UP", 1e6),
        (1, "OLD", 1e-6),
        (2, "DOWN", 1.0),
        (2, "OLD", 1.0),
        (3, "UP", 1.0),
        (4, "DOWN", 1.0),
    ]
    holdings = holdings_table(
        spark,
        [
            (portfolio_id, ticker, purchases[ticker][0], shares)
            for portfolio_id, ticker, shares in positions
        ],
    )
    check_growth(holdings, prices_table(spark, prices))


def test_constant_values_have_exactly_zero_stddev(spark, awkward_dir, many_slices):
    points = inputs.points(spark, awkward_dir).filter("run_id = 5")
    assert set(collect_sorted_rows(path_bands(points), "sd_value")) == {(0.0,)}
    assert set(
        collect_sorted_rows(trial_convergence(trial_losses(points)), "std_error")
    ) == {(None,), (0.0,)}
    constant_return_prices = prices_table(
        spark, [("A", VALUATION_DAY + timedelta(n), 1.5**n) for n in range(25)]
    )
    assert set(
        collect_sorted_rows(rolling_volatility(constant_return_prices), "volatility")
    ) == {(None,), (0.0,)}


def test_saved_values_round_trip_through_csv_lines(spark, awkward_dir):
    lines = [
        (run_id, *line.split(","))
        for run_id, line in QUERIES["csv_line"](spark, awkward_dir).collect()
    ]
    parsed = [
        (run_id, int(trial_id), date.fromisoformat(day), float(value))
        for run_id, trial_id, day, value in lines
    ]
    assert sorted(parsed) == sorted(
        set(map(tuple, inputs.points(spark, awkward_dir).collect()))
    )
