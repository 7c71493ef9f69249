"""Check that large markets give the same results without being loaded into driver or Python worker memory."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, date_add, explode, least, lit, when

from foliowalk import Period
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.prices import filter_period
from foliowalk.operators.skew import BROADCAST_SETTING
from foliowalk.plans import inputs, simulations_sql
from foliowalk.plans.catalog import QUERIES
from foliowalk.walks import daily
from foliowalk.walks.layout import plan_walks
from foliowalk.walks.market import prepare_market
from tests.support import (
    assert_rows_equal,
    configured,
    march,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.traffic import through_driver_at_most

DAYS = [date(2018, 1, 1) + timedelta(n) for n in range(120)]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write synthetic prices for 32,000 tickers. All are priced on the first day, and 1% on nearly every day."""
    rng = random.Random(1)
    loaded_at = datetime(2018, 6, 1, tzinfo=UTC)
    tickers = [f"T{n:05d}" for n in range(32_000)]
    active_tickers = ["QORVA", "XELDU", "ZANTI", *tickers[::100]]
    price_keys = [(ticker, DAYS[0]) for ticker in tickers]
    price_keys += [
        (ticker, day)
        for ticker in active_tickers
        for day in DAYS
        if rng.random() > 0.003
    ]
    prices = [
        (n, *key, rng.uniform(90, 110), loaded_at) for n, key in enumerate(price_keys)
    ]
    periods = [(0, 119), (0, 0), (3, 9), (3, 40), (60, 90), (110, 119)]
    studies = [
        (n, DAYS[start], DAYS[end], active_tickers[n : n + 3], -0.05, 0.1, 40)
        for n, (start, end) in enumerate(periods)
    ]
    return write_tables(tmp_path_factory.mktemp("wide"), prices=prices, studies=studies)


def check_study_query(spark, data_dir, query_name):
    with through_driver_at_most(400_000):
        actual = collect_sorted_rows(QUERIES[query_name](spark, data_dir))
    assert actual
    assert_rows_equal(
        actual,
        zip(
            *run_sql(data_dir, getattr(simulations_sql, query_name.upper()))
            .to_pydict()
            .values()
        ),
    )


@pytest.mark.parametrize("on_rebuy", ["replace", "accumulate"])
def test_daily_market_matches_broadcast_market(spark, awkward_dir, on_rebuy):
    holdings, accounts, prices = inputs.portfolios(spark, awkward_dir)
    pools = filter_period(prices, Period(march(13), march(19))).withColumn(
        "drawable", col("ticker") < "T"
    )
    copy_id = col("copy_id")
    walks = plan_walks(
        accounts.withColumn("copy_id", explode(lit([-1, 0, 1, 2, 3]))),
        start_date=date_add(lit(march(13)), 2 * copy_id),
        end_date=when(copy_id.isin(1, 2), march(17))
        .when(copy_id == 3, march(1))
        .otherwise(march(31)),
        stop_loss=-0.02 * (copy_id + 2),
        seed=copy_id,
        cash=when(col("portfolio_id") != 9, col("cash")),
    )
    walk_args = walks, with_purchase_price(holdings, prices), on_rebuy
    expected = [Counter(df.collect()) for df in prepare_market(pools).walk(*walk_args)]
    one_day_bytes = 95 * pools.select("ticker").distinct().count()
    with configured(
        spark,
        {
            BROADCAST_SETTING: one_day_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ):
        market = prepare_market(pools)
        assert isinstance(market, daily.DailyMarket)
        assert [
            Counter(df.collect())
            for df in market.walk(*walk_args, stored=on_rebuy == "replace")
        ] == expected
        assert market.walk(walks.limit(0), *walk_args[1:]).paths.isEmpty()


def test_assign_lanes_balances_walks_and_prunes_unneeded_days(spark):
    start = date_add(
        lit(DAYS[0]), least(col("portfolio_id") % 200, lit(100)).cast("int")
    )
    walks = plan_walks(
        spark.range(8000).toDF("portfolio_id"),
        start_date=start,
        end_date=date_add(start, 9),
    )
    bucketed_walks, bucket_days = daily._assign_lanes(walks, DAYS, 8)
    assert (
        max(
            n_walks
            for _, n_walks in collect_sorted_rows(
                bucketed_walks.groupBy("lane").count()
            )
        )
        < 1100
    )
    assert (
        max(
            n_days
            for _, n_days in collect_sorted_rows(bucket_days.groupBy("lane").count())
        )
        < 40
    )


def test_study_batch_does_not_broadcast_prices(spark, wide_dir):
    check_study_query(spark, wide_dir, "study_batch_backtest")


def test_monthly_monte_carlo_does_not_collect_prices(spark, wide_dir):
    check_study_query(spark, wide_dir, "monthly_monte_carlo")


def test_study_value_at_risk_does_not_collect_prices(spark, wide_dir):
    check_study_query(spark, wide_dir, "study_value_at_risk")
