"""A backtest that can stop after any day and resume later using only the prices and its stored state.

Each incremental run atomically commits its value paths with the new holdings, cash and last completed day. A failed
run leaves the store unchanged, so no day is lost or duplicated.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from foliowalk.operators.holdings import HOLDING_COLUMNS, with_purchase_price
from foliowalk.operators.prices import filter_period
from foliowalk.operators.skew import join_lookup
from foliowalk.settings import Period, Rule
from foliowalk.storage.store import Store, Table
from foliowalk.walks.layout import plan_walks
from foliowalk.walks.market import prepare_market
from foliowalk.walks.reports import stopped_walks

HOLDINGS = Table(
    "holdings",
    "portfolio_id bigint, ticker string, purchase_date date, shares double, purchase_price double",
)
# ``cash`` is null for stopped accounts.
ACCOUNTS = Table("accounts", "portfolio_id bigint, cash double")
STOPPED = Table("stopped", "portfolio_id bigint, trade_date date, ticker string")
PATHS = Table(
    "paths",
    "portfolio_id bigint, trade_date date, value double, cash double, n_holdings int, unpriced_ticker string",
)


def start_backtest(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    store_path: str,
    period: Period = Period(),
    rule: Rule = Rule(),
) -> None:
    """Save the initial state and settings. Call :func:`advance_backtest` to process the trading days."""
    store = Store(holdings.sparkSession, store_path)
    if store.version:
        raise FileExistsError(
            f"{store_path} already holds a backtest; advance it instead"
        )
    store.append(HOLDINGS, with_purchase_price(holdings, prices))
    store.append(ACCOUNTS, accounts)
    store.commit(
        start=period.start.isoformat(),
        end=period.end.isoformat(),
        rule=asdict(rule),
        last_finished_day=None,
    )


def advance_backtest(
    prices: DataFrame, store_path: str, until: date = date.max
) -> list[date]:
    """Process and return the pending trading days through ``until`` or the period's end, whichever is earlier."""
    store = Store(prices.sparkSession, store_path)
    if not store.version:
        raise FileNotFoundError(f"no backtest was started in {store_path}")
    period = Period(*(date.fromisoformat(store.notes[key]) for key in ("start", "end")))
    rule = Rule(**store.notes["rule"])
    last_finished_day = store.notes["last_finished_day"]
    run_period = Period(
        (
            date.fromisoformat(last_finished_day) + timedelta(days=1)
            if last_finished_day
            else period.start
        ),
        min(until, period.end),
    )
    market = prepare_market(filter_period(prices, run_period))
    if not market.days:
        return []

    walks = plan_walks(store.read(ACCOUNTS), period, rule)
    result = market.walk(walks, store.read(HOLDINGS), rule.on_rebuy, stored=True)
    paths = store.append(PATHS, result.paths)
    store.append(STOPPED, stopped_walks(paths, "portfolio_id"))
    store.replace(ACCOUNTS, paths.filter(col("trade_date") == market.days[-1]))
    store.replace(HOLDINGS, result.lots.filter(col("reason").isNull()))
    store.commit(last_finished_day=market.days[-1].isoformat())
    return market.days


def read_closing_holdings(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current holdings of accounts that never stopped, with their ``cash`` and number of saved days."""
    store = Store(spark, store_path)
    day_counts = (
        store.read(PATHS).groupBy("portfolio_id").agg(count("*").alias("n_saved_days"))
    )
    active_accounts = (
        store.read(ACCOUNTS)
        .filter(col("cash").isNotNull())
        .join(day_counts, "portfolio_id", "left")
    )
    holdings = store.read(HOLDINGS).select(HOLDING_COLUMNS)
    return join_lookup(
        holdings, active_accounts.fillna(0, ["n_saved_days"]), "portfolio_id", "inner"
    )
