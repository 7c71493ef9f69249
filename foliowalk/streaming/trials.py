"""Incrementally update the trials of a Monte Carlo study from a price stream.

The store persists each trial's daily cash and full lot history, so its state can be reconstructed for any past date.
Each micro-batch restores the state as of the trading day before its earliest price change and recomputes from there.
When prices arrive on time, only the new day is computed.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from foliowalk.operators.prices import filter_period
from foliowalk.settings import Period, Study
from foliowalk.storage.store import Store, Table, by_month
from foliowalk.streaming.feeds import (
    LOADED_PRICES,
    upsert_price_loads,
    select_valid_loads,
)
from foliowalk.streaming.sink import start_store_sink
from foliowalk.walks.layout import plan_walks
from foliowalk.walks.market import prepare_market
from foliowalk.walks.monte_carlo import OpeningPriceError, monte_carlo_backtest

log = logging.getLogger(__name__)

TRIAL_PATHS = Table(
    "paths", "trial_id bigint, trade_date date, value double, cash double", by_month
)
# Open lots use ``date.max`` as the sentinel for ``held_until``.
TRIAL_LOTS = Table(
    "lots",
    "trial_id bigint, ticker string, purchase_date date, purchase_price double, shares double, held_until date",
    lambda: trunc("held_until", "month"),
)

_PATH_KEY = ["trade_date", "trial_id"]
_LOT_KEY = ["held_until", "trial_id", "ticker", "purchase_date"]


def keep_trials(
    loads: DataFrame,
    root: str,
    study: Study = Study(period=Period(end=date.max)),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``TRIAL_PATHS`` in sync with the study's results on all prices received so far.

    The trials do not start until at least one opening ticker has a price on the start date.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        (since,) = upsert_price_loads(store, batch).agg(F.min("trade_date")).first()
        if since == study.period.start:
            _initialize_trials(store, study)
        elif since is not None and store.parts(TRIAL_PATHS):
            _recompute_trials_since(store, study, since)

    return start_store_sink(
        filter_period(select_valid_loads(loads), study.period),
        root,
        process_batch,
        every,
        settings=repr(study),
    )


def _initialize_trials(store: Store, study: Study) -> None:
    try:
        result = monte_carlo_backtest(store.read(LOADED_PRICES), study, stored=True)
    except OpeningPriceError as error:
        log.warning("the trials are waiting: %s", error)
        return
    _replace_results_since(
        store, study.period.start, result.paths, _with_held_until(result.lots)
    )


def _recompute_trials_since(store: Store, study: Study, since: date) -> None:
    trade_date = col("trade_date")
    # The previous trading day is in one of the last two monthly partitions that start before ``since``.
    recent = store.read(
        TRIAL_PATHS,
        [month for month in store.parts(TRIAL_PATHS) if month < since.isoformat()][-2:],
    )
    (previous_date,) = recent.filter(trade_date < since).agg(F.max(trade_date)).first()
    cash = recent.filter(trade_date == previous_date).select(
        col("trial_id").alias("portfolio_id"), "cash"
    )
    held = _read_rows_since(store, TRIAL_LOTS, "held_until", since).filter(
        col("purchase_date") < since
    )

    market = prepare_market(_read_rows_since(store, LOADED_PRICES, "trade_date", since))
    walks = plan_walks(cash, study.period, study.rule)
    result = market.walk(
        walks,
        held.withColumnRenamed("trial_id", "portfolio_id"),
        study.rule.on_rebuy,
        stored=True,
    )
    paths, _, lots = (
        view.withColumnRenamed("portfolio_id", "trial_id") for view in result
    )

    # A walk that stops on its first day emits no lots. Retain its holdings so a later recomputation can restore them.
    stopped = paths.filter((trade_date == since) & col("value").isNull())
    stopped_lots = held.join(stopped, "trial_id", "left_semi").withColumn(
        "held_until", lit(since)
    )
    _replace_results_since(
        store,
        since,
        paths,
        _with_held_until(lots).select(held.columns).union(stopped_lots),
    )


def _with_held_until(lots: DataFrame) -> DataFrame:
    return lots.withColumn("held_until", coalesce("exit_date", lit(date.max)))


def _read_rows_since(
    store: Store, table: Table, date_column: str, since: date
) -> DataFrame:
    """Read the rows dated on or after ``since``, pruning earlier monthly partitions."""
    months = [
        month
        for month in store.parts(table)
        if month >= since.replace(day=1).isoformat()
    ]
    return store.read(table, months).filter(col(date_column) >= since)


def _replace_results_since(
    store: Store, since: date, paths: DataFrame, lots: DataFrame
) -> None:
    """Replace the stored paths and lots from ``since`` onward. Unchanged trials are not rewritten."""
    store.revise(
        TRIAL_PATHS,
        _read_rows_since(store, TRIAL_PATHS, "trade_date", since),
        paths,
        _PATH_KEY,
    )
    store.revise(
        TRIAL_LOTS,
        _read_rows_since(store, TRIAL_LOTS, "held_until", since),
        lots,
        _LOT_KEY,
    )
