"""Input and output schemas for portfolio simulations (walks).

A *walk* simulates one copy of a portfolio over one period under one rule. ``portfolio_id`` identifies the opening
holdings, and ``copy_id`` distinguishes the walks that share them, such as the trials of a study.

A walk is valued on every trading day from ``start_date`` through ``end_date`` and trades on those after
``start_date``. It *stops* on the first day on which one of its holdings has no price. A walk whose ``cash`` is null
is treated as already stopped, which is how a stopped walk is carried over from an earlier period.

Values are saved unrounded, so every implementation sums lots in the same order: opening lots before purchased ones,
then by purchase date, nulls first, then by ticker. Proceeds sum the stop-loss sales in that order, then the others.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from foliowalk.settings import Period, Rule

WALK_COLUMNS = {
    "portfolio_id": "bigint",
    "copy_id": "bigint",
    "seed": "bigint",
    "draw_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "stop_loss": "double",
    "gain_plateau": "double",
    "cash": "double",
}
PATH_SCHEMA = (
    "portfolio_id bigint, copy_id bigint, trade_date date, value double, cash double, n_holdings int, "
    "n_sales bigint, n_merges int, opening_wealth double, unpriced_ticker string"
)
LOT_SCHEMA = (
    "portfolio_id bigint, copy_id bigint, ticker string, purchase_date date, purchase_price double, shares double, "
    "bought_shares double, exit_date date, exit_price double, reason string"
)

# Exit reasons for lots that are closed without a sale.
OVERWRITTEN = "overwritten"
MERGED = "merged"
STOPPED = "stopped"
DISPLACED_BY = {"replace": OVERWRITTEN, "accumulate": MERGED}


class WalkResult(NamedTuple):
    """Three views of the same walks.

    ``paths``
        One row per walk and trading day, after trading. ``value`` excludes cash, and ``n_sales`` and ``n_merges``
        are cumulative. All metrics are null once the walk has stopped, and the row for the stop date records the
        first ``unpriced_ticker``.
    ``outcomes``
        The last row of each path.
    ``lots``
        One row for every lot ever held, with its exit date, price and reason, all null if it is held to the
        end. ``bought_shares`` is null for an opening lot. A walk that stops on its first day has no lots.
    """

    paths: DataFrame
    outcomes: DataFrame
    lots: DataFrame


class Market(Protocol):
    """Price data for a period, prepared once and reused across walks."""

    days: list[date]

    def walk(
        self, walks: DataFrame, holdings: DataFrame, on_rebuy: str, stored: bool = False
    ) -> WalkResult:
        """Simulate walks from opening ``holdings``, which must include ``purchase_price``.

        Each view is lazy and recomputes the walks when read. With ``stored``, the walks are materialized eagerly,
        once for all three views.
        """


def plan_walks(
    df: DataFrame, period: Period = Period(), rule: Rule = Rule(), **overrides: Column
) -> DataFrame:
    """Build one walk per row, taking settings from ``overrides``, then columns of ``df``, then period and rule."""
    defaults = {
        "copy_id": 0,
        "seed": rule.seed,
        "draw_id": col("portfolio_id"),
        "start_date": period.start,
        "end_date": period.end,
        "stop_loss": rule.stop_loss,
        "gain_plateau": rule.gain_plateau,
        "cash": 0.0,
    }
    settings = defaults | {name: col(name) for name in df.columns} | overrides
    return df.select(
        *(
            lit(settings[name]).cast(dtype).alias(name)
            for name, dtype in WALK_COLUMNS.items()
        )
    )


def wealth() -> Column:
    """Return holdings value plus cash, or null for a stopped walk."""
    return col("value") + col("cash")
