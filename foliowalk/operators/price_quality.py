"""Data quality operators for the price table: gaps, stale and suspect prices, and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from foliowalk.functions.numbers import is_constant
from foliowalk.operators.ordering import rank_within, sort_into_partitions, with_lag
from foliowalk.operators.prices import PRICE_KEY, is_valid_price, index_trading_days
from foliowalk.operators.skew import join_lookup


def _price_validity_ranges(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the inclusive range, ``day_index`` to ``last_index``, in which each price is the ticker's latest."""
    next_index = lead("day_index").over(
        Window.partitionBy("ticker").orderBy("day_index")
    )
    indexed = prices.join(broadcast(calendar), "trade_date")
    return indexed.withColumn("last_index", coalesce(next_index, "n_days") - 1)


def _join_calendar_date(
    df: DataFrame, calendar: DataFrame, index_col: str, output_col: str
) -> DataFrame:
    date_lookup = calendar.select(
        col("day_index").alias(index_col), col("trade_date").alias(output_col)
    )
    return df.join(broadcast(date_lookup), index_col)


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Return each maximal range of consecutive trading days without a price, after the ticker's first price."""
    calendar = index_trading_days(prices)
    ranges = _price_validity_ranges(prices, calendar).filter(
        col("last_index") > col("day_index")
    )
    gaps = ranges.select(
        "ticker",
        (col("day_index") + 1).alias("first_index"),
        "last_index",
        (col("last_index") - col("day_index")).alias("n_missing"),
        (col("last_index") < col("n_days") - 1).alias("resumed"),
    )
    gaps_with_dates = _join_calendar_date(
        _join_calendar_date(gaps, calendar, "first_index", "gap_start"),
        calendar,
        "last_index",
        "gap_end",
    )
    return gaps_with_dates.select(
        "ticker", "gap_start", "gap_end", col("n_missing").alias("n_days"), "resumed"
    )


def forward_fill(prices: DataFrame) -> DataFrame:
    """Forward-fill each price over trading days until the ticker's next price or the end of the calendar."""
    calendar = index_trading_days(prices)
    filled = _price_validity_ranges(prices, calendar).select(
        "ticker",
        "price",
        col("trade_date").alias("source_date"),
        posexplode(sequence("day_index", "last_index")).alias(
            "age_days", "filled_index"
        ),
    )
    filled_with_dates = _join_calendar_date(
        filled, calendar, "filled_index", "trade_date"
    )
    return filled_with_dates.select(
        "ticker", "trade_date", "price", "source_date", "age_days"
    )


def flag_suspect_prices(
    prices: DataFrame, spike_ratio: float = 1.5, frozen_lookback: int = 4
) -> DataFrame:
    """Return the prices flagged as ``spike`` or ``frozen``.

    A spike is above or below both adjacent prices by a factor of at least ``spike_ratio``. A frozen price equals
    the previous ``frozen_lookback`` prices.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    price = col("price")
    prev_price = lag("price").over(ticker_window)
    next_price = lead("price").over(ticker_window)
    is_spike_up = (price >= spike_ratio * prev_price) & (
        price >= spike_ratio * next_price
    )
    is_spike_down = (prev_price >= spike_ratio * price) & (
        next_price >= spike_ratio * price
    )
    is_frozen = lit(True)
    for offset in range(1, frozen_lookback + 1):
        is_frozen &= price == lag("price", offset).over(ticker_window)
    flag = when(is_spike_up | is_spike_down, "spike").when(is_frozen, "frozen")
    flagged = prices.select(
        "ticker",
        "trade_date",
        "price",
        prev_price.alias("previous_price"),
        flag.alias("flag"),
    )
    return flagged.filter(col("flag").isNotNull())


def find_price_revisions(loads: DataFrame) -> DataFrame:
    """Return each valid load whose price differs from the previous valid load for the same ticker and date.

    The number of loads per key is unbounded, so the sort is distributed across tasks. Most keys have only one
    distinct price and are filtered out before sorting.
    """
    valid_loads = loads.filter(is_valid_price()).select("row_id", *PRICE_KEY, "price")
    revised_keys = (
        valid_loads.groupBy(*PRICE_KEY)
        .agg(is_constant("price").alias("agreed"))
        .filter(~col("agreed"))
    )
    sorted_loads = sort_into_partitions(
        join_lookup(valid_loads, revised_keys, PRICE_KEY, "left_semi"),
        PRICE_KEY,
        ["row_id"],
    )
    revisions = with_lag(sorted_loads, PRICE_KEY, "price", "old_price").filter(
        col("price") != col("old_price")
    )
    return rank_within(revisions, PRICE_KEY, ["row_id"]).select(
        "row_id",
        *PRICE_KEY,
        col("rank").alias("revision_no"),
        "old_price",
        col("price").alias("new_price"),
        (col("rank") == col("group_size")).alias("is_current"),
    )
