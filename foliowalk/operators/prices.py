"""Build the deduplicated price table, trading calendar and daily ticker pools from price loads."""

from __future__ import annotations

from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from foliowalk.functions.numbers import is_positive
from foliowalk.functions.text import parse_day
from foliowalk.operators.ordering import rank_within
from foliowalk.settings import Period

PRICE_KEY = ["ticker", "trade_date"]


def is_valid_price() -> Column:
    """Return whether a row has a non-null trade date and a finite, positive price."""
    return (
        col("trade_date").isNotNull() & col("price").isNotNull() & is_positive("price")
    )


def parse_prices(df: DataFrame) -> DataFrame:
    """Parse the string columns ``trade_date`` and ``price`` as a date and a double.

    An invalid ``yyyy-MM-dd`` date or a price that isn't finite and positive fails the job and reports the row.
    """
    trade_date = parse_day("trade_date")
    price = col("price").try_cast("double")

    def raise_parse_error(field: str) -> Column:
        return raise_error(
            format_string(
                f"bad {field} in price row %s,%s,%s", "ticker", "trade_date", "price"
            )
        )

    return df.withColumns(
        {
            "trade_date": coalesce(trade_date, raise_parse_error("day")),
            "price": when(is_positive(price), price).otherwise(
                raise_parse_error("price")
            ),
        }
    )


def filter_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter to rows whose ``trade_date`` is within the period, inclusive."""
    return df.filter(col("trade_date").between(period.start, period.end))


def period_prices_with_prior(prices: DataFrame, period: Period) -> DataFrame:
    """Return the period's prices plus each ticker's latest prior price, dated the day before the period starts."""
    return (
        prices.filter(col("trade_date") <= period.end)
        .withColumnRenamed("trade_date", "priced_on")
        .groupBy(
            "ticker",
            greatest("priced_on", date_sub(lit(period.start), 1)).alias("trade_date"),
        )
        .agg(max_by("price", "priced_on").alias("price"))
    )


def prices_on(prices: DataFrame, trade_date: date) -> DataFrame:
    """Return ``ticker, price`` for the exact trade date."""
    return prices.filter(col("trade_date") == trade_date).select("ticker", "price")


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the valid row with the highest ``row_id`` per ticker and date. This is idempotent.

    Partial aggregation removes duplicates before the shuffle, so frequently refreshed tickers cause no skew.
    """
    grouped_loads = loads.filter(is_valid_price()).groupBy(*PRICE_KEY)
    return grouped_loads.agg(
        max_by("price", "row_id").alias("price"), F.max("row_id").alias("row_id")
    )


def get_latest_prices(loads: DataFrame) -> DataFrame:
    """Return the price table: ``ticker, trade_date, price`` from the latest valid load per ticker and date."""
    return get_latest_loads(loads).drop("row_id")


def load_date() -> Column:
    """Return the UTC date of ``loaded_at``, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds("loaded_at") / 86_400).cast("int"))


def price_versions(loads: DataFrame) -> DataFrame:
    """Collect the latest valid load of each load date into a ``versions`` array per ticker and trade date.

    The array size is bounded by the number of calendar days.
    """
    daily_versions = (
        loads.filter(is_valid_price())
        .groupBy(*PRICE_KEY, load_date().alias("load_date"))
        .agg(F.max("row_id").alias("row_id"), max_by("price", "row_id").alias("price"))
    )
    return daily_versions.groupBy(*PRICE_KEY).agg(
        collect_list(struct("row_id", "load_date", "price")).alias("versions")
    )


def price_as_of(versions_col: str, as_of_date: Column) -> Column:
    """Return the price as of the end of a date from a :func:`price_versions` array; null before the first load."""
    return array_max(
        F.filter(versions_col, lambda version: version["load_date"] <= as_of_date)
    )["price"]


def dedupe_prices(loads: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`get_latest_loads`, adding the counts of valid rows and distinct prices per key."""
    price_counts = (
        loads.filter(is_valid_price())
        .groupBy(*PRICE_KEY, "price")
        .agg(F.max("row_id").alias("row_id"), count("*").alias("n_rows"))
    )
    return price_counts.groupBy(*PRICE_KEY).agg(
        max_by("price", "row_id").alias("price"),
        F.max("row_id").alias("row_id"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_prices"),
    )


def trading_days(prices: DataFrame) -> DataFrame:
    """Return one row with ``days``, a sorted array of trade dates with at most one element per calendar day."""
    return prices.agg(sort_array(collect_set("trade_date")).alias("days"))


def list_trading_days(prices: DataFrame) -> list[date]:
    """Return the distinct trade dates as a sorted list."""
    return trading_days(prices).first().days


def monthly_periods(sorted_dates: list[date]) -> list[Period]:
    """Group sorted dates by calendar month and return a period from each month's first date to its last."""
    months = [
        list(month)
        for _, month in groupby(sorted_dates, key=lambda day: (day.year, day.month))
    ]
    return [Period(month[0], month[-1]) for month in months]


def index_trading_days(prices: DataFrame) -> DataFrame:
    """Return the trading days with a zero-based ``day_index``, ``previous_date`` and the total ``n_days``.

    The result has at most one row per calendar day, so it is small enough to broadcast at any data volume.
    """
    days = trading_days(prices).select(
        "days", posexplode("days").alias("day_index", "trade_date")
    )
    return days.select(
        "trade_date",
        "day_index",
        get("days", col("day_index") - 1).alias("previous_date"),
        size("days").alias("n_days"),
    )


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Return the indexed trading days with the number of tickers priced on each."""
    counts = prices.groupBy("trade_date").agg(count("*").alias("n_tickers"))
    calendar = index_trading_days(prices).join(counts, "trade_date")
    return calendar.select("trade_date", "day_index", "previous_date", "n_tickers")


def daily_pool(prices: DataFrame) -> DataFrame:
    """Add a zero-based ``pool_index`` in binary ticker order, and the ticker count ``pool_size``, per trade date."""
    ranked = rank_within(prices, ["trade_date"], ["ticker"])
    return ranked.select(
        "trade_date",
        "ticker",
        "price",
        (col("rank") - 1).alias("pool_index"),
        col("group_size").alias("pool_size"),
    )


def price_series(prices: DataFrame) -> DataFrame:
    """Return one row per ticker with ``series``, an array of ``(trade_date, price)`` structs sorted by date."""
    return prices.groupBy("ticker").agg(
        sort_array(collect_list(struct("trade_date", "price"))).alias("series")
    )
