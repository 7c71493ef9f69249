"""Select a broadcast or join strategy for price lookups based on the measured size of the price data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    octet_length,
    posexplode,
    sort_array,
    when,
)

from foliowalk.operators.skew import broadcast_limit
from foliowalk.operators.vectors import collect_series
from foliowalk.storage.workspace import materialize
from foliowalk.walks.broadcast import (
    BYTES_PER_TICKER,
    BYTES_PER_TICKER_DAY,
    BroadcastMarket,
)
from foliowalk.walks.daily import DailyMarket
from foliowalk.walks.joined import JoinedMarket
from foliowalk.walks.layout import Market

# A full history takes several times its size in memory on the driver and every Python worker, so cap its broadcast.
_MAX_HISTORY_BYTES = 32 * 1024**2

log = logging.getLogger(__name__)


def prepare_market(prices: DataFrame) -> Market:
    """Build the ``Market`` implementation suited to the size of ``prices``.

    Replacements are drawn from all tickers priced on a day. An optional boolean column ``drawable`` restricts that
    pool, and must then be true for at least one ticker on every day.
    """
    drawable = (
        col("drawable").eqNullSafe(True) if "drawable" in prices.columns else lit(True)
    )
    ticker_series = materialize(
        collect_series(prices, "price", drawable.alias("drawable"))
    )

    entries = ticker_series.select(
        "ticker", posexplode("series").alias("place", "entry")
    ).select("*", "entry.*")
    n_tickers, name_bytes, days, drawable_days = entries.agg(
        count_if(col("place") == 0),
        F.sum(when(col("place") == 0, octet_length("ticker"))),
        sort_array(collect_set("trade_date")),
        collect_set(when(col("drawable"), col("trade_date"))),
    ).first()
    if len(drawable_days) < len(days):
        raise ValueError(
            f"no replacement can be drawn on {min(set(days) - set(drawable_days))}"
        )

    def estimate_bytes(n_days: int) -> int:
        return n_tickers * (BYTES_PER_TICKER + n_days * BYTES_PER_TICKER_DAY) + (
            name_bytes or 0
        )

    limit = broadcast_limit(prices.sparkSession)
    if not days or estimate_bytes(len(days)) <= min(limit, _MAX_HISTORY_BYTES):
        return BroadcastMarket(ticker_series, days)
    if estimate_bytes(1) <= limit:
        return DailyMarket(ticker_series, days)
    log.info(
        "%d bytes of prices a day exceed the broadcast limit and will be joined",
        estimate_bytes(1),
    )
    return JoinedMarket(entries.drop("place", "entry"), days)
