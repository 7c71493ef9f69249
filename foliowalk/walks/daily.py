"""Simulate walks against a price history that each task loads one day at a time.

Walks with similar periods share a bucket (:mod:`foliowalk.operators.lanes`), and each bucket receives prices only
for the days its walks cover. Ticker names are collected to the driver, but prices are not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from foliowalk.operators.lanes import (
    BUCKET_COLUMN,
    SpilledVectors,
    get_bucket_count,
    map_in_buckets,
)
from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.operators.vectors import to_calendar, to_grid, to_numpy
from foliowalk.storage.workspace import materialize
from foliowalk.walks.broadcast import (
    QuoteLookup,
    build_ticker_codes,
    build_batch_market,
    pack_lots,
)
from foliowalk.walks.kernel import View, WalkBatch, build_views
from foliowalk.walks.layout import WalkResult

_TICKERS_PER_PAGE = 256
_PERIOD = ["length_class", "first_date"]
_N_POSITIONS = 2**20


class DailyMarket:
    """A market where one day fits the broadcast limit, as checked by :func:`foliowalk.walks.market.prepare_market`."""

    def __init__(self, tickers: DataFrame, days: list[date]) -> None:
        spark = tickers.sparkSession
        names = tickers.select("ticker").toArrow()["ticker"].combine_chunks().sort()
        self.days = days
        self._n_pages = math.ceil(len(names) / _TICKERS_PER_PAGE)
        self._names = spark.sparkContext.broadcast(names)
        self._codes = build_ticker_codes(spark, names)
        encoded = tickers.join(
            broadcast(self._codes.toDF("name", "code")),
            col("ticker").eqNullSafe(col("name")),
        )
        self._pages = materialize(
            _pages(encoded.select("code", "series"), to_calendar(days), self._n_pages)
        )

    def walk(
        self, walks: DataFrame, holdings: DataFrame, on_rebuy: str, stored: bool = False
    ) -> WalkResult:
        """Run walks from opening holdings."""
        names = self._names
        calendar = to_calendar(self.days)
        n_pages = self._n_pages
        n_buckets = get_bucket_count(walks.sparkSession)
        bucketed_walks, bucket_days = _assign_lanes(
            materialize(walks), self.days, n_buckets
        )
        inputs = join_lookup(
            bucketed_walks, pack_lots(holdings, self._codes), "portfolio_id"
        )
        pages = self._pages.join(broadcast(bucket_days), "trade_date").select(
            BUCKET_COLUMN, "key", "vector"
        )

        def compute_view(view: View, schema: str) -> DataFrame:
            def simulate_batch(
                batch: pa.RecordBatch, vectors: SpilledVectors
            ) -> Iterator[pa.RecordBatch]:
                market = build_batch_market(
                    batch,
                    calendar,
                    names.value,
                    _build_quote_lookup(vectors, len(calendar), n_pages),
                )
                return view(WalkBatch(batch, market, on_rebuy))

            return map_in_buckets(
                inputs,
                pages,
                n_buckets,
                simulate_batch,
                schema,
                ["start_date", "end_date", "draw_id"],
            )

        return build_views(compute_view, stored)


def _pages(encoded_series: DataFrame, calendar: np.ndarray, n_pages: int) -> DataFrame:
    """Build two vectors per day and *page* of consecutive ticker codes: prices and exception codes.

    By default a ticker is drawable if and only if it has a price; for exceptions, that flag is inverted.
    Keys are ordered by day, then vector type, then page.
    """

    def transpose(page: pa.Table) -> pa.Table:
        page = page.sort_by("code")
        codes = to_numpy(page["code"])
        series = page["series"].combine_chunks()
        prices = to_grid(series, "price", calendar).T
        exceptions = to_grid(series, "drawable", calendar, False).T == np.isnan(prices)
        vectors = [
            vector
            for day_prices, mask in zip(prices, exceptions)
            for vector in (day_prices, codes[mask])
        ]
        return pa.table(
            {
                "trade_date": calendar.repeat(2),
                "key": np.arange(len(vectors)) * n_pages + page["page"][0].as_py(),
                "vector": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, vectors)]), np.concatenate(vectors)
                ),
            }
        )

    paged = repartition_by_keys(
        encoded_series.withColumn("page", floor(col("code") / _TICKERS_PER_PAGE)),
        "page",
    )
    return paged.groupBy("page").applyInArrow(
        transpose, "trade_date date, key bigint, vector array<double>"
    )


def _build_quote_lookup(
    vectors: SpilledVectors, n_days: int, n_pages: int
) -> QuoteLookup:
    """Return a function that reassembles a day's quotes from the vectors built by :func:`_pages`."""
    vector_indices = vectors.find(pa.array(np.arange(n_days * 2 * n_pages))).reshape(
        n_days, 2, n_pages
    )

    def get_quotes(day: int) -> tuple[np.ndarray, np.ndarray]:
        prices, exceptions = map(vectors.read, vector_indices[day])
        drawable = ~np.isnan(prices)
        drawable[exceptions.astype("int64")] ^= True
        return np.append(prices, np.nan), drawable

    return get_quotes


def _assign_lanes(
    walks: DataFrame, days: list[date], n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a bucket to each walk that overlaps the calendar. Return those walks and the dates each bucket needs.

    Periods are sorted by approximate length and first date, then split into buckets with equal numbers of days to
    simulate. A common period thus spans many buckets, and a few long walks do not replicate the full history to all.
    """

    def get_bucket(position: Column | int) -> Column:
        return least(
            floor(col("offset") + col("share") * position), lit(n_buckets - 1)
        ).cast("int")

    first = greatest("start_date", lit(days[0]))
    last = least("end_date", lit(days[-1]))
    length = datediff(last, first) + 1
    active = walks.filter(length > 0).withColumns(
        {"length_class": floor(log(4.0, length)), "first_date": first}
    )
    periods = active.groupBy(*_PERIOD).agg(
        F.sum(length).alias("work"), F.max(last).alias("last_date")
    )
    # These windows are unpartitioned, but process only a few rows per calendar day.
    scale = n_buckets / F.sum("work").over(Window.partitionBy())
    preceding_work = F.sum("work").over(Window.orderBy(*_PERIOD)) - col("work")
    periods = materialize(
        periods.withColumns(
            {"offset": preceding_work * scale, "share": col("work") * scale}
        )
    )

    position = (
        pmod(xxhash64("portfolio_id", shiftright("draw_id", 4)), lit(_N_POSITIONS))
        / _N_POSITIONS
    )
    bucketed = active.join(broadcast(periods), _PERIOD).select(
        *walks.columns, get_bucket(position).alias(BUCKET_COLUMN)
    )
    covered_days = F.filter(
        lit(days), lambda day: day.between(col("first_date"), col("last_date"))
    )
    period_buckets = periods.withColumn(
        BUCKET_COLUMN, explode(sequence(get_bucket(0), get_bucket(1)))
    )
    return (
        bucketed,
        period_buckets.select(
            BUCKET_COLUMN, explode(covered_days).alias("trade_date")
        ).distinct(),
    )
