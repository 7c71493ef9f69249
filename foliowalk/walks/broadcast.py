"""Simulate walks against broadcast prices. Portfolios are partitioned across tasks, and prices need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, shiftright, struct, when

from foliowalk.operators.skew import join_lookup, repartition_by_keys
from foliowalk.operators.vectors import to_calendar, to_grid, to_numpy
from foliowalk.walks.kernel import (
    BatchMarket,
    View,
    WalkBatch,
    build_views,
    make_lots,
    repeat_indices,
)
from foliowalk.walks.layout import WalkResult

# One price plus a drawable flag.
BYTES_PER_TICKER_DAY = 9
# The ticker's code plus one lot, for the worst case of a portfolio that holds every ticker.
BYTES_PER_TICKER = 64

# Maps a day index to two arrays indexed by ticker code: prices (with one trailing NaN) and drawable flags.
QuoteLookup = Callable[[int], tuple[np.ndarray, np.ndarray]]


class BroadcastMarket:
    """A market that fits within the broadcast limit, as checked by :func:`foliowalk.walks.market.prepare_market`."""

    def __init__(self, tickers: DataFrame, days: list[date]) -> None:
        spark = tickers.sparkSession
        calendar = to_calendar(days)
        names, series = (
            column.combine_chunks() for column in tickers.toArrow().sort_by("ticker")
        )
        # Append an all-NaN sentinel row for tickers missing from the market.
        prices = np.vstack(
            [to_grid(series, "price", calendar), np.full(len(days), np.nan)]
        )
        drawable = np.ascontiguousarray(to_grid(series, "drawable", calendar, False).T)
        self.days = days
        self._board = spark.sparkContext.broadcast((calendar, names, prices, drawable))
        self._codes = build_ticker_codes(spark, names)

    def walk(
        self, walks: DataFrame, holdings: DataFrame, on_rebuy: str, stored: bool = False
    ) -> WalkResult:
        """Run walks from opening holdings. Trials are partitioned in groups of 16, so a small study uses few tasks."""
        packed_lots = pack_lots(holdings, self._codes)
        walks_with_lots = repartition_by_keys(
            join_lookup(walks, packed_lots, "portfolio_id"),
            "portfolio_id",
            shiftright("draw_id", 4),
        )
        # Sort so that walks in a batch cover the same days and copies of a portfolio reuse their draws.
        sorted_walks = walks_with_lots.sortWithinPartitions("start_date", "draw_id")
        market_broadcast = self._board

        def compute_view(view: View, schema: str) -> DataFrame:
            def simulate_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                calendar, names, prices, drawable = market_broadcast.value
                for batch in batches:
                    market = build_batch_market(
                        batch,
                        calendar,
                        names,
                        lambda day: (prices[:, day], drawable[day]),
                    )
                    yield from view(WalkBatch(batch, market, on_rebuy))

            return sorted_walks.mapInArrow(simulate_batches, schema)

        return build_views(compute_view, stored)


def build_ticker_codes(spark: SparkSession, names: pa.Array) -> DataFrame:
    """Build a lookup table from each ``ticker`` to its ``code``, which is its index in ``names``."""
    return spark.createDataFrame(
        pa.table({"ticker": names, "code": np.arange(len(names))})
    )


def pack_lots(holdings: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate holdings into one row per portfolio with an array of its lots.

    An unknown ticker stops the walk immediately, so only the first one in sort order is kept. The market's size
    check therefore also bounds the row size of even the largest portfolio.
    """
    is_known = col("code").isNotNull()
    lot = struct("code", "purchase_date", "purchase_price", "shares")
    return (
        holdings.join(broadcast(codes), "ticker", "left")
        .groupBy("portfolio_id")
        .agg(
            collect_list(when(is_known, lot)).alias("lots"),
            F.min(when(~is_known, col("ticker"))).alias("unknown_ticker"),
        )
    )


def build_batch_market(
    batch: pa.RecordBatch,
    calendar: np.ndarray,
    names: pa.Array,
    get_quotes: QuoteLookup,
) -> BatchMarket:
    """Build the market for a batch of walks with packed lots. Quotes are cached so each day is fetched once."""
    get_quotes = lru_cache(maxsize=1)(get_quotes)
    lots = pa.RecordBatch.from_struct_array(batch["lots"].flatten())
    known_lots = make_lots(
        walk=batch["lots"].value_parent_indices(),
        **dict(zip(lots.schema.names, lots.columns)),
    )
    unknown_ticker_rows = np.flatnonzero(to_numpy(batch["unknown_ticker"].is_valid()))
    opening = np.concatenate(
        [
            known_lots,
            make_lots(walk=unknown_ticker_rows, code=len(names) + unknown_ticker_rows),
        ]
    )
    opening["origin"] = np.minimum(opening["code"], len(names))

    prefix_to_id: dict[bytes, int] = {}
    draw_keys = zip(batch["seed"].to_pylist(), batch["draw_id"].to_pylist())
    prefix_ids = np.array(
        [
            prefix_to_id.setdefault(b"%d|%d|" % key, len(prefix_to_id))
            for key in draw_keys
        ]
    )
    prefixes = list(prefix_to_id)

    def draw(
        walks: np.ndarray, slots: np.ndarray, day: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Draw tickers as :func:`foliowalk.functions.rule.draw_index` does, hashing each distinct input once."""
        n_slots = np.zeros(len(prefixes), "int64")
        np.maximum.at(n_slots, prefix_ids[walks], slots + 1)
        suffixes = [f"{calendar[day]}|{slot}".encode() for slot in range(n_slots.max())]
        prefix_slot_pairs = zip(
            *(indices.tolist() for indices in repeat_indices(n_slots))
        )
        digests = b"".join(
            [
                md5(prefixes[idx] + suffixes[slot]).digest()
                for idx, slot in prefix_slot_pairs
            ]
        )
        hashes = (np.frombuffer(digests, ">u8")[::2] >> 4)[
            (np.cumsum(n_slots) - n_slots)[prefix_ids[walks]] + slots
        ]
        pool = np.flatnonzero(get_quotes(day)[1])
        codes = pool[hashes % len(pool)]
        return codes, codes

    tickers = pa.concat_arrays([names, batch["unknown_ticker"]])
    return BatchMarket(
        calendar, tickers, lambda origin, day: get_quotes(day)[0][origin], opening, draw
    )
