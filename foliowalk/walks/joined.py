"""Simulate walks against price data of any size, with a shuffle count independent of the number of days.

A slot's draw on a given day depends only on the walk's id, not its state, and a walk never has more slots than
opening holdings. Spark can therefore precompute every draw a walk might need and join it to the drawn ticker's price
series (the ``tape`` column), which runs from that day until the rule is guaranteed to have sold it. Each block of
walks is then cogrouped with its price series in one task, which needs no other prices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliowalk.functions.rule import draw_index
from foliowalk.operators.prices import daily_pool
from foliowalk.operators.skew import join_lookup, repartition_by_keys, task_count
from foliowalk.operators.vectors import (
    collect_series,
    to_calendar,
    to_grid,
    to_lists,
    to_numpy,
)
from foliowalk.settings import Rule
from foliowalk.storage.workspace import materialize
from foliowalk.walks.kernel import (
    BatchMarket,
    View,
    WalkBatch,
    build_views,
    make_lots,
    repeat_indices,
)
from foliowalk.walks.layout import WALK_COLUMNS, WalkResult
from foliowalk.walks.stepwise import simulate_stepwise

BLOCK_BYTES_CONF_KEY = "spark.foliowalk.maxWalkBytes"
DEFAULT_BLOCK_BYTES = 128 * 1024**2

_BYTES_PER_DRAW = 96
_TICKERS_PER_CHUNK = 256


class JoinedMarket:
    """A distributed market whose indexed daily pools are materialized as a table in shared storage."""

    def __init__(self, prices: DataFrame, days: list[date]) -> None:
        non_drawable = prices.where(~col("drawable")).drop("drawable")
        indexed_prices = daily_pool(prices.where("drawable")).unionByName(
            non_drawable, allowMissingColumns=True
        )
        self.days = days
        self._calendar = to_calendar(days)
        self._prices = materialize(indexed_prices, partition_by="trade_date")
        pool_sizes = dict(
            self._prices.groupBy("trade_date").agg(F.max("pool_size")).collect()
        )
        self._pool_sizes = [pool_sizes[day] for day in days]

    def walk(
        self, walks: DataFrame, holdings: DataFrame, on_rebuy: str, stored: bool = False
    ) -> WalkResult:
        """Run walks from opening holdings. Walks whose price series might not fit in one task run stepwise instead."""
        spark = walks.sparkSession
        holdings = materialize(holdings)
        byte_limit = int(spark.conf.get(BLOCK_BYTES_CONF_KEY, str(DEFAULT_BLOCK_BYTES)))
        sized_walks = materialize(self._with_size(walks, holdings))
        fits = col("max_bytes") <= byte_limit
        stats = sized_walks.agg(
            F.sum(when(fits, col("max_bytes"))).alias("n_bytes"),
            F.sum(col("n_slots") * (col("end_day") - col("first_day"))).alias(
                "n_draws"
            ),
            count_if(~fits).alias("n_large"),
            *(
                F.min(threshold).alias(threshold)
                for threshold in ("stop_loss", "gain_plateau")
            ),
        )
        n_bytes, n_draws, n_large, stop_loss, gain_plateau = stats.fillna(0).first()

        small_walks = sized_walks.where(fits)
        draws = self._draws(small_walks)
        prices = (
            self._reachable(draws, holdings)
            if n_draws < max(self._pool_sizes)
            else self._prices
        )
        series = materialize(
            collect_series(
                repartition_by_keys(prices.fillna(-1, ["pool_index"]), "ticker"),
                "price",
                "pool_index",
            )
        )
        # Any lot sold under the lowest thresholds is also sold under each walk's own rule.
        candidates = _candidate_price_series(
            series, self._calendar, Rule(stop_loss, gain_plateau)
        )
        drawn = _drawn_price_series(draws, candidates, len(self.days))
        price_series = _opening_price_series(
            small_walks, holdings, series, self._calendar
        ).unionByName(drawn, allowMissingColumns=True)
        result = _simulate_in_blocks(
            small_walks,
            price_series,
            self._calendar,
            int(n_bytes // byte_limit) + 1,
            on_rebuy,
            stored,
        )
        if not n_large:
            return result
        pool_sizes = dict(zip(self.days, self._pool_sizes))
        stepwise_result = simulate_stepwise(
            sized_walks.where(~fits).select(*WALK_COLUMNS),
            holdings,
            self._prices,
            pool_sizes,
            on_rebuy,
        )
        return WalkResult(
            *(
                view.union(stepwise_view)
                for view, stepwise_view in zip(result, stepwise_result)
            )
        )

    def _with_size(self, walks: DataFrame, holdings: DataFrame) -> DataFrame:
        """Add an id, day indices and an upper bound on price series bytes, dropping walks with no trading days."""

        def count_days_before(day: Column) -> Column:
            return size(F.filter(lit(self.days), lambda trading_day: trading_day < day))

        slot_counts = holdings.groupBy("portfolio_id").agg(count("*").alias("n_slots"))
        n_days = (col("end_day") - col("first_day")).cast("double")
        # Even if nothing is ever sold, the average price series covers only half of the days.
        draw_bytes = _BYTES_PER_DRAW + 8 * n_days / 2
        return (
            join_lookup(walks, slot_counts, "portfolio_id")
            .fillna(0, ["n_slots"])
            .withColumns(
                {
                    "first_day": count_days_before(col("start_date")),
                    "first_trade": count_days_before(date_add("start_date", 1)),
                    "end_day": count_days_before(date_add("end_date", 1)),
                    "walk_id": monotonically_increasing_id(),
                }
            )
            .where(n_days > 0)
            .withColumn("max_bytes", (col("n_slots") + 1) * n_days * draw_bytes)
        )

    def _draws(self, walks: DataFrame) -> DataFrame:
        """Return one row per walk, trading day and slot, with the ``pool_index`` it would draw."""
        day = col("trade_date")
        pool_size = get(lit(self._pool_sizes), "day")
        return (
            repartition_by_keys(
                walks.where(
                    "n_slots > 0 AND first_trade < end_day AND cash IS NOT NULL"
                ),
                "walk_id",
            )
            .withColumn("day", explode(sequence("first_trade", col("end_day") - 1)))
            .withColumn("trade_date", get(lit(self.days), "day"))
            .withColumn("slot", explode(sequence(lit(0), col("n_slots") - 1)))
            .withColumn(
                "pool_index",
                draw_index(col("seed"), col("draw_id"), day, col("slot"), pool_size),
            )
        )

    def _reachable(self, draws: DataFrame, holdings: DataFrame) -> DataFrame:
        """Filter prices to held or drawn tickers, reducing the shuffle when few walks run against a large market."""
        join_keys = ["trade_date", "pool_index"]
        drawn = self._prices.join(
            materialize(draws.select(join_keys)), join_keys, "left_semi"
        )
        tickers = materialize(
            drawn.select("ticker").union(holdings.select("ticker")).distinct()
        )
        return self._prices.join(tickers, "ticker", "left_semi")


def _opening_price_series(
    walks: DataFrame, holdings: DataFrame, series: DataFrame, calendar: np.ndarray
) -> DataFrame:
    """Return each walk's opening lots, each with its ticker's price series over the walk's period."""

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = to_grid(batch["series"], "price", calendar)
            yield pa.record_batch({"ticker": batch["ticker"], "tape": to_lists(grid)})

    lots = join_lookup(walks, holdings, "portfolio_id", "inner")
    period_prices = F.slice(
        "tape", col("first_day") + 1, col("end_day") - col("first_day")
    )
    return join_lookup(
        lots, series.mapInArrow(densify, "ticker string, tape array<double>"), "ticker"
    ).select(
        col("walk_id").alias("owner"),
        col("first_day").alias("day"),
        "ticker",
        coalesce(period_prices, lit([math.nan])).alias("tape"),
        struct("purchase_date", "purchase_price", "shares").alias("lot"),
    )


def _candidate_price_series(
    series: DataFrame, calendar: np.ndarray, rule: Rule
) -> DataFrame:
    """For each day and pool index, return the ticker and its prices from that day until ``rule`` would sell it."""

    def slice_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TICKERS_PER_CHUNK):
                yield _purchase_price_series(
                    batch.slice(start, _TICKERS_PER_CHUNK), calendar, rule
                )

    return series.mapInArrow(
        slice_series, "day int, pool_index bigint, ticker string, tape array<double>"
    )


def _drawn_price_series(
    draws: DataFrame, candidates: DataFrame, n_days: int
) -> DataFrame:
    """Join each draw to its ticker and price series, truncated at the end of its walk."""
    # This is the largest join. A single numeric join key keeps rows narrow and enables radix sort.
    join_key = (col("pool_index") * n_days + col("day")).alias("key")
    keyed_draws = draws.select(
        join_key, col("walk_id").alias("owner"), "slot", "end_day"
    )
    # Spark underestimates the series as being the size of the input prices. The merge hint prevents a broadcast.
    joined = keyed_draws.join(
        candidates.select(join_key, "day", "ticker", "tape").hint("merge"),
        "key",
        "left",
    )
    period_prices = F.slice("tape", 1, col("end_day") - col("day"))
    return joined.select("owner", "day", "slot", "ticker", period_prices.alias("tape"))


def _simulate_in_blocks(
    walks: DataFrame,
    price_series: DataFrame,
    calendar: np.ndarray,
    min_blocks: int,
    on_rebuy: str,
    stored: bool,
) -> WalkResult:
    """Cogroup walks with their price series by block and simulate them, with the same number of blocks per task."""
    n_tasks = task_count(walks.sparkSession)
    n_blocks = n_tasks * math.ceil(min_blocks / n_tasks)

    def group_by_block(df: DataFrame, id_column: str) -> GroupedData:
        block = pmod(xxhash64(id_column), lit(n_blocks)).cast("int")
        return (
            df.withColumn("block", block)
            .repartitionById(n_tasks, "block")
            .groupBy("block")
        )

    blocks = group_by_block(walks, "walk_id").cogroup(
        group_by_block(price_series, "owner")
    )

    def compute_view(view: View, schema: str) -> DataFrame:
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def simulate_block(block_walks: pa.Table, block_series: pa.Table) -> pa.Table:
            (batch,) = block_walks.sort_by("walk_id").combine_chunks().to_batches()
            output_batches = list(
                view(
                    WalkBatch(
                        batch,
                        _build_block_market(batch, block_series, calendar),
                        on_rebuy,
                    )
                )
            )
            return (
                pa.Table.from_batches(output_batches) if output_batches else empty_table
            )

        return blocks.applyInArrow(simulate_block, schema)

    return build_views(compute_view, stored)


def _purchase_price_series(
    batch: pa.RecordBatch, calendar: np.ndarray, rule: Rule
) -> pa.RecordBatch:
    """Return each pool entry's prices from its purchase day through the rule's sale, the first gap or the last day."""
    prices = to_grid(batch["series"], "price", calendar)
    pool_idx = to_grid(batch["series"], "pool_index", calendar, -1)
    ticker, day = np.nonzero(pool_idx >= 0)
    last_day, held = day.copy(), np.arange(len(day))
    while len(held := held[last_day[held] + 1 < len(calendar)]):
        last_day[held] += 1
        purchase_price = prices[ticker[held], day[held]]
        returns = (
            prices[ticker[held], last_day[held]] - purchase_price
        ) / purchase_price
        held = held[
            (returns > rule.stop_loss) & ((returns < 0) | (returns > rule.gain_plateau))
        ]
    lengths = last_day - day + 1
    purchase, offset = repeat_indices(lengths)
    series = pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()), prices[ticker[purchase], day[purchase] + offset]
    )
    return pa.record_batch(
        {
            "day": day.astype("int32"),
            "pool_index": pool_idx[ticker, day],
            "ticker": batch["ticker"].take(ticker),
            "tape": series,
        }
    )


def _build_block_market(
    walks: pa.RecordBatch, series: pa.Table, calendar: np.ndarray
) -> BatchMarket:
    """Build the market for one block. ``walks`` must be sorted by ``walk_id``."""
    lots, prices, tickers = (
        series[name].combine_chunks() for name in ("lot", "tape", "ticker")
    )
    walk_idx = np.searchsorted(to_numpy(walks["walk_id"]), to_numpy(series["owner"]))
    day_idx = to_numpy(series["day"])
    names = tickers.unique().sort()
    lengths = to_numpy(prices.value_lengths())
    codes = to_numpy(pc.index_in(tickers, names))
    origins = lengths.cumsum() - lengths - day_idx

    is_opening = to_numpy(lots.is_valid())
    holdings = pa.RecordBatch.from_struct_array(lots.drop_null())
    fields = dict(zip(holdings.schema.names, holdings.columns))
    opening = make_lots(
        walk=walk_idx[is_opening],
        code=codes[is_opening],
        origin=origins[is_opening],
        **fields,
    )

    n_slots, first_day, end_day = (
        to_numpy(walks[name]) for name in ("n_slots", "first_day", "end_day")
    )
    n_draws = n_slots * (end_day - first_day)
    draw_offsets = n_draws.cumsum() - n_draws

    def to_flat_index(
        walk: np.ndarray, slot: np.ndarray, day: np.ndarray | int
    ) -> np.ndarray:
        return draw_offsets[walk] + (day - first_day[walk]) * n_slots[walk] + slot

    row_by_draw = np.zeros(n_draws.sum(), "int64")
    row_by_draw[
        to_flat_index(
            walk_idx[~is_opening],
            to_numpy(series["slot"].drop_null()),
            day_idx[~is_opening],
        )
    ] = np.flatnonzero(~is_opening)

    def draw(
        walk: np.ndarray, slot: np.ndarray, day: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = row_by_draw[to_flat_index(walk, slot, day)]
        return codes[rows], origins[rows]

    flat_prices = to_numpy(prices.flatten())
    return BatchMarket(
        calendar, names, lambda origin, day: flat_prices[origin + day], opening, draw
    )
