"""Simulate portfolios that are too large for one task by applying the trading operators one day at a time.

Each day's state is checkpointed to shared storage, which keeps query plans short and limits recomputation after an
executor failure to one step of one day.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foliowalk.functions.rule import STOP_LOSS, sell_reason, simple_return
from foliowalk.operators.holdings import HOLDING_KEY, mark_positions
from foliowalk.operators.ordering import IndexedRows
from foliowalk.operators.skew import join_lookup
from foliowalk.operators.trading import (
    Trades,
    merge_positions,
    sum_in_order,
    execute_trades,
)
from foliowalk.storage.workspace import materialize, save_parquet, scratch_path
from foliowalk.walks.layout import (
    DISPLACED_BY,
    LOT_SCHEMA,
    MERGED,
    PATH_SCHEMA,
    STOPPED,
    WalkResult,
)

_LOT_COLUMNS = [
    "portfolio_id",
    "ticker",
    "purchase_date",
    "purchase_price",
    "shares",
    "bought_shares",
]
_ACCOUNT_COLUMNS = ["portfolio_id", "cash", "n_sales", "n_merges", "opening_wealth"]


def _setting(name: str) -> Column:
    """Return a walk setting from ``portfolio_id``, which in this module is a struct of all the settings.

    This lets the trading operators treat each walk as a separate portfolio, and avoids a join to look up the rule.
    """
    return col(f"portfolio_id.{name}")


def _lot_order() -> list[Column]:
    """Return the sort order that every walk implementation uses to sum lots."""
    return [col("bought_shares").isNotNull(), col("purchase_date"), col("ticker")]


def simulate_stepwise(
    walks: DataFrame,
    holdings: DataFrame,
    prices: DataFrame,
    pool_sizes: dict[date, int],
    on_rebuy: str,
) -> WalkResult:
    """Simulate walks eagerly. Each walk must cover at least one of the trading days in ``pool_sizes``.

    ``prices`` has a non-null ``pool_index`` where a ticker can be drawn, and should be partitioned by date.
    """
    spark = walks.sparkSession
    days = sorted(pool_sizes)
    opening_accounts, opening_lots = _stage_opening_state(walks, holdings, days)
    first_day, last_day = opening_accounts.agg(
        F.min("first_day"), F.max(_setting("last_day"))
    ).first()

    state_dir = scratch_path(spark, "walk")
    accounts = opening_accounts.select(_ACCOUNT_COLUMNS).limit(0)
    lots = opening_lots.select(_LOT_COLUMNS).limit(0)
    for day in days[days.index(first_day) : days.index(last_day) + 1]:
        starts = col("first_day") == day
        continues = _setting("last_day") > day
        accounts = accounts.union(
            opening_accounts.filter(starts).select(_ACCOUNT_COLUMNS)
        )
        trades = _trade(
            lots.union(opening_lots.filter(starts).select(_LOT_COLUMNS)),
            accounts,
            prices,
            day,
            pool_sizes[day],
        )
        ledger = save_parquet(
            _build_ledger(trades, on_rebuy), f"{state_dir}/ledger/trade_date={day}"
        )
        path_rows = save_parquet(
            _build_path_rows(trades.accounts, ledger),
            f"{state_dir}/books/trade_date={day}",
        )
        accounts = path_rows.filter(continues).select(_ACCOUNT_COLUMNS)
        lots = ledger.filter(continues & col("reason").isNull()).select(_LOT_COLUMNS)

    def read_all_partitions(table: str, partition_df: DataFrame) -> DataFrame:
        schema = StructType(list(partition_df.schema)).add("trade_date", "date")
        return spark.read.schema(schema).parquet(f"{state_dir}/{table}")

    return _build_views(
        read_all_partitions("books", path_rows), read_all_partitions("ledger", ledger)
    )


def _stage_opening_state(
    walks: DataFrame, holdings: DataFrame, days: list[date]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the opening accounts and lots, partitioned by each walk's first trading day."""
    walk_days = F.filter(
        lit(days), lambda day: day.between(col("start_date"), col("end_date"))
    )
    with_bounds = walks.withColumns(
        {"first_day": array_min(walk_days), "last_day": array_max(walk_days)}
    )
    accounts = with_bounds.select(
        struct(*with_bounds.drop("cash", "end_date").columns).alias("portfolio_id"),
        "cash",
        lit(0).cast("bigint").alias("n_sales"),
        lit(0).cast("bigint").alias("n_merges"),
        lit(None).cast("double").alias("opening_wealth"),
        "first_day",
    )
    opening_accounts = materialize(accounts, partition_by="first_day")
    active_walks = opening_accounts.filter(col("cash").isNotNull()).select(
        col("portfolio_id").alias("walk"), _setting("portfolio_id"), "first_day"
    )
    lots = join_lookup(holdings, active_walks, "portfolio_id", "inner").withColumns(
        {"portfolio_id": col("walk"), "bought_shares": lit(None).cast("double")}
    )
    return opening_accounts, materialize(
        lots.select(*_LOT_COLUMNS, "first_day"), partition_by="first_day"
    )


def _trade(
    lots: DataFrame, accounts: DataFrame, prices: DataFrame, day: date, pool_size: int
) -> Trades:
    reason = sell_reason(
        simple_return("price", "purchase_price"),
        _setting("stop_loss"),
        _setting("gain_plateau"),
    )
    signals = mark_positions(lots, prices, day).withColumn(
        "reason", when(_setting("start_date") < day, reason)
    )
    pool = IndexedRows(
        prices.filter((col("trade_date") == day) & col("pool_index").isNotNull()),
        pool_size,
    )
    sale_order = [col("reason") != STOP_LOSS, *_lot_order()]
    return execute_trades(
        materialize(signals),
        accounts,
        pool,
        day,
        _setting("seed"),
        "portfolio_id.draw_id",
        sale_order,
    )


def _build_ledger(trades: Trades, on_rebuy: str) -> DataFrame:
    """Return every lot held during the day, with that day's price and its exit ``reason`` (null if still held)."""
    is_stopped = col("unpriced_ticker").isNotNull()
    retained = trades.kept.filter(~is_stopped).select(*_LOT_COLUMNS, "price")
    purchased = trades.purchases.withColumns(
        {"purchase_price": col("price"), "bought_shares": col("shares")}
    )
    parts = [
        (merge_positions(retained, purchased, on_rebuy), lit(None).cast("string")),
        (trades.sold, col("reason")),
        (
            retained.join(purchased, HOLDING_KEY, "left_semi"),
            lit(DISPLACED_BY[on_rebuy]),
        ),
        (trades.kept.filter(is_stopped), lit(STOPPED)),
    ]
    return reduce(
        DataFrame.union,
        (
            lots.select(*_LOT_COLUMNS, "price", reason.alias("reason"))
            for lots, reason in parts
        ),
    )


def _build_path_rows(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build each walk's path row for the day."""
    is_held = col("reason").isNull()
    valued = ledger.withColumn(
        "worth", sum_in_order(when(is_held, col("shares") * col("price")), _lot_order())
    )
    totals = valued.groupBy("portfolio_id").agg(
        F.max("worth").alias("worth"),
        count_if(is_held).alias("n_held"),
        count_if(col("reason") == MERGED).alias("n_merged"),
    )
    value = coalesce("worth", lit(0.0))
    metrics = {
        "value": value,
        "cash": col("cash"),
        "n_holdings": coalesce("n_held", lit(0)),
        "n_sales": col("n_sales") + col("n_sold"),
        "n_merges": col("n_merges") + coalesce("n_merged", lit(0)),
        "opening_wealth": coalesce("opening_wealth", value + col("cash")),
    }
    is_active = col("cash").isNotNull() & col("unpriced_ticker").isNull()
    return accounts.join(totals, "portfolio_id", "left").select(
        "portfolio_id",
        "unpriced_ticker",
        *(when(is_active, metric).alias(name) for name, metric in metrics.items()),
    )


def _build_views(path_rows: DataFrame, ledger: DataFrame) -> WalkResult:
    def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
        keys = {name: _setting(name) for name in ("portfolio_id", "copy_id")}
        return df.withColumns(keys).to(StructType.fromDDL(schema))

    day = col("trade_date")
    has_exited = col("reason").isNotNull()
    stopped_on_first_day = col("reason").eqNullSafe(STOPPED) & (
        day == _setting("first_day")
    )
    lots = ledger.filter(
        (has_exited | (day == _setting("last_day"))) & ~stopped_on_first_day
    ).withColumns(
        {
            "exit_date": when(has_exited, day),
            "exit_price": when(has_exited, col("price")),
        }
    )
    return WalkResult(
        paths=conform_to_schema(path_rows, PATH_SCHEMA),
        outcomes=conform_to_schema(
            path_rows.filter(day == _setting("last_day")), PATH_SCHEMA
        ),
        lots=conform_to_schema(lots, LOT_SCHEMA),
    )
