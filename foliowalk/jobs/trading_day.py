"""Batch jobs for a single trading day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from foliowalk.operators.holdings import HOLDING_COLUMNS, HOLDING_KEY
from foliowalk.operators.signals import (
    HoldingsSplit,
    position_returns,
    split_holdings,
    with_sell_reason,
)
from foliowalk.operators.trading import RebalanceResult, rebalance
from foliowalk.settings import Rule
from foliowalk.sources.tables import table_path
from foliowalk.storage.files import require_absent
from foliowalk.storage.workspace import save_parquet, save_report


def mark_to_market(
    holdings: DataFrame, prices: DataFrame, day: date, output_dir: str
) -> DataFrame:
    """Write each holding's value and return to ``returns``, and report holdings with no price in ``unpriced``."""
    require_absent(holdings.sparkSession, output_dir)
    returns = save_parquet(
        position_returns(holdings, prices, day), f"{output_dir}/returns"
    )
    unpriced = returns.filter(col("price").isNull()).select(
        *HOLDING_KEY, lit(day).alias("trade_date")
    )
    save_report(unpriced, f"{output_dir}/unpriced", f"holdings have no price on {day}")
    return returns


def screen_holdings(
    holdings: DataFrame,
    prices: DataFrame,
    day: date,
    output_dir: str,
    rule: Rule = Rule(),
) -> HoldingsSplit:
    """Write each holding with its return and sell reason, partitioned into ``side=sell`` and ``side=keep``."""
    require_absent(holdings.sparkSession, output_dir)
    signals = with_sell_reason(position_returns(holdings, prices, day), rule).select(
        *HOLDING_COLUMNS, "ret", "reason"
    )
    side = when(col("reason").isNull(), "keep").otherwise("sell")
    return split_holdings(
        save_parquet(signals.withColumn("side", side), output_dir, partition_by="side")
    )


def run_rebalance(
    holdings: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    day: date,
    output_dir: str,
    rule: Rule = Rule(),
) -> RebalanceResult:
    """Rebalance for one day, and report in ``blocked`` the unpriced holdings that prevented an account from trading.

    The updated positions and accounts use the input directory layout, so the next day's run can read them directly.
    """
    require_absent(holdings.sparkSession, output_dir)
    rebalanced = rebalance(holdings, accounts, prices, day, rule)
    positions = rebalanced.holdings.select(
        monotonically_increasing_id().alias("lot_id"), "*"
    )
    return RebalanceResult(
        holdings=save_parquet(positions, table_path(output_dir, "positions")).drop(
            "lot_id"
        ),
        accounts=save_parquet(rebalanced.accounts, table_path(output_dir, "accounts")),
        blocked=save_report(
            rebalanced.blocked,
            f"{output_dir}/blocked",
            f"holdings unpriced on {day} block their accounts",
        ),
    )
