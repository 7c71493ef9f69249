"""Point-in-time exposure, concentration, liquidity and return metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    exp,
    greatest,
    grouping,
    least,
    lit,
    log,
    raise_error,
    row_number,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_divide,
    when,
)

from foliowalk.functions.numbers import is_positive
from foliowalk.operators.holdings import (
    HOLDING_KEY,
    mark_positions,
    with_purchase_price,
)
from foliowalk.operators.skew import join_lookup
from foliowalk.operators.universe import UNKNOWN_SECTOR
from foliowalk.storage.workspace import materialize

ROLLUP_LABEL = "*"


def exposures(holdings: DataFrame, prices: DataFrame, day: date) -> DataFrame:
    """Return ``portfolio_id, ticker, exposure``: the market value of holdings with shares and a price on ``day``."""
    marked = mark_positions(holdings.filter(col("shares") > 0), prices, day).filter(
        col("price").isNotNull()
    )
    return marked.select(*HOLDING_KEY, col("market_value").alias("exposure"))


def sector_exposure(holding_exposures: DataFrame, sectors: DataFrame) -> DataFrame:
    """Roll up exposure, distinct portfolio count and share of total at each ``grain``: ticker, sector and all."""
    with_sector = join_lookup(holding_exposures, sectors, "ticker").fillna(
        UNKNOWN_SECTOR, ["sector"]
    )
    grain = (
        when(grouping("ticker") == 0, "ticker")
        .when(grouping("sector") == 0, "sector")
        .otherwise("all")
    )
    totals = materialize(
        with_sector.rollup("sector", "ticker").agg(
            grain.alias("grain"),
            F.sum("exposure").alias("exposure"),
            count_distinct("portfolio_id").alias("n_portfolios"),
        )
    )
    grand_total = totals.filter(col("grain") == "all").select("exposure").scalar()
    return totals.fillna(ROLLUP_LABEL, ["sector", "ticker"]).select(
        "grain",
        "sector",
        "ticker",
        "exposure",
        "n_portfolios",
        try_divide("exposure", grand_total).alias("share"),
    )


def top_holders(holdings: DataFrame, n_top: int = 5) -> DataFrame:
    """Return each ticker's largest holders and their fraction of its held shares; ties go to the lower portfolio id."""
    held = holdings.filter(col("shares") > 0)
    totals = held.groupBy("ticker").agg(F.sum("shares").alias("all_shares"))
    # Spark also applies the per-ticker top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("shares"), "portfolio_id")
    )
    top = (
        held.withColumn("holder_rank", rank)
        .filter(col("holder_rank") <= n_top)
        .join(totals, "ticker")
    )
    held_share = (col("shares") / col("all_shares")).alias("held_share")
    return top.select("ticker", "holder_rank", "portfolio_id", "shares", held_share)


def portfolio_concentration(holding_exposures: DataFrame) -> DataFrame:
    """Compute each portfolio's largest weight and effective number of holdings (inverse Herfindahl index)."""
    exposure = col("exposure")
    n_holdings = count("*")
    total = F.sum(exposure)
    effective_holdings = try_divide(total * total, F.sum(exposure * exposure))
    return holding_exposures.groupBy("portfolio_id").agg(
        n_holdings.cast("int").alias("n_holdings"),
        F.min(struct(-exposure, "ticker"))["ticker"].alias("top_ticker"),
        try_divide(F.max(exposure), total).alias("top_weight"),
        least(greatest(effective_holdings, lit(1.0)), n_holdings).alias(
            "effective_holdings"
        ),
    )


def days_to_liquidate(
    signals: DataFrame, quotes: DataFrame, day: date, window: int = 20
) -> DataFrame:
    """Divide each ticker's shares to sell by its mean volume over the last ``window`` quotes before ``day``.

    ``quotes`` must have one row per ticker and day.
    """
    orders = signals.groupBy("ticker").agg(
        count("*").alias("n_orders"), F.sum("shares").alias("shares_to_sell")
    )
    volumes = (
        quotes.filter((col("trade_date") < day) & col("volume").isNotNull())
        .withColumn(
            "age",
            row_number().over(Window.partitionBy("ticker").orderBy(desc("trade_date"))),
        )
        .filter(col("age") <= window)
        .groupBy("ticker")
        .agg(avg("volume").alias("mean_volume"))
    )
    days_needed = try_divide("shares_to_sell", "mean_volume")
    return orders.join(volumes, "ticker", "left").withColumn("days_needed", days_needed)


def approx_distinct_holders(positions: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct portfolio counts per ticker and overall from raw position rows, shuffling only sketches.

    A theta sketch keeps the smallest hashes, so its estimate is unaffected by row order or duplicates.
    It is exact up to ``2 ** log2_entries`` portfolios, and by default has a standard error below 1% beyond that.
    """
    n_portfolios = theta_sketch_estimate(theta_sketch_agg("portfolio_id", log2_entries))
    counts = (
        positions.filter(is_positive("shares"))
        .rollup("ticker")
        .agg(
            (grouping("ticker") == 1).alias("overall"),
            count("*").alias("n_rows"),
            n_portfolios.alias("n_portfolios"),
        )
    )
    return counts.fillna(ROLLUP_LABEL, ["ticker"]).select(
        "overall", "ticker", "n_rows", "n_portfolios"
    )


def _solve_log_growth(
    flows: Column, value: Column, max_steps: int = 60, tolerance: float = 1e-12
) -> Column:
    """Solve for the x at which ``cost * exp(x * age)``, summed over the cash flows, equals ``value``.

    The log of that sum is convex and increasing in x, so Newton's method converges to the root from any upper bound.
    The initial guess is the lowest rate at which a single flow reaches ``value``, an upper bound that avoids overflow.
    """

    def apply_newton_step(state: Column, _: Column) -> Column:
        def accumulate_flow(acc: Column, flow: Column) -> Column:
            future_value = flow["cost"] * exp(state["x"] * flow["age"])
            slope = acc["slope"] + future_value * flow["age"]
            return struct(
                (acc["worth"] + future_value).alias("worth"), slope.alias("slope")
            )

        def update_state(acc: Column) -> Column:
            step = (log(acc["worth"]) - log(value)) * try_divide(
                acc["worth"], acc["slope"]
            )
            return struct((state["x"] - step).alias("x"), step.alias("step"))

        zero = struct(lit(0.0).alias("worth"), lit(0.0).alias("slope"))
        return when(
            state["step"] > tolerance,
            aggregate(flows, zero, accumulate_flow, update_state),
        ).otherwise(state)

    upper_bound = array_min(
        transform(flows, lambda flow: (log(value) - log(flow["cost"])) / flow["age"])
    )
    initial_state = struct(upper_bound.alias("x"), lit(1.0).alias("step"))
    convergence_error = raise_error(
        f"the rate of return has not converged after {max_steps} steps"
    )

    def require_converged(state: Column) -> Column:
        return when(state["step"] > tolerance, convergence_error).otherwise(state["x"])

    return aggregate(
        sequence(lit(1), lit(max_steps)),
        initial_state,
        apply_newton_step,
        require_converged,
    )


def portfolio_irr(holdings: DataFrame, prices: DataFrame, day: date) -> DataFrame:
    """Compute each portfolio's money-weighted return: the ``daily_growth`` that compounds its cost to its value.

    Holdings are first aggregated by purchase date, so even the largest portfolio has at most one cash flow per day.
    """
    prior_holdings = holdings.filter((col("shares") > 0) & (col("purchase_date") < day))
    flows = (
        mark_positions(with_purchase_price(prior_holdings, prices), prices, day)
        .filter(col("price").isNotNull() & col("purchase_price").isNotNull())
        .groupBy("portfolio_id", datediff(lit(day), "purchase_date").alias("age"))
        .agg(
            F.sum(col("shares") * col("purchase_price")).alias("cost"),
            F.sum("market_value").alias("value"),
        )
    )
    portfolios = flows.groupBy("portfolio_id").agg(
        F.sum("cost").alias("cost"),
        F.sum("value").alias("value"),
        collect_list(struct("age", "cost")).alias("flows"),
    )
    growth = when(col("value") == col("cost"), 1.0).otherwise(
        exp(_solve_log_growth(col("flows"), col("value")))
    )
    return portfolios.select(
        "portfolio_id", "cost", "value", growth.alias("daily_growth")
    )
