"""Column expressions for the trading rule: sell signals and random draws of replacement tickers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring, try_divide, when

from foliowalk.functions.numbers import as_column
from foliowalk.settings import Rule

STOP_LOSS = "stop_loss"
GAIN_PLATEAU = "gain_plateau"
SELL_REASONS = (STOP_LOSS, GAIN_PLATEAU)


def simple_return(price: Column | str, purchase_price: Column | str) -> Column:
    """Compute the return as a fraction, or null if the purchase price is missing.

    Subtracting before dividing puts 100 -> 90 and 100 -> 110 exactly on the sell thresholds;
    ``price / purchase_price - 1`` would miss both due to floating-point rounding.
    """
    purchase_price = as_column(purchase_price)
    return try_divide(as_column(price) - purchase_price, purchase_price)


def is_stop_loss(
    ret: Column | str, threshold: Column | float = Rule.stop_loss
) -> Column:
    """Check whether a return is at or below the stop-loss threshold."""
    return as_column(ret) <= threshold


def is_gain_plateau(
    ret: Column | str, threshold: Column | float = Rule.gain_plateau
) -> Column:
    """Check whether a return is between zero and the threshold, inclusive."""
    return as_column(ret).between(0.0, threshold)


def sell_reason(
    ret: Column | str, stop_loss: Column | float, gain_plateau: Column | float
) -> Column:
    """Map a holding's return to its sell reason, or null if the holding is kept."""
    return when(is_stop_loss(ret, stop_loss), STOP_LOSS).when(
        is_gain_plateau(ret, gain_plateau), GAIN_PLATEAU
    )


def draw_digest(*key_parts: Column | date | int) -> Column:
    """Return the MD5 hex digest of the key parts joined by ``|``.

    Each draw is a pure function of its key, so it is independent of partitioning and task retries,
    and adding trials never changes earlier ones.
    """
    return md5(concat_ws("|", *(lit(part).cast("string") for part in key_parts)))


def draw_number(*key_parts: Column | date | int) -> Column:
    """Return a uniformly distributed 60-bit integer from the first 15 hex digits of :func:`draw_digest`."""
    return conv(substring(draw_digest(*key_parts), 1, 15), 16, 10).cast("bigint")


def draw_index(
    seed: Column | int,
    draw_id: Column | int,
    day: Column | date,
    slot: Column | int,
    pool_size: Column | int,
) -> Column:
    """Draw a zero-based index into the day's candidate pool for one purchase slot of a portfolio or trial."""
    return draw_number(seed, draw_id, day, slot) % pool_size
