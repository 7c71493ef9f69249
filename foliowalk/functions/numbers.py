"""Predicates and aggregate helpers for doubles that account for Spark ordering NaN above infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, stddev_samp, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    column = as_column(column)
    return (column > -math.inf) & (column < math.inf)


def is_positive(column: Column | str) -> Column:
    """Return whether the value is finite and positive. Uses two plain comparisons to allow predicate pushdown."""
    column = as_column(column)
    return (column > 0.0) & (column < math.inf)


def is_constant(column: Column | str) -> Column:
    """Aggregate: return whether all values in the group are equal, without the rounding error of a variance check."""
    return F.min(column) == F.max(column)


def sample_stddev(column: Column | str) -> Column:
    """Aggregate: return the sample standard deviation, null for a single value and exactly 0 for a constant group."""
    return when(
        count(column) > 1, when(is_constant(column), 0.0).otherwise(stddev_samp(column))
    )


def _tail_size(tail_divisor: int) -> Column:
    return ceil(col("group_size") / tail_divisor)


def tail_quantile(column: str, tail_divisor: int) -> Column:
    """Aggregate over ranked rows: return the value at ``rank`` ``ceil(group_size / tail_divisor)``, e.g. VaR."""
    return F.max(when(col("rank") == _tail_size(tail_divisor), col(column)))


def tail_mean(column: str, tail_divisor: int) -> Column:
    """Aggregate over ranked rows: return the mean up to and including the cutoff rank, e.g. expected shortfall."""
    return avg(when(col("rank") <= _tail_size(tail_divisor), col(column)))
