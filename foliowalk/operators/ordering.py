"""Skew-resistant ranks, lags and running sums within groups of any size.

A window function sorts each group in a single task. These operators range-partition and sort the whole table instead,
which spreads a large group across many tasks. Each partition is processed independently, and per-partition aggregates
propagate the results across partition boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from foliowalk.operators.skew import task_count
from foliowalk.storage.workspace import materialize

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_place"


class IndexedRows(NamedTuple):
    """A DataFrame with a zero-based row index, and its row count."""

    rows: DataFrame
    size: int


def sort_into_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, and add each row's partition ID and a monotonically increasing row index.

    ``order_by`` must be unique within a group. The result is materialized because Spark samples to choose range
    boundaries, so recomputing it could produce different partitions.
    """
    position_cols = {
        PARTITION_ID_COLUMN: spark_partition_id(),
        ROW_INDEX_COLUMN: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))


def with_rank(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the one-based ``rank`` within each group and ``group_size`` to the output of :func:`sort_into_partitions`."""
    group_window = Window.partitionBy(*keys)
    partition_stats = sorted_df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        count("*").alias("n_rows"), F.max(ROW_INDEX_COLUMN).alias("last_place")
    )
    offsets = partition_stats.select(
        *keys,
        PARTITION_ID_COLUMN,
        (
            F.sum("n_rows").over(group_window.orderBy(PARTITION_ID_COLUMN))
            - col("last_place")
        ).alias("_shift"),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    # Materializing the offsets gives Spark their size, so it can join them without reshuffling the sorted rows.
    ranked = sorted_df.join(
        materialize(offsets), [*keys, PARTITION_ID_COLUMN]
    ).withColumn("rank", col(ROW_INDEX_COLUMN) + col("_shift"))
    return ranked.drop(PARTITION_ID_COLUMN, ROW_INDEX_COLUMN, "_shift")


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's exact one-based ``rank`` within its group, and the ``group_size``."""
    return with_rank(sort_into_partitions(df, keys, order_by), keys)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> IndexedRows:
    """Add a global zero-based row index. Per-partition counts are collected to the driver to avoid a join."""
    sorted_df = sort_into_partitions(df, [], order_by)
    partition_stats = sorted(
        sorted_df.groupBy(PARTITION_ID_COLUMN)
        .agg(F.min(ROW_INDEX_COLUMN), count("*"))
        .collect()
    )
    offsets = [0] * (
        partition_stats[-1][PARTITION_ID_COLUMN] + 1 if partition_stats else 0
    )
    total_rows = 0
    for partition_id, first_index, n_rows in partition_stats:
        offsets[partition_id], total_rows = (
            total_rows - first_index,
            total_rows + n_rows,
        )
    offset_array = from_json(lit(json.dumps(offsets)), "array<bigint>")
    return IndexedRows(
        sorted_df.withColumn(
            output_col, col(ROW_INDEX_COLUMN) + offset_array[col(PARTITION_ID_COLUMN)]
        ).drop(PARTITION_ID_COLUMN, ROW_INDEX_COLUMN),
        total_rows,
    )


def _repartition_by_slice(sorted_df: DataFrame) -> DataFrame:
    """Assign range partitions to tasks round-robin. A window's hash partitioning would distribute them unevenly."""
    return sorted_df.repartitionById(
        task_count(sorted_df.sparkSession), PARTITION_ID_COLUMN
    )


def with_lag(
    sorted_df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's value of ``input_col``, which must have no nulls. Each group's first row gets null."""
    last_values = sorted_df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        max_by(input_col, ROW_INDEX_COLUMN).alias("last")
    )
    boundary_values = last_values.select(
        *keys,
        PARTITION_ID_COLUMN,
        lag("last")
        .over(Window.partitionBy(*keys).orderBy(PARTITION_ID_COLUMN))
        .alias("_carried"),
    )
    local_lags = _repartition_by_slice(sorted_df).withColumn(
        output_col,
        lag(input_col).over(
            Window.partitionBy(*keys, PARTITION_ID_COLUMN).orderBy(ROW_INDEX_COLUMN)
        ),
    )
    joined = local_lags.join(
        boundary_values.filter(col("_carried").isNotNull()),
        [*keys, PARTITION_ID_COLUMN],
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        PARTITION_ID_COLUMN, ROW_INDEX_COLUMN, "_carried"
    )


def with_running_sums(
    sorted_df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, PARTITION_ID_COLUMN)
        .orderBy(ROW_INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = sorted_df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in exprs
        )
    )
    local_sums = _repartition_by_slice(sorted_df).withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
    )
    joined = local_sums.join(
        totals.select(*keys, PARTITION_ID_COLUMN, offsets.alias("_before")),
        [*keys, PARTITION_ID_COLUMN],
    )
    running_sums = joined.withColumns(
        {name: col(name) + col("_before")[name] for name in exprs}
    )
    return running_sums.drop(PARTITION_ID_COLUMN, ROW_INDEX_COLUMN, "_before")
