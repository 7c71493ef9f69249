"""Shared column expressions, and helpers for passing input columns through operators without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

from foliowalk.operators.skew import task_count

# Words are separated by ASCII whitespace only, as in ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 as a compact shuffle key. Null is treated as empty."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1``, etc. to avoid collisions with an operator's internal columns."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def pack_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given expressions and pack all input columns into a ``row`` struct."""
    return df.select(
        *(column.alias(name) for name, column in columns.items()),
        struct("*").alias("row"),
    )


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group rows by a zero-based sequential id and assign the groups to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks several groups and others none.
    """
    n_tasks = min(n_groups, 4 * task_count(df.sparkSession))
    assigned_df = df.withColumn("task", (col(group_col) % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", group_col)
