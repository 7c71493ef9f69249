"""Joins and row replication that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from foliowalk.storage.workspace import is_local

BROADCAST_SETTING = "spark.foliowalk.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024**2

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COPIES_PER_CHUNK = 250


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of market data that may be broadcast to Python workers instead of joined."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster. Local mode ignores Spark's default of 200 shuffle partitions."""
    n_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        return n_cores
    return max(n_cores, int(spark.conf.get(_PARTITIONS_SETTING)))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across the cluster before a step that is compute-heavy relative to its input size.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce small partitions.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    AQE broadcasts ``lookup_df`` if its runtime size is small and otherwise splits the skewed partitions of ``df``.
    Skew join optimization applies only if both sides are shuffled for the join itself, which is not the case for a
    table just aggregated on the same key. Prepending a hash to the join keys forces that shuffle, and lets the
    join's sort compare one number instead of strings.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = {"_key_hash": xxhash64(*join_keys)}
    return (
        df.withColumns(key_hash)
        .join(lookup_df.withColumns(key_hash), [*key_hash, *join_keys], how)
        .drop(*key_hash)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_in_list_size: int = 1000
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``.

    Small key sets use an ``IN`` filter instead of a semi join, so predicate pushdown can skip pages of sorted data.
    """
    key_values = [
        value for (value,) in keys_df.select(key).distinct().take(max_in_list_size + 1)
    ]
    if len(key_values) <= max_in_list_size:
        return df.filter(col(key).isin(key_values))
    return join_lookup(df, keys_df.select(key).distinct(), key, "left_semi").select(
        *df.columns
    )


def replicate_rows(
    df: DataFrame, key: str, count_col: str, index_col: str, first: Column | int = 0
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies in ``index_col`` starting at ``first``.

    Each row's index range is split into chunks that are shuffled before being exploded, so a row with a large
    count is expanded across many tasks.
    """
    last_index = col(count_col).cast("bigint") + (first - 1)
    chunk_starts = sequence(
        lit(first).cast("bigint"), last_index, lit(_COPIES_PER_CHUNK)
    )
    chunks = repartition_by_keys(
        df.filter(col(count_col) > 0).withColumn("_start", explode(chunk_starts)),
        key,
        "_start",
    )
    indices = sequence(
        "_start", least(col("_start") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return chunks.withColumn(index_col, explode(indices)).drop("_start")
