"""Read index constituents from a headerless ``ticker,company,sector`` text file, and read and write ticker lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from foliowalk.operators.ordering import (
    ROW_INDEX_COLUMN,
    PARTITION_ID_COLUMN,
    with_rank,
)
from foliowalk.schemas import CONSTITUENTS_SCHEMA
from foliowalk.sources.tables import is_parquet
from foliowalk.storage.workspace import materialize


def read_member_lines(
    spark: SparkSession, source: str, header: bool = False
) -> DataFrame:
    """Read ``line_id, line_text`` from a text file or from a ``.parquet`` table with those columns.

    If ``header`` is true, the first line of a text file is skipped.
    """
    if is_parquet(source):
        return spark.read.schema(CONSTITUENTS_SCHEMA).parquet(source)
    lines = spark.read.text(source).select(
        col("value").alias("line_text"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias(
            PARTITION_ID_COLUMN
        ),
        monotonically_increasing_id().alias(ROW_INDEX_COLUMN),
    )
    indexed_lines = with_rank(materialize(lines), []).select(
        col("rank").alias("line_id"), "line_text"
    )
    return indexed_lines.filter(col("line_id") > 1) if header else indexed_lines


def write_tickers(universe: DataFrame, path: str) -> None:
    """Write the tickers as comma-terminated text. The output directory must not already exist."""
    universe.select("ticker").write.mode("error").text(path, lineSep=",")


def read_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated ticker list."""
    return spark.read.text(path, lineSep=",").select(col("value").alias("ticker"))
