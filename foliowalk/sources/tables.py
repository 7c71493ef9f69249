"""Batch and streaming readers for the Parquet input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.schemas import TABLE_SCHEMAS
from foliowalk.storage.files import is_file

# By default, a file stream ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension. Multi-format readers use this to detect the format."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``. The path may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # File streams accept only directories and glob patterns, so convert a single file's path to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)
