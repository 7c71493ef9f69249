"""Read and write value paths as headerless ``id,yyyy-MM-dd,value`` text files.

Lines are globally sorted and written in parallel. Concatenating a directory's files in name order yields lines
ordered by ID, then date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from foliowalk.functions.text import csv_line
from foliowalk.operators.ordering import (
    ROW_INDEX_COLUMN,
    PARTITION_ID_COLUMN,
    with_rank,
)
from foliowalk.storage.workspace import materialize


def write_paths(
    value_paths: DataFrame,
    path: str,
    id_column: str = "trial_id",
    folder_per: str | None = None,
) -> None:
    """Write one line per non-null ``value``. The output directory must not already exist.

    If ``folder_per`` is set, the output is partitioned by that column into ``column=value`` subdirectories.
    """
    partition_columns = [folder_per] if folder_per else []
    lines = (
        value_paths.filter(col("value").isNotNull())
        .orderBy(*partition_columns, id_column, "trade_date")
        .select(
            *partition_columns, csv_line(id_column, "trade_date", "value").alias("line")
        )
    )
    lines.write.mode("error").partitionBy(*partition_columns).text(path)


def read_paths(
    spark: SparkSession, path: str, id_column: str = "trial_id"
) -> DataFrame:
    """Read a directory of value paths as ``id_column, trade_date, value``, failing on malformed lines."""
    return spark.read.csv(
        path,
        schema=f"{id_column} bigint, trade_date date, value double",
        mode="FAILFAST",
    )


def read_run_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read value paths partitioned by ``run_id``. ``line_no`` is the 1-based line number across each run's files."""
    schema = "trial_id bigint, trade_date date, value double, run_id bigint"
    lines = spark.read.csv(path, schema=schema, mode="FAILFAST").withColumns(
        {
            PARTITION_ID_COLUMN: struct(
                "_metadata.file_name", "_metadata.file_block_start"
            ),
            ROW_INDEX_COLUMN: monotonically_increasing_id(),
        }
    )
    indexed_lines = with_rank(materialize(lines), ["run_id"])
    return indexed_lines.select(
        "run_id", "trial_id", "trade_date", "value", col("rank").alias("line_no")
    )
