"""The stored price table: CSV with the header ``ticker,timestamp,adjusted_close``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
)

from foliowalk.operators.prices import filter_period, parse_prices
from foliowalk.schemas import PRICE_LOADS_SCHEMA
from foliowalk.settings import Period
from foliowalk.sources.tables import is_parquet
from foliowalk.storage.files import exists, publish_text
from foliowalk.storage.workspace import literal_table

# Dates and prices are read as strings and parsed strictly afterwards; Spark's CSV parser is more lenient.
PRICE_CSV_SCHEMA = "ticker string, timestamp string, adjusted_close string"

# Tickers are compared exactly, so surrounding whitespace must be preserved on read and write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Marker file for tables with a line break in a ticker. Only these need multiLine mode, which disables file splitting.
_MULTILINE_MARKER = "_MULTILINE"
# Spark reports file URIs with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = "^[^/]*/+"
# Exclusive upper bounds on file size and on lines per task.
_MAX_FILE_BYTES, _MAX_LINES = 2**46, 2**33


def write_prices(prices: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``ticker, trade_date, price`` as a price CSV. The output directory must not already exist.

    Set ``single_file`` for tools that accept only one file. All rows are then written by a single task.
    """
    output_df = prices.select(
        "ticker",
        col("trade_date").alias("timestamp"),
        col("price").alias("adjusted_close"),
    )
    observation = Observation()
    has_line_break = col("ticker").contains("\n") | col("ticker").contains("\r")
    observed_df = (output_df.repartition(1) if single_file else output_df).observe(
        observation, count_if(has_line_break).alias("n_breaks")
    )
    observed_df.write.csv(path, mode="error", **_CSV_OPTIONS)
    if observation.get["n_breaks"]:
        publish_text(prices.sparkSession, f"{path}/{_MULTILINE_MARKER}", "")


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read
    if exists(spark, f"{path}/{_MULTILINE_MARKER}"):
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(
        path,
        schema=PRICE_CSV_SCHEMA,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def _parse_csv_rows(raw_df: DataFrame) -> DataFrame:
    renamed_df = raw_df.withColumnsRenamed(
        {"timestamp": "trade_date", "adjusted_close": "price"}
    )
    return parse_prices(renamed_df.fillna("", ["ticker"]))


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read a price CSV as ``ticker, trade_date, price``, failing on an invalid header, date or price."""
    return _parse_csv_rows(_scan_csv(spark, path))


def read_price_loads(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read price loads from a ``.parquet`` table or a price CSV. For CSV, ``row_id`` follows file name and line order.

    The ``period`` filter is pushed down to the scan. ISO dates sort lexicographically, so rows outside the period are
    neither parsed nor validated.
    """
    if is_parquet(path):
        loads = spark.read.schema(PRICE_LOADS_SCHEMA).parquet(path)
        return filter_period(loads, period) if period else loads

    raw_df = _scan_csv(spark, path)
    file_names = sorted(
        re.sub(_URI_SCHEME_PATTERN, "", uri) for uri in raw_df.inputFiles()
    )
    file_lookup = literal_table(
        spark, enumerate(file_names), "file_number bigint, file_name string"
    )
    if period:
        raw_df = raw_df.filter(
            col("timestamp").between(period.start.isoformat(), period.end.isoformat())
        )
    position_columns = {
        "file_name": regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, ""),
        "block_start": col("_metadata.file_block_start"),
        "line": monotonically_increasing_id() % _MAX_LINES,
    }
    # A numeric row ID, unlike a struct, lets Spark select the latest row with a hash aggregation and avoid a sort.
    file_number = coalesce(
        "file_number", raise_error(concat(lit("unlisted price file "), "file_name"))
    )
    row_id = (
        file_number.cast("decimal(10, 0)") * _MAX_FILE_BYTES + col("block_start")
    ) * _MAX_LINES + col("line")
    indexed_df = raw_df.withColumns(position_columns).join(
        file_lookup, "file_name", "left"
    )
    return _parse_csv_rows(indexed_df.select(row_id.alias("row_id"), *raw_df.columns))
