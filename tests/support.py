"""Helpers for building test tables and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from foliowalk.operators.quotes import QUOTE_HEADER
from foliowalk.schemas import TABLE_SCHEMAS
from foliowalk.storage.workspace import literal_table

# Disable AQE coalescing of small shuffles so that groups span tasks, as they do on large data.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table_name, rows):
    """Convert tuples to an Arrow table with the schema of the named input table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **rows):
    """Write every input table to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row):
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return repr(exact_values), [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float) or value is None
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            found != found and expected != expected
        )
    return found == expected


def assert_rows_equal(found, expected):
    """Assert that two collections of tuples are equal, ignoring row order and floating-point rounding."""
    found = sorted(found, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(expected)


def assert_tables_equal(found, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert (
        found.schema.names == expected.schema.names
        and found.schema.types == expected.schema.types
    )
    assert_rows_equal(
        zip(*found.to_pydict().values()), zip(*expected.to_pydict().values())
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def executed_plan(df):
    """Execute a DataFrame and return its final AQE physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def prices_table(spark, rows):
    return literal_table(spark, rows, "ticker string, trade_date date, price double")


def march(day):
    return date(2018, 3, day)


def price_histories_table(spark, **prices):
    """Build a price table from each ticker's daily prices, starting on 2018-03-01. None skips a day."""
    daily_prices = (
        (ticker, day, price)
        for ticker, series in prices.items()
        for day, price in enumerate(series, 1)
    )
    return prices_table(
        spark,
        [
            (ticker, march(day), float(price))
            for ticker, day, price in daily_prices
            if price is not None
        ],
    )


def holdings_table(spark, rows):
    return literal_table(
        spark,
        rows,
        "portfolio_id bigint, ticker string, purchase_date date, shares double",
    )


def accounts_table(spark, rows):
    return literal_table(spark, rows, "portfolio_id bigint, cash double")


def read_part_lines(directory):
    """Return the lines of a directory's part files, concatenated in filename order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def write_quote_file(path, adjusted_closes, saved_at):
    """Write one ticker's quote CSV with the given daily adjusted closes and modification time."""
    lines = [
        f"{day},98.0,100.0,97.0,99.0,{price},1000,0.0000,1.0000"
        for day, price in adjusted_closes.items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join([QUOTE_HEADER, *lines, ""]).encode())
    os.utime(path, (saved_at, saved_at))
