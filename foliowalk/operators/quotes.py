"""Validate and parse the contents of downloaded quote files.

Downloads are saved without validation, so a file may contain an error message, be truncated or have malformed lines.
A file is valid if its name ends in ``.csv`` and its first line is the quote header. A data line is valid if it has
nine fields, a valid date and a positive adjusted close. Invalid files and lines are rejected without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode_outer,
    product,
    replace,
    row_number,
    size,
    split,
    struct,
    trunc,
    try_divide,
    try_sum,
    when,
)

from foliowalk.functions.numbers import is_positive
from foliowalk.functions.text import (
    parse_day,
    parse_integer,
    parse_number,
    ticker_from_path,
)
from foliowalk.operators.prices import PRICE_KEY

# Quote file columns and their types, in file order.
QUOTE_SCHEMA = {
    "timestamp": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "adjusted_close": "double",
    "volume": "bigint",
    "dividend_amount": "double",
    "split_coefficient": "double",
}
QUOTE_HEADER = ",".join(QUOTE_SCHEMA)

_PARSERS = {"date": parse_day, "double": parse_number, "bigint": parse_integer}
_MEASURES = list(QUOTE_SCHEMA)[1:]


def file_reject_reason() -> Column:
    """Return the file-level reject reason (``not_csv``, ``empty`` or ``bad_header``), or null for a valid file."""
    body = col("body")
    has_header = (
        (body == QUOTE_HEADER)
        | body.startswith(QUOTE_HEADER + "\n")
        | body.startswith(QUOTE_HEADER + "\r\n")
    )
    return (
        when(~col("file_path").endswith(".csv"), "not_csv")
        .when(body.isNull() | (body == ""), "empty")
        .when(~has_header, "bad_header")
    )


def _parse_field(name: str) -> Column:
    return _PARSERS[QUOTE_SCHEMA[name]](get("fields", list(QUOTE_SCHEMA).index(name)))


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with a reject ``reason`` that is null for valid lines.

    An invalid file produces a single row with the file-level reject reason and null line columns. So does a
    header-only file, with the reason ``no_quotes``.
    """
    lines = when(
        col("fault").isNull(), split(replace("body", lit("\r\n"), lit("\n")), "\n")
    )
    is_header_only = col("body").rlike(rf"^{QUOTE_HEADER}(?:\r?\n)*+\z")
    exploded = (
        files.withColumn(
            "fault", coalesce(file_reject_reason(), when(is_header_only, "no_quotes"))
        )
        .withColumn("ticker", ticker_from_path("file_path"))
        .select(
            "file_id",
            "file_path",
            "ticker",
            "fault",
            posexplode_outer(lines).alias("place", "line_text"),
        )
        .filter(col("place").isNull() | ((col("place") > 0) & (col("line_text") != "")))
        .withColumn("fields", split("line_text", ","))
    )
    # Passing the parsed values through a generator (inline) stops Spark from reparsing them in each downstream filter.
    parsed = struct(
        size("fields").alias("n_fields"),
        _parse_field("timestamp").alias("trade_date"),
        _parse_field("adjusted_close").alias("price"),
    )
    reason = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("n_fields") != len(QUOTE_SCHEMA), "field_count")
        .when(col("trade_date").isNull(), "bad_day")
        .when(col("price").isNull() | ~is_positive("price"), "bad_price")
    )
    parsed_lines = exploded.select("*", inline(array(parsed)))
    return parsed_lines.withColumns(
        {"line_no": col("place") + 1, "reason": reason}
    ).drop("fault", "place", "n_fields")


def validate_price_lines(files: DataFrame) -> DataFrame:
    """Validate lines and prune them for storage, keeping parsed prices and the raw text of rejected lines only."""
    validated = validate_lines(files).withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )
    return validated.drop("fields")


def valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated.filter(col("reason").isNull())


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rejected lines and files with their ``reason``. File-level rejects have a null ``line_no``."""
    return validated.filter(col("reason").isNotNull()).select(
        "file_id", "file_path", "line_no", "line_text", "reason"
    )


def read_quotes(files: DataFrame) -> DataFrame:
    """Parse valid lines into typed quotes with file ID, line number and ticker. Unparseable numbers become null."""
    measures = [
        (col("price") if name == "adjusted_close" else _parse_field(name)).alias(name)
        for name in _MEASURES
    ]
    return valid_lines(validate_lines(files)).select(
        "file_id", "line_no", "ticker", "trade_date", *measures
    )


def project_prices(quotes: DataFrame) -> DataFrame:
    """Select ``ticker, trade_date, price`` from quotes, using the adjusted close as the price."""
    return quotes.select("ticker", "trade_date", col("adjusted_close").alias("price"))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the last line of the highest ``file_id``. This is idempotent."""
    dedupe_window = Window.partitionBy(*PRICE_KEY).orderBy(
        desc("file_id"), desc("line_no")
    )
    # Spark also applies the window group limit before the shuffle, so duplicate downloads cause no skew.
    return (
        quotes.withColumn("_age", row_number().over(dedupe_window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, valid and invalid line counts, and the date range of its valid lines."""
    is_valid = col("reason").isNull()
    is_line = col("line_no").isNotNull()
    counts = (
        validate_lines(files)
        .groupBy("file_id", when(~is_line, col("reason")).alias("fault"))
        .agg(
            count_if(is_valid).alias("n_valid"),
            count_if(is_line & ~is_valid).alias("n_invalid"),
            F.min(when(is_valid, col("trade_date"))).alias("first_date"),
            F.max(when(is_valid, col("trade_date"))).alias("last_date"),
        )
    )
    status_from_counts = (
        when(col("n_valid") == 0, "no_quotes")
        .when(col("n_invalid") > 0, "damaged")
        .otherwise("ok")
    )
    status = coalesce("fault", status_from_counts).alias("status")
    return counts.select(
        "file_id", status, "n_valid", "n_invalid", "first_date", "last_date"
    )


def check_adjusted_closes(
    quotes: DataFrame, rel_tol: float = 0.001, abs_tol: float = 0.0001
) -> DataFrame:
    """Recompute each file's adjusted closes from its closes, dividends and splits, and flag mismatches.

    A dividend or split adjusts all earlier prices, so each close is multiplied by the factors of all later dates.
    """
    close = col("close")
    split_ratio = coalesce(nullif("split_coefficient", lit(0.0)), lit(1.0))
    factor = try_divide(
        close, (close + coalesce("dividend_amount", lit(0.0))) * split_ratio
    )
    daily_quotes = (
        quotes.filter(close > 0)
        .withColumn("factor", factor)
        .repartition("file_id")
        .groupBy("file_id", "ticker", "trade_date")
        .agg(
            *(
                max_by(name, "line_no").alias(name)
                for name in ("close", "adjusted_close", "factor")
            )
        )
    )
    later_dates_window = (
        Window.partitionBy("file_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recomputed = daily_quotes.withColumn(
        "rebuilt",
        close * coalesce(product("factor").over(later_dates_window), lit(1.0)),
    )
    is_mismatch = (
        F.abs(col("rebuilt") - col("adjusted_close"))
        > rel_tol * col("adjusted_close") + abs_tol
    )
    return recomputed.select(
        "file_id",
        "trade_date",
        "ticker",
        "adjusted_close",
        "rebuilt",
        is_mismatch.alias("mismatch"),
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes, unique per ticker and date, into monthly OHLCV bars. Non-positive prices are ignored."""

    def when_positive(price_col: str, value_col: str) -> Column:
        return when(col(price_col) > 0, col(value_col))

    return quotes.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_days"),
        min_by("open", when_positive("open", "trade_date")).alias("open"),
        F.max(when_positive("high", "high")).alias("high"),
        F.min(when_positive("low", "low")).alias("low"),
        max_by("close", when_positive("close", "trade_date")).alias("close"),
        max_by("adjusted_close", "trade_date").alias("adjusted_close"),
        try_sum(coalesce("volume", lit(0))).alias("volume"),
        F.sum(coalesce("dividend_amount", lit(0.0))).alias("dividends"),
    )
