"""Parse index constituents and their sectors, and report their price and download coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, nullif, substring_index, when

from foliowalk.functions.text import clean_field
from foliowalk.operators.prices import PRICE_KEY

UNKNOWN_SECTOR = "unknown"


def _parse_members(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "ticker", clean_field(substring_index("line_text", ",", 1))
    ).filter(col("ticker") != "")


def read_universe(lines: DataFrame) -> DataFrame:
    """Extract the ticker before the first comma of each line. Empty tickers are dropped; duplicates are kept."""
    return _parse_members(lines).select("ticker")


def parse_sectors(lines: DataFrame) -> DataFrame:
    """Parse each ticker's ``sector``: the text after the last comma of its last line, or null if missing."""
    text = col("line_text")
    sector = when(
        text.contains(","), nullif(clean_field(substring_index(text, ",", -1)), lit(""))
    )
    return (
        _parse_members(lines)
        .groupBy("ticker")
        .agg(max_by(sector, "line_id").alias("sector"))
    )


def restrict_to_universe(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter prices to tickers in the universe. Duplicate universe entries do not duplicate price rows."""
    return prices.join(universe.select("ticker").distinct(), "ticker", "left_semi")


def universe_coverage(
    universe: DataFrame, stored: DataFrame, downloaded: DataFrame
) -> DataFrame:
    """Report index membership, stored and downloaded day counts, and a ``refetch`` flag per ticker in any input.

    The price tables may contain duplicate days. The three inputs are unioned and aggregated instead of joined.
    """
    combined = (
        stored.select(*PRICE_KEY, lit(True).alias("stored"))
        .unionByName(
            downloaded.select(*PRICE_KEY, lit(True).alias("downloaded")),
            allowMissingColumns=True,
        )
        .unionByName(
            universe.select("ticker", lit(True).alias("listed")),
            allowMissingColumns=True,
        )
    )
    coverage = (
        combined.distinct()
        .groupBy("ticker")
        .agg(
            (count("listed") > 0).alias("listed"),
            count("stored").alias("stored_days"),
            count("downloaded").alias("downloaded_days"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return coverage.withColumn("refetch", col("listed") & (col("downloaded_days") == 0))
