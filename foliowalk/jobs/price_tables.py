"""Build price tables from downloaded quote files, upsert new quotes, and filter prices to index members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from foliowalk.operators.prices import PRICE_KEY
from foliowalk.operators.quotes import (
    validate_lines,
    get_latest_quotes,
    rejected_lines,
    validate_price_lines,
    valid_lines,
)
from foliowalk.operators.universe import read_universe, restrict_to_universe
from foliowalk.sources.members import read_member_lines, write_tickers
from foliowalk.sources.price_csv import read_prices, write_prices
from foliowalk.sources.quote_files import read_quote_files
from foliowalk.storage.files import require_absent
from foliowalk.storage.store import Store, Table, by_month
from foliowalk.storage.workspace import materialize, save_parquet, save_report

_QUARANTINE_MESSAGE = "quote files and lines were set aside"

# ``merged_in`` is the store version that last upserted the row, and ``old_price`` is the price before that upsert.
MERGED_PRICES = Table(
    "prices",
    "ticker string, trade_date date, price double, old_price double, merged_in bigint",
    by_month,
)


def quarantine_quotes(
    spark: SparkSession, source_path: str, quarantine_path: str
) -> DataFrame:
    """Write the invalid files and lines under ``source_path`` to a quarantine table and return that table."""
    return save_report(
        rejected_lines(validate_lines(read_quote_files(spark, source_path))),
        quarantine_path,
        _QUARANTINE_MESSAGE,
    )


def _ingest_quotes(
    spark: SparkSession, source_path: str, quarantine_path: str
) -> DataFrame:
    """Parse the files once, quarantine invalid records and return the valid ones."""
    validated = materialize(validate_price_lines(read_quote_files(spark, source_path)))
    save_report(rejected_lines(validated), quarantine_path, _QUARANTINE_MESSAGE)
    return valid_lines(validated)


def build_price_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    quarantine_path: str,
    single_file: bool = False,
    latest_only: bool = False,
) -> DataFrame:
    """Consolidate per-ticker quote files into one price CSV at ``target_path`` and read it back.

    ``source_path`` is a directory or Parquet archive of quote files. All valid lines are kept, including duplicates.
    The CSV does not record which download a row came from, so ``latest_only`` resolves conflicts before writing.
    """
    require_absent(spark, target_path, quarantine_path)
    prices = _ingest_quotes(spark, source_path, quarantine_path)
    write_prices(
        get_latest_quotes(prices) if latest_only else prices, target_path, single_file
    )
    return read_prices(spark, target_path)


def create_price_store(prices: DataFrame, store_path: str) -> None:
    """Initialize a price store from an existing price table."""
    store = Store(prices.sparkSession, store_path)
    if store.version:
        raise FileExistsError(f"{store_path} already holds a price store")
    store.append(MERGED_PRICES, prices)
    store.commit()


def upsert_price_store(
    spark: SparkSession, source_path: str, store_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert quotes into a price store, rewriting only the affected monthly partitions, and return the merged table.

    Readers see the previous version until the upsert is committed.
    """
    store = Store(spark, store_path)

    def merge_prices(existing: DataFrame, quotes: DataFrame) -> DataFrame:
        incoming = get_latest_quotes(quotes).select(
            *PRICE_KEY, col("price").alias("new_price")
        )
        return existing.join(incoming, PRICE_KEY, "full").select(
            *PRICE_KEY,
            coalesce("new_price", "price").alias("price"),
            col("price").alias("old_price"),
            when(col("new_price").isNotNull(), store.version + 1).alias("merged_in"),
        )

    store.merge(
        MERGED_PRICES, _ingest_quotes(spark, source_path, quarantine_path), merge_prices
    )
    store.commit()
    return read_price_store(spark, store_path)


def read_price_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the stored prices, with each row's ``outcome`` in the latest upsert and its ``old_price`` before it."""
    store = Store(spark, store_path)
    not_in_latest_upsert = ~col("merged_in").eqNullSafe(store.version)
    outcome = (
        when(not_in_latest_upsert, "kept")
        .when(col("old_price").isNull(), "inserted")
        .when(col("old_price") == col("price"), "unchanged")
        .otherwise("updated")
    )
    old_price = when(not_in_latest_upsert, col("price")).otherwise(col("old_price"))
    return store.read(MERGED_PRICES).select(
        *PRICE_KEY, "price", old_price.alias("old_price"), outcome.alias("outcome")
    )


def export_price_store(
    spark: SparkSession, store_path: str, target_path: str, single_file: bool = False
) -> None:
    """Export a store's current prices to a price CSV that studies can use as input."""
    if not Store(spark, store_path).version:
        raise FileNotFoundError(f"{store_path} holds no price store")
    write_prices(read_price_store(spark, store_path), target_path, single_file)


def extract_tickers(
    spark: SparkSession, members_path: str, target_path: str, header: bool = False
) -> DataFrame:
    """Write the tickers of a member list as a comma-separated list and return them."""
    universe = read_universe(read_member_lines(spark, members_path, header))
    write_tickers(universe, target_path)
    return universe


def filter_price_table(
    prices: DataFrame, members_path: str, target_path: str, header: bool = False
) -> DataFrame:
    """Filter prices to the tickers in a member list, write them to a Parquet table and return that table."""
    universe = read_universe(
        read_member_lines(prices.sparkSession, members_path, header)
    )
    return save_parquet(restrict_to_universe(prices, universe), target_path)
