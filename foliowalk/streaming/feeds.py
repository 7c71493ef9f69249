"""Ingest quote files and price loads, and monitor the feed's data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from foliowalk.operators.prices import (
    PRICE_KEY,
    is_valid_price,
    get_latest_loads,
    load_date,
)
from foliowalk.operators.quotes import (
    get_latest_quotes,
    rejected_lines,
    validate_price_lines,
    valid_lines,
)
from foliowalk.operators.skew import filter_by_keys
from foliowalk.sources.quote_files import (
    list_skipped_files,
    read_file_contents,
    stream_quote_folder,
)
from foliowalk.storage.store import Store, Table, by_month
from foliowalk.storage.workspace import materialize, temporary_steps
from foliowalk.streaming.sink import start_store_sink

QUOTED_PRICES = Table(
    "prices",
    "ticker string, trade_date date, price double, file_id bigint, line_no int",
    by_month,
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, file_path string, line_no int, line_text string, reason string",
)
LOADED_PRICES = Table(
    "prices", "ticker string, trade_date date, price double, row_id bigint", by_month
)
LOAD_HOURS = Table(
    "load_hours",
    "load_date date, load_hour int, n_rows bigint, n_unusable bigint, n_late bigint, max_delay_days int",
)

_BACKFILLED_FILES = Table("swept", "file_id bigint, file_path string")
_FILE_KEY = ["file_id", "file_path"]


def keep_price_table(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert prices from incoming quote files into ``QUOTED_PRICES``, and append rejected records to ``QUARANTINE``.

    Each price stores its source file ID, so a late-arriving file never overwrites a newer download.
    """
    return start_store_sink(
        validate_price_lines(files), root, _ingest_validated_lines, every
    )


def watch_quote_folder(
    spark: SparkSession, directory: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a directory like :func:`keep_price_table`, and backfill the files that Spark's file source skips.

    Spark skips empty files and names that start with a dot or an underscore. The backfill runs at startup and with
    every micro-batch.
    """

    def backfill_skipped_files(store: Store) -> None:
        new_files = materialize(
            list_skipped_files(spark, directory).join(
                store.read(_BACKFILLED_FILES), _FILE_KEY, "left_anti"
            )
        )
        if not new_files.isEmpty():
            _ingest_validated_lines(
                store, materialize(validate_price_lines(read_file_contents(new_files)))
            )
            store.upsert(_BACKFILLED_FILES, new_files, _FILE_KEY)

    def process_batch(store: Store, screened: DataFrame) -> None:
        _ingest_validated_lines(store, screened)
        backfill_skipped_files(store)

    with temporary_steps(spark):
        backfill_skipped_files(initial_store := Store(spark, root))
        initial_store.commit()
    return start_store_sink(
        validate_price_lines(stream_quote_folder(spark, directory)),
        root,
        process_batch,
        every,
    )


def _ingest_validated_lines(store: Store, screened: DataFrame) -> None:
    if not rejected_lines(screened).isEmpty():
        store.append(QUARANTINE, rejected_lines(screened))
    version = struct("file_id", "line_no")
    lines = valid_lines(screened)
    existing_df = _read_matching_prices(store, QUOTED_PRICES, lines).select(
        *PRICE_KEY, version.alias("stored")
    )
    incoming_df = get_latest_quotes(lines).join(existing_df, PRICE_KEY, "left")
    store.upsert(
        QUOTED_PRICES,
        incoming_df.filter(col("stored").isNull() | (version > col("stored"))),
        PRICE_KEY,
    )


def _read_matching_prices(
    store: Store, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read the stored prices for the month partitions and tickers in ``incoming_df``."""
    return filter_by_keys(
        store.read(table, table.parts_of(incoming_df)), incoming_df, "ticker"
    )


def select_valid_loads(loads: DataFrame) -> DataFrame:
    """Filter a price feed to valid rows and select the columns that :func:`upsert_price_loads` needs."""
    return loads.filter(is_valid_price()).select(*PRICE_KEY, "price", "row_id")


def upsert_price_loads(store: Store, loads: DataFrame) -> DataFrame:
    """Upsert valid loads into ``LOADED_PRICES`` and return the new or changed prices."""
    if not store.parts(LOADED_PRICES):
        # On the initial load every row is new, so the table itself is the change set.
        store.upsert(LOADED_PRICES, get_latest_loads(loads), PRICE_KEY)
        return store.read(LOADED_PRICES).filter(col("price").isNotNull())
    ticker_months = materialize(
        loads.select("ticker", by_month().alias("trade_date")).distinct()
    )
    existing_df = _read_matching_prices(store, LOADED_PRICES, ticker_months).toDF(
        *PRICE_KEY, "old_price", "old_row_id"
    )
    is_newer = col("old_row_id").isNull() | (col("row_id") > col("old_row_id"))
    updates = materialize(
        get_latest_loads(loads).join(existing_df, PRICE_KEY, "left").filter(is_newer)
    )
    store.upsert(LOADED_PRICES, updates, PRICE_KEY)
    return updates.filter(~col("price").eqNullSafe(col("old_price"))).drop(
        "old_price", "old_row_id"
    )


def keep_load_monitor(
    loads: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LOAD_HOURS``: total, invalid and late row counts per UTC load hour.

    A row is late if it was loaded after its trade date. State is only one row per hour, so the query needs no
    watermark, which would drop late rows.
    """
    load_hour = floor(pmod(unix_seconds("loaded_at"), lit(86_400)) / 3600).cast("int")
    loads_with_hour = loads.withColumns(
        {"load_date": load_date(), "load_hour": load_hour}
    )
    delay_days = when(is_valid_price(), datediff("load_date", "trade_date"))
    keys = ["load_date", "load_hour"]
    hourly_metrics = loads_with_hour.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(~is_valid_price()).alias("n_unusable"),
        count_if(delay_days > 0).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return start_store_sink(
        hourly_metrics,
        root,
        lambda store, updates: store.upsert(LOAD_HOURS, updates, keys),
        every,
    )
