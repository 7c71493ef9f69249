"""Streaming results match batch results regardless of arrival order, micro-batch size, restarts and crashes."""

import time
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from foliowalk.operators.quotes import QUOTE_HEADER
from foliowalk.plans import inputs, streams_sql
from foliowalk.sources.quote_files import stream_quote_folder
from foliowalk.sources.tables import stream_table
from foliowalk.storage.store import Store
from foliowalk.streaming import feeds, portfolios, run_progress, trials
from tests import awkward
from tests.support import (
    arrow_table,
    assert_tables_equal,
    configured,
    holdings_table,
    collect_sorted_rows,
    run_sql,
    write_quote_file,
)
from tests.traffic import task_totals

ROWS = awkward.generate_tables()
MAR1 = date(2018, 3, 1)
MAR2 = date(2018, 3, 2)
MAR5 = date(2018, 3, 5)


class FileStreamSource:
    """A test source that writes each batch of rows to a new Parquet file and streams one file per micro-batch."""

    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = base_dir
        self.table = table_name
        self.root = str(base_dir / "store")
        self.files = base_dir / f"{table_name}.parquet"
        self.files.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(self.table, rows),
                self.files / f"{len(list(self.files.iterdir()))}.parquet",
            )
        return stream_table(self.spark, str(self.folder), self.table, files_per_batch=1)

    def read(self, table_name):
        return Store(self.spark, self.root).read(table_name)


@pytest.fixture
def jobs(spark, awkward_dir):
    return stream_jobs(*inputs.portfolios(spark, awkward_dir)[:2])


def stream_jobs(holdings, accounts):
    def start_alerts(stream, root):
        return portfolios.keep_sell_alerts(stream, holdings, root)

    def start_valuations(stream, root):
        return portfolios.keep_portfolio_values(stream, holdings, accounts, root)

    return {
        "quotes": (
            "quote_files",
            feeds.keep_price_table,
            feeds.QUOTED_PRICES,
            streams_sql.STREAM_QUOTE_INGEST,
        ),
        "loads": (
            "prices",
            feeds.keep_load_monitor,
            feeds.LOAD_HOURS,
            streams_sql.STREAM_LOAD_MONITOR,
        ),
        "alerts": (
            "prices",
            start_alerts,
            portfolios.ALERTS,
            streams_sql.STREAM_SELL_ALERTS,
        ),
        "values": (
            "prices",
            start_valuations,
            portfolios.VALUATIONS,
            streams_sql.STREAM_PORTFOLIO_VALUE,
        ),
        "trials": (
            "prices",
            trials.keep_trials,
            trials.TRIAL_PATHS,
            streams_sql.STREAM_MONTE_CARLO,
        ),
        "runs": (
            "value_paths",
            run_progress.keep_run_progress,
            run_progress.PROGRESS,
            streams_sql.STREAM_RUN_PROGRESS,
        ),
    }


@pytest.mark.parametrize(
    "name", ["quotes", "loads", "alerts", "values", "trials", "runs"]
)
def test_stream_matches_sql_with_out_of_order_batches_and_crashes(
    spark, awkward_dir, tmp_path, jobs, dying_commit, name
):
    source_table, start_query, output_table, sql = jobs[name]
    source = FileStreamSource(spark, tmp_path, source_table)
    rows = ROWS[source_table]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        with dying_commit(survive=1, published=True):
            start_query(
                source.deliver(rows[3::2], rows[4::2]), source.root
            ).awaitTermination()
        with dying_commit():
            start_query(source.deliver(rows[:3]), source.root).awaitTermination()
        start_query(source.deliver([]), source.root).awaitTermination()

    expected = run_sql(awkward_dir, sql)
    assert_tables_equal(
        source.read(output_table).select(expected.schema.names).toArrow(), expected
    )
    quarantine = source.read(feeds.QUARANTINE)
    assert (
        quarantine.count() == quarantine.distinct().count()
        and quarantine.isEmpty() == (name != "quotes")
    )


def test_trials_wait_for_initial_prices_then_advance_and_recompute_on_late_data(
    spark, awkward_dir, tmp_path
):
    def get_batch_id(row):
        _, ticker, day, _, _ = row
        if ticker in ("QORVA", "XELDU", "ZANTI") and day == MAR1:
            return 1
        if ticker == "BRK.B" and day in (date(2018, 3, 12), date(2018, 4, 3)):
            return day.month + 1
        return 0 if day is None or day < date(2018, 3, 8) else day.month - 1

    source = FileStreamSource(spark, tmp_path, "prices")
    files_after_batch = []
    for batch_id in range(6):
        stream = source.deliver(
            [row for row in ROWS["prices"] if get_batch_id(row) == batch_id]
        )
        trials.keep_trials(stream, source.root).awaitTermination()
        files_after_batch.append(
            {
                path
                for path in source.read(trials.TRIAL_PATHS).inputFiles()
                if "2018-03-01" in path
            }
        )

    assert_tables_equal(
        source.read(trials.TRIAL_PATHS).toArrow(),
        run_sql(awkward_dir, streams_sql.STREAM_MONTE_CARLO),
    )
    assert not files_after_batch[0]
    assert (
        files_after_batch[2]
        == files_after_batch[3]
        != files_after_batch[4]
        == files_after_batch[5]
    )


def test_price_corrections_update_and_retract_alerts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "prices")
    holdings = holdings_table(spark, [(1, "A", MAR1, 1.0)])

    def ingest_and_get_alerts(*rows):
        stream = source.deliver(
            [(row_id, "A", day, price, 0) for row_id, day, price in rows]
        )
        portfolios.keep_sell_alerts(stream, holdings, source.root).awaitTermination()
        return collect_sorted_rows(
            source.read(portfolios.ALERTS), "alert_date", "reason"
        )

    assert ingest_and_get_alerts((1, MAR1, 100.0), (3, MAR5, 90.0)) == [
        (MAR5, "stop_loss")
    ]
    assert ingest_and_get_alerts((2, MAR2, 105.0)) == [(MAR2, "gain_plateau")]
    assert ingest_and_get_alerts((4, MAR1, 50.0)) == []
    with pytest.raises(ValueError, match="was started with"):
        portfolios.keep_sell_alerts(source.deliver(), holdings, source.root, after=MAR5)


def test_alerts_have_bounded_read_amplification(spark, tmp_path):
    """Use synthetic prices for too many tickers to list in a filter: an initial load, then an equal-sized increment."""
    source = FileStreamSource(spark, tmp_path, "prices")
    n_tickers = 1100
    n_days = 30
    read_ratios = []
    holdings = holdings_table(
        spark, [(i, f"T{i}", MAR1, 1.0) for i in range(n_tickers)]
    )
    for last_day in (MAR2 - timedelta(n_days), MAR2):
        keys = [
            (f"T{i}", last_day - timedelta(days_back))
            for i in range(n_tickers)
            for days_back in range(n_days)
        ]
        stream = source.deliver(
            [
                (len(read_ratios) * len(keys) + n, *key, 10.0, 0)
                for n, key in enumerate(keys)
            ]
        )
        with task_totals(spark, tmp_path) as metrics:
            portfolios.keep_sell_alerts(
                stream, holdings, source.root
            ).awaitTermination()
        read_ratios.append(metrics.rows_read / len(keys))

    expected = [(i, f"T{i}", MAR2, "gain_plateau", 0.0) for i in range(n_tickers)]
    assert sorted(collect_sorted_rows(source.read(portfolios.ALERTS))) == expected
    assert 1 <= read_ratios[0] < 4 and 1 <= read_ratios[1] < 7, read_ratios


def test_alerts_handle_empty_null_and_duplicate_loads(spark, tmp_path):
    holding_rows = [
        (1, "A", MAR1, 1.0),
        (2, None, MAR1, 1.0),
        (3, "A", None, 1.0),
        (4, "", MAR1, 1.0),
        (5, "B", MAR1, 1.0),
    ]
    source = FileStreamSource(spark, tmp_path, "prices")
    holdings = holdings_table(spark, holding_rows)

    def ingest_and_get_alerts(*rows):
        stream = source.deliver([(*row, 0) for row in rows])
        portfolios.keep_sell_alerts(stream, holdings, source.root).awaitTermination()
        return collect_sorted_rows(
            source.read(portfolios.ALERTS), "portfolio_id", "ret"
        )

    purchase_prices = [(1, ticker, MAR1, 8.0) for ticker in ("A", "A", None, "", "B")]
    lower_prices = [
        (2, "A", MAR2, 4.0),
        (2, "A", MAR2, 4.0),
        (3, None, MAR2, 1.0),
        (4, "", MAR2, 6.0),
    ]
    assert ingest_and_get_alerts((9, "A", None, 1.0), (9, "A", MAR2, None)) == []
    assert ingest_and_get_alerts(
        *purchase_prices, *lower_prices, (None, "B", MAR2, 1.0)
    ) == [(1, -0.5), (4, -0.25)]
    assert ingest_and_get_alerts(*lower_prices, (5, "B", MAR2, 2.0)) == [
        (1, -0.5),
        (4, -0.25),
        (5, -0.75),
    ]


def test_alerts_on_stateful_stream_are_correct_after_batch_replay(
    spark, tmp_path, dying_commit
):
    source = FileStreamSource(spark, tmp_path, "prices")
    holdings = holdings_table(spark, [(1, "A", MAR1, 1.0)])

    def ingest(*rows):
        stream = source.deliver(
            [(row_id, "A", day, price, 0) for row_id, day, price in rows]
        )
        portfolios.keep_sell_alerts(
            stream.dropDuplicates(["row_id"]), holdings, source.root
        ).awaitTermination()

    with dying_commit(published=True):
        ingest((1, MAR1, 8.0))
    ingest((1, MAR2, 1.0), (2, MAR5, 4.0))
    assert collect_sorted_rows(source.read(portfolios.ALERTS), "alert_date", "ret") == [
        (MAR5, -0.5)
    ]


def test_initial_upsert_ignores_null_row_id(spark, tmp_path):
    loads = spark.createDataFrame(
        arrow_table("prices", [(None, "A", MAR1, 1.0, 0), (1, "A", MAR2, 2.0, 0)])
    )
    assert collect_sorted_rows(
        feeds.upsert_price_loads(
            Store(spark, str(tmp_path)), feeds.select_valid_loads(loads)
        )
    ) == [("A", MAR2, 2.0, 1)]


def test_late_arriving_file_does_not_overwrite_newer_prices(spark, tmp_path):
    def ingest_and_get_prices(path, adjusted_closes, age_seconds):
        write_quote_file(
            tmp_path / "quotes" / path,
            adjusted_closes,
            saved_at=time.time() - age_seconds,
        )
        feeds.keep_price_table(
            stream_quote_folder(spark, f"{tmp_path}/quotes"), f"{tmp_path}/store"
        ).awaitTermination()
        return collect_sorted_rows(
            Store(spark, f"{tmp_path}/store").read(feeds.QUOTED_PRICES),
            "trade_date",
            "price",
        )

    assert ingest_and_get_prices("new/A.csv", {MAR2: 2}, age_seconds=0) == [(MAR2, 2.0)]
    assert ingest_and_get_prices(
        "old/A.csv", {MAR2: 9, MAR1: 1}, age_seconds=30 * 24 * 3600
    ) == [(MAR1, 1.0), (MAR2, 2.0)]


def test_watch_quote_folder_processes_hidden_and_empty_files(spark, tmp_path):
    def ingest_and_get_tickers_and_rejects(*filenames):
        for filename in filenames:
            write_quote_file(
                tmp_path / "quotes" / filename, {MAR1: 1}, saved_at=time.time()
            )
        feeds.watch_quote_folder(
            spark, f"{tmp_path}/quotes", f"{tmp_path}/store"
        ).awaitTermination()
        store = Store(spark, f"{tmp_path}/store")
        tickers = sorted(
            row.ticker for row in store.read(feeds.QUOTED_PRICES).collect()
        )
        return tickers, collect_sorted_rows(store.read(feeds.QUARANTINE), "reason")

    (tmp_path / "quotes").mkdir()
    (tmp_path / "quotes/E.csv").touch()
    assert ingest_and_get_tickers_and_rejects("A.csv", ".DJI.csv") == (
        [".DJI", "A"],
        [("empty",)],
    )
    assert ingest_and_get_tickers_and_rejects("_B.csv") == (
        [".DJI", "A", "_B"],
        [("empty",)],
    )


def large_feed(source_table):
    """Return two synthetic batches for the table: an initial load of thousands of rows and a single-row increment."""
    tickers = ["QORVA", *(f"T{i}" for i in range(2000))]
    if source_table == "quote_files":
        body = f"{QUOTE_HEADER}\n{MAR1},1,1,1,1,1,1,0,1"
        rows = [
            (file_id, f"{ticker}.csv", 0, body)
            for file_id, ticker in enumerate([*tickers, "T5"])
        ]
    elif source_table == "value_paths":
        rows = [
            *((trial % 3, trial, MAR1, 1.0) for trial in range(2001)),
            (0, 0, MAR2, 2.0),
        ]
    else:
        loads = [
            *((ticker, day, 10.0) for ticker in tickers for day in (MAR1, MAR2, MAR5)),
            ("T5", MAR2, 5.0),
        ]
        rows = [(row_id, *load, 0) for row_id, load in enumerate(loads)]
    return rows[:-1], rows[-1:]


@pytest.mark.parametrize("name", ["quotes", "alerts", "values", "trials", "runs"])
def test_single_row_increment_has_bounded_write_amplification(spark, tmp_path, name):
    holdings = holdings_table(spark, [(i, f"T{i}", MAR1, 1.0) for i in range(2000)])
    source_table, start_query, _, _ = stream_jobs(
        holdings, holdings.select("portfolio_id")
    )[name]
    source = FileStreamSource(spark, tmp_path, source_table)
    rows_written = []
    for rows in large_feed(source_table):
        start_query(source.deliver(rows), source.root).awaitTermination()
        rows_written.append(
            sum(
                pq.read_metadata(part_file).num_rows
                for part_file in (tmp_path / "store").rglob("part-*.parquet")
            )
        )
    assert rows_written[0] > 2000 and 0 < rows_written[1] - rows_written[0] <= 20
