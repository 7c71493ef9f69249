"""Tests for file I/O and the transactional store."""

import os
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from foliowalk import Period
from foliowalk.jobs.price_tables import (
    build_price_table,
    create_price_store,
    extract_tickers,
    read_price_store,
    upsert_price_store,
)
from foliowalk.jobs.simulations import export_runs
from foliowalk.operators.prices import get_latest_prices
from foliowalk.operators.quotes import read_quotes
from foliowalk.sources.members import read_member_lines, read_tickers
from foliowalk.sources.price_csv import read_price_loads, read_prices, write_prices
from foliowalk.sources.quote_files import read_quote_files
from foliowalk.sources.tables import load_table
from foliowalk.storage.files import exists
from foliowalk.storage.store import MAX_LAYERS, Store, Table, by_month
from foliowalk.storage.workspace import (
    literal_table,
    materialize,
    get_checkpoint_dir,
    temporary_steps,
)
from tests.support import (
    assert_rows_equal,
    configured,
    executed_plan,
    prices_table,
    collect_sorted_rows,
    read_part_lines,
    write_quote_file,
)

FEB = date(2018, 2, 28)
MAR1 = date(2018, 3, 1)
MAR2 = date(2018, 3, 2)
PRICE_HEADER = "ticker,timestamp,adjusted_close"


@pytest.fixture
def quotes(tmp_path):
    """Create a quote download directory. The error response and the malformed line are synthetic."""
    quotes_dir = tmp_path / "quotes"
    write_quote_file(quotes_dir / "z/BRK.B.csv", {MAR2: 11, MAR1: 10}, saved_at=1000)
    write_quote_file(
        quotes_dir / "a/BRK.B.csv", {MAR2: 12, "2018-02-30": 9}, saved_at=2000
    )
    write_quote_file(quotes_dir / "a/^IDX 1.csv", {MAR1: 500.25}, saved_at=3000)
    write_quote_file(quotes_dir / "a/PART.csv.tmp", {MAR1: 1}, saved_at=4000)
    (quotes_dir / "a/FAILED.csv").write_text('{"notice": "too many requests"}')
    return str(quotes_dir)


def test_read_quotes_returns_typed_rows_in_download_order(spark, quotes):
    actual = read_quotes(read_quote_files(spark, quotes))
    rows = collect_sorted_rows(
        actual, "file_id", "line_no", "ticker", "close", "adjusted_close"
    )
    assert rows == [
        (1, 2, "BRK.B", 99.0, 11.0),
        (1, 3, "BRK.B", 99.0, 10.0),
        (2, 2, "BRK.B", 99.0, 12.0),
        (3, 2, "^IDX 1", 99.0, 500.25),
    ]


def test_every_input_file_is_read_or_quarantined(spark, tmp_path):
    quotes_dir = tmp_path / "down loads %41"
    for name in ("A.csv", "_B.csv", ".DJI.csv", "_old/deep/C.csv"):
        write_quote_file(quotes_dir / name, {MAR1: 1}, saved_at=1000)
    (quotes_dir / "E.csv").touch()
    prices = build_price_table(
        spark, str(quotes_dir), f"{tmp_path}/prices", f"{tmp_path}/quarantine"
    )
    assert sorted(row.ticker for row in prices.collect()) == [".DJI", "A", "C", "_B"]
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(rejected, "file_path", "reason") == [
        (f"file:{quotes_dir}/E.csv", "empty")
    ]
    assert [
        read_quote_files(spark, f"{quotes_dir}/{pattern}").count()
        for pattern in ("*.csv", "A.csv")
    ] == [4, 1]
    with pytest.raises(FileNotFoundError):
        read_quote_files(spark, f"{tmp_path}/missing")


def test_file_contents_are_not_shuffled(spark, quotes):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        downstream_plan, _, _ = executed_plan(
            read_quotes(read_quote_files(spark, quotes))
        ).partition("MapInArrow")
    assert "Generate" in downstream_plan and "Exchange" not in downstream_plan


def test_period_filter_is_pushed_down_to_price_csv_scan(spark, tmp_path):
    write_prices(
        prices_table(spark, [("A", FEB, 1.0), ("A", MAR1, 2.0)]),
        f"{tmp_path}/my prices",
    )
    prices = get_latest_prices(
        read_price_loads(spark, f"{tmp_path}/my prices", Period())
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(prices)
    assert (
        "GreaterThanOrEqual(timestamp,2018-03-01), LessThanOrEqual(timestamp,2018-03-31)"
        in plan
    )
    assert "SortAggregate" not in plan and collect_sorted_rows(prices) == [
        ("A", MAR1, 2.0)
    ]


def test_write_prices_evaluates_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    prices = prices_table(spark, [("A", MAR1, 1.0), ("B", MAR1, 2.0)])
    write_prices(prices.mapInArrow(count_rows, prices.schema), f"{tmp_path}/prices")
    assert rows_read.value == 2


def test_build_price_table_writes_single_csv_and_quarantines_rejects(
    spark, quotes, tmp_path
):
    output_dir = str(tmp_path / "prices")
    quarantine_dir = str(tmp_path / "quarantine")
    build_price_table(spark, quotes, output_dir, quarantine_dir, single_file=True)
    header, *lines = read_part_lines(output_dir)
    assert header == PRICE_HEADER
    assert sorted(lines) == [
        f"BRK.B,{MAR1},10.0",
        f"BRK.B,{MAR2},11.0",
        f"BRK.B,{MAR2},12.0",
        f"^IDX 1,{MAR1},500.25",
    ]
    rejected = collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "file_path", "line_no", "reason"
    )
    assert [(os.path.basename(path), *details) for path, *details in rejected] == [
        ("BRK.B.csv", 3, "bad_day"),
        ("FAILED.csv", None, "bad_header"),
        ("PART.csv.tmp", None, "not_csv"),
    ]
    with pytest.raises(FileExistsError):
        build_price_table(spark, quotes, output_dir, str(tmp_path / "other"))


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "tickers",
    [[], ["A\nB", "A\rB", "A\r\n", '"\n,', "A\0", "A"]],
    ids=["none", "line_breaks"],
)
def test_arbitrary_tickers_round_trip_through_price_csv(
    spark, tmp_path, tickers, single_file
):
    prices = [(ticker, MAR1, 1e-7) for ticker in tickers]
    write_prices(prices_table(spark, prices), f"{tmp_path}/prices", single_file)
    assert_rows_equal(
        collect_sorted_rows(read_prices(spark, f"{tmp_path}/prices")), prices
    )


def test_price_csv_deduplication_keeps_last_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{PRICE_HEADER}\nA,{MAR1},11\nA,{MAR1},10\nB,{MAR1},1\n"
    )
    (tmp_path / "b.csv").write_text(
        PRICE_HEADER + "\n" + f"B,{MAR1},3\n" * 50 + f"B,{MAR1},2\n"
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert collect_sorted_rows(
            get_latest_prices(read_price_loads(spark, str(tmp_path)))
        ) == [("A", MAR1, 10.0), ("B", MAR1, 2.0)]
    assert [
        read_prices(spark, f"{tmp_path}/{pattern}").count()
        for pattern in ("a.csv", "*.csv")
    ] == [3, 54]


# These malformed files are synthetic.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        (f"{PRICE_HEADER}\nA,2018-02-30,1", "bad day in price row A,2018-02-30,1"),
        *(
            (f"{PRICE_HEADER}\nA,2018-03-01,{price}", "bad price")
            for price in ("", "x", "NaN", "0", "-1", "Infinity")
        ),
        ("ticker,timestamp,close\nA,2018-03-01,1", "header does not conform"),
        (f"{PRICE_HEADER}\nA,2018-03-01,1,2", "MALFORMED"),
    ],
)
def test_malformed_price_csv_raises(spark, tmp_path, content, message):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        read_prices(spark, str(tmp_path)).collect()


def test_extract_tickers_writes_comma_separated_list(spark, tmp_path):
    members_path = tmp_path / "members.csv"
    members_path.write_bytes(
        b'Symbol,Name\r\n "BRK.B" ,"Holding, Inc",Finance\r\n\r\nAB\r\nAB,Again\r\n'
    )
    assert collect_sorted_rows(read_member_lines(spark, str(members_path)))[2:4] == [
        (3, ""),
        (4, "AB"),
    ]
    tickers = extract_tickers(
        spark, str(members_path), str(tmp_path / "tickers"), header=True
    )
    assert (
        collect_sorted_rows(tickers)
        == collect_sorted_rows(read_tickers(spark, f"{tmp_path}/tickers"))
        == [("AB",), ("AB",), ("BRK.B",)]
    )
    assert read_part_lines(tmp_path / "tickers") == ["BRK.B,AB,AB,"]


def test_exported_lines_are_sorted_across_part_files(
    spark, awkward_dir, many_slices, tmp_path
):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        runs = load_table(spark, awkward_dir, "value_paths")
        exported = export_runs(runs, str(tmp_path / "runs")).filter("run_id = 1")
    run_dir = tmp_path / "runs/run_id=1"
    fields = [line.split(",") for line in read_part_lines(run_dir)]
    written_rows = [
        (int(trial_id), date.fromisoformat(day), float(value))
        for trial_id, day, value in fields
    ]
    assert len(list(run_dir.glob("part-*"))) > 1 and written_rows == sorted(
        written_rows
    )
    assert [row[1:4] for row in exported.orderBy("line_no").collect()] == written_rows


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, quotes, tmp_path
):
    root = str(tmp_path / "store")
    create_price_store(
        prices_table(
            spark, [("BRK.B", FEB, 9.0), ("BRK.B", MAR1, 10.0), ("BRK.B", MAR2, 1.0)]
        ),
        root,
    )
    assert_rows_equal(
        collect_sorted_rows(
            upsert_price_store(spark, quotes, root, str(tmp_path / "first"))
        ),
        [
            ("BRK.B", FEB, 9.0, 9.0, "kept"),
            ("BRK.B", MAR1, 10.0, 10.0, "unchanged"),
            ("BRK.B", MAR2, 12.0, 1.0, "updated"),
            ("^IDX 1", MAR1, 500.25, None, "inserted"),
        ],
    )
    rerun_result = upsert_price_store(spark, quotes, root, str(tmp_path / "second"))
    assert collect_sorted_rows(rerun_result.groupBy("outcome").count()) == [
        ("kept", 1),
        ("unchanged", 3),
    ]
    assert len(list(tmp_path.glob("store/prices/*/part=2018-02-01"))) == 1


def test_failed_upsert_leaves_table_unchanged(spark, quotes, tmp_path, dying_commit):
    root = str(tmp_path / "store")
    create_price_store(prices_table(spark, [("BRK.B", MAR2, 1.0)]), root)
    with dying_commit():
        upsert_price_store(spark, quotes, root, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(read_price_store(spark, root), "ticker", "price") == [
        ("BRK.B", 1.0)
    ]
    (orphan_dir,) = Store(spark, root).unused_folders()
    assert not any(
        orphan_dir in path for path in read_price_store(spark, root).inputFiles()
    )


def test_store_commits_tables_atomically_and_rejects_concurrent_writer(spark, tmp_path):
    days = Table("days", "trade_date date", by_month)
    names = Table("names", "name string")
    writer = Store(spark, str(tmp_path))
    concurrent_writer = Store(spark, str(tmp_path))
    writer.append(days, literal_table(spark, [(FEB,), (MAR1,)], days.schema))
    writer.append(names, literal_table(spark, [("a",)], names.schema))
    assert Store(spark, str(tmp_path)).read(days).isEmpty()

    writer.commit(note="first")
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()
    reader = Store(spark, str(tmp_path))
    writer.replace(days, literal_table(spark, [], days.schema), ["2018-02-01"])
    writer.commit()
    assert (reader.read(days).count(), reader.read(names).count(), reader.notes) == (
        2,
        1,
        {"note": "first"},
    )
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(days)) == [(MAR1,)]


def test_compaction_skips_large_base_layer_and_preserves_deletes(spark, tmp_path):
    table = Table("numbers", "id bigint, value bigint")
    store = Store(spark, str(tmp_path))
    store.upsert(table, spark.range(100_000).selectExpr("id", "id AS value"), ["id"])
    base_files = set(store.read(table).inputFiles())
    store.revise(
        table,
        store.read(table).filter("id < 2"),
        literal_table(spark, [(1, 1)], table.schema),
        ["id"],
    )
    for step in range(2 * MAX_LAYERS):
        store.upsert(table, literal_table(spark, [(2, -step)], table.schema), ["id"])
    store.commit()

    stored = Store(spark, str(tmp_path)).read(table)
    assert (
        collect_sorted_rows(stored.filter("id < 4"))
        == [(1, 1), (2, 1 - 2 * MAX_LAYERS), (3, 3)]
        and stored.count() == 99_999
    )
    assert (
        base_files < set(stored.inputFiles())
        and len(set(map(os.path.dirname, stored.inputFiles()))) <= MAX_LAYERS
    )


def test_temporary_steps_removes_only_its_own_checkpoints(spark):
    before = materialize(spark.range(1))
    with temporary_steps(spark):
        inside = materialize(before)
    after = materialize(before)
    assert [exists(spark, df.inputFiles()[0]) for df in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_local_session_creates_and_reuses_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
