"""End-to-end job tests covering output files, failure recovery and the CLI."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from foliowalk import Period, Rule, Study
from foliowalk.cli import main
from foliowalk.jobs import resumable_backtest, study_batch
from foliowalk.jobs.simulations import run_backtest
from foliowalk.plans import inputs, simulations_sql
from foliowalk.plans.catalog import QUERIES
from foliowalk.schemas import STUDIES_SCHEMA
from foliowalk.sources.tables import load_table
from foliowalk.storage.store import Store
from foliowalk.storage.workspace import literal_table
from foliowalk.walks.backtests import backtest
from foliowalk.walks.reports import stopped_walks
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    prices_table,
    collect_sorted_rows,
    run_sql,
    read_part_lines,
    write_quote_file,
)

DAYS = [date(2024, 1, day) for day in (2, 3, 4, 5, 8)]
HISTORIES = {
    "A": [100, 90, 91, 80, 85],
    "B": [10, 11, 11, 12, 9],
    "C": [50, 70, 71, 60, 61],
    "GONE": [5, 5, 6],
}


@pytest.fixture
def quotes(tmp_path):
    for ticker, prices in HISTORIES.items():
        write_quote_file(
            tmp_path / f"quotes/{ticker}.csv", dict(zip(DAYS, prices)), saved_at=1000
        )
    return tmp_path / "quotes"


def read_value_rows(directory):
    fields = [line.split(",") for line in read_part_lines(directory)]
    return [
        (int(key), date.fromisoformat(day), float(value)) for key, day, value in fields
    ]


def test_monte_carlo_command_with_and_without_preprocessing(
    spark, quotes, tmp_path, many_slices
):
    args_file = tmp_path / "settings"
    options = "--start 2024-01-02 --end 2024-01-31 --trials 30 --seed 5 --stop-loss -0.05 --tickers A B"
    args_file.write_text(options.replace(" ", "\n"))
    command = ["monte-carlo", f"@{args_file}", f"--prices={tmp_path}/prices"]
    assert main([*command, f"--quotes={quotes}", f"--output={tmp_path}/first"]) == 0
    assert main([*command, "--skip-preprocessing", f"--output={tmp_path}/second"]) == 0

    market = brute_force.group_prices_by_day(
        (t, day, float(p))
        for t, prices in HISTORIES.items()
        for day, p in zip(DAYS, prices)
    )
    study = Study(("A", "B"), Period(DAYS[0], DAYS[-1]), Rule(stop_loss=-0.05, seed=5))
    reference_rows = [
        (n, day, value)
        for n in range(1, 31)
        for day, value, _ in brute_force.trial(market, n, study)
    ]
    actual = read_value_rows(tmp_path / "first/values")
    assert actual == sorted(actual) == read_value_rows(tmp_path / "second/values")
    assert_rows_equal(actual, [row for row in reference_rows if row[2] is not None])
    expected_stopped = [
        (n, day, "GONE")
        for n, day, value in reference_rows
        if value is None and day == DAYS[3]
    ]
    assert expected_stopped
    assert_rows_equal(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/first/stopped")),
        expected_stopped,
    )


def test_invalid_commands_fail_with_error_message(spark, quotes, tmp_path, capsys):
    period_args = ["--start=2024-01-02", "--end=2024-02-01"]
    command = [
        "monte-carlo",
        f"--quotes={quotes}",
        f"--prices={tmp_path}/prices",
        *period_args,
    ]
    assert main([*command, f"--output={quotes}"]) == 1
    assert (
        "already exists" in capsys.readouterr().err
        and not (tmp_path / "prices").exists()
    )
    assert main([*command, f"--output={tmp_path}/output"]) == 1
    assert "none of the opening tickers" in capsys.readouterr().err
    assert main([*command, f"--output={tmp_path}/other", "--trials=0"]) == 1
    assert "at least one trial" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["monte-carlo", "--prices=p", "--output=o"])


@pytest.mark.parametrize(
    "command", ["upsert-prices --quarantine={tmp}/quarantine", "watch-quotes"]
)
def test_stored_prices_can_be_exported_to_csv(spark, quotes, tmp_path, command):
    assert (
        main(
            [
                *command.format(tmp=tmp_path).split(),
                f"--quotes={quotes}",
                f"--store={tmp_path}/store",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "export-prices",
                f"--store={tmp_path}/store",
                f"--prices={tmp_path}/prices",
                "--single-file",
            ]
        )
        == 0
    )
    assert len(read_part_lines(tmp_path / "prices")) == 1 + sum(
        map(len, HISTORIES.values())
    )


@pytest.mark.parametrize(
    "commands",
    [
        [
            "rebalance --output={tmp}/first",
            "rebalance --portfolios={tmp}/first --day=2018-03-22 --output={tmp}/out",
        ],
        [
            "start-backtest --store={tmp}/out --end=2018-03-05",
            "advance-backtest --store={tmp}/out",
        ],
        *(
            [f"{name} --output={{tmp}}/out --end=2018-03-05"]
            for name in ("backtest", "trade-log")
        ),
        *(
            [f"watch-{name} --store={{tmp}}/out"]
            for name in ("loads", "alerts", "values", "trials", "runs")
        ),
        ["signals --output={tmp}/out --day=2018-03-05"],
        ["studies --store={tmp}/out"],
    ],
    ids=lambda commands: commands[0].split()[0],
)
def test_data_dir_commands_write_non_empty_output(
    spark, awkward_dir, tmp_path, commands
):
    for command in commands:
        assert (
            main([*command.format(tmp=tmp_path).split(), f"--data={awkward_dir}"]) == 0
        )
    assert any(
        pq.read_metadata(part).num_rows
        for part in (tmp_path / "out").rglob("part-*.parquet")
    )


def test_query_and_list_commands(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "top_holders",
                f"--data={awkward_dir}",
                f"--output={tmp_path}/top",
            ]
        )
        == 0
    )
    assert_rows_equal(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/top")),
        collect_sorted_rows(QUERIES["top_holders"](spark, awkward_dir)),
    )
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_backtest_job_writes_sorted_values_and_reports_stopped_portfolios(
    spark, awkward_dir, tmp_path, many_slices
):
    holdings, accounts, prices = inputs.portfolios(spark, awkward_dir)
    stored = run_backtest(holdings, accounts, prices, f"{tmp_path}/out")
    paths = sorted(collect_sorted_rows(stored, "portfolio_id", "trade_date", "value"))
    assert read_value_rows(tmp_path / "out/values") == [
        row for row in paths if row[2] is not None
    ]

    first_null_days = {
        portfolio_id: day
        for portfolio_id, day, value in reversed(paths)
        if value is None
    }
    stopped = spark.read.parquet(f"{tmp_path}/out/stopped")
    assert_rows_equal(
        collect_sorted_rows(stopped, "portfolio_id", "trade_date"),
        first_null_days.items(),
    )
    assert stopped.join(prices, ["ticker", "trade_date"]).isEmpty()


def test_incremental_backtest_matches_full_run_after_crash(
    spark, awkward_dir, tmp_path, dying_commit
):
    holdings, accounts, prices = inputs.portfolios(spark, awkward_dir)
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        resumable_backtest.advance_backtest(prices, root)
    resumable_backtest.start_backtest(holdings, accounts, prices, root)
    assert resumable_backtest.advance_backtest(
        prices, root, until=date(2018, 3, 1)
    ) == [date(2018, 3, 1)]
    with dying_commit():
        resumable_backtest.advance_backtest(prices, root, until=date(2018, 3, 9))
    assert resumable_backtest.advance_backtest(prices, root, until=date(2018, 3, 18))[
        0
    ] == date(2018, 3, 2)
    assert resumable_backtest.advance_backtest(prices, root)[0] == date(2018, 3, 19)
    store = Store(spark, root)
    assert (
        resumable_backtest.advance_backtest(prices, root) == []
        and Store(spark, root).version == store.version
    )

    full_run = backtest(holdings, accounts, prices).paths
    stored = store.read(resumable_backtest.PATHS)
    assert_rows_equal(
        collect_sorted_rows(stored), collect_sorted_rows(full_run, *stored.columns)
    )
    assert_rows_equal(
        collect_sorted_rows(store.read(resumable_backtest.STOPPED)),
        collect_sorted_rows(stopped_walks(full_run, "portfolio_id")),
    )
    closing_holdings = resumable_backtest.read_closing_holdings(spark, root)
    assert_tables_equal(
        closing_holdings.toArrow(),
        run_sql(awkward_dir, simulations_sql.BACKTEST_RESUME),
    )


def test_study_batch_runs_only_pending_studies_after_crash(
    spark, awkward_dir, tmp_path, dying_commit
):
    job_args = (
        load_table(spark, awkward_dir, "studies"),
        inputs.prices(spark, awkward_dir),
        str(tmp_path),
    )
    with dying_commit(survive=2):
        study_batch.run_studies(*job_args, rows_per_wave=2000)
    n_stored = (
        study_batch.read_study_paths(spark, str(tmp_path))
        .select("study_id")
        .distinct()
        .count()
    )
    assert 0 < n_stored < 6
    assert study_batch.run_studies(*job_args) == 6 - n_stored
    assert study_batch.run_studies(*job_args) == 0

    paths = study_batch.read_study_paths(spark, str(tmp_path))
    assert_tables_equal(
        paths.toArrow(), run_sql(awkward_dir, simulations_sql.STUDY_BATCH_BACKTEST)
    )
    single_study = study_batch.read_study_paths(spark, str(tmp_path), study_id=-1)
    assert single_study.count() == 20 * 21 and len(single_study.inputFiles()) < len(
        paths.inputFiles()
    )
    status_counts = collect_sorted_rows(
        study_batch.read_rejected_studies(spark, str(tmp_path))
        .groupBy("status")
        .count()
    )
    assert status_counts == [
        ("bad_settings", 4),
        ("closed_start", 1),
        ("empty_period", 2),
        ("no_opening_price", 4),
    ]


def test_rerun_appends_new_trials_and_excludes_stale_paths(spark, tmp_path):
    rows = [
        (ticker, day, float(price))
        for ticker in "ABC"
        for day, price in zip(DAYS, HISTORIES[ticker])
    ]
    prices = prices_table(spark, rows)
    market = brute_force.group_prices_by_day(rows)
    root = str(tmp_path)

    def run_and_verify(n_trials, stop_loss):
        """Run the study, check it against the brute-force reference, and return the IDs of all trials ever stored."""
        studies = literal_table(
            spark,
            [(7, DAYS[0], DAYS[-1], ["A", "B"], stop_loss, 0.1, n_trials)],
            STUDIES_SCHEMA,
        )
        study_batch.run_studies(studies, prices, root)
        study = Study(("A", "B"), Period(DAYS[0], DAYS[-1]), Rule(stop_loss, seed=7))
        expected = [
            (7, n, *step)
            for n in range(1, n_trials + 1)
            for step in brute_force.trial(market, n, study)
        ]
        for study_id in (None, 7):
            assert_rows_equal(
                collect_sorted_rows(
                    study_batch.read_study_paths(spark, root, study_id)
                ),
                expected,
            )
        return sorted(
            row.trial_id for row in Store(spark, root).read(study_batch.PATHS).collect()
        )[:: len(DAYS)]

    assert run_and_verify(10, -0.1) == list(range(1, 11))
    assert run_and_verify(20, -0.1) == run_and_verify(15, -0.1) == list(range(1, 21))
    assert (
        run_and_verify(2, -0.5) == run_and_verify(0, -0.5) == [1, 1, 2, *range(2, 21)]
    )
