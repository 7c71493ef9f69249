"""Run the price table, backtest, Monte Carlo and reporting jobs from the command line."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from foliowalk.jobs import (
    price_tables,
    resumable_backtest,
    simulations,
    study_batch,
    trading_day,
)
from foliowalk.plans import inputs
from foliowalk.plans.catalog import QUERIES
from foliowalk.settings import REBUY_POLICIES, VALUATION_DAY, Period, Rule, Study
from foliowalk.sources.tables import load_table, stream_table
from foliowalk.storage.files import require_absent
from foliowalk.storage.store import Store
from foliowalk.streaming import feeds, portfolios, run_progress, trials

_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder with the input tables, each named TABLE.parquet",
    },
    "portfolios": {
        "help": "take positions and accounts from this folder, such as the previous day's output"
    },
    "quotes": {"help": "folder of per-ticker CSV files, or a .parquet archive of them"},
    "members": {
        "required": True,
        "help": "index member list with ticker,company,sector lines",
    },
    "prices": {"required": True, "help": "folder of the three-column price CSV"},
    "quarantine": {"required": True, "help": "new folder for rejected files and lines"},
    "output": {"required": True, "help": "new folder for the results"},
    "store": {
        "required": True,
        "help": "folder of the job's stored state; an existing one is continued",
    },
    "header": {
        "action": "store_true",
        "help": "skip the first line of the member list",
    },
    "single-file": {
        "action": "store_true",
        "help": "write one CSV file instead of one per task",
    },
    "latest-only": {
        "action": "store_true",
        "help": "keep only the newest download's price of each ticker and day",
    },
    "skip-preprocessing": {
        "action": "store_true",
        "help": "use the price CSV as it is, without reading quote files",
    },
    "day": {
        "type": date.fromisoformat,
        "default": VALUATION_DAY,
        "help": "trading day",
    },
    "start": {
        "type": date.fromisoformat,
        "default": Period.start,
        "help": "opening day, on which nothing is traded",
    },
    "end": {
        "type": date.fromisoformat,
        "default": Period.end,
        "help": "last day of the period",
    },
    "until": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "stop after this day",
    },
    "stop-loss": {
        "type": float,
        "default": Rule.stop_loss,
        "help": "sell at this return or below",
    },
    "gain-plateau": {
        "type": float,
        "default": Rule.gain_plateau,
        "help": "sell at a return from 0 up to this",
    },
    "seed": {
        "type": int,
        "default": Rule.seed,
        "help": "seed of the replacement draws",
    },
    "on-rebuy": {
        "choices": REBUY_POLICIES,
        "default": Rule.on_rebuy,
        "help": "what drawing a held ticker does",
    },
    "tickers": {"nargs": "+", "default": Study.tickers, "help": "opening tickers"},
    "shares": {
        "type": float,
        "default": Study.shares,
        "help": "opening shares of each ticker",
    },
    "trials": {"type": int, "default": Study.n_trials, "help": "number of trials"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
}
_RULE_OPTIONS = ("stop-loss", "gain-plateau", "seed", "on-rebuy")
_BACKTEST_OPTIONS = ("start", "end", *_RULE_OPTIONS)
_STUDY_OPTIONS = (*_BACKTEST_OPTIONS, "tickers", "shares", "trials")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _rule_from_args(args: Namespace) -> Rule:
    return Rule(args.stop_loss, args.gain_plateau, args.seed, args.on_rebuy)


def _period_from_args(args: Namespace) -> Period:
    return Period(args.start, args.end)


def _study_from_args(args: Namespace) -> Study:
    return Study(
        tuple(args.tickers),
        _period_from_args(args),
        _rule_from_args(args),
        args.trials,
        args.shares,
    )


@_register_command("extract-tickers", "members", "output", "header")
def _extract_tickers(spark: SparkSession, args: Namespace) -> None:
    """Extract the tickers from an index member list."""
    price_tables.extract_tickers(spark, args.members, args.output, args.header)


@_register_command(
    "build-prices", "quotes", "prices", "quarantine", "single-file", "latest-only"
)
def _build_prices(spark: SparkSession, args: Namespace) -> None:
    """Consolidate per-ticker quote files into one price CSV."""
    price_tables.build_price_table(
        spark,
        args.quotes,
        args.prices,
        args.quarantine,
        args.single_file,
        args.latest_only,
    )


@_register_command("upsert-prices", "quotes", "store", "quarantine")
def _upsert_prices(spark: SparkSession, args: Namespace) -> None:
    """Upsert downloaded quotes into a price store and show row counts by outcome."""
    price_tables.upsert_price_store(
        spark, args.quotes, args.store, args.quarantine
    ).groupBy("outcome").count().show()


@_register_command("export-prices", "store", "prices", "single-file")
def _export_prices(spark: SparkSession, args: Namespace) -> None:
    """Write the prices that upsert-prices or watch-quotes has stored as a price CSV."""
    price_tables.export_price_store(spark, args.store, args.prices, args.single_file)


@_register_command(
    "monte-carlo", "quotes", "prices", "output", "skip-preprocessing", *_STUDY_OPTIONS
)
def _run_monte_carlo(spark: SparkSession, args: Namespace) -> None:
    """Build the price CSV from quote files, run a Monte Carlo study on it and save id,date,value lines."""
    preprocess = not args.skip_preprocessing
    simulations.quote_files_to_paths(
        spark, args.quotes, args.prices, args.output, _study_from_args(args), preprocess
    )


@_register_command("studies", "data", "store")
def _run_studies(spark: SparkSession, args: Namespace) -> None:
    """Run every study in the studies table whose results are not yet stored."""
    studies = load_table(spark, args.data, "studies")
    n_run = study_batch.run_studies(
        studies, inputs.prices(spark, args.data), args.store
    )
    print(
        f"{n_run} studies run, {study_batch.read_rejected_studies(spark, args.store).count()} refused"
    )


@_register_command("signals", "data", "output", "day", "stop-loss", "gain-plateau")
def _write_signals(spark: SparkSession, args: Namespace) -> None:
    """Write the holdings partitioned by their sell or keep signal for a given day."""
    holdings, _, prices = inputs.portfolios(spark, args.data)
    trading_day.screen_holdings(
        holdings, prices, args.day, args.output, Rule(args.stop_loss, args.gain_plateau)
    )


@_register_command("rebalance", "data", "portfolios", "output", "day", *_RULE_OPTIONS)
def _rebalance(spark: SparkSession, args: Namespace) -> None:
    """Rebalance every account for one trading day and write the updated positions and accounts."""
    input_dir = args.portfolios or args.data
    holdings = inputs.holdings(spark, input_dir)
    accounts = inputs.accounts(spark, input_dir)
    trading_day.run_rebalance(
        holdings,
        accounts,
        inputs.prices(spark, args.data),
        args.day,
        args.output,
        _rule_from_args(args),
    )


@_register_command("backtest", "data", "output", *_BACKTEST_OPTIONS)
def _run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest every account over a period and save id,date,value lines."""
    simulations.run_backtest(
        *inputs.portfolios(spark, args.data),
        args.output,
        _period_from_args(args),
        _rule_from_args(args),
    )


@_register_command("trade-log", "data", "output", *_BACKTEST_OPTIONS)
def _write_trade_log(spark: SparkSession, args: Namespace) -> None:
    """Run a backtest and write its trade log."""
    simulations.write_trade_log(
        *inputs.portfolios(spark, args.data),
        args.output,
        _period_from_args(args),
        _rule_from_args(args),
    )


@_register_command("start-backtest", "data", "store", *_BACKTEST_OPTIONS)
def _start_backtest(spark: SparkSession, args: Namespace) -> None:
    """Save the initial state and settings of a resumable backtest."""
    resumable_backtest.start_backtest(
        *inputs.portfolios(spark, args.data),
        args.store,
        _period_from_args(args),
        _rule_from_args(args),
    )


@_register_command("advance-backtest", "data", "store", "until")
def _advance_backtest(spark: SparkSession, args: Namespace) -> None:
    """Resume a backtest from its last committed state."""
    days = resumable_backtest.advance_backtest(
        inputs.prices(spark, args.data), args.store, args.until
    )
    print(
        f"{len(days)} days done, finished through {Store(spark, args.store).notes['last_finished_day']}"
    )


@_register_command("watch-quotes", "quotes", "store", "every")
def _watch_quotes(spark: SparkSession, args: Namespace) -> None:
    """Update a price table as quote files arrive in a directory."""
    feeds.watch_quote_folder(
        spark, args.quotes, args.store, args.every
    ).awaitTermination()


@_register_command("watch-loads", "data", "store", "every")
def _watch_loads(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of invalid and late rows in the price feed."""
    feeds.keep_load_monitor(
        stream_table(spark, args.data, "prices"), args.store, args.every
    ).awaitTermination()


@_register_command(
    "watch-alerts", "data", "store", "every", "start", "stop-loss", "gain-plateau"
)
def _watch_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain one alert per holding for the first day it hits a sell threshold."""
    price_stream = stream_table(spark, args.data, "prices")
    holdings = inputs.holdings(spark, args.data)
    rule = Rule(args.stop_loss, args.gain_plateau)
    portfolios.keep_sell_alerts(
        price_stream, holdings, args.store, args.start, rule, every=args.every
    ).awaitTermination()


@_register_command("watch-values", "data", "store", "every")
def _watch_values(spark: SparkSession, args: Namespace) -> None:
    """Mark every account to market as new prices arrive."""
    holdings, accounts, _ = inputs.portfolios(spark, args.data)
    price_stream = stream_table(spark, args.data, "prices")
    portfolios.keep_portfolio_values(
        price_stream, holdings, accounts, args.store, every=args.every
    ).awaitTermination()


@_register_command("watch-trials", "data", "store", "every", *_STUDY_OPTIONS)
def _watch_trials(spark: SparkSession, args: Namespace) -> None:
    """Advance the trials of a Monte Carlo study as prices arrive."""
    price_stream = stream_table(spark, args.data, "prices")
    trials.keep_trials(
        price_stream, args.store, _study_from_args(args), args.every
    ).awaitTermination()


@_register_command("watch-runs", "data", "store", "every")
def _watch_runs(spark: SparkSession, args: Namespace) -> None:
    """Track the progress and losses of running studies as their value rows arrive."""
    value_stream = stream_table(spark, args.data, "value_paths")
    run_progress.keep_run_progress(
        value_stream, args.store, every=args.every
    ).awaitTermination()


@_register_command("query", "data")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query with the default settings, and show its first rows or save the full result."""
    if args.output:
        require_absent(spark, args.output)
        QUERIES[args.name](spark, args.data).write.parquet(args.output)
    else:
        QUERIES[args.name](spark, args.data).show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "foliowalk",
        description=__doc__,
        fromfile_prefix_chars="@",
        epilog="@FILE reads options, one per line.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["watch-trials"].set_defaults(end=date.max)
    subparsers.choices["query"].add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    subparsers.choices["query"].add_argument(
        "--output", help="new folder for the result as Parquet"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on the session configured by ``spark-submit`` and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return 0
    handler, options = _COMMANDS[args.command]
    if (
        "quotes" in options
        and not args.quotes
        and not getattr(args, "skip_preprocessing", False)
    ):
        parser.error(f"{args.command} needs --quotes")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        handler(
            SparkSession.builder.appName(f"foliowalk {args.command}").getOrCreate(),
            args,
        )
    except (FileExistsError, FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"foliowalk: {error}", file=sys.stderr)
        return 1
    return 0
