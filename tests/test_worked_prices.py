"""Tests for price, quote and signal operators using small, hand-computed examples."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa

from foliowalk.operators.holdings import audit_positions
from foliowalk.operators.price_quality import (
    find_price_gaps,
    find_price_revisions,
    flag_suspect_prices,
)
from foliowalk.operators.prices import dedupe_prices, trading_calendar
from foliowalk.operators.quotes import (
    QUOTE_HEADER,
    audit_files,
    check_adjusted_closes,
    read_quotes,
)
from foliowalk.operators.returns import ticker_beta, var_exceptions
from foliowalk.operators.signals import (
    first_exit,
    kept_positions,
    find_signal_revisions,
    sold_positions,
)
from foliowalk.operators.studies import open_positions
from foliowalk.operators.universe import restrict_to_universe
from foliowalk.schemas import (
    POSITIONS_SCHEMA,
    PRICE_LOADS_SCHEMA,
    QUOTE_FILES_SCHEMA,
    STUDIES_SCHEMA,
)
from foliowalk.storage.workspace import literal_table
from tests.support import (
    accounts_table,
    assert_rows_equal,
    price_histories_table,
    holdings_table,
    march,
    collect_sorted_rows,
)


def loads_table(spark, rows):
    """Build a price loads DataFrame from (id, ticker, trade day, price, load day) rows, with days in March 2018."""
    dated_rows = [
        (*key, march(trade_day), price, datetime(2018, 3, load_day, 23, tzinfo=UTC))
        for *key, trade_day, price, load_day in rows
    ]
    return literal_table(spark, dated_rows, PRICE_LOADS_SCHEMA)


def test_holdings_are_split_into_sold_and_kept_by_signal_key(spark):
    holding_rows = [
        (1, "A", march(1), 2.0),
        (1, "B", march(1), 0.0),
        (2, "A", march(1), 3.0),
    ]
    signals = literal_table(
        spark, [(1, "A"), (1, "A"), (3, "B")], "portfolio_id bigint, ticker string"
    )
    assert (
        collect_sorted_rows(
            sold_positions(holdings_table(spark, holding_rows), signals)
        )
        == holding_rows[:1]
    )
    assert (
        collect_sorted_rows(
            kept_positions(holdings_table(spark, holding_rows), signals)
        )
        == holding_rows[1:]
    )


def test_audit_positions_reports_first_failed_check_per_row(spark):
    rows = [
        (1, "A", 1, -1.0),
        (1, "A", 1, 1.0),
        (2, "A", 1, 1.0),
        (1, "X", 1, 1.0),
        (1, "B", 2, 1.0),
        (1, "C", 9, 1.0),
    ]
    lots = [
        (lot_id, *key, march(day), shares)
        for lot_id, (*key, day, shares) in enumerate([*rows, (1, "A", 1, 2.0)])
    ]
    prices = price_histories_table(spark, A=[1], B=[None, 1], C=[1])
    actual = audit_positions(
        literal_table(spark, lots, POSITIONS_SCHEMA),
        accounts_table(spark, [(1, 0.0)]),
        prices,
        march(1),
    )
    expected_problems = [
        "bad_shares",
        "replaced",
        "no_account",
        "unknown_ticker",
        "no_start_price",
        "no_purchase_price",
    ]
    assert collect_sorted_rows(actual, "lot_id", "problem") == list(
        enumerate(expected_problems)
    )


def test_duplicate_universe_ticker_does_not_duplicate_prices(spark):
    universe = literal_table(spark, [("A",), ("A",), ("b",)], "ticker string")
    assert collect_sorted_rows(
        restrict_to_universe(price_histories_table(spark, A=[1], B=[2]), universe)
    ) == [("A", march(1), 1.0)]


def test_trading_calendar_and_price_gaps(spark):
    prices = price_histories_table(
        spark, A=[1, 1, None, 1, 1], B=[1, None, None, None, 1], C=[None, 1]
    )
    expected_days = [
        (march(1), 0, None, 2),
        (march(2), 1, march(1), 2),
        (march(4), 2, march(2), 1),
        (march(5), 3, march(4), 2),
    ]
    assert_rows_equal(collect_sorted_rows(trading_calendar(prices)), expected_days)
    assert collect_sorted_rows(find_price_gaps(prices)) == [
        ("B", march(2), march(4), 2, True),
        ("C", march(4), march(5), 2, False),
    ]


def test_each_trial_opens_with_distinct_priced_tickers(spark):
    studies = literal_table(
        spark,
        [(5, march(1), march(9), ["A", "A", "B", None], None, None, 2)],
        STUDIES_SCHEMA,
    )
    actual = open_positions(
        studies, price_histories_table(spark, A=[7, 8], B=[None, 3])
    )
    assert collect_sorted_rows(actual) == [
        (5, 1, "A", march(1), 1.0, 7.0),
        (5, 2, "A", march(1), 1.0, 7.0),
    ]


def test_counts_duplicate_loads_and_lists_price_revisions(spark):
    loads = loads_table(
        spark,
        [
            (load_id, "A", 1, price, 1)
            for load_id, price in enumerate([10.0, 10.0, 12.0, 10.0, -1.0], 1)
        ],
    )
    assert collect_sorted_rows(dedupe_prices(loads)) == [("A", march(1), 10.0, 4, 4, 2)]
    expected_revisions = [
        (3, "A", march(1), 1, 10.0, 12.0, False),
        (4, "A", march(1), 2, 12.0, 10.0, True),
    ]
    assert collect_sorted_rows(find_price_revisions(loads)) == expected_revisions


def test_flags_spikes_and_frozen_prices(spark):
    actual = flag_suspect_prices(
        price_histories_table(spark, A=[10, 15, 10, 14, 10], B=[5, 5, 5, 5, 5])
    )
    assert collect_sorted_rows(actual) == [
        ("A", march(2), 15.0, 10.0, "spike"),
        ("B", march(5), 5.0, 5.0, "frozen"),
    ]


def test_beta_is_two_for_only_moving_ticker_in_two_ticker_market(spark):
    actual = ticker_beta(
        price_histories_table(spark, A=[100, 150, 75], B=[10, 10, 10]), min_returns=2
    )
    assert_rows_equal(
        collect_sorted_rows(actual), [("A", 2, 0.0, 2.0, 1.0), ("B", 2, 0.0, 0.0, None)]
    )


def test_finds_first_exit_for_each_purchase_date(spark):
    assert_rows_equal(
        collect_sorted_rows(
            first_exit(price_histories_table(spark, A=[100, 120, None, 110, 99]))
        ),
        [
            ("A", march(1), march(4), "gain_plateau", 0.1, 3),
            ("A", march(2), march(5), "stop_loss", -0.175, 3),
            ("A", march(4), march(5), "stop_loss", -0.1, 1),
            ("A", march(5), None, "open", None, None),
        ],
    )


def test_var_exception_requires_return_strictly_below_window_threshold(spark):
    # The returns are 1, -0.5, -0.5, -0.75 and 0.
    actual = var_exceptions(
        price_histories_table(spark, A=[32, 64, 32, 16, 4, 4], B=[1, 2, 3]),
        window=2,
        worst=1,
    )
    assert_rows_equal(collect_sorted_rows(actual), [("A", 3, 1, 1 / 3, march(5))])


def test_exits_and_var_exceptions_match_brute_force_on_long_histories(spark):
    price_matrix = 100 * np.exp(
        np.random.default_rng(0).standard_t(3, (20, 10_000)).cumsum(axis=1) / 60
    )
    days = [date(1990, 1, 1) + timedelta(offset) for offset in range(10_000)]
    tickers = np.repeat([f"T{ticker_idx}" for ticker_idx in range(20)], len(days))
    prices = spark.createDataFrame(
        pa.table(
            {"ticker": tickers, "trade_date": days * 20, "price": price_matrix.ravel()}
        )
    )

    expected_exits, expected_exceptions = {}, {}
    for ticker_idx, series in enumerate(price_matrix.tolist()):
        for purchase_idx, purchase_price in enumerate(series):
            returns = (
                (day_idx, (series[day_idx] - purchase_price) / purchase_price)
                for day_idx in range(purchase_idx + 1, len(series))
            )
            signal_dates = (
                days[day_idx]
                for day_idx, ret in returns
                if ret <= -0.1 or 0 <= ret <= 0.1
            )
            expected_exits[f"T{ticker_idx}", days[purchase_idx]] = next(
                signal_dates, None
            )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.diff(series) / series[:-1], 101
        )
        expected_exceptions[f"T{ticker_idx}"] = (
            windows[:, -1] < np.sort(windows[:, :-1])[:, 4]
        ).sum()
    assert {
        row[:2]: row.exit_date for row in first_exit(prices).collect()
    } == expected_exits
    assert (
        dict(var_exceptions(prices).select("ticker", "n_exceptions").collect())
        == expected_exceptions
    )


def test_missing_end_of_day_price_triggers_stop_loss(spark):
    loads = [
        (1, "A", 1, 100.0, 1),
        (2, "A", 2, 95.0, 9),
        (3, "A", 3, 80.0, 9),
        (4, "A", 4, 105.0, 4),
    ]
    loads += [(5, "A", 4, 120.0, 9), (6, "B", 3, 10.0, 9)]
    holdings = holdings_table(spark, [(1, "A", march(1), 1.0), (1, "B", march(3), 1.0)])
    assert_rows_equal(
        collect_sorted_rows(find_signal_revisions(holdings, loads_table(spark, loads))),
        [
            (1, "A", march(2), -1.0, "stop_loss", -0.05, None),
            (1, "A", march(4), 0.05, "gain_plateau", 0.2, None),
            (1, "B", march(4), None, None, -1.0, "stop_loss"),
        ],
    )


def test_file_audit_and_adjusted_closes(spark):
    # Synthetic quote files: a two-for-one split with one day left unadjusted, plus several failed downloads.
    split_day_csv = QUOTE_HEADER + "\n2018-03-03,1,1,1,50,50,1,0,2"
    pre_split_lines = "\n2018-03-02,1,1,1,100,50,1,0,1\n2018-03-01,1,1,1,80,80,1,0,1"
    bodies = [
        split_day_csv + pre_split_lines,
        split_day_csv + "\ncut,off",
        QUOTE_HEADER,
        "error",
        "",
    ]
    files = literal_table(
        spark,
        [(file_id, "A.csv", None, body) for file_id, body in enumerate(bodies)],
        QUOTE_FILES_SCHEMA,
    )
    expected_failures = [
        (file_id, status, 0, 0, None, None)
        for file_id, status in enumerate(["no_quotes", "bad_header", "empty"], 2)
    ]
    expected_parsed = [
        (0, "ok", 3, 0, march(1), march(3)),
        (1, "damaged", 1, 1, march(3), march(3)),
    ]
    assert (
        collect_sorted_rows(audit_files(files)) == expected_parsed + expected_failures
    )
    actual = check_adjusted_closes(read_quotes(files.filter("file_id = 0")))
    expected = [
        (march(1), 40.0, True),
        (march(2), 50.0, False),
        (march(3), 50.0, False),
    ]
    assert collect_sorted_rows(actual, "trade_date", "rebuilt", "mismatch") == expected
