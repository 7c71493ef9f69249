"""A small edge-case dataset for the tests. All rows, including the malformed ones, are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from foliowalk.operators.quotes import QUOTE_HEADER

NAN, INF = math.nan, math.inf
LARGE_ID = 2**62
START = date(2018, 3, 1)
DAYS = [
    day
    for n in range(190)
    if (day := date(2017, 9, 28) + timedelta(n)).weekday() < 5
    and day != date(2018, 3, 30)
]
# The last two sort in opposite orders in UTF-8 and UTF-16.
TICKERS = [
    "QORVA",
    "XELDU",
    "ZANTI",
    "qorva",
    " PAD ",
    "BRK.B",
    "A,B",
    'Q"T\\',
    "*",
    "",
    "#1",
    "É",
    "～",
    "😀",
]
IDENTICAL_TICKERS = ["TWIN1", "TWIN2", "TWIN3"]
EDGE_CASE_TICKERS = ["FLAT", "EDGE", "LATE", "GONE", "GAPPY", "ONCE"]


def _generate_price_histories(rng):
    def compound_returns(returns):
        price, history = rng.uniform(5, 300), {}
        for day, daily_return in zip(DAYS, returns):
            history[day] = price = round(price * (1 + daily_return), 4)
        return history

    def sample_noise(stddev):
        return [rng.gauss(0, stddev) for _ in DAYS]

    shared_returns = sample_noise(0.03)
    histories = {
        ticker: compound_returns(sample_noise(rng.choice([0.01, 0.03, 0.07])))
        for ticker in TICKERS + EDGE_CASE_TICKERS
    }
    histories |= {
        ticker: compound_returns(map(sum, zip(shared_returns, sample_noise(0.005))))
        for ticker in IDENTICAL_TICKERS
    }
    histories["FLAT"] = dict.fromkeys(DAYS, 12.5)
    histories["EDGE"] = {
        day: (100.0, 110.0, 100.0, 90.0, 90.01, 110.01)[n % 6]
        for n, day in enumerate(DAYS)
    }
    histories["BRK.B"][DAYS[40]] *= 2
    histories["É"][DAYS[50]] /= 2
    date_filters = {
        "LATE": lambda day: day > date(2018, 3, 8),
        "GONE": lambda day: day < date(2018, 3, 16),
        "GAPPY": lambda day: day.day not in (1, 2, 20, 21),
        "ONCE": lambda day: day == DAYS[3],
    }
    return {
        ticker: {
            day: price
            for day, price in history.items()
            if date_filters.get(ticker, bool)(day)
        }
        for ticker, history in histories.items()
    }


def _prices(rng, histories):
    records = [
        ("NEVER", START, NAN),
        ("QORVA", None, 5.0),
        ("QORVA", date(2018, 3, 30), -1.0),
    ]
    for ticker, history in histories.items():
        for day, price in history.items():
            superseded = [
                rng.choice([price, price + 1, price + 2])
                for _ in range(4 if rng.random() < 0.05 else 0)
            ]
            invalid = (
                [rng.choice([None, NAN, INF, -INF, 0.0, -3.0])]
                if rng.random() < 0.05
                else []
            )
            records += [
                (ticker, day, value) for value in (*superseded, price, *invalid)
            ]

    def sample_load_time(day):
        day = day or START
        hours = rng.choice([-1, 0, 22.5, 23.99, 24, 90])
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            hours=hours
        )

    return [
        (LARGE_ID + 3 * n, *record, sample_load_time(record[1]))
        for n, record in enumerate(records)
    ]


def _generate_quote_files(rng, histories):
    def format_lines(ticker, price_offset=0.0):
        recent = [
            (day, price + price_offset)
            for day, price in histories[ticker].items()
            if day > date(2018, 1, 20)
        ]
        return [
            f"{day},{p:.4f},{p + 1:.4f},{p / 2:.4f},{p:.4f},{p:.4f},{rng.choice([0, 77, 2**33])},"
            f"{rng.choice([0] * 9 + [0.5]):.4f},{rng.choice([1] * 20 + [0, 2]):.4f}"
            for day, p in reversed(recent)
        ]

    def build_csv(rows, line_sep="\r\n"):
        return line_sep.join([QUOTE_HEADER, *rows, ""])

    bad_dates = [
        "2018-02-30",
        "2018-3-05",
        " 2018-03-05",
        "2018-03-05T00",
        "0000-01-01",
        "２０１８-03-05",
    ]
    bad_dates += ["", "2018-03-05\r"]
    bad_prices = [
        "x",
        "NaN",
        "0",
        "0.000",
        "-4.5",
        "1e3",
        ".5",
        "5.",
        " 5",
        '"5"',
        "",
        "５",
        "Infinity",
        "5\r",
        "+5",
    ]
    malformed_lines = [
        *(f"{day},1,1,1,1,1,1,0,1" for day in bad_dates),
        *(f"2018-03-05,1,1,1,1,{price},1,0,1" for price in bad_prices),
        *(
            "",
            " ",
            "\r",
            QUOTE_HEADER,
            "2018-03-05,1,1,1,1,1,1,0",
            "2018-03-05,1,1,1,1,1,1,0,1,",
        ),
        "2018-03-06,x,,-1,0,007,9223372036854775808,1e1,",
        "2018-03-07,0,0,0,3,3,1.0,,x",
        "2018-03-07,0,0,0,4,4,9223372036854775807,0,0",
        "2018-05-02,,,,,8,,,",
    ]
    files = [
        (f"data/a/{ticker}.csv", build_csv(format_lines(ticker)))
        for ticker in TICKERS + ["GAPPY"]
    ]
    files += [
        ("data/b/QORVA.csv", build_csv(format_lines("QORVA", 0.25)[:30], "\n")),
        ("data/b/XELDU.csv", build_csv(format_lines("XELDU", 0.5))[:900]),
        ("data/b/ZANTI.csv", build_csv(format_lines("ZANTI")[:3])[:-1]),
        ("data/b/NEW.csv.csv", build_csv(format_lines("EDGE") + malformed_lines)),
        ("BAD.csv", build_csv(["nothing", "of use"])),
        ("data/c/QORVA.csv", '{"notice": "too many requests"}'),
        ("data/c/XELDU.csv", None),
        ("data/c/ZANTI.csv", ""),
        ("data/d/QORVA.csv", QUOTE_HEADER),
        ("data/d/XELDU.csv", build_csv(["", ""])),
        ("data/d/ZANTI.csv", QUOTE_HEADER + "\r"),
        ("data/e/QORVA.csv", "\ufeff" + build_csv(format_lines("QORVA", 9))),
        ("data/e/XELDU.CSV", build_csv(format_lines("XELDU", 9))),
        ("data/e/ZANTI.csv.tmp", None),
    ]
    return [
        (LARGE_ID + 7 * n, path, datetime(2018, 4, 30, tzinfo=UTC), text)
        for n, (path, text) in enumerate(files)
    ]


def _generate_constituents():
    lines = [
        *(
            "QORVA,Qorva Inc,Energy",
            '"XELDU","Xeldu, Söhne & Co",\t"Health Care" ',
            " \tZANTI ,Zanti,Energy",
        ),
        *(
            "QORVA,Qorva Inc,Utilities",
            "BRK.B",
            "FLAT,Flat,",
            ",Nameless,Energy",
            '" PAD ",Padded,*',
            '"",x,y',
        ),
        *(
            None,
            "",
            "  ",
            "qorva,lower,unknown",
            "MISSING,No Prices,Energy",
            "MISSING,No Prices,Energy",
        ),
        "😀,\x01Fun\x1f",
        *("EDGE,Edge,Energy", "EDGE", "\u00a0É,Wide Space,Energy", "*,Star,Energy"),
    ]
    return [(LARGE_ID + n, line) for n, line in enumerate(lines)]


def _generate_portfolios(rng):
    ids = [-5, 0, *range(1, 50), *(LARGE_ID + n for n in range(30))]
    accounts = [
        (key, rng.choice([0.0, 0.0, 250.0, -4000.0, None, NAN, INF]))
        for key in ids
        if key != 7
    ]
    days = (
        [START] * 6
        + DAYS[::25]
        + [
            None,
            date(2018, 2, 25),
            date(2001, 1, 1),
            date(2018, 3, 20),
            date(2018, 3, 27),
        ]
    )
    quantities = [1.0, 1.0, 2.5, 100.0, 0.125] * 4 + [0.0, None, NAN, INF, -2.0]
    tickers = (
        (TICKERS + IDENTICAL_TICKERS + ["FLAT", "EDGE"]) * 4
        + EDGE_CASE_TICKERS
        + ["NEVER", "UNKNOWN"]
    )
    holdings = [
        (key, rng.choice(tickers))
        for key in ids
        if key not in (3, 4, 5)
        for _ in range(rng.choice([1, 3, 3, 6]))
    ]
    holdings += [(4, ticker) for ticker in (TICKERS + IDENTICAL_TICKERS) * 2]
    positions = [
        (key, ticker, rng.choice(days), rng.choice(quantities))
        for key, ticker in holdings
    ]
    positions.append((5, "FLAT", DAYS[0], 2.0))
    return accounts, [
        (LARGE_ID - 500 + n, *position) for n, position in enumerate(positions)
    ]


def _generate_studies():
    default_tickers = ["QORVA", "XELDU", "ZANTI"]
    end = date(2018, 3, 31)
    settings = [
        (START, end, default_tickers, None, None, 20),
        (
            DAYS[0],
            date(2019, 1, 1),
            ["EDGE", "EDGE", None, "UNKNOWN", "😀"],
            -0.02,
            0.01,
            7,
        ),
        (START, START, [""], None, None, None),
        (DAYS[10], DAYS[20], default_tickers, 0.05, 0.2, 260),
        (DAYS[10], DAYS[20], ["FLAT"], -5.0, -1.0, 21),
        (DAYS[3], DAYS[9], ["ONCE"], None, None, 3),
        (START, date(2018, 2, 1), default_tickers, None, None, 5),
        (date(2018, 3, 3), end, default_tickers, None, None, 5),
        (date(2020, 1, 1), date(2020, 2, 1), default_tickers, None, None, 5),
        *(
            (START, end, tickers, None, None, 5)
            for tickers in (None, [], [None], ["LATE"])
        ),
        *(
            (START, end, default_tickers, *rest)
            for rest in ((NAN, 0.1, 5), (-0.1, INF, 5), (-0.1, 0.1, 0), (-0.1, 0.1, -3))
        ),
    ]
    return [
        (-1 if n == 0 else LARGE_ID + n, *setting) for n, setting in enumerate(settings)
    ]


def _generate_value_paths(rng):
    rows = []
    for run_id, n_trials, n_days in (
        (1, 230, 8),
        (LARGE_ID, 21, 30),
        (-2, 5, 1),
        (4, 1, 5),
    ):
        for trial_id in rng.sample(range(-3, n_trials * 2), n_trials):
            value = 100.0
            for day in DAYS[rng.random() < 0.05 : n_days - (rng.random() < 0.05)]:
                row_value = (
                    rng.choice([None, NAN, INF, 0.0, -7.0, 1e-7, 1.2345678e11])
                    if rng.random() < 0.03
                    else value
                )
                rows += [(run_id, trial_id, day, row_value)] * rng.choice([1, 1, 1, 3])
                value = max(
                    value + rng.choice([-10, -5, 0, 0, 5, rng.gauss(0, 3)]), 1.0
                )
    rows += [
        (5, LARGE_ID + trial_id, day, value)
        for trial_id in range(40)
        for day, value in zip(DAYS, (0.3, 0.1))
    ]
    rows += [(6, 1, DAYS[0], None), (7, 1, DAYS[0], 5.0), (7, 2, DAYS[1], 5.0)]
    return rows


def generate_tables(seed=7):
    """Generate the rows of all seven input tables, each in random order."""
    rng = random.Random(seed)
    histories = _generate_price_histories(rng)
    accounts, positions = _generate_portfolios(rng)
    tables = {
        "prices": _prices(rng, histories),
        "quote_files": _generate_quote_files(rng, histories),
        "constituents": _generate_constituents(),
        "accounts": accounts,
        "positions": positions,
        "studies": _generate_studies(),
        "value_paths": _generate_value_paths(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
