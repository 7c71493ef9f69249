"""DuckDB SQL reference implementations of the queries in :mod:`foliowalk.plans.downloads`."""

from foliowalk.plans.inputs_sql import MEMBERS_CTE, PRICES_CTE, QUOTES_CTE

READ_QUOTES = f"WITH {QUOTES_CTE} SELECT * FROM quotes"

PROJECT_PRICES = (
    f"WITH {QUOTES_CTE} SELECT ticker, trade_date, adjusted_close AS price FROM quotes"
)

BUILD_PRICE_TABLE = PROJECT_PRICES

TICKER_FROM_PATH = f"WITH {QUOTES_CTE} SELECT file_id, file_path, ticker FROM bodies"

PRICE_TABLE_UPSERT = f"""
WITH {QUOTES_CTE}, {PRICES_CTE}
SELECT ticker, trade_date, coalesce(adjusted_close, priced.price) AS price, priced.price AS old_price,
       CASE WHEN priced.price IS NULL THEN 'inserted' WHEN adjusted_close IS NULL THEN 'kept'
            WHEN adjusted_close = priced.price THEN 'unchanged' ELSE 'updated' END AS outcome
FROM priced FULL JOIN newest_quotes USING (ticker, trade_date)"""

QUOTE_FILE_AUDIT = f"""
WITH {QUOTES_CTE},
counted AS (
    SELECT file_id, fault, count(line_no) FILTER (reason IS NULL) AS n_valid, count(reason) AS n_invalid,
           min(trade_date) FILTER (reason IS NULL) AS first_date, max(trade_date) FILTER (reason IS NULL) AS last_date
    FROM bodies LEFT JOIN parsed USING (file_id) GROUP BY ALL)
SELECT file_id,
       CASE WHEN fault IS NOT NULL THEN fault WHEN n_valid = 0 THEN 'no_quotes'
            WHEN n_invalid > 0 THEN 'damaged' ELSE 'ok' END AS status,
       n_valid, n_invalid, first_date, last_date
FROM counted"""

QUOTE_LINE_REJECTS = f"WITH {QUOTES_CTE} SELECT file_id, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL"

ADJUSTED_CLOSE_CHECK = f"""
WITH {QUOTES_CTE},
days AS (
    SELECT *, close / ((close + coalesce(dividend_amount, 0)) * coalesce(nullif(split_coefficient, 0), 1)) AS factor
    FROM quotes WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no DESC) = 1),
rebuilt_days AS (
    SELECT d.file_id, d.trade_date, d.ticker, d.adjusted_close, d.close * coalesce(product(later.factor), 1) AS rebuilt
    FROM days d LEFT JOIN days later ON later.file_id = d.file_id AND later.trade_date > d.trade_date
    GROUP BY d.file_id, d.trade_date, d.ticker, d.adjusted_close, d.close)
SELECT *, abs(rebuilt - adjusted_close) > 0.001 * adjusted_close + 0.0001 AS mismatch FROM rebuilt_days"""

MONTHLY_BARS = f"""
WITH {QUOTES_CTE}
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*)::INT AS n_days,
       arg_min(open, trade_date) FILTER (open > 0) AS open, max(high) FILTER (high > 0) AS high,
       min(low) FILTER (low > 0) AS low, arg_max(close, trade_date) FILTER (close > 0) AS close,
       arg_max(adjusted_close, trade_date) AS adjusted_close, try_cast(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       coalesce(sum(dividend_amount), 0) AS dividends
FROM newest_quotes GROUP BY 1, 2"""

READ_UNIVERSE = f"WITH {MEMBERS_CTE} SELECT ticker FROM members"

RESTRICT_TO_UNIVERSE = f"WITH {MEMBERS_CTE}, {PRICES_CTE} SELECT * FROM priced WHERE ticker IN (SELECT ticker FROM members)"

UNIVERSE_COVERAGE = f"""
WITH {MEMBERS_CTE}, {PRICES_CTE}, {QUOTES_CTE},
on_list AS (SELECT ticker, count(*) AS n FROM members GROUP BY ticker),
in_store AS (SELECT ticker, count(*) AS n, max(trade_date) AS latest FROM priced GROUP BY ticker),
fetched AS (SELECT ticker, count(*) AS n, max(trade_date) AS latest FROM newest_quotes GROUP BY ticker)
SELECT ticker, on_list.n IS NOT NULL AS listed, coalesce(in_store.n, 0) AS stored_days,
       coalesce(fetched.n, 0) AS downloaded_days, greatest(in_store.latest, fetched.latest) AS last_date,
       listed AND downloaded_days = 0 AS refetch
FROM on_list FULL JOIN in_store USING (ticker) FULL JOIN fetched USING (ticker)"""
