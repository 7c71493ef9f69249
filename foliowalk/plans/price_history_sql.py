"""DuckDB reference SQL for the queries in :mod:`foliowalk.plans.price_history`."""

from foliowalk.plans.inputs_sql import PRICES_CTE, VALID_LOADS_CTE, sell_reason_sql

DEDUPE_PRICES = f"""
WITH {VALID_LOADS_CTE}
SELECT ticker, trade_date, arg_max(price, row_id) AS price, max(row_id) AS row_id, count(*) AS n_rows,
       count(DISTINCT price) AS n_prices
FROM usable GROUP BY ticker, trade_date"""

FILTER_PERIOD = f"WITH {PRICES_CTE} SELECT * FROM priced WHERE trade_date BETWEEN '2018-03-01' AND '2018-03-31'"

WRITE_PRICES = f"WITH {PRICES_CTE} SELECT * FROM priced"

TRADING_CALENDAR = f"""
WITH {PRICES_CTE}
SELECT trade_date, day_index, previous_date, count(*) AS n_tickers
FROM calendar JOIN priced USING (trade_date) GROUP BY ALL"""

DAILY_POOL = f"""
WITH {PRICES_CTE}
SELECT trade_date, ticker, price, row_number() OVER (PARTITION BY trade_date ORDER BY ticker) - 1 AS pool_index,
       count(*) OVER (PARTITION BY trade_date) AS pool_size
FROM priced"""

_FORWARD_FILL_CTE = f"""{PRICES_CTE},
grid AS (
    SELECT ticker, trade_date, day_index
    FROM (SELECT ticker, min(trade_date) AS listed_on FROM priced GROUP BY ticker)
    JOIN calendar ON trade_date >= listed_on),
filled AS (
    SELECT grid.ticker, grid.trade_date, known.price, known.trade_date AS source_date,
           grid.day_index - known.day_index AS age_days
    FROM grid ASOF JOIN (SELECT * FROM priced JOIN calendar USING (trade_date)) known
    ON known.ticker = grid.ticker AND known.trade_date <= grid.trade_date)"""

FORWARD_FILL_PRICES = f"WITH {_FORWARD_FILL_CTE} SELECT * FROM filled"

PRICE_GAPS = f"""
WITH {_FORWARD_FILL_CTE}
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS n_days,
       max(trade_date) < (SELECT max(trade_date) FROM calendar) AS resumed
FROM filled WHERE age_days > 0 GROUP BY ticker, source_date"""

SUSPECT_PRICES = f"""
WITH {PRICES_CTE},
neighbours AS (
    SELECT *, lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price,
           list(price) OVER (history ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS earlier
    FROM priced WINDOW history AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, price, previous_price,
       CASE WHEN price >= 1.5 * previous_price AND price >= 1.5 * next_price THEN 'spike'
            WHEN previous_price >= 1.5 * price AND next_price >= 1.5 * price THEN 'spike'
            WHEN earlier = [price, price, price, price] THEN 'frozen' END AS flag
FROM neighbours WHERE flag IS NOT NULL"""

PRICE_REVISIONS = f"""
WITH {VALID_LOADS_CTE},
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY ticker, trade_date ORDER BY row_id) AS old_price
    FROM usable QUALIFY price <> old_price)
SELECT row_id, ticker, trade_date, row_number() OVER loads AS revision_no, old_price, price AS new_price,
       lead(row_id) OVER loads IS NULL AS is_current
FROM changes WINDOW loads AS (PARTITION BY ticker, trade_date ORDER BY row_id)"""

SIMPLE_RETURN = f"WITH {PRICES_CTE} SELECT * FROM daily"

ROLLING_VOLATILITY = f"""
WITH {PRICES_CTE}
SELECT *, CASE WHEN count(*) OVER recent = 20 THEN sqrt(252) * stddev_samp(ret) OVER recent END AS volatility
FROM daily WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)"""

EQUAL_WEIGHT_INDEX = f"""
WITH {PRICES_CTE},
days AS (
    SELECT trade_date, count(ret) AS n_returns, count(*) FILTER (ret > 0) AS n_up, count(*) FILTER (ret < 0) AS n_down,
           coalesce(avg(ret), 0) AS mean_return
    FROM calendar LEFT JOIN daily USING (trade_date) GROUP BY trade_date)
SELECT *, 100 * product(1 + mean_return) OVER (ORDER BY trade_date) AS index_level FROM days"""

TICKER_BETA = f"""
WITH {PRICES_CTE},
paired AS (SELECT *, avg(ret) OVER (PARTITION BY trade_date) AS market FROM daily)
SELECT ticker, count(*) AS n_returns,
       CASE WHEN min(market) < max(market) THEN regr_intercept(ret, market) END AS alpha,
       CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN pow(corr(ret, market), 2) END AS r_squared
FROM paired GROUP BY ticker HAVING count(*) >= 20"""

VAR_EXCEPTIONS = f"""
WITH {PRICES_CTE},
tested AS (
    SELECT *,
           list(ret) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS past
    FROM daily QUALIFY len(past) = 100),
judged AS (SELECT ticker, trade_date, ret < list_sort(past)[5] AS below FROM tested)
SELECT ticker, count(*) AS n_tested, count(*) FILTER (below) AS n_exceptions, avg(below::INT) AS exception_rate,
       max(trade_date) FILTER (below) AS last_exception
FROM judged GROUP BY ticker"""

FIRST_EXIT = f"""
WITH {PRICES_CTE},
exits AS (
    SELECT buy.ticker, buy.trade_date, sell.trade_date AS exit_date, (sell.price - buy.price) / buy.price AS ret
    FROM priced buy JOIN priced sell ON sell.ticker = buy.ticker AND sell.trade_date > buy.trade_date
    WHERE {sell_reason_sql("ret")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buy.ticker, buy.trade_date ORDER BY sell.trade_date) = 1)
SELECT ticker, trade_date AS purchase_date, exit_date, coalesce({sell_reason_sql("ret")}, 'open') AS reason, ret,
       (exit_date - trade_date)::INT AS days_held
FROM priced LEFT JOIN exits USING (ticker, trade_date)"""
