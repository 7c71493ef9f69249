"""DuckDB reference SQL for the results of :mod:`foliowalk.plans.streams` after all available input is processed."""

from foliowalk.plans.inputs_sql import (
    HOLDINGS_CTE,
    POINTS_CTE,
    PRICES_CTE,
    QUOTES_CTE,
    sell_reason_sql,
)
from foliowalk.plans.simulations_sql import default_study_sql

STREAM_QUOTE_INGEST = f"WITH {QUOTES_CTE} SELECT ticker, trade_date, adjusted_close AS price, file_id FROM newest_quotes"

STREAM_LOAD_MONITOR = """
WITH stamped AS (
    SELECT make_timestamp(epoch_us(loaded_at)) AS utc,
           CASE WHEN isfinite(price) AND price > 0 THEN utc::DATE - trade_date END AS delay
    FROM prices)
SELECT utc::DATE AS load_date, hour(utc)::INT AS load_hour, count(*) AS n_rows, count(*) - count(delay) AS n_unusable,
       count(*) FILTER (delay > 0) AS n_late, max(delay)::INT AS max_delay_days
FROM stamped GROUP BY ALL"""

STREAM_SELL_ALERTS = f"""
WITH {PRICES_CTE}, {HOLDINGS_CTE}
SELECT portfolio_id, h.ticker, later.trade_date AS alert_date,
       {sell_reason_sql("(later.price - paid.price) / paid.price")} AS reason,
       (later.price - paid.price) / paid.price AS ret
FROM holdings h
JOIN priced paid ON paid.ticker = h.ticker AND paid.trade_date = h.purchase_date
JOIN priced later ON later.ticker = h.ticker AND later.trade_date > greatest(h.purchase_date, DATE '2018-03-01')
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, h.ticker ORDER BY later.trade_date) = 1"""

STREAM_PORTFOLIO_VALUE = f"""
WITH {PRICES_CTE}, {HOLDINGS_CTE},
newest AS (SELECT * FROM priced QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
SELECT portfolio_id, coalesce(sum(shares * price), 0) AS value, (count(shares) - count(price))::INT AS n_unpriced,
       min(trade_date) AS oldest_price_date
FROM accounts LEFT JOIN holdings USING (portfolio_id) LEFT JOIN newest USING (ticker) GROUP BY portfolio_id"""

STREAM_MONTE_CARLO = f"""
WITH {default_study_sql(end_date="9999-12-31")} SELECT id AS trial_id, trade_date, value, cash FROM paths"""

STREAM_RUN_PROGRESS = f"""
WITH {POINTS_CTE},
trials AS (
    SELECT run_id, count(*) AS n, max(trade_date) AS latest,
           (arg_min(value, trade_date) - arg_max(value, trade_date)) / arg_min(value, trade_date) AS loss
    FROM points GROUP BY run_id, trial_id)
SELECT run_id, count(*) AS n_trials, sum(n)::BIGINT AS n_points, max(latest) AS last_date, avg(loss) AS mean_loss,
       max(loss) AS worst_loss
FROM trials GROUP BY run_id"""
