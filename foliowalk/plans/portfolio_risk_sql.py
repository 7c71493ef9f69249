"""DuckDB SQL reference implementations of the queries in :mod:`foliowalk.plans.portfolio_risk`."""

from foliowalk.plans.inputs_sql import (
    HOLDINGS_CTE,
    MEMBERS_CTE,
    PRICES_CTE,
    QUOTES_CTE,
    draw_number_sql,
)
from foliowalk.plans.trading_day_sql import MARKED_POSITIONS_CTE

_EXPOSED = f"""{MARKED_POSITIONS_CTE},
exposed AS (SELECT portfolio_id, ticker, market_value AS exposure FROM marked WHERE shares > 0 AND price IS NOT NULL)"""

_SCENARIOS = f"""{_EXPOSED},
scenarios AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS scenario
    FROM (SELECT * FROM calendar WHERE day_index > 0 AND trade_date <= '2018-03-20'
          ORDER BY trade_date DESC LIMIT 250)),
moves AS (
    SELECT ticker, scenario, coalesce(ret, 0) AS ret
    FROM (SELECT * FROM today, scenarios) LEFT JOIN daily USING (ticker, trade_date)),
gains AS (
    SELECT portfolio_id, scenario, sum(exposure) AS total, sum(exposure * ret) AS gain
    FROM exposed JOIN moves USING (ticker) GROUP BY ALL)"""

SECTOR_EXPOSURE = f"""
WITH {_EXPOSED}, {MEMBERS_CTE},
last_lines AS (SELECT * FROM members QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker)),
labelled AS (
    SELECT coalesce(nullif(sector, ''), 'unknown') AS sector, ticker, portfolio_id, exposure
    FROM exposed LEFT JOIN last_lines USING (ticker)),
grains AS (
    SELECT 'ticker' AS grain, * FROM labelled
    UNION ALL SELECT 'sector', sector, '*', portfolio_id, exposure FROM labelled
    UNION ALL SELECT 'all', '*', '*', portfolio_id, exposure FROM labelled)
SELECT grain, sector, ticker, sum(exposure) AS exposure, count(DISTINCT portfolio_id) AS n_portfolios,
       sum(exposure) / (SELECT sum(exposure) FROM exposed) AS share
FROM grains GROUP BY grain, sector, ticker"""

TOP_HOLDERS = f"""
WITH {HOLDINGS_CTE}
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY shares DESC, portfolio_id)::INT AS holder_rank,
       portfolio_id, shares, shares / sum(shares) OVER (PARTITION BY ticker) AS held_share
FROM holdings WHERE shares > 0 QUALIFY holder_rank <= 5"""

PORTFOLIO_CONCENTRATION = f"""
WITH {_EXPOSED},
weighted AS (SELECT *, exposure / sum(exposure) OVER (PARTITION BY portfolio_id) AS weight FROM exposed)
SELECT portfolio_id, count(*)::INT AS n_holdings, first(ticker ORDER BY exposure DESC, ticker) AS top_ticker,
       max(weight) AS top_weight, 1 / sum(weight * weight) AS effective_holdings
FROM weighted GROUP BY portfolio_id"""

DAYS_TO_LIQUIDATE = f"""
WITH {MARKED_POSITIONS_CTE}, {QUOTES_CTE},
volumes AS (
    SELECT ticker, list_avg(list(volume ORDER BY trade_date DESC)[1:20]) AS mean_volume
    FROM newest_quotes WHERE volume IS NOT NULL AND trade_date < '2018-03-20' GROUP BY ticker)
SELECT ticker, count(*) AS n_orders, sum(shares) AS shares_to_sell, mean_volume,
       sum(shares) / nullif(mean_volume, 0) AS days_needed
FROM marked LEFT JOIN volumes USING (ticker) WHERE reason IS NOT NULL GROUP BY ticker, mean_volume"""

HISTORICAL_VAR = f"""
WITH {_SCENARIOS},
tails AS (
    SELECT portfolio_id, any_value(total) AS exposure, list(-gain ORDER BY gain)[1:ceil(count(*) / 20)::INT] AS tail
    FROM gains GROUP BY portfolio_id)
SELECT portfolio_id, exposure, tail[-1] AS var95, list_avg(tail) AS es95, tail[1] AS worst_loss FROM tails"""

RESAMPLED_VAR = f"""
WITH {_SCENARIOS},
draws AS (
    SELECT trial, {draw_number_sql("42", "trial", "step")} % (SELECT nullif(count(*), 0) FROM scenarios) AS scenario
    FROM range(1, 1001) trials(trial), range(10) steps(step)),
growths AS (SELECT ticker, trial, product(1 + ret) AS growth FROM moves JOIN draws USING (scenario) GROUP BY ALL),
losses AS (
    SELECT portfolio_id, trial, sum(exposure * (1 - growth)) AS loss
    FROM exposed JOIN growths USING (ticker) GROUP BY ALL),
tails AS (SELECT portfolio_id, max(loss, 50) AS tail FROM losses GROUP BY portfolio_id)
SELECT portfolio_id, tail[50] AS var95, tail[10] AS var99, list_avg(tail) AS es95 FROM tails"""

WORST_STRETCH = f"""
WITH {_SCENARIOS},
growths AS (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, product(1 + ret) AS growth
    FROM moves JOIN scenarios USING (scenario), range(10) steps(step)
    GROUP BY ticker, scenario - step HAVING count(*) = 10)
SELECT portfolio_id, first_date, last_date, sum(exposure * (1 - growth)) AS loss
FROM exposed JOIN growths USING (ticker) GROUP BY portfolio_id, first_date, last_date
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss::FLOAT DESC, first_date) = 1"""

RISK_CONTRIBUTIONS = f"""
WITH {_SCENARIOS}
SELECT portfolio_id, ticker, exposure, stddev_samp(gain) AS volatility,
       covar_samp(exposure * ret, gain) / nullif(volatility, 0) AS contribution
FROM exposed LEFT JOIN moves USING (ticker) LEFT JOIN gains USING (portfolio_id, scenario)
GROUP BY portfolio_id, ticker, exposure"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE {PRICES_CTE},
elements AS (
    SELECT ticker, trade_date, coalesce(ret, 0) AS move
    FROM (SELECT * FROM (SELECT DISTINCT ticker FROM priced), calendar WHERE day_index > 0)
    LEFT JOIN daily USING (ticker, trade_date)
    QUALIFY min(move) OVER (PARTITION BY ticker) < max(move) OVER (PARTITION BY ticker)),
links AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS other FROM elements a JOIN elements b USING (trade_date)
    GROUP BY ALL HAVING corr(a.move, b.move) >= 0.9),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker"""
