"""DuckDB reference SQL for the queries in :mod:`foliowalk.plans.simulations`.

Each simulation is a recursive CTE with one row per day and the holdings stored in a list column.
"""

from foliowalk.plans.inputs_sql import (
    FUNDS_CTE,
    HOLDINGS_CTE,
    MEMBERS_CTE,
    PRICES_CTE,
    QUOTES_CTE,
    draw_number_sql,
)

_RETURN = "(lot.price - lot.paid) / lot.paid"
_SIGNAL = f"{_RETURN} <= stop_loss OR {_RETURN} BETWEEN 0 AND gain_plateau"
_SELLS = f"coalesce(trade_date > start_date AND ({_SIGNAL}), false)"
_DRAW = draw_number_sql("seed", "id", "trade_date", "slot")
_REAL_PRICES = "SELECT *, true AS drawable FROM priced"
_MEMBER_PRICES = f"""
    WITH {MEMBERS_CTE} FROM (SELECT *, ticker IN (SELECT ticker FROM members) AS drawable FROM priced)
    QUALIFY bool_or(drawable) OVER (PARTITION BY trade_date)"""
_FILLED_PRICES = """
    SELECT grid.ticker, grid.trade_date, price, priced.trade_date = grid.trade_date AS drawable
    FROM (FROM (SELECT DISTINCT ticker FROM priced), calendar) grid
    ASOF JOIN priced ON priced.ticker = grid.ticker AND priced.trade_date <= grid.trade_date"""


def _simulation_sql(accumulate: bool = False, marks: str = _REAL_PRICES) -> str:
    """Build the ``steps`` and ``paths`` CTEs from ``priced`` and ``walks`` (settings, ``cash``, opening ``lots``)."""
    held_shares = (
        "coalesce(list_sum([lot.shares FOR lot IN kept IF lot.ticker = tickers[pick]]), 0)"
        if accumulate
        else "0"
    )
    return f"""
market AS MATERIALIZED (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no,
           list(ticker ORDER BY ticker) AS tickers, list(price ORDER BY ticker) AS quoted,
           list(ticker ORDER BY ticker) FILTER (drawable) AS pool
    FROM ({marks}) GROUP BY trade_date),
steps AS (
    SELECT label, id, seed, start_date, end_date, stop_loss, gain_plateau,
           (SELECT count(*) FROM market WHERE trade_date < start_date) AS day_no, NULL::DATE AS walked_on,
           cash::DOUBLE AS cash, lots, lots[1:0] AS sold, lots[1:0] AS bought, lots[1:0] AS displaced
    FROM walks
    UNION ALL
    SELECT label, id, seed, start_date, end_date, stop_loss, gain_plateau, day_no + 1, trade_date,
           CASE WHEN len(selling) > 0 THEN budget * (len(selling) - len(picks)) WHEN now IS NOT NULL THEN cash END,
           CASE WHEN now IS NOT NULL THEN [lot FOR lot IN kept IF NOT list_contains(picked, lot.ticker)] || buying END,
           selling, buying, [lot FOR lot IN kept IF list_contains(picked, lot.ticker)]
    FROM (SELECT *, list_select(tickers, picks) AS picked,
                 [struct_pack(ticker := tickers[pick], since := trade_date, paid := quoted[pick],
                              shares := budget / quoted[pick] + {held_shares}, price := quoted[pick])
                  FOR pick IN picks] AS buying
    FROM (SELECT *, (cash + list_sum([lot.shares * lot.price FOR lot IN selling])) / len(selling) AS budget,
                 list_distinct([list_position(tickers, pool[1 + {_DRAW} % len(pool)])
                                FOR slot IN range(len(selling))]) AS picks
    FROM (SELECT *, [lot FOR lot IN now IF {_SELLS}] AS selling, [lot FOR lot IN now IF NOT {_SELLS}] AS kept
    FROM (SELECT *, CASE WHEN len([lot FOR lot IN marked IF lot.price IS NULL]) = 0 THEN marked END AS now
    FROM (SELECT steps.*, trade_date, tickers, quoted, pool,
                 [struct_update(lot, price := quoted[list_position(tickers, lot.ticker)]) FOR lot IN lots] AS marked
          FROM steps JOIN market ON market.day_no = steps.day_no + 1 AND trade_date <= end_date)))))),
paths AS (
    SELECT * EXCLUDE (walked_on), walked_on AS trade_date,
           CASE WHEN lots IS NOT NULL THEN coalesce(list_sum([lot.shares * lot.price FOR lot IN lots]), 0) END AS value
    FROM steps WHERE walked_on IS NOT NULL),
outcomes AS (
    SELECT label, id, start_date, stop_loss, gain_plateau, sum(len(sold))::BIGINT AS n_sales,
           first(value + cash ORDER BY trade_date) AS opening_wealth, last(value + cash ORDER BY trade_date) AS wealth
    FROM paths GROUP BY ALL)"""


def _lots_sql(date_col: str, shares: str) -> str:
    return f"list(struct_pack(ticker := ticker, since := {date_col}, paid := price, shares := {shares}, price := price))"


def _backtests_sql(
    stop_losses: str = "[-0.1]",
    gain_plateaus: str = "[0.1]",
    walk: str = _simulation_sql(),
) -> str:
    return f"""RECURSIVE {PRICES_CTE}, {HOLDINGS_CTE}, {FUNDS_CTE},
grid AS (FROM unnest({stop_losses}::DOUBLE[]) a(stop_loss), unnest({gain_plateaus}::DOUBLE[]) b(gain_plateau)),
opening AS (
    SELECT portfolio_id, {_lots_sql("purchase_date", "shares")} AS lots
    FROM holdings
    LEFT JOIN (SELECT ticker, trade_date AS purchase_date, price FROM priced) USING (ticker, purchase_date)
    GROUP BY portfolio_id),
walks AS (
    SELECT 0 AS label, portfolio_id AS id, 42 AS seed, DATE '2018-03-01' AS start_date, DATE '2018-03-31' AS end_date,
           stop_loss, gain_plateau, cash, coalesce(lots, []) AS lots
    FROM funds LEFT JOIN opening USING (portfolio_id), grid),
{walk}"""


# Requires the ``priced`` CTE and a ``settings`` CTE with one row per study.
_TRIALS = f"""
walks AS (
    SELECT *, unnest(range(1, n_trials + 1)) AS id, 0 AS cash
    FROM (SELECT settings.* EXCLUDE (tickers), {_lots_sql("trade_date", "1::DOUBLE")} AS lots
          FROM settings JOIN priced ON trade_date = start_date AND list_contains(tickers, ticker) GROUP BY ALL)),
{_simulation_sql()}"""

_DEFAULTS = """0 AS label, 42 AS seed, ['QORVA', 'XELDU', 'ZANTI'] AS tickers, -0.1::DOUBLE AS stop_loss,
           0.1::DOUBLE AS gain_plateau, 1000 AS n_trials"""


def default_study_sql(
    prices_cte: str = PRICES_CTE, end_date: str = "2018-03-31"
) -> str:
    """Build the CTEs for the default study's ``paths``; ``prices_cte`` must define ``priced``."""
    return f"""RECURSIVE {prices_cte},
settings AS (SELECT {_DEFAULTS}, DATE '2018-03-01' AS start_date, DATE '{end_date}' AS end_date), {_TRIALS}"""


_FILLED_STUDIES = f"""{PRICES_CTE},
filled AS (
    SELECT * REPLACE (coalesce(stop_loss, -0.1) AS stop_loss, coalesce(gain_plateau, 0.1) AS gain_plateau,
                      coalesce(n_trials, 1000) AS n_trials)
    FROM studies),
sound AS (SELECT * FROM filled WHERE n_trials >= 1 AND isfinite(stop_loss) AND isfinite(gain_plateau))"""

_STUDIES = f"""RECURSIVE {_FILLED_STUDIES},
settings AS (SELECT *, study_id AS label, study_id AS seed FROM sound), {_TRIALS}"""

MONTE_CARLO_BACKTEST = f"WITH {default_study_sql()} SELECT id AS trial_id, trade_date, value, cash FROM paths"

QUOTE_FILES_TO_PATHS = f"""
WITH {default_study_sql(QUOTES_CTE + ", priced AS (SELECT ticker, trade_date, adjusted_close AS price FROM newest_quotes)")}
SELECT id AS trial_id, trade_date, value FROM paths WHERE value IS NOT NULL"""

BACKTEST = f"""
WITH {_backtests_sql()} SELECT id AS portfolio_id, trade_date, value, cash, len(lots)::INT AS n_holdings FROM paths"""

BACKTEST_ACCUMULATE = f"""
WITH {_backtests_sql(walk=_simulation_sql(accumulate=True))}
SELECT id AS portfolio_id, trade_date, value, cash,
       if(value IS NULL, NULL, sum(len(displaced)) OVER (PARTITION BY id ORDER BY trade_date))::INT AS n_merges
FROM paths"""

BACKTEST_OVER_GAPS = f"""
WITH {_backtests_sql(walk=_simulation_sql(marks=_FILLED_PRICES))}
SELECT id AS portfolio_id, trade_date, value, cash, len(lots)::INT AS n_holdings FROM paths"""

INDEX_BACKTEST = f"""
WITH {_backtests_sql(walk=_simulation_sql(marks=_MEMBER_PRICES))}
SELECT id AS portfolio_id, trade_date, value, cash, len(lots)::INT AS n_holdings FROM paths"""

BACKTEST_RESUME = f"""
WITH {_backtests_sql()},
closing AS (
    SELECT id, last(lots ORDER BY day_no) AS lots, last(cash ORDER BY day_no) AS cash, count(walked_on) AS n_saved_days
    FROM steps GROUP BY id)
SELECT id AS portfolio_id, lot.ticker, lot.since AS purchase_date, lot.shares, cash, n_saved_days
FROM (SELECT *, unnest(lots) AS lot FROM closing)"""

_SALES = f"""
sales AS (
    SELECT id, trade_date, lot, if({_RETURN} <= stop_loss, 'stop_loss', 'gain_plateau') AS reason
    FROM (SELECT *, unnest(sold) AS lot FROM paths))"""

TRADE_LOG = f"""
WITH {_backtests_sql()}, {_SALES},
happenings AS (
    SELECT * FROM sales
    UNION ALL SELECT id, trade_date, unnest(bought), 'buy' FROM paths
    UNION ALL SELECT id, trade_date, unnest(displaced), 'overwritten' FROM paths)
SELECT id AS portfolio_id, trade_date, lot.ticker, reason AS action, lot.shares, lot.price,
       lot.shares * lot.price AS amount
FROM happenings"""

REALIZED_GAINS = f"""
WITH {_backtests_sql()}, {_SALES}
SELECT lot.ticker, reason, count(*) AS n_sales, sum(lot.shares * lot.paid) AS cost,
       sum(lot.shares * lot.price) AS proceeds, sum(lot.shares * (lot.price - lot.paid)) AS gain,
       avg(trade_date - lot.since) AS mean_days_held
FROM sales GROUP BY ALL"""

HOLDING_SURVIVAL = f"""
WITH {_backtests_sql()},
endings AS (
    SELECT id, trade_date, unnest(sold) AS lot, true AS is_sale FROM paths
    UNION ALL SELECT id, trade_date, unnest(displaced), false FROM paths),
horizons AS (
    SELECT id, coalesce(min(trade_date) FILTER (value IS NULL), max(trade_date)) AS last_seen FROM paths GROUP BY id),
lives AS (
    SELECT (coalesce(min(e.trade_date), last_seen) - b.trade_date)::INT AS days_held,
           coalesce(arg_min(is_sale, e.trade_date), false) AS was_sold
    FROM (SELECT id, trade_date, unnest(bought) AS lot FROM paths) b JOIN horizons USING (id)
    LEFT JOIN endings e ON e.id = b.id AND e.lot.ticker = b.lot.ticker AND e.trade_date > b.trade_date
    GROUP BY b.id, b.trade_date, b.lot.ticker, last_seen),
ages AS (
    SELECT days_held, (SELECT count(*) FROM lives older WHERE older.days_held >= lives.days_held) AS n_held,
           count(*) FILTER (was_sold) AS n_sold, count(*) FILTER (NOT was_sold) AS n_censored
    FROM lives GROUP BY days_held)
SELECT *, product(1 - n_sold / n_held) OVER (ORDER BY days_held) AS survival FROM ages"""

STOP_CAUSES = f"""
WITH {_backtests_sql()}, {QUOTES_CTE},
stops AS (
    SELECT unnest([lot.ticker FOR lot IN lots IF NOT list_contains(tickers, lot.ticker)]) AS ticker, trade_date
    FROM steps JOIN market ON market.day_no = steps.day_no + 1 AND trade_date <= end_date)
SELECT ticker, trade_date, count(*) AS n_stopped, adjusted_close AS downloaded_price
FROM stops LEFT JOIN newest_quotes USING (ticker, trade_date) GROUP BY ALL"""

WEALTH_ATTRIBUTION = f"""
WITH {_backtests_sql()},
first_buys AS (
    SELECT id, lot.ticker, min(trade_date) AS bought_on FROM (SELECT *, unnest(bought) AS lot FROM paths) GROUP BY ALL),
overnight AS (
    SELECT held.id, lot.shares * (quoted[list_position(tickers, lot.ticker)] - lot.price) AS gain,
           coalesce(bought_on <= held.trade_date, false) AS was_bought
    FROM (SELECT *, unnest(lots) AS lot FROM paths) held
    JOIN market ON market.day_no = held.day_no + 1 AND market.trade_date <= end_date
    LEFT JOIN first_buys ON first_buys.id = held.id AND first_buys.ticker = lot.ticker),
traded AS (
    SELECT id, coalesce(sum(list_sum([lot.shares * lot.price FOR lot IN displaced])), 0) AS overwritten,
           coalesce(sum(list_sum([lot.shares * lot.price FOR lot IN sold])), 0) AS turnover
    FROM paths GROUP BY id HAVING count(value) = count(*)),
parts AS (
    SELECT id, coalesce(sum(gain) FILTER (NOT was_bought), 0) AS opening_gain,
           coalesce(sum(gain) FILTER (was_bought), 0) AS replacement_gain, overwritten, turnover
    FROM traded LEFT JOIN overnight USING (id) GROUP BY ALL)
SELECT portfolio_id, if(id IS NULL, 'stopped', 'finished') AS status, parts.* EXCLUDE (id)
FROM funds LEFT JOIN parts ON id = portfolio_id"""

BACKTEST_PERFORMANCE = f"""
WITH {_backtests_sql()},
moves AS (
    SELECT id, trade_date, value + cash AS wealth, max(value + cash) OVER history AS peak,
           (wealth - lag(value + cash) OVER history) / nullif(lag(value + cash) OVER history, 0) AS ret
    FROM paths WINDOW history AS (PARTITION BY id ORDER BY trade_date)),
statuses AS (
    SELECT id, CASE WHEN bool_or(wealth IS NULL) THEN 'stopped' WHEN bool_or(wealth <= 0) THEN 'no_wealth'
                    ELSE 'finished' END AS status
    FROM moves GROUP BY id),
measures AS (
    SELECT id, arg_max(wealth, trade_date) / arg_min(wealth, trade_date) - 1 AS total_return,
           sqrt(252) * stddev_samp(ret) AS volatility, max(1 - wealth / peak) AS max_drawdown,
           nullif(regr_slope(ret, mean), 'NaN') AS beta
    FROM moves LEFT JOIN (SELECT trade_date, avg(ret) AS mean FROM daily GROUP BY trade_date) USING (trade_date)
    WHERE id IN (SELECT id FROM statuses WHERE status = 'finished') GROUP BY id)
SELECT id AS portfolio_id, * EXCLUDE (id) FROM statuses LEFT JOIN measures USING (id)"""

_HELD = """
account_days AS (SELECT * FROM funds, calendar WHERE trade_date BETWEEN '2018-03-01' AND '2018-03-31'),
held AS (
    SELECT portfolio_id, h.trade_date, coalesce(sum(shares * price), 0) AS value,
           count(*) FILTER (priced.trade_date < h.trade_date)::INT AS n_stale,
           (count(h.ticker) - count(price))::INT AS n_unpriced
    FROM (SELECT * FROM account_days LEFT JOIN holdings USING (portfolio_id)) h
    ASOF LEFT JOIN priced ON priced.ticker = h.ticker AND priced.trade_date <= h.trade_date
    GROUP BY portfolio_id, h.trade_date)"""

BUY_AND_HOLD_PATHS = (
    f"WITH {PRICES_CTE}, {HOLDINGS_CTE}, {FUNDS_CTE}, {_HELD} SELECT * FROM held"
)

RULE_VS_HOLD = f"""
WITH {_backtests_sql()}, {_HELD},
holding_on AS (
    SELECT portfolio_id, arg_max(value + cash, trade_date) AS hold_wealth
    FROM held JOIN funds USING (portfolio_id) GROUP BY portfolio_id)
SELECT portfolio_id, wealth AS rule_wealth, hold_wealth, n_sales,
       CASE WHEN abs(wealth - hold_wealth) <= 1e-9 * greatest(abs(wealth), abs(hold_wealth)) THEN 'tie'
            WHEN wealth > hold_wealth THEN 'rule' ELSE 'hold' END AS winner
FROM outcomes JOIN holding_on ON portfolio_id = id WHERE wealth IS NOT NULL"""

RULE_SWEEP = f"""
WITH {_backtests_sql("[-0.05, -0.1, -0.2]", "[0.02, 0.05, 0.1]")},
growths AS (SELECT *, wealth / opening_wealth AS growth FROM outcomes WHERE opening_wealth > 0 AND wealth IS NOT NULL)
SELECT stop_loss, gain_plateau, count(growth) AS n_accounts, avg(growth) AS mean_growth,
       list_sort(list(growth))[ceil(count(growth) / 20)::INT] AS p05_growth,
       coalesce(sum(n_sales), 0)::BIGINT AS n_sales
FROM grid LEFT JOIN growths USING (stop_loss, gain_plateau) GROUP BY stop_loss, gain_plateau"""

_PREFLIGHT = f"""{_FILLED_STUDIES},
measured AS (
    SELECT study_id, n_trials, start_date,
           (SELECT count(*) FROM calendar WHERE trade_date BETWEEN start_date AND end_date)::INT AS n_days,
           count(price)::INT AS n_opening, coalesce(sum(price), 0) AS opening_value
    FROM filled LEFT JOIN priced ON trade_date = start_date AND list_contains(tickers, ticker)
    GROUP BY study_id, n_trials, start_date, end_date),
checked AS (
    SELECT *, CASE WHEN study_id NOT IN (SELECT study_id FROM sound) THEN 'bad_settings'
                   WHEN n_days = 0 THEN 'empty_period'
                   WHEN start_date NOT IN (SELECT trade_date FROM calendar) THEN 'closed_start'
                   WHEN n_opening = 0 THEN 'no_opening_price' ELSE 'ok' END AS status
    FROM measured)"""

STUDY_PREFLIGHT = f"""
WITH {_PREFLIGHT}
SELECT study_id, status, n_days, n_opening, opening_value, if(status = 'ok', n_trials::BIGINT * n_days, 0) AS n_rows
FROM checked"""

REPLICATE_TRIALS = f"""
WITH {_PREFLIGHT}
SELECT study_id, unnest(range(1, n_trials + 1)) AS trial_id, opening_value FROM checked WHERE status = 'ok'"""

OPEN_POSITIONS = f"""
WITH {_FILLED_STUDIES}
SELECT study_id, unnest(range(1, n_trials + 1)) AS trial_id, ticker, start_date AS purchase_date,
       1::DOUBLE AS shares, price
FROM sound JOIN priced ON trade_date = start_date AND list_contains(tickers, ticker) WHERE start_date <= end_date"""

STUDY_BATCH_BACKTEST = f"WITH {_STUDIES} SELECT label AS study_id, id AS trial_id, trade_date, value, cash FROM paths"

STUDY_VALUE_AT_RISK = f"""
WITH {_STUDIES},
losses AS (
    SELECT label, (opening_wealth - wealth) / opening_wealth AS raw, if(abs(raw) < 1e-9, 0, raw) AS loss FROM outcomes),
tails AS (
    SELECT label AS study_id, count(loss) AS n_finished, count(*) - count(loss) AS n_stopped, avg(loss) AS mean_loss,
           list(loss ORDER BY loss DESC NULLS LAST)[1:ceil(count(loss) / 20)::INT] AS tail
    FROM losses GROUP BY label)
SELECT * EXCLUDE (tail), tail[-1] AS var95, list_avg(tail) AS es95 FROM tails"""

MONTHLY_MONTE_CARLO = f"""
WITH RECURSIVE {PRICES_CTE},
settings AS (
    SELECT {_DEFAULTS}, min(trade_date) AS start_date, max(trade_date) AS end_date
    FROM calendar GROUP BY date_trunc('month', trade_date)),
{_TRIALS}
SELECT start_date, any_value(opening_wealth) AS opening_value, count(wealth) AS n_finished, avg(wealth) AS mean_wealth,
       min(wealth) AS min_wealth, list(wealth ORDER BY wealth NULLS LAST)[ceil(count(wealth) / 20)::INT] AS p05_wealth,
       max(wealth) AS max_wealth
FROM outcomes GROUP BY start_date"""
