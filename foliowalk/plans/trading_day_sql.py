"""DuckDB SQL equivalents of the queries in :mod:`foliowalk.plans.trading_day`."""

from foliowalk.plans.inputs_sql import (
    FUNDS_CTE,
    HOLDINGS_CTE,
    PRICES_CTE,
    draw_number_sql,
    sell_reason_sql,
)

MARKED_POSITIONS_CTE = f"""{PRICES_CTE}, {HOLDINGS_CTE},
today AS (SELECT ticker, price FROM priced WHERE trade_date = '2018-03-20'),
marked AS (
    SELECT h.*, paid.price AS purchase_price, today.price, h.shares * today.price AS market_value,
           CASE WHEN paid.price IS NOT NULL THEN coalesce((today.price - paid.price) / paid.price, -1) END AS ret,
           {sell_reason_sql("ret")} AS reason
    FROM holdings h
    LEFT JOIN priced paid ON paid.ticker = h.ticker AND paid.trade_date = h.purchase_date
    LEFT JOIN today ON today.ticker = h.ticker)"""

_TRADES_CTE = f"""{MARKED_POSITIONS_CTE}, {FUNDS_CTE},
sellers AS (
    SELECT portfolio_id, count(reason) AS n_sold, sum(market_value) FILTER (reason IS NOT NULL) AS proceeds,
           cash + proceeds AS available, available / n_sold AS budget
    FROM marked JOIN funds USING (portfolio_id) GROUP BY portfolio_id, cash
    HAVING n_sold > 0 AND count(price) = count(*)),
slots AS (
    SELECT portfolio_id, slot::INT AS slot, budget,
           {draw_number_sql("42", "portfolio_id", "'2018-03-20'", "slot")} % (SELECT count(*) FROM today) AS pool_index
    FROM (SELECT *, unnest(range(n_sold)) AS slot FROM sellers)),
pool AS (SELECT *, row_number() OVER (ORDER BY ticker) - 1 AS pool_index FROM today),
buy_orders AS (
    SELECT portfolio_id, slot, ticker, price, if(is_first, budget / price, 0) AS shares,
           if(is_first, 0, budget) AS unspent
    FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY slot) = 1 AS is_first
          FROM slots JOIN pool USING (pool_index))),
purchases AS (
    SELECT portfolio_id, ticker, DATE '2018-03-20' AS purchase_date, sum(shares) AS shares, price,
           sum(unspent) AS unspent
    FROM buy_orders GROUP BY portfolio_id, ticker, price),
settled AS (
    SELECT portfolio_id, coalesce(sum(unspent), any_value(cash)) AS cash
    FROM funds LEFT JOIN buy_orders USING (portfolio_id) GROUP BY portfolio_id),
merged AS (
    SELECT portfolio_id, ticker, purchase_date, shares FROM purchases
    UNION ALL
    SELECT portfolio_id, ticker, purchase_date, shares
    FROM marked SEMI JOIN funds USING (portfolio_id) ANTI JOIN purchases USING (portfolio_id, ticker)
    WHERE reason IS NULL OR portfolio_id NOT IN (SELECT portfolio_id FROM sellers))"""

POSITION_AUDIT = f"""
WITH {PRICES_CTE},
judged AS (SELECT *, coalesce(isfinite(shares) AND shares >= 0, false) AS sound FROM positions),
audited AS (
    SELECT lot_id, portfolio_id, ticker,
           CASE WHEN NOT sound THEN 'bad_shares'
                WHEN lot_id < max(lot_id) FILTER (sound) OVER (PARTITION BY portfolio_id, ticker) THEN 'replaced'
                WHEN portfolio_id NOT IN (SELECT portfolio_id FROM accounts) THEN 'no_account'
                WHEN ticker NOT IN (SELECT ticker FROM priced) THEN 'unknown_ticker'
                WHEN ticker NOT IN (SELECT ticker FROM priced WHERE trade_date = '2018-03-01') THEN 'no_start_price'
                WHEN price IS NULL THEN 'no_purchase_price' END AS problem
    FROM judged LEFT JOIN (SELECT ticker, trade_date AS purchase_date, price FROM priced) USING (ticker, purchase_date))
SELECT * FROM audited WHERE problem IS NOT NULL"""

MARK_POSITIONS = f"WITH {MARKED_POSITIONS_CTE} SELECT * EXCLUDE (purchase_price, ret, reason) FROM marked"

PORTFOLIO_VALUE = f"""
WITH {MARKED_POSITIONS_CTE}, {FUNDS_CTE}
SELECT portfolio_id, CASE WHEN count(price) = count(ticker) THEN coalesce(sum(market_value), 0) END AS value, cash,
       count(ticker) AS n_holdings, count(ticker) - count(price) AS n_unpriced
FROM funds LEFT JOIN marked USING (portfolio_id) GROUP BY portfolio_id, cash"""

POSITION_RETURNS = f"WITH {MARKED_POSITIONS_CTE} SELECT * EXCLUDE (reason) FROM marked"

IS_STOP_LOSS = f"WITH {MARKED_POSITIONS_CTE} SELECT portfolio_id, ticker, ret, ret <= -0.1::DOUBLE AS at_stop_loss FROM marked"

IS_GAIN_PLATEAU = f"""
WITH {MARKED_POSITIONS_CTE} SELECT portfolio_id, ticker, ret, ret BETWEEN 0 AND 0.1::DOUBLE AS on_plateau FROM marked"""

SELL_SIGNALS = f"WITH {MARKED_POSITIONS_CTE} SELECT portfolio_id, ticker, shares, reason FROM marked WHERE reason IS NOT NULL"

SIGNAL_REVISIONS = f"""
WITH {PRICES_CTE}, {HOLDINGS_CTE},
loads AS (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM usable),
watched AS (
    SELECT ticker, purchase_date, trade_date, (coalesce(price, 0) - paid) / paid AS ret_now
    FROM (SELECT DISTINCT ticker, purchase_date FROM holdings)
    JOIN (SELECT ticker, trade_date AS purchase_date, price AS paid FROM priced) USING (ticker, purchase_date)
    CROSS JOIN calendar LEFT JOIN priced USING (ticker, trade_date)
    WHERE trade_date > greatest(purchase_date, DATE '2018-03-01') AND trade_date <= '2018-03-31'),
evenings AS (
    SELECT w.*, arg_max(price, row_id) FILTER (loads.trade_date = w.trade_date) AS quoted,
           arg_max(price, row_id) FILTER (loads.trade_date = w.purchase_date) AS paid
    FROM watched w LEFT JOIN loads
    ON loads.ticker = w.ticker AND loads.trade_date IN (w.trade_date, w.purchase_date) AND load_date <= w.trade_date
    GROUP BY ALL)
SELECT portfolio_id, ticker, trade_date,
       (coalesce(quoted, 0) - paid) / paid AS ret_then, {sell_reason_sql("ret_then")} AS reason_then,
       ret_now, {sell_reason_sql("ret_now")} AS reason_now
FROM holdings JOIN evenings USING (ticker, purchase_date) WHERE reason_then IS DISTINCT FROM reason_now"""

SOLD_POSITIONS = f"""
WITH {MARKED_POSITIONS_CTE} SELECT portfolio_id, ticker, purchase_date, shares FROM marked WHERE reason IS NOT NULL"""

KEPT_POSITIONS = f"WITH {MARKED_POSITIONS_CTE} SELECT portfolio_id, ticker, purchase_date, shares FROM marked WHERE reason IS NULL"

SALE_PROCEEDS = f"WITH {_TRADES_CTE} SELECT * FROM sellers"

DRAW_INDEX = f"WITH {_TRADES_CTE} SELECT portfolio_id, slot, pool_index FROM slots"

DRAW_REPLACEMENTS = f"WITH {_TRADES_CTE} SELECT * FROM buy_orders"

SIZE_PURCHASES = f"WITH {_TRADES_CTE} SELECT * FROM purchases"

SETTLE_CASH = f"WITH {_TRADES_CTE} SELECT * FROM settled"

MERGE_POSITIONS = f"WITH {_TRADES_CTE} SELECT * FROM merged"

REBALANCE = f"""
WITH {_TRADES_CTE}
SELECT *, portfolio_id IN (SELECT portfolio_id FROM marked WHERE price IS NULL) AS blocked
FROM merged JOIN settled USING (portfolio_id)"""
