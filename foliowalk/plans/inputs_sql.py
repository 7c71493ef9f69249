"""DuckDB common table expressions (CTEs) for the cleaned input tables, shared by the other SQL modules."""

VALID_LOADS_CTE = """
usable AS (SELECT * FROM prices WHERE trade_date IS NOT NULL AND isfinite(price) AND price > 0)"""

PRICES_CTE = f"""{VALID_LOADS_CTE},
priced AS (
    SELECT ticker, trade_date, price FROM usable
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY row_id DESC) = 1),
calendar AS (
    SELECT trade_date, (row_number() OVER days - 1)::INT AS day_index, lag(trade_date) OVER days AS previous_date
    FROM (SELECT DISTINCT trade_date FROM priced) WINDOW days AS (ORDER BY trade_date)),
daily AS (
    SELECT today.ticker, today.trade_date, (today.price - eve.price) / eve.price AS ret
    FROM priced today JOIN calendar USING (trade_date)
    JOIN priced eve ON eve.ticker = today.ticker AND eve.trade_date = calendar.previous_date)"""

HOLDINGS_CTE = """
holdings AS (
    SELECT portfolio_id, ticker, purchase_date, shares FROM positions WHERE isfinite(shares) AND shares >= 0
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY lot_id DESC) = 1)"""

FUNDS_CTE = """
funds AS (SELECT portfolio_id, CASE WHEN isfinite(cash) THEN cash ELSE 0 END AS cash FROM accounts)"""

POINTS_CTE = """
points AS (
    SELECT DISTINCT run_id, trial_id, trade_date, market_value AS value
    FROM value_paths WHERE isfinite(market_value) AND market_value > 0)"""


def _clean_field_sql(expr: str) -> str:
    return rf"""replace(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '')"""


MEMBERS_CTE = f"""
members AS (
    SELECT line_id, {_clean_field_sql("split_part(line_text, ',', 1)")} AS ticker,
           CASE WHEN contains(line_text, ',') THEN {_clean_field_sql("split_part(line_text, ',', -1)")} END AS sector
    FROM constituents WHERE ticker <> '')"""


def _parse_number_sql(index: int) -> str:
    return rf"CASE WHEN regexp_full_match(f[{index}], '[0-9]+(\.[0-9]+)?') THEN try_cast(f[{index}] AS DOUBLE) END"


QUOTES_CTE = rf"""
bodies AS (
    SELECT *, regexp_replace(split_part(file_path, '/', -1), '\.csv$', '') AS ticker,
           regexp_split_to_array(body, '\r?\n') AS lines,
           CASE WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
                WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN lines[1] <> 'timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient'
                THEN 'bad_header' END AS fault
    FROM quote_files),
split_lines AS (
    SELECT *, string_split(line_text, ',') AS f
    FROM (SELECT file_id, ticker, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
          FROM bodies WHERE fault IS NULL)
    WHERE line_no > 1 AND line_text <> ''),
parsed AS (
    SELECT file_id, line_no, ticker,
           CASE WHEN regexp_full_match(f[1], '\d\d\d\d-\d\d-\d\d') AND f[1] >= '0001'
                THEN try_cast(f[1] AS DATE) END AS trade_date,
           {_parse_number_sql(2)} AS open, {_parse_number_sql(3)} AS high, {_parse_number_sql(4)} AS low, {_parse_number_sql(5)} AS close,
           {_parse_number_sql(6)} AS adjusted_close,
           CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN try_cast(f[7] AS BIGINT) END AS volume,
           {_parse_number_sql(8)} AS dividend_amount, {_parse_number_sql(9)} AS split_coefficient, line_text,
           CASE WHEN len(f) <> 9 THEN 'field_count'
                WHEN trade_date IS NULL THEN 'bad_day'
                WHEN NOT coalesce(adjusted_close > 0 AND isfinite(adjusted_close), false)
                THEN 'bad_price' END AS reason
    FROM split_lines),
quotes AS (SELECT * EXCLUDE (line_text, reason) FROM parsed WHERE reason IS NULL),
newest_quotes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1)"""


def sell_reason_sql(return_expr: str) -> str:
    """Build SQL for the default rule's sell reason at the given return, or null if there is no sell signal."""
    return f"""CASE WHEN {return_expr} <= -0.1::DOUBLE THEN 'stop_loss'
                    WHEN {return_expr} BETWEEN 0 AND 0.1::DOUBLE THEN 'gain_plateau' END"""


def draw_number_sql(*key_exprs: str) -> str:
    """Build SQL that hashes the keys with MD5 and casts the first 15 hex digits to an integer."""
    return f"('0x' || left(md5(concat_ws('|', {', '.join(key_exprs)})), 15))::BIGINT"
