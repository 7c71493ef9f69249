"""Explicit schemas for the input tables. The library never uses schema inference."""

QUOTE_FILES_SCHEMA = (
    "file_id bigint, file_path string, fetched_at timestamp, body string"
)
PRICE_LOADS_SCHEMA = (
    "row_id bigint, ticker string, trade_date date, price double, loaded_at timestamp"
)
CONSTITUENTS_SCHEMA = "line_id bigint, line_text string"
ACCOUNTS_SCHEMA = "portfolio_id bigint, cash double"
POSITIONS_SCHEMA = "lot_id bigint, portfolio_id bigint, ticker string, purchase_date date, shares double"
STUDIES_SCHEMA = (
    "study_id bigint, start_date date, end_date date, tickers array<string>, "
    "stop_loss double, gain_plateau double, n_trials int"
)
VALUE_PATHS_SCHEMA = (
    "run_id bigint, trial_id bigint, trade_date date, market_value double"
)

TABLE_SCHEMAS = {
    "quote_files": QUOTE_FILES_SCHEMA,
    "prices": PRICE_LOADS_SCHEMA,
    "constituents": CONSTITUENTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "studies": STUDIES_SCHEMA,
    "value_paths": VALUE_PATHS_SCHEMA,
}
