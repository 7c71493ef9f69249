"""DataFrame transformations.

Operators share the following table schemas:

``loads``
    Raw price rows, including duplicates and invalid rows: ``row_id, ticker, trade_date, price``.
``prices``
    One valid price per ticker and day: ``ticker, trade_date, price``.
``positions``
    Raw position rows: ``lot_id, portfolio_id, ticker, purchase_date, shares``.
``holdings``
    One row per portfolio and ticker: ``portfolio_id, ticker, purchase_date, shares``.
``accounts``
    One row per portfolio: ``portfolio_id, cash``.

Tables may be skewed by ticker, day, portfolio or run. Operators only collect a group into a single task when its
size is bounded: by the number of days (e.g. one ticker's prices), by the size of one file, or by a fixed width.
"""
