"""Pure-Python reference implementation of the trading rule for one portfolio, used to verify the Spark jobs."""

from hashlib import md5


def draw(*key_parts):
    return int(md5("|".join(map(str, key_parts)).encode()).hexdigest()[:15], 16)


def group_prices_by_day(price_rows):
    """Return ``{day: {ticker: price}}`` sorted by day, with each day's tickers in binary order."""
    market = {}
    for ticker, day, price in sorted(
        price_rows, key=lambda row: (row[1], row[0].encode())
    ):
        market.setdefault(day, {})[ticker] = price
    return market


def get_portfolio_lots(portfolio_id, holding_rows):
    """Return ``{ticker: (purchase date, shares)}`` for one portfolio."""
    return {
        ticker: (day, shares)
        for owner_id, ticker, day, shares in holding_rows
        if owner_id == portfolio_id
    }


def walk(market, draw_id, holdings, cash, period, rule):
    """Yield ``(day, value, cash)`` for each trading day. ``holdings`` maps tickers to purchase date and shares."""
    shares = {ticker: quantity for ticker, (_, quantity) in holdings.items()}
    cost_basis = {
        ticker: market.get(day, {}).get(ticker) for ticker, (day, _) in holdings.items()
    }
    for day, prices in market.items():
        if not period.start <= day <= period.end:
            continue
        if cash is None or not shares.keys() <= prices.keys():
            cash = None
            yield day, None, None
            continue
        returns = {
            t: (prices[t] - cost_basis[t]) / cost_basis[t]
            for t in shares
            if cost_basis[t] and day > period.start
        }
        sales = [
            t
            for t, ret in returns.items()
            if ret <= rule.stop_loss or 0 <= ret <= rule.gain_plateau
        ]
        if sales:
            budget = (
                cash + sum(shares.pop(ticker) * prices[ticker] for ticker in sales)
            ) / len(sales)
            pool = list(prices)
            replacements = {
                pool[draw(rule.seed, draw_id, day, slot) % len(pool)]
                for slot in range(len(sales))
            }
            for ticker in replacements:
                existing_shares = (
                    shares.get(ticker, 0.0) if rule.on_rebuy == "accumulate" else 0.0
                )
                shares[ticker], cost_basis[ticker] = (
                    budget / prices[ticker] + existing_shares,
                    prices[ticker],
                )
            cash = budget * (len(sales) - len(replacements))
        yield day, sum(
            (quantity * prices[ticker] for ticker, quantity in shares.items()), 0.0
        ), cash


def trial(market, trial_id, study):
    """Simulate one trial and return its path."""
    start = study.period.start
    holdings = {
        ticker: (start, study.shares)
        for ticker in study.tickers
        if ticker in market[start]
    }
    return list(walk(market, trial_id, holdings, 0.0, study.period, study.rule))
