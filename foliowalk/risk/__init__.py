"""Correlation-driven risk analytics: scenario losses, minimum-variance weights and correlated tickers."""
