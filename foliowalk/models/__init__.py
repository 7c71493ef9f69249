"""Models trained on price history: forecasts, clusters, factors, volatility models and a stock picker."""
