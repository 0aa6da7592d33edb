"""Jobs that backtest forecasts and trading strategies on historical data."""
