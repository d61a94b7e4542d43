"""DataFrame transformations that make up the steps of a backtest."""
