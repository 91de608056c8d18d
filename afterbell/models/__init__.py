"""Models trained on historical price data."""
