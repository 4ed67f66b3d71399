"""Cross-sectional analytics: sector metrics, market-wide metrics and correlations between tickers."""
