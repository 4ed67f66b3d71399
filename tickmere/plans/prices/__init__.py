"""Price bars and per-ticker time series."""
