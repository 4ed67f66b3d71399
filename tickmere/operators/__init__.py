"""Reusable DataFrame transformations.

They assume the data may be heavily skewed towards one ticker, sector or value. Raw rows are therefore
only grouped using map-side partial aggregation. Per-ticker windows and arrays are used only once
there is at most one row per ticker and day, so their size is bounded by the number of days.
"""
