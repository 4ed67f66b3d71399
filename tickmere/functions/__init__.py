"""Column expressions for parsing raw feed strings: numbers, dates, labels, CSV lines and HTML.

Each takes a column name or SQL expression as a string.
"""
