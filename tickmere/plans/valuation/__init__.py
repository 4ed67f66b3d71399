"""Valuation metrics, compared within sectors and over time."""
