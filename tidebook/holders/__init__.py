"""Holder analytics: concentration, wallet overlap, portfolio valuation and holder counts."""
