"""Composition and trend analysis of each protocol's total value locked (TVL)."""
