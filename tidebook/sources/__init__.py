"""Data sources: input tables, captured API responses and existing SQL databases."""
