"""Serving layer for the dashboard's endpoints: DataFrames, SQL views and JSON files."""
