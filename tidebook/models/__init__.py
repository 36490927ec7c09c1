"""Forecasting, classification and clustering models. Features never use data after their row's date."""
