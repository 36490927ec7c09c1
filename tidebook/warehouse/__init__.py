"""Parquet-backed star schema: tables, dimensions, keyed writes and retention."""

from tidebook.warehouse.store import Warehouse

__all__ = ["Warehouse"]
