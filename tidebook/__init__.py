"""Tidebook: a DeFi analytics warehouse built on Apache Spark."""

__version__ = "0.1.0"
