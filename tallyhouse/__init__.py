"""Retail, ledger and event data jobs on Apache Spark."""

__version__ = "0.1.0"
