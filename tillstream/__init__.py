"""Streaming and batch analytics for payment transactions, on Spark."""

__version__ = "0.1.0"
