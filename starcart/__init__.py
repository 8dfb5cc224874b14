"""Retail analytics on PySpark: raw shop data to a star schema, reports and real-time metrics."""

__version__ = "0.1.0"
