"""Readers and writers: raw Parquet, landed JSON, CSV, catalog tables and scratch space."""
