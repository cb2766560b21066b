"""Ingest jobs, marts and rebalancing analytics for bike-share networks, on Apache Spark."""

__version__ = "0.1.0"
