"""Parquet-backed storage for warehouse tables, the trip lake and message topics."""
