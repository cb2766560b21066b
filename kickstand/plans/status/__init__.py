"""Stored status snapshots: aggregates, availability, freshness and retention."""
