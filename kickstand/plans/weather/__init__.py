"""Backfill and coverage reporting for citywide hourly weather."""
