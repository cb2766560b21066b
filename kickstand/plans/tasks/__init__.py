"""Rebalancing tasks: idempotent intake, event publishing through an outbox, and outcomes."""
