"""Demand staging models, the hourly station mart, and the reports built on it."""
