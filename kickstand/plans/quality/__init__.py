"""Declarative data quality tests for the models and the warehouse."""
